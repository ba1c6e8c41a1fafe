"""Detect and redact personal data (PII) in text using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, URL schemes, digits and keywords. A small parser for each kind
then expands an anchor to the full address or account and validates it. Regexes only match at these candidate
positions and never search the whole text.
"""

import functools
import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from boxframe.llm.texts import replace_spans, with_text_columns

BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_lowercase + string.digits + "._%+-"
_KEYWORD_PREFIX_PATTERN = (
    r"(?<![a-z])[a-z]+(?: security)?(?: (?:number|no|nr))?[ .:#=]{1,4}"
)
_IBAN_PATTERN = r"([a-z]{2}[0-9]{2}(?:[a-z0-9]{11,30}| [a-z0-9]{4}(?: (?=[a-z]*[0-9])[a-z0-9]{1,4}){2,7}))\b"
_IBAN_LENGTHS = range(15, 35)


class _Parser(NamedTuple):
    """Parsing rules for one kind of personal data, applied to lowercased text.

    From an anchor's first character, the parser scans left over any characters in ``lead`` and then matches the
    ``shape`` regex from there. The span is the regex's capture group if it has one, otherwise the whole match. A parser
    never rescans text it has consumed, even if ``is_valid`` rejects the match.
    """

    kind: str
    anchors: Sequence[str]
    shape: re.Pattern
    is_valid: Callable[[str], bool] = bool
    lead: str = ""


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return (
            ipaddress.IPv6Address(value)
            and len(re.findall("[^:]+", value)) >= 3
            and bool(_extract_digits(value))
        )
    except ValueError:
        return False


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    if not 14 <= len(digits) <= 19:
        return False
    luhn_products = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(product, 10)) for product in luhn_products) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) in _IBAN_LENGTHS and int(number) % 97 == 1


_PARSERS = (
    _Parser(
        "email",
        ["@"],
        re.compile(r"[a-z0-9._%+-]++@[a-z0-9-]++(?:\.[a-z0-9-]+)++"),
        lead=_EMAIL_LOCAL_CHARS,
    ),
    _Parser(
        "ip",
        [f".{digit}" for digit in string.digits],
        re.compile(r"[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
        lead=string.digits,
    ),
    _Parser(
        "card", string.digits, re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number
    ),
    _Parser(
        "phone",
        [f"+{digit}" for digit in string.digits],
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _digit_count_validator(10, 15),
    ),
    _Parser(
        "masked_email",
        [" [at]", " (at)", "[at]", "(at)"],
        re.compile(
            r"[a-z0-9._%+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)++"
        ),
        lead=_EMAIL_LOCAL_CHARS,
    ),
    _Parser("url_login", ["://"], re.compile(r"://([^\s/@]{1,256})@[a-z0-9\[]")),
    _Parser(
        "ipv6",
        ["::", *(f"{digit}:" for digit in string.digits)],
        re.compile(r"(?<!\w)[0-9a-f:]++(?!\w)|[0-9a-f:]++\w?"),
        _is_ipv6,
        lead=string.hexdigits + ":",
    ),
    _Parser(
        "iban", ["iban"], re.compile(_KEYWORD_PREFIX_PATTERN + _IBAN_PATTERN), _is_iban
    ),
    _Parser(
        "account",
        ["account", "acct", "konto"],
        re.compile(_KEYWORD_PREFIX_PATTERN + r"([0-9][0-9-]*+)"),
        _digit_count_validator(6, 20),
    ),
    _Parser(
        "national_id",
        ["ssn", "social security"],
        re.compile(
            _KEYWORD_PREFIX_PATTERN
            + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})\b"
        ),
    ),
    _Parser(
        "local_phone",
        ["tel:", "tel.", "telephone", "phone", "mobile", "fax"],
        re.compile(_KEYWORD_PREFIX_PATTERN + r"(\(?[0-9][ ()./0-9-]{5,20}[0-9])"),
        _digit_count_validator(7, 15),
    ),
)

KINDS = tuple(parser.kind for parser in _PARSERS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``personal_data`` column with the ``kind``, ``start`` and ``end`` of every PII span in ``text``.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then by their order in ``KINDS``.
    Spans of the same kind are the leftmost non-overlapping matches; spans of different kinds may overlap.

    Each row is scanned independently and in full, in linear time, and duplicate rows are preserved. Null and empty
    texts have no spans. Other columns pass through, but an existing ``personal_data`` column is overwritten.
    """

    def scan(texts: pa.Array) -> list[list]:
        return [[_find_spans(text) for text in pc.ascii_lower(texts).to_pylist()]]

    return with_text_columns(
        docs, scan, "personal_data ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    )


def redact_personal_data(docs: DataFrame, replacement: str = "[PRIVATE]") -> DataFrame:
    """Run ``find_personal_data`` and replace the detected spans in ``text`` with ``replacement``. Null texts stay null."""
    return replace_spans(find_personal_data(docs), "personal_data", replacement)


def _find_spans(text: str) -> list[tuple[str, int, int]]:
    spans = []
    cursors = [0] * len(_PARSERS)
    for anchor_last_index, (
        anchor_length,
        parser_indices,
    ) in _build_anchor_automaton().iter(text):
        for index in parser_indices:
            parser, start = _PARSERS[index], anchor_last_index - anchor_length + 1
            if start < cursors[index]:
                continue
            while start > cursors[index] and text[start - 1] in parser.lead:
                start -= 1
            if match := parser.shape.match(text, start):
                cursors[index] = match.end()
                group = parser.shape.groups
                if parser.is_valid(match[group]):
                    spans.append((match.start(group), index, match.end(group)))
    return [(KINDS[index], start, end) for start, index, end in sorted(spans)]


@functools.cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    parser_indices_by_anchor = defaultdict(list)
    for index, parser in enumerate(_PARSERS):
        for anchor in parser.anchors:
            parser_indices_by_anchor[anchor].append(index)
    automaton = ahocorasick.Automaton()
    for anchor, parser_indices in parser_indices_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_indices))
    automaton.make_automaton()
    return automaton
