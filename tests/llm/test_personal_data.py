"""Tests for PII detection and redaction. All addresses and numbers are fake."""

import hashlib
import random
import re

from boxframe.llm import queries
from boxframe.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.tables import assert_same_rows, load

TEST_CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            n if position % 2 == 0 else sum(extract_digits(str(2 * n)))
            for position, n in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_anchor_expansion_matches_full_text_regex_search(spark):
    rng = random.Random(0)
    fragments = [*"0129aZ..@@+- ()%_:\nİé😀K", "255", "256", "1.2.3.4", "007", "x.org"]
    fragments += [TEST_CARD_NUMBER, "+49 30 1234567", "iban ", "://"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)]
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    assert {span.kind for row in rows for span in row.personal_data} >= set(BASE_KINDS)
    for row in rows:
        assert [
            tuple(span) for span in row.personal_data if span.kind in BASE_KINDS
        ] == find_expected_pii_spans(row.text), row.text


def test_detects_validated_spans_from_context_keywords_and_schemes(spark):
    cases = {
        "IBAN: DE89 3704 0044 0532 0130 00 and more": (
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        "iban GB82WEST12345698765432.": ("iban", "GB82WEST12345698765432"),
        "IBAN DE89 3704 0044 0532 0130 01": None,
        "Account no. 12345678 was closed": ("account", "12345678"),
        "on account of 12 apples": None,
        "SSN: 123-45-6789": ("national_id", "123-45-6789"),
        "SSN: 000-45-6789": None,
        "Phone: (030) 555 0100, any time": ("local_phone", "(030) 555 0100"),
        "saxophone 5550100": None,
        "ftp://anna:pw@localhost/": ("url_login", "anna:pw"),
        "write to anna [at] mail [dot] example": (
            "masked_email",
            "anna [at] mail [dot] example",
        ),
        "from 2001:db8::8a2e:370 at noon": ("ipv6", "2001:db8::8a2e:370"),
        "std::vector at 12:30:45": None,
    }
    for row in find_personal_data(documents(spark, enumerate(cases))).collect():
        detected = [
            (span.kind, row.text[span.start : span.end]) for span in row.personal_data
        ]
        assert detected == [cases[row.text]] * bool(cases[row.text])


def test_redacts_edge_case_rows_independently(spark):
    long_text = generate_text(0, 400_000)
    repeated_chars = "".join(character * 200_000 for character in "a1@.+:")
    rows = [
        (1, None),
        (2, ""),
        (None, "é a@b.example"),
        *[(3, f"+1 555 010 0000@x.example {TEST_CARD_NUMBER}")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, f"{long_text} 10.0.0.1"), (5, repeated_chars)])
    )
    redacted_df = redact_personal_data(docs, "#")
    expected = [
        (1, None),
        (2, ""),
        (None, "é #"),
        (3, "# #"),
        (3, "# #"),
        (4, f"{long_text} #"),
        (5, repeated_chars),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert redacted_df.columns == docs.columns
    assert redact_personal_data(documents(spark, [])).collect() == []


def test_query_returns_counts_and_digest_for_base_kinds(spark, sample_dir):
    expected = []
    for doc in load(sample_dir, "documents"):
        spans = find_expected_pii_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.personal_data(spark, sample_dir), expected)
