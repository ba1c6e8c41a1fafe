"""Candidate secret detection, and features that distinguish real credentials from hashes, names and placeholders."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

CONTEXT_CHARS = 80

# Token prefixes used by some well-known services.
ISSUER_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xox",
)

_ISSUER_TOKEN_PATTERN = rf"(?:{'|'.join(ISSUER_PREFIXES)})[\w-]{{16}}"
_KEY_NAME_PATTERN = (
    r"(?i:key|token|secret|passw(?:or)?d|passphrase|pwd|credentials?|auth)"
)
_ASSIGNMENT_PATTERN = r"""["']?[ \t]{0,8}(?::=|=>|[:=])[ \t]{0,8}["']?"""

# Listed in order of precedence. The first capture group of each pattern is the candidate.
RULES = {
    "private_key": re.compile(
        r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END [A-Z ]+-----)"
    ),
    "url_password": re.compile(r"://[^\s:/@]{1,256}:([^\s/@]{4,256})@"),
    "assignment": re.compile(
        _KEY_NAME_PATTERN + _ASSIGNMENT_PATTERN + r"""([^\s"',;]{6,})"""
    ),
    "issued_token": re.compile(
        rf"(?<![\w-])({_ISSUER_TOKEN_PATTERN}[\w-]*+(?:\.[\w-]{{10,}})*+)", re.ASCII
    ),
    "token": re.compile(
        r"(?<![\w+/-])([\w+/-]{20,}+(?:\.[\w-]{10,})*+={0,2})", re.ASCII
    ),
}

# The prefilter matches every text that contains a candidate. It runs on RE2, which rejects most texts much faster.
_TOKEN_WITH_DIGIT_PATTERN = r"[0-9][\w+/.-]{9}|[\w+/.-]{9}[0-9]"
CANDIDATE_PREFILTER_PATTERN = "|".join(
    [
        "PRIVATE KEY-----",
        "://",
        _KEY_NAME_PATTERN + _ASSIGNMENT_PATTERN,
        _ISSUER_TOKEN_PATTERN,
        _TOKEN_WITH_DIGIT_PATTERN,
    ]
)

# Keywords that appear near credentials, near harmless random identifiers, and near or inside mock values.
CONTEXT_KEYWORDS = {
    "credential": "access api apikey auth authorization bearer credential credentials key passphrase passwd password "
    "private pwd secret token",
    "identifier": "blob build checksum commit digest etag fingerprint guid hash id integrity md public revision sha "
    "trace uuid version",
    "mock": "change changeme demo dummy example fake here insert placeholder redacted replace sample todo your",
}
# Path keywords that indicate configuration files, and files that contain examples or checksums.
PATH_KEYWORDS = {
    "settings": "cfg conf config credentials deploy env ini prod properties secrets settings tfvars yaml yml",
    "harmless": "changelog doc docs example examples fixtures lock md readme sample sum test tests vendor",
}

_CONTEXT_KEYWORD_SETS = {
    name: frozenset(words.split()) for name, words in CONTEXT_KEYWORDS.items()
}
_PATH_KEYWORD_SETS = [frozenset(words.split()) for words in PATH_KEYWORDS.values()]
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORD_LENGTHS = range(12, 3, -1)


def find_candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(rule, start, end)`` for each candidate secret. Candidates never overlap."""
    matched_mask = bytearray(len(text))
    for rule, pattern in RULES.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if 1 not in matched_mask[start:end] and (
                rule != "token" or re.search("[0-9]", match[1])
            ):
                matched_mask[start:end] = b"\1" * (end - start)
                yield rule, start, end


class FindingFeatureExtractor:
    """Computes feature vectors for findings, using the whole words in a tokenizer vocabulary as a dictionary."""

    def __init__(self, tokens: Sequence[bytes]):
        words = (
            token[1:].decode().lower()
            for token in tokens
            if re.fullmatch(rb" [A-Za-z]{4,}", token)
        )
        self.dictionary = frozenset(words)
        bigram_counts = Counter(
            bigram for word in self.dictionary for bigram in pairwise(word)
        )
        prefix_counts = Counter(prefix for prefix, _ in bigram_counts.elements())
        self._surprise = {
            bigram: math.log(prefix_counts[bigram[0]] / count)
            for bigram, count in bigram_counts.items()
        }
        self._most_surprise = max(self._surprise.values(), default=0.0)

    def __call__(self, before: str, value: str, after: str, path: str) -> list[float]:
        path_words = _words(path)
        features = [
            math.log1p(len(value)),
            *self._transitions(value),
            *_charset_features(value),
            self._dictionary_coverage(value.lower()),
            *(not keywords.isdisjoint(path_words) for keywords in _PATH_KEYWORD_SETS),
            *_context_features(before, value, after),
        ]
        return [float(feature) for feature in features]

    def _transitions(self, value: str) -> Iterator[float]:
        """Yield the character repeat rate, the character class change rate and the mean letter bigram surprisal."""
        bigrams = list(pairwise(value))
        yield sum(left == right for left, right in bigrams) / max(len(bigrams), 1)
        yield sum(
            _character_class(left) != _character_class(right) for left, right in bigrams
        ) / max(len(bigrams), 1)
        letter_bigrams = [
            bigram for bigram in pairwise(value.lower()) if "".join(bigram).isalpha()
        ]
        yield sum(
            self._surprise.get(bigram, self._most_surprise) for bigram in letter_bigrams
        ) / max(len(letter_bigrams), 1)

    def _dictionary_coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words, using greedy longest-match."""
        n_covered = 0
        for letters in re.findall("[a-z]{4,}", value):
            offset = 0
            while offset < len(letters):
                substrings = (
                    letters[offset : offset + length] for length in _WORD_LENGTHS
                )
                word = next(filter(self.dictionary.__contains__, substrings), "")
                n_covered, offset = n_covered + len(word), offset + max(len(word), 1)
        return n_covered / max(len(value), 1)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _character_class(character: str) -> int:
    return character.isdigit() + 2 * character.islower() + 3 * character.isupper()


def _charset_features(value: str) -> Iterator[float]:
    length = max(len(value), 1)
    class_counts = Counter(map(_character_class, value))
    yield from (class_counts[char_class] / length for char_class in range(4))
    yield -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    yield value.startswith((*ISSUER_PREFIXES, "-----BEGIN"))
    yield bool(re.search(r"[<>{}\[\]()]", value))


def _context_features(before: str, value: str, after: str) -> Iterator[float]:
    leading = _words(before.rpartition("\n")[2])[-3:]
    trailing = _words(after.partition("\n")[0])[:3]
    for keywords in _CONTEXT_KEYWORD_SETS.values():
        yield not keywords.isdisjoint(leading[-1:])
        yield len(keywords.intersection(leading))
        yield len(keywords.intersection(trailing))
    yield any(keyword in value.lower() for keyword in _CONTEXT_KEYWORD_SETS["mock"])
    yield bool(re.search(r"://[^\s:/@]+:\Z", before))
