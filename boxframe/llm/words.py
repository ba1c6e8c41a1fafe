"""Vectorized tokenization and word hashing for batches of texts."""

import itertools
import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_BYTE_VALUES = np.arange(256)
_IS_NON_WHITESPACE = ~np.isin(_BYTE_VALUES, list(string.whitespace.encode()))
_IS_LETTER_OR_NON_ASCII = np.isin(_BYTE_VALUES, list(string.ascii_letters.encode())) | (
    _BYTE_VALUES > 127
)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened in order. Text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def by_text(self, word_values: np.ndarray) -> list[np.ndarray]:
        return [
            word_values[start:end]
            for start, end in itertools.pairwise(self.bounds.tolist())
        ]


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    return _tokenize_by_byte_mask(pc.ascii_lower(texts), _IS_NON_WHITESPACE)


def tokenize_letter_runs(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercased runs of Unicode letters and combining marks."""
    lowercased = pc.utf8_lower(texts)
    return _tokenize_by_byte_mask(
        pc.replace_substring_regex(lowercased, r"[^\p{L}\p{M}\x00-\x7f]+", " "),
        _IS_LETTER_OR_NON_ASCII,
    )


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and the offsets that delimit each string."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its group, for consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. Much faster than ``np.unique``, which uses hashing for integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit multilinear hash of each non-empty word, using a pseudorandom weight per byte position."""
    if not len(words):
        return np.empty(0, np.uint64)
    data, offsets = get_utf8_buffers(words)
    lengths = np.diff(offsets)
    weighted = mix64(np.arange(lengths.max(), dtype=np.uint64))[
        positions_within_groups(lengths)
    ]
    weighted *= data + np.uint16(1)
    return mix64(np.add.reduceat(weighted, offsets[:-1]))


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``width`` consecutive words."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    shingle_hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, width):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes += word_hashes[offset : offset + n_shingles]
    return shingle_hashes


def make_span_hasher(
    word_hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Return a function that maps span starts and lengths to 64-bit hashes, in constant time per span."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    powers, inverse_powers = (
        np.full(len(word_hashes), base).cumprod() for base in (GOLDEN_GAMMA, inverse)
    )
    prefix_sums = np.append(np.uint64(0), (word_hashes * powers).cumsum())
    return lambda starts, length: mix64(
        (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _tokenize_by_byte_mask(texts: pa.Array, is_word_byte: np.ndarray) -> TokenizedTexts:
    data, offsets = get_utf8_buffers(texts)
    in_word = is_word_byte[data]
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    values = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    return TokenizedTexts(
        values, np.searchsorted(np.flatnonzero(is_word_start), offsets)
    )
