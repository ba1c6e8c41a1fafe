"""Shingle set sketches: MinHash LSH buckets for candidate generation and parity bitmaps for candidate filtering."""

import math
from collections.abc import Sequence

import numpy as np

from boxframe.llm.words import hash_shingles, mix64, sorted_unique

BINS_PER_BAND = 7
_BITMAP_BITS_PER_SHINGLE = 3


def shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a text's sorted, distinct shingle hashes. A text shorter than ``width`` words forms a single shingle."""
    return sorted_unique(
        mix64(hash_shingles(word_hashes, min(width, max(len(word_hashes), 1))))
    )


class OnePermutationHasher:
    """One-permutation MinHash with optimal densification (Shrivastava, 2017).

    Each shingle is hashed once. The hash range is split into bins, and each bin keeps its minimum. An empty bin
    copies the first non-empty bin in its own random probe sequence, which is the same for all documents. The number
    of bands is chosen so that two sets with similarity ``threshold`` share no bucket with probability at most
    ``miss_rate``.
    """

    def __init__(self, threshold: float, miss_rate: float):
        band_miss_rate = max(1 - threshold**BINS_PER_BAND, miss_rate)
        self.n_bands = math.ceil(math.log(miss_rate) / math.log(band_miss_rate))
        self.n_bins = self.n_bands * BINS_PER_BAND
        random_values = mix64(np.arange(self.n_bins**2, dtype=np.uint64)).reshape(
            self.n_bins, self.n_bins
        )
        self._probe_times = random_values.argsort(axis=1).astype(np.uint16)
        self._bin_weights = random_values[0] | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, one value per bin. ``shingles`` must be sorted and non-empty."""
        bins = (((shingles >> 32) * self.n_bins) >> 32).astype(np.intp)
        bin_starts = np.searchsorted(bins, np.arange(self.n_bins + 1))
        is_filled = bin_starts[1:] > bin_starts[:-1]
        filled = np.flatnonzero(is_filled)
        empty = np.flatnonzero(~is_filled)
        bin_starts[empty] = bin_starts[
            filled[self._probe_times[empty][:, filled].argmin(axis=1)]
        ]
        return shingles[bin_starts[:-1]]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, or an empty array for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        weighted = self.signature(shingles) * self._bin_weights
        return weighted.reshape(self.n_bands, BINS_PER_BAND).sum(axis=1).view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit. Its length is a power of two so that it can be XOR-folded."""
    n_bits = max(64, 1 << (_BITMAP_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flips = np.bincount((shingles & (n_bits - 1)).astype(np.intp), minlength=n_bits)
    return np.packbits(flips.astype(np.uint8) & 1).tobytes()


def symmetric_difference_lower_bounds(
    left: Sequence[bytes], right: Sequence[bytes], pair_mask: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each pair of bitmaps selected by ``pair_mask``.

    Shared shingles flip the same bits in both bitmaps, so each differing bit implies at least one unshared shingle
    (Sandes et al., 2020).
    """
    bounds = np.zeros(pair_mask.shape, np.int64)
    left_sizes, right_sizes = (
        np.array([len(bitmap) for bitmap in side]) for side in (left, right)
    )
    common_sizes = np.where(pair_mask, np.minimum.outer(left_sizes, right_sizes), 0)
    for size in np.unique(common_sizes[pair_mask]).tolist():
        size_mask = common_sizes == size
        columns = np.flatnonzero(size_mask.any(axis=0))
        right_folded = np.stack(
            [_fold_bitmap(right[column], size) for column in columns]
        )
        for row in np.flatnonzero(size_mask.any(axis=1)):
            distances = np.bitwise_count(
                right_folded ^ _fold_bitmap(left[row], size)
            ).sum(axis=1, dtype=np.int64)
            bounds[row, columns] = np.maximum(bounds[row, columns], distances)
    return bounds


def _fold_bitmap(bitmap: bytes, size: int) -> np.ndarray:
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, size // 8)
    )
