"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that passes unit vectors whose dot product with it is at least the cap height. Similar vectors
are far more likely to pass the same filter than unrelated ones. Each code rotates the space, splits it into blocks and
assigns each block a small codebook. Its directions are all combinations of one codeword per codebook, so the few
filters that a vector passes can be list-decoded without an exhaustive search.
"""

import math

import numpy as np

MAX_CODEBOOK_SIZE = 128
MAX_PASS_RATE = 1 / 32
SKETCH_BITS = 256

_MIN_BLOCK_DIMENSIONS = 8
_CALIBRATION_PAIRS = 4000


class CapFilters:
    """Locality-sensitive filters with a false negative rate of about ``miss_rate`` at cosine similarity ``threshold``.

    Each filter covers a fraction ``pass_rate`` of the sphere, and a vector passes one filter per code on average.
    """

    def __init__(
        self,
        dimensions: int,
        pass_rate: float,
        threshold: float,
        miss_rate: float,
        seed: int,
    ):
        self._random = np.random.default_rng(seed)
        n_filters = 1 / min(pass_rate, MAX_PASS_RATE)
        self._n_books = max(2, math.ceil(math.log(n_filters, MAX_CODEBOOK_SIZE)))
        self._n_words = math.ceil(n_filters ** (1 / self._n_books))
        self.dimensions = max(dimensions, _MIN_BLOCK_DIMENSIONS * self._n_books)
        self.height = _cap_height(self._n_words**-self._n_books, self.dimensions)

        self.codes = [self._draw_code()]
        code_miss_rate = max(self._trial_miss_rate(threshold), miss_rate)
        self.codes += [
            self._draw_code()
            for _ in range(math.ceil(math.log(miss_rate, code_miss_rate)) - 1)
        ]

        self._planes = self._random.standard_normal(
            (self.dimensions, SKETCH_BITS), np.float32
        )
        flip_rate = math.acos(threshold) / math.pi
        self.sketch_radius = (
            SKETCH_BITS * flip_rate
            + 4.5 * math.sqrt(SKETCH_BITS * flip_rate * (1 - flip_rate))
            + 2
        )

    def decode(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return the sorted IDs of all filters that each unit vector passes."""
        rows, filter_ids = np.hstack(
            [
                self._decode(unit_vectors, code_index)
                for code_index in range(len(self.codes))
            ]
        )
        end_offsets = np.cumsum(np.bincount(rows, minlength=len(unit_vectors)))
        return np.split(filter_ids[np.argsort(rows, kind="stable")], end_offsets[:-1])

    def sketch(self, unit_vectors: np.ndarray) -> list[bytes]:
        """Compute random-hyperplane (SimHash) sketches. Similar vectors differ in at most ``sketch_radius`` bits."""
        return [
            row.tobytes()
            for row in np.packbits(unit_vectors @ self._planes > 0, axis=1)
        ]

    def _decode(
        self, unit_vectors: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one codebook at a time, pruning partial directions that can no longer reach the cap height."""
        scores = unit_vectors @ self.codes[code_index]
        max_scores = scores.max(axis=2)
        max_remaining = max_scores[::-1].cumsum(axis=0)[::-1] - max_scores
        rows = np.arange(len(unit_vectors))
        partial_sums = np.zeros(len(unit_vectors), np.float32)
        filter_ids = np.full(len(unit_vectors), code_index)
        for codebook in range(self._n_books):
            candidate_sums = partial_sums[:, None] + scores[codebook, rows]
            indices, codewords = np.nonzero(
                candidate_sums >= (self.height - max_remaining[codebook, rows])[:, None]
            )
            rows = rows[indices]
            partial_sums = candidate_sums[indices, codewords]
            filter_ids = filter_ids[indices] * self._n_words + codewords
        return rows, filter_ids

    def _draw_code(self) -> np.ndarray:
        """Sample a code of shape (codebooks, dimensions, codewords). One codeword per codebook sums to a unit vector."""
        rotation, _ = np.linalg.qr(
            self._random.standard_normal((self.dimensions, self.dimensions))
        )
        blocks = np.array_split(rotation, self._n_books)
        codebooks = [
            (self._random_units(self._n_words, len(block)) @ block).T
            for block in blocks
        ]
        return (np.stack(codebooks) / math.sqrt(self._n_books)).astype(np.float32)

    def _trial_miss_rate(self, cosine: float) -> float:
        """Estimate the first code's false negative rate on random pairs with this cosine similarity."""
        anchors, orthogonal = (
            self._random_units(_CALIBRATION_PAIRS, self.dimensions) for _ in range(2)
        )
        orthogonal = normalize_vectors(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        collisions = set(zip(*self._decode(anchors, 0))) & set(
            zip(*self._decode(neighbours, 0))
        )
        return 1 - max(len({row for row, _ in collisions}), 1) / _CALIBRATION_PAIRS

    def _random_units(self, count: int, dimensions: int) -> np.ndarray:
        return normalize_vectors(self._random.standard_normal((count, dimensions)))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cap_height(area_fraction: float, dimensions: int) -> float:
    """Return the height above which the given fraction of the unit sphere's surface lies."""
    heights = np.linspace(1, -1, 100_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
