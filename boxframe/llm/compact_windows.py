"""Compact windows over a text's shingles, with interval joins and match verification (Peng, Wang and Deng, 2023).

A *span* is a sequence of ``width`` consecutive shingles, identified by its start position. A *compact window*
represents all spans whose min-hash comes from the same shingle, its centre. Their start positions form an interval.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from boxframe.llm.words import positions_within_groups

MAX_WIDTH = (1 << 16) - 1


def compact_windows(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, width: int
) -> np.ndarray:
    """Return the centre, first start and last start of each compact window in the segments ``[lefts, rights)``.

    Windows are the nodes of each segment's Cartesian tree that cover at least ``width`` shingles, about two per
    ``width`` shingles. All trees are built together, level by level. Tied minima split their segment in a single step,
    and the leftmost one in a span wins, so repetitive text does not increase the tree depth.
    """
    candidates = _local_minima(hashes, (width + 1) // 2)
    levels = [np.empty((3, 0), np.int64)]
    hashes = hashes[candidates]
    while (is_wide := rights - lefts >= width).any():
        lefts, rights = lefts[is_wide], rights[is_wide]
        lower_bounds = np.searchsorted(candidates, lefts)
        sizes = np.searchsorted(candidates, rights) - lower_bounds
        offsets = np.cumsum(sizes) - sizes
        indices = np.arange(sizes.sum()) + np.repeat(lower_bounds - offsets, sizes)
        values = hashes[indices]
        minima = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, offsets), sizes)
        )

        roots = candidates[indices[minima]]
        segments = np.searchsorted(offsets, minima, "right") - 1
        is_first = np.diff(segments, prepend=-1) > 0
        starts = np.where(is_first, lefts[segments], np.roll(roots, 1) + 1)
        nodes = np.stack(
            [
                roots,
                np.maximum(starts, roots - width + 1),
                np.minimum(roots, rights[segments] - width),
            ]
        )
        levels.append(nodes[:, nodes[1] <= nodes[2]])
        lefts = np.sort(
            np.concatenate([starts, roots[np.roll(is_first, -1)] + 1]), kind="stable"
        )
        rights = np.sort(np.concatenate([roots, rights]), kind="stable")
    return np.hstack(levels)


def pack(centres: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Pack each window into a single integer that sorts by centre."""
    return centres << 32 | (centres - firsts) << 16 | (centres - lasts)


def unpack_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    centres = windows >> 32
    return (
        centres,
        centres - (windows >> 16 & MAX_WIDTH),
        centres - (windows & MAX_WIDTH),
    )


def overlaps(firsts: np.ndarray, lasts: np.ndarray, min_depth: int) -> np.ndarray:
    """Interval join: return ``[first, last]`` for each range covered by at least ``min_depth`` closed intervals."""
    non_empty = firsts <= lasts
    firsts = np.sort(firsts[non_empty])[min_depth - 1 :]
    lasts = np.sort(lasts[non_empty])[: len(firsts)]
    firsts, lasts = firsts[firsts <= lasts], lasts[firsts <= lasts]
    gaps = firsts[1:] > lasts[:-1] + 1
    return np.column_stack(
        [
            np.append(firsts[:1], firsts[1:][gaps]),
            np.append(lasts[:-1][gaps], lasts[-1:]),
        ]
    )


def has_overlap_depth(firsts: np.ndarray, lasts: np.ndarray, min_depth: int) -> bool:
    """Check whether ``overlaps`` would return any rows, at a fraction of its cost. Intervals must be non-empty."""
    firsts = np.sort(firsts)[min_depth - 1 :]
    return bool((firsts <= np.sort(lasts)[: len(firsts)]).any())


def expand_intervals(intervals: np.ndarray) -> np.ndarray:
    """Expand closed ``[first, last]`` intervals into the integers they contain."""
    sizes = intervals[:, 1] - intervals[:, 0] + 1
    return np.repeat(intervals[:, 0], sizes) + positions_within_groups(sizes)


class Alignment(NamedTuple):
    """A source word range, with flattened (start, end, source start) triples that align a text's words to it."""

    source_id: int
    source_start: int
    source_end: int
    runs: list[int]


class SpanMatchConfig(NamedTuple):
    """Span similarity settings, including how many hash functions must agree before a candidate is verified."""

    min_words: int
    shingle_words: int
    threshold: float
    n_hashes: int
    min_agreeing: int

    @property
    def width(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def source_lengths(self) -> list[int]:
        """Possible word counts of a source segment that starts and ends like a span and meets the threshold."""
        lengths = []
        for width in range(1, int(self.width / self.threshold) + 2):
            n_shared = min(width, self.width) - self.shingle_words + 1
            if width == self.width or n_shared >= self.threshold * (
                self.width + max(width, self.width) - n_shared
            ):
                lengths.append(width + self.shingle_words - 1)
        return lengths

    @property
    def edited_words(self) -> int | None:
        """Maximum number of words in a span that one edit can affect, or None if the threshold allows several edits."""
        n_lost = int(self.width * (1 - self.threshold) / (1 + self.threshold) + 1e-9)
        return (
            max(n_lost - self.shingle_words + 1, 1)
            if n_lost < 2 * (self.shingle_words - 1)
            else None
        )

    @property
    def intact_words(self) -> int:
        """Length in words of the prefix or suffix a span shares with an edited copy that starts and ends like it."""
        half = (self.min_words - self.edited_words + 1) // 2 if self.edited_words else 0
        return max(half, self.shingle_words)

    def edit_zones(self, n_zones: int) -> list[tuple[int, int]]:
        """Split the words between the intact end and the opposite end's shingle so one zone contains the whole edit."""
        size = self.min_words - self.intact_words - self.shingle_words
        if not self.edited_words or size < n_zones:
            return []
        bounds = pairwise(size * i // n_zones for i in range(n_zones + 1))
        return [
            (start, min(end + self.edited_words - 1, size)) for start, end in bounds
        ]

    @property
    def anchor_words(self) -> int:
        """Length of the long shingles whose min-hash is the *anchor* for a sequence of ``intact_words`` words."""
        return max(self.intact_words * 3 // 5, self.shingle_words)

    @property
    def anchor_width(self) -> int:
        return self.intact_words - self.anchor_words + 1

    def align(
        self, source_ids: np.ndarray, windows: np.ndarray, source_windows: np.ndarray
    ) -> Iterator[Alignment]:
        """Join the windows a text shares with its sources and yield alignments where enough hashes agree on a source.

        Windows are joined by their shift relative to the source. Shifts that differ by only a few inserted words are
        grouped into a chain.
        """
        (centres, firsts, lasts), (source_centres, *source_starts) = unpack_windows(
            windows
        ), unpack_windows(source_windows)
        shifts = source_centres - centres
        firsts = np.maximum(firsts, source_starts[0] - shifts)
        lasts = np.minimum(lasts, source_starts[1] - shifts)
        order = np.lexsort((centres, shifts, source_ids))
        breaks = (np.diff(source_ids[order]) != 0) | (
            np.diff(shifts[order]) > self.width / self.threshold - self.width
        )
        chains = np.cumsum(np.append(False, breaks))[: len(order)]

        # Offset each chain into a disjoint range so that a single interval join handles all chains.
        matched = (
            overlaps(
                firsts[order] + (chains << 33),
                lasts[order] + (chains << 33),
                self.min_agreeing,
            )[:, 0]
            >> 33
        )
        if not len(matched):
            return
        is_matched = np.bincount(matched, minlength=len(chains)).astype(bool)[chains]
        order = order[is_matched]
        chains = chains[is_matched]
        source_ids = source_ids[order]
        shifts = shifts[order]
        centres = centres[order]

        # A run is the word range covered by windows with the same chain and shift.
        boundaries = np.flatnonzero(
            (chains[1:] != chains[:-1]) | (shifts[1:] != shifts[:-1])
        )
        heads = np.append(0, boundaries + 1)
        tails = np.append(boundaries, len(chains) - 1)
        starts = np.maximum(
            centres[heads] - self.width + 1, np.maximum(-shifts[heads], 0)
        )
        runs = np.column_stack(
            [starts, centres[tails] + self.min_words, starts + shifts[heads]]
        ).tolist()
        for (_, source_id), chain in groupby(
            zip(chains[heads].tolist(), source_ids[heads].tolist(), runs),
            itemgetter(0, 1),
        ):
            chain_runs = [run for *_, run in chain]
            source_range = min(offset for _, _, offset in chain_runs), max(
                offset + end - start for start, end, offset in chain_runs
            )
            yield Alignment(
                source_id, *source_range, [value for run in chain_runs for value in run]
            )

    def verify(
        self, words: np.ndarray, source_words: np.ndarray, runs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare aligned ``words`` with ``source_words`` and return matching passages and verbatim span starts.

        A span matches if its shingle Jaccard similarity to the aligned source span is at least ``threshold``. Matching
        spans are merged into passages, which extend from the first to the last shared word and are at least one span
        long.
        """
        starts, ends, source_starts = runs.T
        lengths = np.minimum(
            np.minimum(ends, len(words)) - starts, len(source_words) - source_starts
        ).clip(0)
        index = np.arange(lengths.sum())
        run_offsets = positions_within_groups(lengths)
        text_pos = starts.repeat(lengths) + run_offsets
        source_pos = source_starts.repeat(lengths) + run_offsets
        last_mismatch = np.maximum.accumulate(
            np.where(words[text_pos] == source_words[source_pos], -1, index)
        )
        match_lengths = np.minimum(index - last_mismatch, run_offsets + 1)

        shingles = np.flatnonzero(
            match_lengths[self.shingle_words - 1 :] >= self.shingle_words
        )
        aligned_pos = np.full(len(words) - self.shingle_words + 1, -1)
        aligned_pos[text_pos[shingles]] = source_pos[shingles]
        is_verbatim = np.zeros(len(words), bool)
        is_verbatim[text_pos[match_lengths >= self.min_words] - self.min_words + 1] = (
            True
        )

        shared = np.flatnonzero(aligned_pos >= 0)
        n_shared = _moving_sums(aligned_pos >= 0, self.width)
        spans = np.flatnonzero(n_shared)
        n_before = np.searchsorted(shared, spans)
        firsts = shared[n_before]
        lasts = shared[n_before + n_shared[spans] - 1]
        n_shared = n_shared[spans]
        source_widths = np.maximum(
            abs(aligned_pos[lasts] - aligned_pos[firsts]) + 1, self.width
        )
        is_similar = is_verbatim[spans] | (
            n_shared >= self.threshold * (self.width + source_widths - n_shared)
        )
        passages = overlaps(
            firsts[is_similar], lasts[is_similar] + self.shingle_words - 1, 1
        ) + [0, 1]
        return passages[
            passages[:, 1] - passages[:, 0] >= self.min_words
        ], np.flatnonzero(is_verbatim)


def _local_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return positions that hold the minimum of the ``window_size`` values starting or ending there.

    Only these positions can be compact window centres.
    """
    minima, covered = values, 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    is_minimum = np.zeros(len(values), bool)
    is_minimum[: len(minima)] = values[: len(minima)] == minima
    is_minimum[window_size - 1 :] |= values[window_size - 1 :] == minima
    return np.flatnonzero(is_minimum)


def _moving_sums(flags: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.zeros(len(flags) + 1, np.int32)
    flags.cumsum(out=prefix_sums[1:])
    return prefix_sums[width:] - prefix_sums[:-width]
