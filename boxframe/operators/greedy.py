"""Greedy non-maximum suppression (NMS) and detection matching in NumPy.

Each decision depends on the previous ones, so neither step can be expressed as a join or a window function. Spark
colocates each image's rows in score order, and these functions are vectorized across all groups in an Arrow batch.
Boxes are arrays of shape ``4 x n``: xmin, ymin, xmax, ymax.
"""

import itertools
import math

import numpy as np

# Iterative NMS takes one pass per kept box, so groups that may keep more than this are split and spatially indexed.
_MAX_PASSES = 512
# Below this IoU threshold, boxes of almost any size and position can conflict, so a spatial index does not help.
_MIN_SEARCHABLE_OVERLAP = 0.05
_ROWS_PER_STEP = 128


def overlap(boxes_a: np.ndarray, boxes_b: np.ndarray) -> np.ndarray:
    """Compute element-wise intersection over union (IoU). Zero-area and inverted boxes have an IoU of 0."""
    with np.errstate(all="ignore"):
        width, height = np.minimum(boxes_a[2:], boxes_b[2:]) - np.maximum(
            boxes_a[:2], boxes_b[:2]
        )
        intersection = width * height
        iou = intersection / (_area(boxes_a) + _area(boxes_b) - intersection)
    return np.where((width > 0) & (height > 0) & (iou > 0), iou, 0.0)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def places(group_ids: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal ``group_ids``."""
    index = np.arange(len(group_ids))
    return index - np.maximum.accumulate(index * run_start_mask(group_ids))


def suppress_overlaps(
    group_ids: np.ndarray, boxes: np.ndarray, max_overlap: float, max_kept: float
) -> np.ndarray:
    """Return a mask of the rows kept by NMS, at most ``max_kept`` per group.

    Within each group, rows must be in descending score order.
    """
    order = np.argsort(group_ids, kind="stable")
    ranks = places(group_ids[order])
    if (
        min(max_kept, ranks.max(initial=0)) < _MAX_PASSES
        or max_overlap < _MIN_SEARCHABLE_OVERLAP
    ):
        kept_idx = _suppress_iteratively(order, group_ids, boxes, max_overlap, max_kept)
    else:
        kept_idx = _suppress_by_halves(order, ranks, group_ids, boxes, max_overlap)
        kept_idx = kept_idx[np.lexsort((kept_idx, group_ids[kept_idx]))]
        kept_idx = kept_idx[places(group_ids[kept_idx]) < max_kept]
    keep_mask = np.zeros(len(group_ids), bool)
    keep_mask[kept_idx] = True
    return keep_mask


def suppress_top_k(
    group_ids: np.ndarray, boxes: np.ndarray, max_overlap: float, k: int
) -> np.ndarray:
    """Return the indices of the first ``k`` rows kept by NMS across all groups, stopping once enough are found.

    Rows are processed in chunks. Each chunk is compared with itself and the rows kept so far in one vectorized step.
    """
    kept_idx = np.empty(0, np.intp)
    for start in range(0, len(group_ids), _ROWS_PER_STEP):
        chunk_idx = np.arange(start, min(start + _ROWS_PER_STEP, len(group_ids)))
        active_idx = np.concatenate([kept_idx, chunk_idx])
        higher_idx, lower_idx = np.divmod(
            np.flatnonzero(
                (group_ids[active_idx, None] == group_ids[chunk_idx])
                & (active_idx[:, None] < chunk_idx)
            ),
            len(chunk_idx),
        )
        higher_idx = active_idx[higher_idx]
        lower_idx = chunk_idx[lower_idx]
        is_conflict = (
            overlap(boxes.take(lower_idx, axis=1), boxes.take(higher_idx, axis=1))
            > max_overlap
        )
        suppressed = set()
        for higher, lower in zip(
            higher_idx[is_conflict].tolist(), lower_idx[is_conflict].tolist()
        ):
            if higher not in suppressed:
                suppressed.add(lower)
        kept_idx = np.concatenate(
            [kept_idx, np.delete(chunk_idx, np.fromiter(suppressed, np.intp) - start)]
        )
        if len(kept_idx) >= k:
            break
    return kept_idx[:k]


def match(
    group_ids: np.ndarray,
    is_truth: np.ndarray,
    boxes: np.ndarray,
    labels: np.ndarray,
    iou_thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily match each detection, in order, to the unmatched ground truth box in its group with the highest IoU.

    Each IoU threshold is matched independently. Returns two ``rows x thresholds`` arrays: the index of each row's
    match (-1 if unmatched) and its IoU with that match.
    """
    match_idx = np.full((len(group_ids), len(iou_thresholds)), -1)
    match_ious = np.zeros(match_idx.shape)
    det_idx, truth_idx = np.flatnonzero(~is_truth), np.flatnonzero(is_truth)
    det_idx = det_idx[np.argsort(group_ids[det_idx], kind="stable")]
    # Sorts are stable, so IoU ties go to the box with the greatest coordinates, then the greatest class ID.
    truth_idx = truth_idx[
        np.lexsort((labels[truth_idx], *boxes[::-1, truth_idx]))[::-1]
    ]
    cursor, end = (
        np.searchsorted(group_ids[det_idx], group_ids[truth_idx], side)
        for side in ("left", "right")
    )
    while (is_active := cursor < end).any():
        truth_idx, cursor, end = truth_idx[is_active], cursor[is_active], end[is_active]
        current_det_idx = det_idx[cursor]
        iou = overlap(
            boxes.take(current_det_idx, axis=1), boxes.take(truth_idx, axis=1)
        )
        candidates = np.flatnonzero(iou >= iou_thresholds.min())
        candidates = candidates[
            np.lexsort((-iou[candidates], current_det_idx[candidates]))
        ]
        threshold_idx, candidate_idx = np.nonzero(
            (iou[candidates] >= iou_thresholds[:, None])
            & (match_idx[truth_idx[candidates]].T < 0)
        )
        is_best_match = run_start_mask(
            current_det_idx[candidates[candidate_idx]]
        ) | run_start_mask(threshold_idx)
        pair_idx = candidates[candidate_idx[is_best_match]]
        threshold_idx = threshold_idx[is_best_match]
        (
            match_idx[current_det_idx[pair_idx], threshold_idx],
            match_idx[truth_idx[pair_idx], threshold_idx],
        ) = (truth_idx[pair_idx], current_det_idx[pair_idx])
        match_ious[current_det_idx[pair_idx], threshold_idx] = match_ious[
            truth_idx[pair_idx], threshold_idx
        ] = iou[pair_idx]
        cursor += 1
    return match_idx, match_ious


def _suppress_iteratively(
    remaining_idx: np.ndarray,
    group_ids: np.ndarray,
    boxes: np.ndarray,
    max_overlap: float,
    max_kept: float = math.inf,
) -> np.ndarray:
    """Return the indices kept by NMS, given row indices sorted by group.

    Each pass keeps the top remaining row of every group and drops the rows it suppresses.
    """
    kept_per_pass = []
    while len(remaining_idx) and len(kept_per_pass) < max_kept:
        is_top = run_start_mask(group_ids[remaining_idx])
        top_idx = remaining_idx[is_top]
        rest_idx = remaining_idx[~is_top]
        kept_per_pass.append(top_idx)
        group_top_idx = top_idx[is_top.cumsum()[~is_top] - 1]
        remaining_idx = rest_idx[
            overlap(boxes.take(rest_idx, axis=1), boxes.take(group_top_idx, axis=1))
            <= max_overlap
        ]
    return np.concatenate([remaining_idx[:0], *kept_per_pass])


def _suppress_by_halves(
    row_idx: np.ndarray,
    ranks: np.ndarray,
    group_ids: np.ndarray,
    boxes: np.ndarray,
    max_overlap: float,
) -> np.ndarray:
    """Run divide-and-conquer NMS: first on each group's top half, then on the unsuppressed rows of its bottom half."""
    if not len(row_idx):
        return row_idx
    if np.ptp(ranks) < _MAX_PASSES:
        has_overlap = _find_overlaps(row_idx, row_idx, group_ids, boxes, max_overlap)
        return np.concatenate(
            [
                row_idx[~has_overlap],
                _suppress_iteratively(
                    row_idx[has_overlap], group_ids, boxes, max_overlap
                ),
            ]
        )
    is_top_half = ranks <= (ranks.min() + ranks.max()) // 2
    kept_idx = _suppress_by_halves(
        row_idx[is_top_half], ranks[is_top_half], group_ids, boxes, max_overlap
    )
    remaining_idx = row_idx[~is_top_half][
        ~_find_overlaps(row_idx[~is_top_half], kept_idx, group_ids, boxes, max_overlap)
    ]
    return np.concatenate(
        [
            kept_idx,
            _suppress_by_halves(
                remaining_idx,
                places(group_ids[remaining_idx]),
                group_ids,
                boxes,
                max_overlap,
            ),
        ]
    )


def _find_overlaps(
    query_idx: np.ndarray,
    target_idx: np.ndarray,
    group_ids: np.ndarray,
    boxes: np.ndarray,
    max_overlap: float,
) -> np.ndarray:
    """Return a mask of the query boxes whose IoU with a different target box in their group exceeds ``max_overlap``.

    Such pairs have similar sizes and nearby start coordinates on both axes. Targets are therefore spatially hashed by
    size level and by a grid cell scaled to that level. Both are coarse enough that a query only has to probe two
    levels and two cells per axis.
    """
    level_ratio = max(1.01 / max_overlap**2, 2)
    cell_ratio = max(2.02 * (1 - max_overlap) / max_overlap, 1)

    def compute_axis_buckets(
        indices: np.ndarray, axis: int, offsets: tuple[float, ...]
    ) -> list[np.ndarray]:
        starts = boxes[axis, indices]
        levels = np.log(boxes[axis + 2, indices] - starts) / math.log(level_ratio)
        return [
            np.floor(
                starts / (cell_ratio * level_ratio ** (level + 1)) + offset
            ).astype(np.int64)
            * 4099
            + level.astype(np.int64)
            for level in (np.floor(levels + offset) for offset in offsets)
            for offset in offsets
        ]

    def compute_hash_keys(indices: np.ndarray, *offsets: float) -> list[np.ndarray]:
        with np.errstate(all="ignore"):
            bucket_pairs = itertools.product(
                compute_axis_buckets(indices, 0, offsets),
                compute_axis_buckets(indices, 1, offsets),
            )
        return [
            (group_ids[indices] * 1_000_000_007 + x_bucket) * 2_000_000_011 + y_bucket
            for x_bucket, y_bucket in bucket_pairs
        ]

    target_idx = target_idx[(boxes[2:, target_idx] > boxes[:2, target_idx]).all(axis=0)]
    (target_keys,) = compute_hash_keys(target_idx, 0)
    target_idx, target_keys = target_idx[np.argsort(target_keys)], np.sort(target_keys)
    has_overlap = np.zeros(len(query_idx), bool)
    probe_keys = np.concatenate(compute_hash_keys(query_idx, -0.5, 0.5))
    query_pos = np.arange(len(probe_keys)) % len(query_idx)
    cursor, end = (
        np.searchsorted(target_keys, probe_keys, side) for side in ("left", "right")
    )
    while (is_active := (cursor < end) & ~has_overlap[query_pos]).any():
        query_pos = query_pos[is_active]
        cursor = cursor[is_active]
        end = end[is_active]
        queries = query_idx[query_pos]
        targets = target_idx[cursor]
        has_overlap[
            query_pos[
                (queries != targets)
                & (
                    overlap(boxes.take(queries, axis=1), boxes.take(targets, axis=1))
                    > max_overlap
                )
            ]
        ] = True
        cursor += 1
    return has_overlap


def _area(boxes: np.ndarray) -> np.ndarray:
    return (boxes[2] - boxes[0]) * (boxes[3] - boxes[1])
