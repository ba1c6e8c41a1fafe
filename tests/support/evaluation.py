"""Loop-based reference implementations of non-maximum suppression (NMS), matching and average precision."""

import functools
import math
from collections import defaultdict
from statistics import fmean
from typing import NamedTuple

from tests.support.tables import load

BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
IOU_THRESHOLDS = [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]


class Detection(NamedTuple):
    det_id: int
    run_id: int
    path: str
    label_id: int
    score: float
    box: tuple


class GroundTruth(NamedTuple):
    box: tuple
    label_id: int
    path: str
    row_no: int


class EvaluatedRun(NamedTuple):
    """Results for one run. For each IoU threshold, ``taken`` maps detections to their matched ground truth boxes."""

    run_id: int
    kept: list[Detection]
    truth: list[GroundTruth]
    taken: dict[float, dict[Detection, GroundTruth]]

    def classes(self):
        return {box.label_id for box in self.truth}

    def class_scores(self, label_id, threshold):
        """Return the average precision and final recall for one class at the given IoU threshold."""
        hits = [
            detection in self.taken[threshold]
            for detection in self.kept
            if detection.label_id == label_id
        ]
        n_truth = sum(box.label_id == label_id for box in self.truth)
        return average_precision(tuple(hits), n_truth), sum(hits) / n_truth

    def mean_scores(self):
        scores = [
            self.class_scores(label_id, threshold)
            for label_id in self.classes()
            for threshold in IOU_THRESHOLDS
        ]
        return tuple(map(fmean, zip(*scores))) or (None, None)


def all_finite(*values):
    return all(value is not None and math.isfinite(value) for value in values)


def corners(row):
    return tuple(row[name] for name in BBOX_COLUMNS)


def iou(a, b):
    if a[2] <= a[0] or a[3] <= a[1] or b[2] <= b[0] or b[3] <= b[1]:
        return 0.0
    intersection = max(min(a[2], b[2]) - max(a[0], b[0]), 0) * max(
        min(a[3], b[3]) - max(a[1], b[1]), 0
    )
    return intersection / (
        (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - intersection
    )


@functools.cache
def average_precision(hits, n_truth):
    tp_ranks = [
        (sum(hits[:rank]), rank) for rank in range(1, len(hits) + 1) if hits[rank - 1]
    ]
    precisions_by_recall = (
        [tp / rank for tp, rank in tp_ranks if 100 * tp >= recall_pct * n_truth]
        for recall_pct in range(101)
    )
    return fmean(max(precisions, default=0) for precisions in precisions_by_recall)


@functools.cache
def _load_tables(data_dir):
    return tuple(load(data_dir, name) for name in ("detections", "boxes", "label_map"))


def survivors(data_dir, min_score=0.0):
    """Return the detections that remain after NMS, in descending score order."""
    valid_detections = {
        Detection(
            row["det_id"],
            row["run_id"],
            row["path"],
            row["label_id"],
            row["score"],
            corners(row),
        )
        for row in _load_tables(data_dir)[0]
        if row["label_id"] is not None
        and all_finite(row["score"], *corners(row))
        and row["score"] > min_score
    }
    kept, kept_boxes_by_group = [], defaultdict(list)
    for detection in sorted(
        valid_detections, key=lambda row: (-row.score, row.path, row.det_id)
    ):
        kept_boxes = kept_boxes_by_group[
            detection.run_id, detection.path, detection.label_id
        ]
        if all(iou(detection.box, box) <= 0.6 for box in kept_boxes):
            kept_boxes.append(detection.box)
            kept.append(detection)
    return kept


@functools.lru_cache(maxsize=4)
def evaluate(data_dir, min_score=0.0, same_class=True):
    detections, boxes, label_map = _load_tables(data_dir)
    class_ids = {row["name"]: row["id"] for row in label_map}
    ground_truth = defaultdict(list)
    for row_no, row in enumerate(boxes):
        if (
            row["type"] == "VALIDATION"
            and row["label"] in class_ids
            and all_finite(*corners(row))
        ):
            ground_truth[row["path"]].append(
                GroundTruth(corners(row), class_ids[row["label"]], row["path"], row_no)
            )

    runs = {}
    unmatched_by_key = {}
    detection_counts = defaultdict(int)
    for run_id, path in {(row["run_id"], row["path"]) for row in detections}:
        runs.setdefault(
            run_id,
            EvaluatedRun(
                run_id, [], [], {threshold: {} for threshold in IOU_THRESHOLDS}
            ),
        ).truth.extend(ground_truth[path])
        unmatched_by_key |= {
            (run_id, path, threshold): set(ground_truth[path])
            for threshold in IOU_THRESHOLDS
        }
    for detection in survivors(data_dir, min_score):
        detection_counts[detection.run_id, detection.path] += 1
        if detection_counts[detection.run_id, detection.path] > 100:
            continue
        run = runs[detection.run_id]
        run.kept.append(detection)
        eligible = [
            box
            for box in ground_truth[detection.path]
            if box.label_id == detection.label_id or not same_class
        ]
        candidates = [(iou(detection.box, box.box), box) for box in eligible]
        for threshold in IOU_THRESHOLDS:
            unmatched = unmatched_by_key[detection.run_id, detection.path, threshold]
            if matches := [
                (overlap, box)
                for overlap, box in candidates
                if overlap >= threshold and box in unmatched
            ]:
                run.taken[threshold][detection] = max(matches)[1]
                unmatched.remove(max(matches)[1])
    return list(runs.values())
