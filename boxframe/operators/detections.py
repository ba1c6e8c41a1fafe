"""Post-processing of raw detections and matching against ground truth."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from boxframe.functions.boxes import (
    CORNERS,
    has_finite_corners,
    intersection_over_union,
)
from boxframe.functions.numbers import is_finite
from boxframe.operators import greedy
from boxframe.operators.box_table import filter_split
from boxframe.operators.labels import join_label_names
from boxframe.operators.skew import (
    MAX_PARTIAL_TOP_K,
    repartition_by_hash,
    skew_join,
    top_k,
)
from boxframe.sources.tables import RUN_KEY
from boxframe.tasks import Batches, map_batches, merge_batches
from boxframe.workspace import materialize

SERVING_THRESHOLD = 0.05
MAX_OVERLAP = 0.6
MAX_DETECTIONS = 100
CROWD_ROWS = 20_000
COCO_LIMITS = tuple(percent / 100 for percent in range(50, 100, 5))

# The image with the most detections sets the number of vectorized passes, so larger batches amortize the cost.
_BATCHES_AT_ONCE = 5


@dataclass(frozen=True)
class PostProcessingConfig:
    """An exported detector's score threshold, NMS IoU threshold and detection caps. The caps may be infinite."""

    min_score: float = 0.0
    max_overlap: float = MAX_OVERLAP
    per_class: float = MAX_DETECTIONS
    per_image: float = MAX_DETECTIONS


def filter_by_score(
    detections: DataFrame, threshold: float = SERVING_THRESHOLD
) -> DataFrame:
    """Keep rows with a finite score strictly above the threshold."""
    return detections.filter((F.col("score") > threshold) & (F.col("score") < math.inf))


def filter_valid_detections(detections: DataFrame) -> DataFrame:
    """Keep rows with a non-null class, a finite score and finite coordinates."""
    return detections.filter(F.isnotnull("label_id") & is_finite("score", *CORNERS))


def get_ground_truth(
    boxes: DataFrame, label_map: DataFrame, split: str = "validation"
) -> DataFrame:
    """Return the split's boxes that have finite coordinates and a known class."""
    valid_df = filter_split(boxes, split).filter(has_finite_corners())
    return join_label_names(valid_df, label_map, "inner").select(
        "path", "label_id", *CORNERS
    )


def cap_detections(
    detections: DataFrame,
    per_class: int = MAX_DETECTIONS,
    per_image: int = MAX_DETECTIONS,
    by: Sequence[str] = RUN_KEY,
    drop_copies: bool = False,
) -> DataFrame:
    """Keep each image's top-scoring detections per class, then overall, and add ``class_rank`` and ``image_rank``.

    With ``drop_copies``, each image's rows are deduplicated on ``det_id``, class and score.
    """
    caps = [
        (per_class, [*by, "path", "label_id"], "class_rank"),
        (per_image, [*by, "path"], "image_rank"),
    ]
    capped_df = detections
    # When per_class >= per_image, either order gives the same ranks, and capping per image first saves a shuffle.
    for i, (k, group_cols, rank_col) in enumerate(
        caps if per_class < per_image else reversed(caps)
    ):
        capped_df = top_k(
            capped_df,
            k,
            group_cols,
            [*_score_order(), "label_id"],
            rank_col,
            drop_copies and i == 0,
        )
    return capped_df.select(*detections.columns, "class_rank", "image_rank")


def non_max_suppression(
    detections: DataFrame,
    max_overlap: float = MAX_OVERLAP,
    min_score: float = 0.0,
    by: Sequence[str] = RUN_KEY,
    crowd: int = CROWD_ROWS,
) -> DataFrame:
    """Deduplicate detections and apply greedy non-maximum suppression (NMS) per image and class.

    A detection is dropped if its IoU with a higher-ranked, kept detection exceeds ``max_overlap``. This takes one
    shuffle. Each image's rows are streamed rather than collected, so only its kept detections are held in memory.
    """
    post = PostProcessingConfig(
        min_score, max_overlap, per_class=math.inf, per_image=math.inf
    )
    # Without a cap, an image's classes are independent, so each can be processed as a separate image.
    group_cols = [*by, "path", "label_id"]
    sizes = detections.groupBy(*by, "path").count()
    return _apply_post_processing(
        _candidates(detections, sizes, post, crowd), group_cols, post
    )


def count_detections_per_image(
    detections: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return a materialized table with the ``count`` of raw detections for each run and image."""
    return materialize(detections.groupBy(*by, "path").count(), "images")


def match_detections(
    detections: DataFrame,
    ground_truth: DataFrame,
    iou_thresholds: Sequence[float] = COCO_LIMITS,
    post: PostProcessingConfig = PostProcessingConfig(),
    same_class: bool = True,
    by: Sequence[str] = RUN_KEY,
    crowd: int = CROWD_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Post-process raw detections and match them one-to-one to ground truth boxes at each IoU threshold.

    The result has one row per kept detection, plus one row with a null ``det_id`` and ``score`` per ground truth box
    on an image that the run has processed. ``overlaps`` holds a row's IoU with its match at each threshold, and is
    empty if the row is unmatched at all of them. ``partner_id`` is the class of its match at the first threshold.

    Detections are shuffled once for both steps. Ground truth is joined on ``path`` and any ``by`` columns it has.
    Pass a precomputed ``count_detections_per_image`` result as ``sizes`` to save a scan.
    """
    image = [*by, "path"]
    sizes = count_detections_per_image(detections, by) if sizes is None else sizes
    run_truth_df = skew_join(
        sizes,
        ground_truth,
        [key for key in image if key in ground_truth.columns],
        "inner",
    )
    rows = _candidates(
        detections.select(*image, "det_id", "label_id", "score", *CORNERS),
        sizes,
        post,
        crowd,
    )
    rows = rows.unionByName(
        run_truth_df.select(*image, "label_id", *CORNERS), allowMissingColumns=True
    )
    rows = _image_by_image(rows, image)
    schema = StructType(rows.drop(*CORNERS).schema.fields.copy())
    schema = schema.add("overlaps", ArrayType(DoubleType())).add("partner_id", "long")

    def match_partition(batches: Batches) -> Batches:
        for batch in _post_process_batches(batches, image, post):
            yield _match_batch(batch, image, np.array(iou_thresholds), same_class)

    return map_batches(rows, match_partition, schema)


def is_truth() -> Column:
    """Return whether a ``match_detections`` row is a ground truth box."""
    return F.isnull("score")


def is_matched(threshold_index: Column | int = 0) -> Column:
    """Return whether a ``match_detections`` row is matched at the IoU threshold with the given zero-based index."""
    return F.get("overlaps", threshold_index).isNotNull()


def _score_order() -> list[Column]:
    return [F.desc("score"), F.asc("det_id")]


def _candidates(
    detections: DataFrame, sizes: DataFrame, post: PostProcessingConfig, crowd: int
) -> DataFrame:
    """Select the rows to post-process, pruning skewed images (more than ``crowd`` rows) in parallel across tasks.

    Pruning never changes the result. It removes duplicates and, with a per-image cap, every row that
    post-processing would drop.
    """
    rows = filter_by_score(filter_valid_detections(detections), post.min_score)
    skewed_keys_df = sizes.filter(F.col("count") > crowd).drop("count")
    if skewed_keys_df.isEmpty():
        return rows
    image = skewed_keys_df.columns
    skewed_keys_df = materialize(skewed_keys_df, "crowded-images")
    pruned_df = skew_join(rows, skewed_keys_df, image, "left_semi").distinct()
    if post.per_image < math.inf:
        pruned_df = _suppress_in_passes(
            pruned_df, image, post, min(crowd, MAX_PARTIAL_TOP_K)
        )
    return skew_join(rows, skewed_keys_df, image, "left_anti").unionByName(pruned_df)


def _suppress_in_passes(
    remaining_df: DataFrame, image: Sequence[str], post: PostProcessingConfig, k: int
) -> DataFrame:
    """Run distributed NMS on capped images, sending at most ``k`` rows per image from any one task to another.

    Each pass post-processes every image's top ``k`` remaining rows along with those already kept, then filters out
    the rows they suppress in parallel. Every pass keeps at least one more detection, so the cap bounds the number
    of passes; one is almost always enough.
    """
    kept_df = remaining_df.limit(0)
    while True:
        top_df = materialize(
            top_k(remaining_df, k, image, _score_order(), "place").drop("place"), "best"
        )
        kept_df = materialize(
            _apply_post_processing(kept_df.unionByName(top_df), image, post),
            "survivors",
        )
        kept_by_image_df = kept_df.groupBy(*image).agg(
            F.collect_list(F.struct("label_id", *CORNERS)).alias("kept")
        )
        under_cap_df = skew_join(
            remaining_df,
            kept_by_image_df.filter(F.size("kept") < post.per_image),
            image,
            "inner",
        )
        same_class_boxes = F.filter(
            "kept", lambda box: box["label_id"] == F.col("label_id")
        )
        is_suppressed = F.exists(
            same_class_boxes,
            lambda box: intersection_over_union(box, F.struct(*CORNERS))
            > post.max_overlap,
        )
        eligible_df = under_cap_df.filter(
            (F.size(same_class_boxes) < post.per_class) & ~is_suppressed
        ).drop("kept")
        remaining_df = materialize(
            skew_join(
                eligible_df,
                top_df.select(*image, "det_id"),
                [*image, "det_id"],
                "left_anti",
            ),
            "rest",
        )
        if remaining_df.isEmpty():
            return kept_df


def _apply_post_processing(
    rows: DataFrame, image: Sequence[str], post: PostProcessingConfig
) -> DataFrame:
    return map_batches(
        _image_by_image(rows, image),
        lambda batches: _post_process_batches(batches, image, post),
        rows.schema,
    )


def _image_by_image(rows: DataFrame, image: Sequence[str]) -> DataFrame:
    """Repartition by image and sort each partition by image, then by descending score.

    Sorting on a hash of the image key first avoids most comparisons of long paths.
    """
    sort_cols = [F.xxhash64(*image), *image, F.desc_nulls_first("score"), "det_id"]
    return repartition_by_hash(rows, *image).sortWithinPartitions(*sort_cols)


def _post_process_batches(
    batches: Batches, image: Sequence[str], post: PostProcessingConfig
) -> Batches:
    """Yield kept detections and ground truth rows, never splitting an image across batches.

    The kept rows of each batch's last image are carried over to the next batch. Kept detections do not suppress
    one another, so reprocessing them is idempotent.
    """
    carryover = None
    for batch in merge_batches(batches, _BATCHES_AT_ONCE):
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        image_ids = _image_group_ids(rows, image)
        keep_mask = _select_kept_rows(rows, image_ids, post)
        is_last_image = image_ids == image_ids.max(initial=0)
        carryover = rows.filter(keep_mask & is_last_image)
        yield rows.filter(keep_mask & ~is_last_image)
    if carryover is not None:
        yield carryover


def _select_kept_rows(
    rows: pa.RecordBatch, image_ids: np.ndarray, post: PostProcessingConfig
) -> np.ndarray:
    keep_mask = _truth_mask(rows)
    det_idx = np.flatnonzero(~keep_mask)
    det_ids = _to_int_array(rows["det_id"])[det_idx]
    det_idx = det_idx[
        greedy.run_start_mask(det_ids) | greedy.run_start_mask(image_ids[det_idx])
    ]
    group_ids = _class_group_ids(rows, image_ids)[det_idx]
    boxes = _boxes(rows).take(det_idx, axis=1)
    det_idx = det_idx[
        greedy.suppress_overlaps(
            group_ids, boxes, post.max_overlap, min(post.per_class, post.per_image)
        )
    ]
    keep_mask[det_idx[greedy.places(image_ids[det_idx]) < post.per_image]] = True
    return keep_mask


def _match_batch(
    rows: pa.RecordBatch,
    image: Sequence[str],
    iou_thresholds: np.ndarray,
    same_class: bool,
) -> pa.RecordBatch:
    image_ids = _image_group_ids(rows, image)
    labels = _to_int_array(rows["label_id"])
    group_ids = _class_group_ids(rows, image_ids) if same_class else image_ids
    match_idx, match_ious = greedy.match(
        group_ids, _truth_mask(rows), _boxes(rows), labels, iou_thresholds
    )
    has_match = (match_idx >= 0).any(axis=1)
    offsets = np.concatenate([[0], has_match.cumsum() * len(iou_thresholds)])
    values = pa.array(
        match_ious[has_match].ravel(), mask=match_idx[has_match].ravel() < 0
    )
    return (
        rows.drop_columns(list(CORNERS))
        .append_column("overlaps", pa.ListArray.from_arrays(offsets, values))
        .append_column(
            "partner_id",
            pa.array(labels[match_idx[:, 0]], pa.int64(), mask=match_idx[:, 0] < 0),
        )
    )


def _image_group_ids(rows: pa.RecordBatch, image: Sequence[str]) -> np.ndarray:
    """Return a sequential image ID for each row of a batch sorted by image."""
    is_image_start = np.zeros(rows.num_rows, bool)
    for name in image:
        is_image_start[pc.run_end_encode(rows[name]).run_ends.to_numpy()[:-1]] = True
    return is_image_start.cumsum()


def _class_group_ids(rows: pa.RecordBatch, image_ids: np.ndarray) -> np.ndarray:
    classes, class_idx = np.unique(_to_int_array(rows["label_id"]), return_inverse=True)
    return image_ids * len(classes) + class_idx


def _truth_mask(rows: pa.RecordBatch) -> np.ndarray:
    return rows["score"].is_null().to_numpy(zero_copy_only=False, writable=True)


def _to_int_array(column: pa.Array) -> np.ndarray:
    return column.fill_null(0).to_numpy()


def _boxes(rows: pa.RecordBatch) -> np.ndarray:
    return np.array([rows[name].to_numpy() for name in CORNERS], np.float64)
