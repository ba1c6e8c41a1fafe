"""COCO-style average precision (AP) and recall (Lin et al. 2014), computed from the output of ``match_detections``.

Each class has one precision-recall (PR) curve per IoU threshold. Each true positive adds a point with a precision, a
recall level from 0 to 100 and a score band. A window computes each point's AP contribution, and these are summed.
The exact operators scan their input twice, so materialize the matches first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxframe.functions.thresholds import ThresholdGrid
from boxframe.operators.detections import COCO_LIMITS, is_matched, is_truth
from boxframe.operators.skew import (
    RunningAggregate,
    add_balanced_blocks,
    skew_join,
    add_running_aggregates,
)
from boxframe.session import get_num_partitions
from boxframe.sources.tables import RUN_KEY
from boxframe.workspace import materialize

RECALL_LEVELS = 101
SCORE_BINS = 1000
LARGE_CLASS_THRESHOLD = 100_000

# A sweep evaluates this many score thresholds at once as columns, and replicates the PR points for each extra batch.
_THRESHOLD_BATCH_SIZE = 20
_PR_POINT_EXPRS = (
    "n_truth",
    "limit_no",
    "band",
    "hits",
    f"{RECALL_LEVELS - 1} * hits DIV n_truth AS level",
    "try_divide(hits, rank) AS precision",
)


def class_average_precision(
    matches: DataFrame,
    iou_thresholds: Sequence[float] = COCO_LIMITS,
    by: Sequence[str] = RUN_KEY,
    large_class: int = LARGE_CLASS_THRESHOLD,
) -> DataFrame:
    """Compute ``n_truth``, ``ap``, ``recall`` and ``ap_<percent>`` for each class with ground truth.

    ``ap`` and ``recall`` are averaged over all IoU thresholds; ``ap_<percent>`` is the AP at a single threshold.
    """
    class_keys = [*by, "label_id"]
    contributions = _exact_ap_contributions(
        matches,
        class_keys,
        len(iou_thresholds),
        F.lit(0),
        lambda points: _ap_contributions(points, class_keys, ["true"]),
        large_class,
    )
    return contributions.groupBy(*class_keys, "n_truth").agg(
        F.expr(f"sum(ap_0) / {len(iou_thresholds)} AS ap"),
        *(
            F.expr(f"sum(if(limit_no = {i}, ap_0, 0)) AS ap_{round(100 * iou)}")
            for i, iou in enumerate(iou_thresholds)
        ),
        F.expr(f"sum(found_0) / {len(iou_thresholds)} / n_truth AS recall"),
    )


def mean_average_precision(
    matches: DataFrame,
    iou_thresholds: Sequence[float] = COCO_LIMITS,
    by: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Compute ``mean_ap`` and ``mean_recall`` over the ``n_classes`` classes with ground truth, for groups with any."""
    class_metrics = class_average_precision(matches, iou_thresholds, by)
    return class_metrics.groupBy(*by).agg(
        F.count("*").alias("n_classes"),
        F.avg("ap").alias("mean_ap"),
        F.avg("recall").alias("mean_recall"),
    )


def average_recall(
    matches: DataFrame,
    iou_thresholds: Sequence[float] = COCO_LIMITS,
    by: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Compute each group's ``recall`` at each ``iou_limit``, averaged over classes. No ranking is required."""
    ground_truth = matches.filter(is_truth()).select(
        "*", F.posexplode(F.lit(list(iou_thresholds))).alias("limit_no", "iou_limit")
    )
    recall = F.avg(is_matched(F.col("limit_no")).cast("int"))
    class_recall = ground_truth.groupBy(*by, "iou_limit", "label_id").agg(
        recall.alias("recall")
    )
    return class_recall.groupBy(*by, "iou_limit").agg(F.avg("recall").alias("recall"))


def sweep_thresholds(
    matches: DataFrame,
    grid: ThresholdGrid = ThresholdGrid(),
    iou_thresholds: Sequence[float] = COCO_LIMITS,
    by: Sequence[str] = RUN_KEY,
    large_class: int = LARGE_CLASS_THRESHOLD,
) -> DataFrame:
    """Compute mean average ``precision`` and ``recall`` at each grid ``threshold_no``, for each group with ground truth.

    Suppression, capping and matching all run in descending score order, so a score threshold only truncates the
    ranking and never affects earlier decisions. All thresholds can therefore reuse one matching and one ranking.
    """
    class_keys = [*by, "label_id"]
    batch_offsets = range(min(grid.size, _THRESHOLD_BATCH_SIZE))

    def compute_contributions(points: DataFrame) -> DataFrame:
        replicated = points.selectExpr(
            "*", f"explode(sequence(1, {grid.size}, {len(batch_offsets)})) AS first_no"
        )
        return _ap_contributions(
            replicated,
            [*class_keys, "first_no"],
            [f"band >= first_no + {i}" for i in batch_offsets],
        )

    contributions = _exact_ap_contributions(
        matches,
        class_keys,
        len(iou_thresholds),
        grid.band("score"),
        compute_contributions,
        large_class,
    )
    n_curves = f"({len(iou_thresholds)} * count_if(level IS NULL))"
    mean_exprs = ", ".join(
        f"first_no + {i}, sum(ap_{i}) / {n_curves}, sum(found_{i} / n_truth) / {n_curves}"
        for i in batch_offsets
    )
    threshold_metrics = contributions.groupBy(*by, "first_no").agg(
        F.expr(
            f"stack({len(batch_offsets)}, {mean_exprs}) AS (threshold_no, precision, recall)"
        )
    )
    return threshold_metrics.filter(F.col("threshold_no") <= grid.size).drop("first_no")


def binned_mean_average_precision(
    matches: DataFrame, bins: int = SCORE_BINS, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Estimate ``mean_ap`` at the first IoU threshold from score histograms, in one pass without sorting detections.

    Precision is evaluated at the end of each bin, equivalent to ranking its false positives before its true positives.
    """
    class_keys = [*by, "label_id"]
    histograms = matches.groupBy(
        *class_keys, F.floor(F.col("score") * bins).alias("bin")
    ).agg(
        F.count_if(is_truth()).alias("n_truth"),
        F.count("score").alias("rank"),
        F.count_if(~is_truth() & is_matched()).alias("hits"),
    )
    running_window = (
        Window.partitionBy(*class_keys)
        .orderBy(F.desc_nulls_first("bin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = histograms.withColumns(
        {name: F.sum(name).over(running_window) for name in ("n_truth", "rank", "hits")}
    )
    points = (
        running_totals.filter("n_truth > 0")
        .selectExpr("*", "0 AS limit_no", "0 AS band")
        .selectExpr(*class_keys, *_PR_POINT_EXPRS)
    )
    class_ap = (
        _ap_contributions(points, class_keys, ["true"])
        .groupBy(*class_keys)
        .agg(F.sum("ap_0").alias("ap"))
    )
    return class_ap.groupBy(*by).agg(
        F.count("*").alias("n_classes"), F.avg("ap").alias("mean_ap")
    )


def _exact_ap_contributions(
    matches: DataFrame,
    class_keys: Sequence[str],
    n_iou_thresholds: int,
    score_band: Column,
    compute_contributions: Callable[[DataFrame], DataFrame],
    large_class: int,
) -> DataFrame:
    """Compute the AP contributions of each class with ground truth.

    Each class also gets a placeholder row with a null level, so classes without true positives are still counted.

    A class with up to ``large_class`` detections takes one shuffle and keeps a PR point per true positive. Larger
    classes are ranked in balanced blocks, regardless of tied scores, and their points are pruned before being shuffled
    to a single task.
    """
    class_sizes = matches.groupBy(*class_keys).agg(
        F.count_if(is_truth()).alias("n_truth"),
        (F.count("score") > large_class).alias("is_large"),
    )
    classes = materialize(class_sizes.filter("n_truth > 0"), "classes")
    detections = matches.filter(~is_truth())
    large_classes = classes.filter("is_large")
    rank_order = [F.desc("score"), "path", "det_id"]
    true_positives = {
        f"hits_{i}": is_matched(i).cast("int") for i in range(n_iou_thresholds)
    }
    increments = {"rank": F.lit(1), **true_positives}

    def build_pr_points(ranked: DataFrame) -> DataFrame:
        return (
            ranked.select(
                "*",
                score_band.alias("band"),
                F.posexplode("overlaps").alias("limit_no", "overlap"),
            )
            .filter("overlap IS NOT NULL")
            .withColumn("hits", F.get(F.array(*true_positives), "limit_no"))
            .selectExpr(*class_keys, *_PR_POINT_EXPRS)
        )

    running_window = (
        Window.partitionBy(*class_keys)
        .orderBy(*rank_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    small_class_rows = skew_join(
        detections, classes.filter("NOT is_large"), class_keys, "inner"
    )
    small_class_rows = small_class_rows.repartition(
        get_num_partitions(small_class_rows.sparkSession), *class_keys
    )
    ranked = small_class_rows.withColumns(
        {name: F.sum(value).over(running_window) for name, value in increments.items()}
    )
    contributions = compute_contributions(build_pr_points(ranked))
    if not large_classes.isEmpty():
        blocks = add_balanced_blocks(
            skew_join(detections, large_classes, class_keys, "inner"),
            [*class_keys, *rank_order],
        )
        running_sums = {
            name: RunningAggregate(F.sum, value) for name, value in increments.items()
        }
        ranked = add_running_aggregates(
            blocks, running_sums, by=class_keys, block=F.col("block"), order=rank_order
        )
        contributions = contributions.unionByName(
            compute_contributions(_prune_pr_points(build_pr_points(ranked), class_keys))
        )
    placeholders = classes.withColumns(
        dict.fromkeys(("limit_no", "band", "hits", "rank"), F.lit(None).cast("int"))
    )
    return contributions.unionByName(
        compute_contributions(placeholders.selectExpr(*class_keys, *_PR_POINT_EXPRS))
    )


def _prune_pr_points(points: DataFrame, class_keys: Sequence[str]) -> DataFrame:
    """Keep the best point per recall level and score band. Both are monotonic in rank, so about 100 per curve remain."""
    return points.groupBy(*class_keys, "n_truth", "limit_no", "level", "band").agg(
        F.max("precision").alias("precision"), F.max("hits").alias("hits")
    )


def _ap_contributions(
    points: DataFrame, class_keys: Sequence[str], conditions: Sequence[str]
) -> DataFrame:
    """Compute each point's contribution to its curve's AP (``ap_<n>``) and true positive count (``found_<n>``).

    A point covers the recall levels above the previous point's, at the interpolated precision (the maximum at this or
    any later point). Each of the ``conditions`` produces one pair of columns and must select a prefix of the ranking.
    """
    reverse_window = f"PARTITION BY {', '.join(class_keys)}, limit_no ORDER BY hits DESC, precision DESC"
    n_levels = f"(level - lead(level, 1, -1) OVER ({reverse_window}))"
    n_found = f"(hits - lead(hits, 1, 0) OVER ({reverse_window}))"
    interpolated_precisions = [
        f"max(if({condition}, precision, 0)) OVER ({reverse_window} ROWS UNBOUNDED PRECEDING) AS best_{i}"
        for i, condition in enumerate(conditions)
    ]
    return points.selectExpr(
        "*",
        f"{n_levels} AS n_levels",
        f"{n_found} AS n_found",
        *interpolated_precisions,
    ).selectExpr(
        *points.columns,
        *(
            f"coalesce(n_levels * best_{i}, 0) / {RECALL_LEVELS} AS ap_{i}"
            for i in range(len(conditions))
        ),
        *(
            f"if({condition} AND n_found > 0, n_found, 0) AS found_{i}"
            for i, condition in enumerate(conditions)
        ),
    )
