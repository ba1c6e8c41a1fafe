"""Jobs that evaluate each run's detections against the validation boxes of the images it processed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions.thresholds import ThresholdGrid
from boxframe.operators import detections, diagnostics, precision
from boxframe.operators.detections import COCO_LIMITS, PostProcessingConfig
from boxframe.sources.job_output import job_output
from boxframe.sources.tables import read_table
from boxframe.workspace import materialize

# Error analysis uses a single IoU threshold and only considers high-confidence detections.
LOOSE_IOU_THRESHOLDS = (0.5,)
MIN_CONFIDENCE_SCORE = 0.5


def match_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post-processed detection with its match count and its IoU at thresholds 0.50 and 0.75."""
    detections_df = _compute_matches(spark, data_dir).filter(~detections.is_truth())
    return detections_df.select(
        "det_id",
        "run_id",
        "path",
        "label_id",
        "score",
        F.get("overlaps", COCO_LIMITS.index(0.5)).alias("iou_50"),
        F.get("overlaps", COCO_LIMITS.index(0.75)).alias("iou_75"),
        F.size(F.array_compact("overlaps")).cast("long").alias("n_hits"),
    )


def class_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision and recall per run and class, to identify underperforming classes."""
    class_metrics_df = precision.class_average_precision(
        materialize(_compute_matches(spark, data_dir), "matches")
    )
    return class_metrics_df.select(
        "run_id", "label_id", "n_truth", "ap", "ap_50", "ap_75", "recall"
    )


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mAP and average recall per run. Both are null if the run's images have no ground truth."""
    sizes = detections.count_detections_per_image(
        read_table(spark, data_dir, "detections")
    )
    metrics_df = precision.mean_average_precision(
        materialize(_compute_matches(spark, data_dir, sizes=sizes), "matches")
    )
    return (
        _distinct_run_ids(sizes)
        .join(metrics_df, "run_id", "left")
        .fillna({"n_classes": 0})
    )


def average_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall per run at each of the ten IoU thresholds, to separate missed objects from poor localization."""
    return precision.average_recall(_compute_matches(spark, data_dir))


def evaluate_score_thresholds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    increment: float = ThresholdGrid.increment,
) -> DataFrame:
    """Write each run's mAP and recall over a grid of score thresholds to the ``curves`` table."""
    grid = ThresholdGrid(increment)
    sizes = detections.count_detections_per_image(
        read_table(spark, data_dir, "detections")
    )
    matches_df = materialize(
        _compute_matches(spark, data_dir, min_score=increment, sizes=sizes), "matches"
    )
    metrics_df = precision.sweep_thresholds(matches_df, grid)
    run_thresholds_df = _distinct_run_ids(sizes).withColumn(
        "threshold_no", F.explode(grid.numbers())
    )
    curves_df = run_thresholds_df.join(
        metrics_df, ["run_id", "threshold_no"], "left"
    ).select(
        "run_id",
        grid.percent(F.col("threshold_no")).alias("score_pct"),
        grid.threshold(F.col("threshold_no")).alias("scoreThreshold"),
        "precision",
        "recall",
    )
    with job_output(spark, output) as out:
        return out.table("curves", curves_df).drop("scoreThreshold")


def approx_mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's mAP at IoU 0.5 from score histograms."""
    estimates_df = precision.binned_mean_average_precision(
        _compute_matches(spark, data_dir, LOOSE_IOU_THRESHOLDS)
    )
    return estimates_df.withColumnRenamed("mean_ap", "map_50")


def choose_score_threshold(
    spark: SparkSession, data_dir: str, increment: float = ThresholdGrid.increment
) -> DataFrame:
    """Select each run's serving threshold: the grid value that best balances precision and recall."""
    return diagnostics.find_best_threshold(
        _compute_matches(spark, data_dir, LOOSE_IOU_THRESHOLDS, increment),
        ThresholdGrid(increment),
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, increment: float = ThresholdGrid.increment
) -> DataFrame:
    """Estimate the probability that a detection is a true positive, per run and score bin."""
    return diagnostics.calibrate_scores(
        _compute_matches(spark, data_dir, LOOSE_IOU_THRESHOLDS),
        ThresholdGrid(increment),
    )


def class_confusion(
    spark: SparkSession, data_dir: str, min_score: float = MIN_CONFIDENCE_SCORE
) -> DataFrame:
    """Compute each run's confusion matrix, including false negatives and false positives."""
    return diagnostics.class_confusion(
        _compute_matches(
            spark, data_dir, LOOSE_IOU_THRESHOLDS, min_score, same_class=False
        )
    )


def hardest_images(
    spark: SparkSession,
    data_dir: str,
    min_score: float = MIN_CONFIDENCE_SCORE,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` images with the most errors per run, for manual review."""
    return diagnostics.hardest_images(
        _compute_matches(spark, data_dir, LOOSE_IOU_THRESHOLDS, min_score), k
    )


def _compute_matches(
    spark: SparkSession,
    data_dir: str,
    iou_thresholds: Sequence[float] = COCO_LIMITS,
    min_score: float = 0.0,
    same_class: bool = True,
    sizes: DataFrame | None = None,
) -> DataFrame:
    ground_truth_df = detections.get_ground_truth(
        read_table(spark, data_dir, "boxes"), read_table(spark, data_dir, "label_map")
    )
    raw_df = read_table(spark, data_dir, "detections")
    return detections.match_detections(
        raw_df,
        ground_truth_df,
        iou_thresholds,
        PostProcessingConfig(min_score),
        same_class,
        sizes=sizes,
    )


def _distinct_run_ids(sizes: DataFrame) -> DataFrame:
    return sizes.select("run_id").distinct()
