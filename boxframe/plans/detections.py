"""Jobs that post-process raw detector output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions.numbers import is_finite
from boxframe.operators import detections
from boxframe.operators.detections import MAX_DETECTIONS, MAX_OVERLAP, SERVING_THRESHOLD
from boxframe.sources.tables import read_table

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_DETECTION_COLUMNS = ("det_id", "run_id", "path", "label_id", "score")


def filter_by_score(
    spark: SparkSession, data_dir: str, threshold: float = SERVING_THRESHOLD
) -> DataFrame:
    """Return the detections that score above the serving threshold."""
    return (
        detections.filter_by_score(read_table(spark, data_dir, "detections"), threshold)
        .select(*_DETECTION_COLUMNS)
        .distinct()
    )


def non_max_suppression(
    spark: SparkSession, data_dir: str, max_overlap: float = MAX_OVERLAP
) -> DataFrame:
    """Suppress detections that overlap a higher-scoring detection of the same class in the same image."""
    return detections.non_max_suppression(
        read_table(spark, data_dir, "detections").drop("emitted_at"), max_overlap
    )


def cap_detections(
    spark: SparkSession,
    data_dir: str,
    per_class: int = MAX_DETECTIONS,
    per_image: int = MAX_DETECTIONS,
) -> DataFrame:
    """Return each image's top-scoring detections and their ranks, limited per class and then per image."""
    valid_detections = detections.filter_valid_detections(
        read_table(spark, data_dir, "detections")
    )
    return detections.cap_detections(
        valid_detections.select(*_DETECTION_COLUMNS),
        per_class,
        per_image,
        drop_copies=True,
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each class's median, 90th and 99th percentile score from mergeable sketches."""
    valid_detections = read_table(spark, data_dir, "detections").filter(
        F.isnotnull("label_id") & is_finite("score")
    )
    class_stats = (
        valid_detections.select("det_id", "label_id", "score")
        .distinct()
        .groupBy("label_id")
        .agg(
            F.count("*").alias("n_detections"),
            F.percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    return class_stats.selectExpr(
        "label_id",
        "n_detections",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )
