"""Jobs that backfill a stream from the stored tables and return its result. See ``boxframe.streaming`` for live use."""

from pyspark.sql import DataFrame, SparkSession

from boxframe.streaming.backfill import backfill
from boxframe.streaming.intake import AnnotationPageStream, ImageIngestionStream
from boxframe.streaming.logs import (
    BestStepStream,
    LogSessionStream,
    ThresholdCountStream,
)
from boxframe.streaming.progress import RequestStartStream, TrainingStatusStream


def stream_training_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each version's status document, handling late, duplicate and out-of-order updates."""
    return backfill(TrainingStatusStream(spark, output), data_dir).drop(
        "payload", "reached"
    )


def stream_request_starts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the request and status update streams to find when each request's training started, if at all."""
    return backfill(RequestStartStream(spark, output), data_dir)


def stream_best_step(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each run's best step as its evaluation events arrive."""
    runs = backfill(BestStepStream(spark, output), data_dir)
    return runs.selectExpr("run_id", "n_steps", "best_step", "best_value AS best_map")


def stream_log_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each run's incoming events to reveal pauses in training."""
    return backfill(LogSessionStream(spark, output), data_dir)


def stream_threshold_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming detections above each score threshold, per run and hour."""
    return backfill(ThresholdCountStream(spark, output), data_dir)


def stream_annotation_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest annotation pages as they are fetched, and count each version's current pages and files."""
    return backfill(AnnotationPageStream(spark, output), data_dir)


def stream_image_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Probe incoming images and maintain daily counts by format."""
    return backfill(ImageIngestionStream(spark, output), data_dir)
