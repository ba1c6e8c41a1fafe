"""Derive trainer settings from training requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.operators.annotations import filter_version_files
from boxframe.operators.checkpoints import get_latest_checkpoint
from boxframe.operators.skew import get_latest_records, skew_join
from boxframe.operators.splits import target_split_sizes
from boxframe.sources.tables import VERSION_KEY

TRAINING_KINDS = ("train", "retrain")
BATCH_SIZE = 8
DEFAULT_STEPS = 20_000
DEFAULT_OPTIMIZATION = "high-accuracy"
# Maps each detector architecture to its block name in the trainer config.
ARCHITECTURES = {"faster_rcnn": "faster_rcnn", "ssd": "ssd", "ssd_mobilenet": "ssd"}

_MODEL_NAME_EXPR = """
    CASE WHEN train_method = 'edge' THEN 'ssd_mobilenet'
         WHEN optimization = 'faster-prediction' THEN 'ssd'
         ELSE 'faster_rcnn'
    END"""


def get_latest_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return the latest request for each version, considering only the given kinds."""
    return get_latest_records(
        requests.filter(F.col("kind").isin(*kinds)),
        VERSION_KEY,
        ["requested_at", "run_id"],
    )


def choose_model(requests: DataFrame) -> DataFrame:
    """Add ``model_name``, the detector architecture selected from each request's options."""
    return requests.withColumn("model_name", F.expr(_MODEL_NAME_EXPR))


def add_resume_steps(requests: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Add the ``last_step`` and ``checkpoint_path`` of the run each request resumes, and the new ``total_steps``."""
    renames = {"run_id": "prev_run_id", "checkpoint_step": "last_step"}
    with_checkpoints = skew_join(
        requests,
        get_latest_checkpoint(checkpoints).withColumnsRenamed(renames),
        ["prev_run_id"],
    )
    return with_checkpoints.withColumn(
        "total_steps", F.try_add("last_step", "num_steps")
    )


def add_training_settings(
    requests: DataFrame, tags: DataFrame, files: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Add the model architecture, class count, evaluation set size, total steps and quantization delay to requests.

    ``total_steps`` is null if the run being resumed has no checkpoint. Edge models that are not optimized for high
    accuracy use quantization-aware training for the second half of their steps.
    """
    class_counts = tags.groupBy(*VERSION_KEY).agg(F.count("*").alias("num_classes"))
    n_val = target_split_sizes(F.count_distinct("file_id"))["n_val"]
    eval_counts = (
        filter_version_files(files).groupBy(*VERSION_KEY).agg(n_val.alias("eval_count"))
    )
    defaults = {
        "optimization": DEFAULT_OPTIMIZATION,
        "num_steps": DEFAULT_STEPS,
        "num_classes": 0,
        "eval_count": 0,
    }
    is_quantized = (F.col("model_name") == "ssd_mobilenet") & (
        F.col("optimization") != DEFAULT_OPTIMIZATION
    )
    midpoint_step = F.bround(F.col("total_steps").cast("decimal(19, 0)") / 2).cast(
        "long"
    )
    return (
        skew_join(
            skew_join(
                add_resume_steps(choose_model(requests), checkpoints),
                class_counts,
                VERSION_KEY,
            ),
            eval_counts,
            VERSION_KEY,
        )
        .fillna(defaults)
        .withColumn("resume_step", F.expr("if(prev_run_id IS NULL, 0, last_step)"))
        .withColumn("total_steps", F.try_add("resume_step", "num_steps"))
        .withColumn("quantization_delay", F.when(is_quantized, midpoint_step))
    )
