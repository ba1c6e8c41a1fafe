"""Jobs that process the evaluation logs and checkpoints of training runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions import paths
from boxframe.operators import metrics
from boxframe.operators.checkpoints import asof_join_checkpoints
from boxframe.operators.columns import add_path_columns
from boxframe.operators.metrics import MEAN_AP_TAG, MIN_STEPS, PATIENCE_STEPS
from boxframe.operators.skew import skew_join, repartition_small_scan, top_k
from boxframe.sources.event_logs import read_events
from boxframe.sources.job_output import job_output
from boxframe.sources.tables import VERSION_KEY, read_table
from boxframe.workspace import materialize

_MAP_COLUMN_RENAMES = {"best_value": "best_map", "last_value": "last_map"}


def scan_event_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per scalar in the raw event logs. Corrupt logs are read up to the corruption and reported."""
    with job_output(spark, output) as out:
        events = _read_logged_events(
            spark, data_dir, paths.basename("path").startswith(paths.EVENT_LOG_PREFIX)
        )
        scalars = metrics.extract_scalar_metrics(out.quarantine("events", events))
    return scalars.select(
        F.col("file").alias("path"),
        "record_pos",
        F.col("value_pos").cast("long"),
        "run_id",
        paths.parent_name("file").alias("folder"),
        "step",
        "tag",
        "simple_value",
    )


def select_best_checkpoint(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tag: str = MEAN_AP_TAG,
) -> DataFrame:
    """Find each run's best step in the raw evaluation logs and write the ``checkpoints`` to export."""
    with job_output(spark, output) as out:
        events = _read_logged_events(
            spark, data_dir, F.col("path").contains(f"/eval_0/{paths.EVENT_LOG_PREFIX}")
        )
        best_steps = _find_best_steps(out.quarantine("events", events), tag).select(
            "run_id", "best_step", "best_map"
        )
        best_checkpoints = asof_join_checkpoints(
            best_steps, read_table(spark, data_dir, "run_checkpoints"), "best_step"
        )
        return out.table("checkpoints", best_checkpoints)


def extract_scalar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scalar in the decoded logs with its position and timestamp, unmerged, for plotting run restarts."""
    scalars = metrics.extract_scalar_metrics(
        read_table(spark, data_dir, "metric_events")
    )
    return scalars.withColumn("value_pos", F.col("value_pos").cast("long")).distinct()


def merge_step_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one value per run, step and tag, and write them to ``step_metrics`` as one map per step."""
    scalars = metrics.extract_scalar_metrics(
        read_table(spark, data_dir, "metric_events")
    )
    merged = materialize(metrics.merge_step_metrics(scalars), "metrics")
    with job_output(spark, output) as out:
        out.table("step_metrics", metrics.build_step_metric_maps(merged))
    return merged


def best_step(spark: SparkSession, data_dir: str, tag: str = MEAN_AP_TAG) -> DataFrame:
    """Return each run's best and last evaluated steps, with their metric values."""
    return _find_best_steps(read_table(spark, data_dir, "metric_events"), tag)


def asof_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each evaluated step to the run's latest checkpoint at or before that step."""
    events = read_table(spark, data_dir, "metric_events").filter(
        F.exists("summary.value.simple_value", F.isnotnull)
    )
    return asof_join_checkpoints(
        events.select("run_id", "step").distinct(),
        read_table(spark, data_dir, "run_checkpoints"),
    )


def find_stalled_training(
    spark: SparkSession,
    data_dir: str,
    min_steps: int = MIN_STEPS,
    patience: int = PATIENCE_STEPS,
) -> DataFrame:
    """Find the step at which each run met the early stopping criteria, and how many more steps it trained."""
    step_metrics = metrics.metric_by_step(read_table(spark, data_dir, "metric_events"))
    return metrics.detect_stalled_training(step_metrics, min_steps, patience)


def compare_retrained_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resumed run's best mAP with that of the run it resumed from."""
    best_scores = best_step(spark, data_dir).select("run_id", "best_map")
    prev_scores = best_scores.toDF("prev_run_id", "prev_best_map")
    resumed_runs = (
        read_table(spark, data_dir, "job_requests")
        .select("run_id", "prev_run_id")
        .dropna()
    )
    outcome_expr = """CASE WHEN best_map > prev_best_map THEN 'better' WHEN best_map = prev_best_map THEN 'same'
        WHEN best_map < prev_best_map THEN 'worse' ELSE 'unknown' END"""
    return skew_join(
        skew_join(resumed_runs, best_scores, ["run_id"]), prev_scores, ["prev_run_id"]
    ).withColumn("outcome", F.expr(outcome_expr))


def top_runs_per_namespace(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` runs per namespace by mAP, each with the checkpoint to deploy."""
    requests = read_table(spark, data_dir, "job_requests").select(
        "run_id", *VERSION_KEY
    )
    runs = best_step(spark, data_dir).join(requests, "run_id")
    top_runs = top_k(runs, k, ["namespace"], [F.desc("best_map"), "run_id"], "place")
    top_runs = top_runs.select(
        "namespace", "place", "run_id", "version_id", "best_step", "best_map"
    )
    return asof_join_checkpoints(
        top_runs, read_table(spark, data_dir, "run_checkpoints"), "best_step"
    ).drop("checkpoint_step")


def parse_storage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every image and checkpoint path into its bucket, object key, basename and checkpoint step."""
    images = read_table(spark, data_dir, "image_files").select("path")
    checkpoints = read_table(spark, data_dir, "run_checkpoints").select("path")
    return add_path_columns(images.union(checkpoints).distinct())


def _read_logged_events(
    spark: SparkSession, data_dir: str, log_filter: Column
) -> DataFrame:
    logs = (
        read_table(spark, data_dir, "job_files")
        .filter(log_filter)
        .select("path", "run_id", "content")
    )
    return materialize(read_events(repartition_small_scan(logs)), "events")


def _find_best_steps(events: DataFrame, tag: str) -> DataFrame:
    return metrics.best_step(metrics.metric_by_step(events, tag)).withColumnsRenamed(
        _MAP_COLUMN_RENAMES
    )
