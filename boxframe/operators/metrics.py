"""Extract scalar metrics from run logs and aggregate them by training step."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.operators.skew import RunningAggregate, add_running_aggregates
from boxframe.sources.tables import RUN_KEY

MEAN_AP_TAG = "DetectionBoxes_Precision/mAP"
# Early stopping: the earliest step at which to stop, and how many steps to wait without improvement.
MIN_STEPS = 20_000
PATIENCE_STEPS = 30_000


def extract_scalar_metrics(events: DataFrame) -> DataFrame:
    """Return one row per tagged scalar summary value, including zero and NaN, with its position in ``value_pos``."""
    event_cols = events.drop("summary").columns
    exploded = events.select(
        *event_cols, F.posexplode("summary.value").alias("value_pos", "value")
    )
    return exploded.select(*event_cols, "value_pos", "value.*").filter(
        "tag IS NOT NULL AND simple_value IS NOT NULL"
    )


def last_logged_value() -> Column:
    """Return an aggregate that selects the last value by file, record and position in the record (last write wins)."""
    return F.max_by("simple_value", F.struct("file", "record_pos", "value_pos"))


def merge_step_metrics(metrics: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return the latest ``simple_value`` per step and tag, with the number of distinct entries in ``n_logged``."""
    entries = metrics.select(
        *by, "step", "tag", "file", "record_pos", "value_pos", "simple_value"
    ).distinct()
    return entries.groupBy(*by, "step", "tag").agg(
        last_logged_value().alias("simple_value"), F.count("*").alias("n_logged")
    )


def build_step_metric_maps(
    step_metrics: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Collect the output of ``merge_step_metrics`` into one row per step, with a ``metrics`` map from tag to value."""
    entries = F.sort_array(F.collect_list(F.struct("tag", "simple_value")))
    return step_metrics.groupBy(*by, "step").agg(
        F.map_from_entries(entries).alias("metrics")
    )


def metric_by_step(
    events: DataFrame, tag: str = MEAN_AP_TAG, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return a metric's latest ``value``, possibly NaN, at each step that logged it. Supports streaming input."""
    entries = extract_scalar_metrics(events).filter(F.col("tag") == tag)
    return entries.groupBy(*by, "step").agg(last_logged_value().alias("value"))


def best_step(steps: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return each group's best and last step with their values, ignoring NaN. Ties go to the earliest step."""
    grouped = steps.filter(~F.isnan("value")).groupBy(*by)
    summary = grouped.agg(
        F.count("*").alias("n_steps"),
        F.max(_best_step_sort_key()).alias("best"),
        F.max(F.struct("step", "value")).alias("last"),
    )
    return summary.selectExpr(
        *by,
        "n_steps",
        "best.step AS best_step",
        "best.value AS best_value",
        "last.step AS last_step",
        "last.value AS last_value",
    )


def detect_stalled_training(
    steps: DataFrame,
    min_steps: int = MIN_STEPS,
    patience: int = PATIENCE_STEPS,
    by: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Find where early stopping would have triggered for each group and summarize later steps; nulls if it never would."""
    running_best = {"best": RunningAggregate(F.max, _best_step_sort_key())}
    history = add_running_aggregates(
        steps.filter(~F.isnan("value")),
        running_best,
        by=by,
        block=step_block("step"),
        order=["step"],
    )
    is_stalled = (F.col("step") >= min_steps) & (
        F.col("step") - patience >= F.col("best.step")
    )
    summary = history.groupBy(*by).agg(
        F.min(F.when(is_stalled, F.struct("step", "best"))).alias("stop"),
        F.max("step").alias("last_step"),
        F.max("value").alias("top_value"),
    )
    return summary.selectExpr(
        *by,
        "stop.step AS stop_step",
        "stop.best.step AS best_step",
        "last_step - stop.step AS steps_beyond",
        "top_value > stop.best.value AS improved_later",
    )


def step_block(step: Column | str) -> Column:
    """Bucket a run into blocks of about a million steps to limit the number of rows sorted per task."""
    return F.shiftright(step, 20)


def _best_step_sort_key() -> Column:
    """Return a sort key that orders steps by value, with the earlier step comparing greater on ties."""
    return F.struct("value", F.bitwise_not("step").alias("earliness"), "step")
