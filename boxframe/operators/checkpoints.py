"""Checkpoint selection for training runs. Steps are compared numerically, and ties go to the smallest path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.functions.paths import checkpoint_step
from boxframe.operators.metrics import step_block
from boxframe.operators.skew import RunningAggregate, add_running_aggregates
from boxframe.sources.tables import RUN_KEY

_CHECKPOINT_SELECT_EXPRS = (
    "-newest.age AS checkpoint_step",
    "newest.path AS checkpoint_path",
)


def get_latest_checkpoint(
    checkpoints: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return the highest ``checkpoint_step`` and its ``checkpoint_path`` for each group."""
    latest_df = (
        _checkpoint_candidates(checkpoints, by)
        .groupBy(*by)
        .agg(F.min("checkpoint").alias("newest"))
    )
    return latest_df.selectExpr(*by, *_CHECKPOINT_SELECT_EXPRS)


def asof_join_checkpoints(
    df: DataFrame,
    checkpoints: DataFrame,
    step_col: str = "step",
    by: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Add the latest ``checkpoint_step`` at or before each row's step, and its path, or nulls if there is none.

    Rows and checkpoints are unioned and the latest checkpoint is forward-filled in step order. The cost is linear,
    whereas a range join would pair every step of a run with every checkpoint.
    """
    checkpoints_by_step_df = (
        _checkpoint_candidates(checkpoints, by)
        .groupBy(*by, F.col("step").alias(step_col))
        .agg(F.min("checkpoint").alias("saved"))
    )
    filled_df = add_running_aggregates(
        df.unionByName(checkpoints_by_step_df, allowMissingColumns=True),
        {"newest": RunningAggregate(F.min, F.col("saved"))},
        by=by,
        block=step_block(step_col),
        order=[step_col, F.isnull("saved")],
    )
    return filled_df.filter(F.isnull("saved")).select(
        *df.columns, *map(F.expr, _CHECKPOINT_SELECT_EXPRS)
    )


def _checkpoint_candidates(checkpoints: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return checkpoints whose path contains a step, as structs that sort by descending step and then by path."""
    with_step_df = checkpoints.withColumn("step", checkpoint_step("path")).filter(
        F.isnotnull("step")
    )
    return with_step_df.select(
        *by, "step", F.struct((-F.col("step")).alias("age"), "path").alias("checkpoint")
    )
