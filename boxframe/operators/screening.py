"""Row-level validation: operators keep every row and flag invalid ones with a rejection ``reason``.

The caller decides whether to quarantine the rejected rows, drop them, or fail fast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_COLUMN = "reason"


def first_failure_reason(**failure_conditions: Column) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )


def flag_invalid_rows(df: DataFrame, **failure_conditions: Column) -> DataFrame:
    """Set each row's ``reason`` to the name of its first matching failure condition, preserving any existing reason."""
    reason = first_failure_reason(**failure_conditions)
    return df.withColumn(
        REASON_COLUMN,
        F.coalesce(REASON_COLUMN, reason) if REASON_COLUMN in df.columns else reason,
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull(REASON_COLUMN)).drop(REASON_COLUMN)


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull(REASON_COLUMN))


def fail_on_rejected(df: DataFrame) -> DataFrame:
    """Return all rows, raising an error when a rejected row is evaluated. Use when no row may be dropped."""
    assertion = F.assert_true(
        F.isnull(REASON_COLUMN), F.concat(F.lit("Unusable row: "), REASON_COLUMN)
    )
    return df.filter(assertion.isNull()).drop(REASON_COLUMN)
