"""Helpers for adding derived columns to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.functions import paths


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct expression once per row.

    With a plain projection, predicate pushdown would copy the expression into the filter; a generator prevents that.
    """
    return df.select("*", F.inline_outer(F.array(struct_expr)))


def add_path_columns(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Parse a storage URI into ``bucket``, ``object_key``, ``basename`` and checkpoint ``step`` columns."""
    return df.withColumns(
        {
            "bucket": paths.bucket(path_col),
            "object_key": paths.object_key(path_col),
            "basename": paths.basename(path_col),
            "step": paths.checkpoint_step(path_col),
        }
    )
