"""Joins, rankings and running aggregates that stay parallel under data skew."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxframe.functions.numbers import ceil_div
from boxframe.session import get_num_partitions
from boxframe.workspace import materialize

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
MAX_PARTIAL_TOP_K = 1000


class RunningAggregate(NamedTuple):
    """A value column and an aggregate function that can merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[str], Column]
    value: Column


def skew_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``rows``, which may have hot keys, to ``other``.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime and otherwise splits skewed partitions.
    It only splits them if both sides come directly from a shuffle and no downstream operator relies on the join's
    partitioning, which excludes joins adjacent to an aggregation on the same key. Adding a hash of the join key to
    the condition gives the join its own partitioning, so the skew optimization always applies.
    """
    key_aliases = {name: f"_other_{name}" for name in on}
    key_conditions = [F.col(name) == F.col(key_aliases[name]) for name in on]
    hash_condition = F.xxhash64(*on) == F.xxhash64(*key_aliases.values())
    return rows.join(
        other.withColumnsRenamed(key_aliases), [hash_condition, *key_conditions], how
    ).drop(*key_aliases.values())


def get_latest_records(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` in each group, using partial aggregation before the shuffle."""
    values = F.struct(*(name for name in rows.columns if name not in by))
    latest = rows.groupBy(*by).agg(F.max_by(values, F.struct(*order)).alias("_row"))
    return latest.select(
        *(name if name in by else f"_row.{name}" for name in rows.columns)
    )


def top_k(
    rows: DataFrame,
    k: int,
    by: Sequence[str],
    order: Sequence[Column | str],
    place: str,
    drop_copies: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in the column named by ``place``.

    For ``k`` up to ``MAX_PARTIAL_TOP_K``, Spark applies a per-task group limit before the shuffle, so a hot key
    shuffles only ``k`` rows per task. For a larger ``k``, a single task sorts the whole group.

    With ``drop_copies``, rows in a group that tie on ``order`` are deduplicated. This needs no extra shuffle or sort,
    but each task also shuffles any duplicates of its top ``k`` rows.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    rank = F.dense_rank() if drop_copies else F.row_number()
    top_rows = rows.withColumn(place, rank.over(window)).filter(F.col(place) <= k)
    if drop_copies:
        top_rows = (
            top_rows.withColumn(
                "_first", F.lag(place, 1, 0).over(window) < F.col(place)
            )
            .filter("_first")
            .drop("_first")
        )
    return top_rows.withColumn(place, F.col(place).cast("long"))


def add_running_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    by: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    inclusive: bool = True,
    totals: bool = False,
) -> DataFrame:
    """Add running aggregates over each group in ``order``, without sorting a whole group in a single task.

    ``block`` divides a group into contiguous ranges and must be non-decreasing in ``order``. Each block is aggregated
    first, and only these partial aggregates are accumulated per group. Each block then starts from a seed row holding
    the aggregate of all preceding blocks.

    If ``inclusive`` is false, the current row is excluded. With ``totals``, ``<name>_total`` holds the aggregate of
    the whole group. ``rows`` is scanned twice, so it must be deterministic.
    """
    rows = rows.withColumns(
        {"_block": block, **{name: agg.value for name, agg in aggregates.items()}}
    )
    block_aggregates = rows.groupBy(*by, "_block").agg(
        *(agg.combine(name).alias(name) for name, agg in aggregates.items())
    )

    group_window = Window.partitionBy(*by).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_cols = {
        name: agg.combine(name).over(preceding_blocks)
        for name, agg in aggregates.items()
    }
    total_cols = {
        f"{name}_total": agg.combine(name).over(all_blocks)
        for name, agg in aggregates.items()
        if totals
    }
    seed_rows = block_aggregates.withColumns(
        {**seed_cols, **total_cols, "_seed": F.lit(True)}
    )

    running_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(F.desc_nulls_last("_seed"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    result_cols = {
        name: agg.combine(name).over(running_window) for name, agg in aggregates.items()
    }
    result_cols |= {name: F.first(name).over(running_window) for name in total_cols}
    # Repartition explicitly; otherwise Spark would reuse any existing partitioning on the group key alone.
    seeded = rows.unionByName(seed_rows, allowMissingColumns=True).repartition(
        *by, "_block"
    )
    return (
        seeded.withColumns(result_cols)
        .filter(F.isnull("_seed"))
        .drop("_seed", "_block")
    )


def add_balanced_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a range-partitioned ``block`` for ``add_running_aggregates`` when no expression splits ``order`` evenly.

    Range boundaries are sampled, so the result is materialized to keep them consistent across task retries.
    """
    partitioned = rows.repartitionByRange(get_num_partitions(rows.sparkSession), *order)
    return materialize(
        partitioned.withColumn("block", F.spark_partition_id()), "blocks"
    )


def repartition_by_hash(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition by ``key`` into ``get_num_partitions`` partitions.

    Partitioning on a hash of the key stops Spark from optimizing away the shuffle or coalescing its partitions.
    """
    return rows.repartition(get_num_partitions(rows.sparkSession), F.xxhash64(*key))


def repartition_with_salt(
    rows: DataFrame, by: Sequence[str], rows_per_task: int, salt_col: str | None = None
) -> DataFrame:
    """Repartition by group, keeping small groups whole and salting large ones into parts of about ``rows_per_task`` rows.

    If ``salt_col`` is given, add a column of that name with each row's 0-based salt within its group.
    """
    salt_counts = rows.groupBy(*by).agg(
        ceil_div(F.count("*"), rows_per_task).alias("_n_salts")
    )
    # Materialize the large groups so Spark knows their size. If there are few, it broadcasts them and avoids a shuffle.
    large_groups = materialize(salt_counts.filter("_n_salts > 1"), "large-groups")
    salt = F.zeroifnull(F.pmod(F.xxhash64(*rows.columns), "_n_salts"))
    salted = repartition_by_hash(
        skew_join(rows, large_groups, by).withColumn("_salt", salt).drop("_n_salts"),
        *by,
        "_salt",
    )
    return (
        salted.withColumnRenamed("_salt", salt_col)
        if salt_col
        else salted.drop("_salt")
    )


def is_underpartitioned(scan: DataFrame) -> bool:
    """Return whether a scan's files are too few and too small to use all cores.

    The partition count alone is misleading: a file with one row group can span several partitions, with all of its
    rows in one of them.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.rdd.getNumPartitions() <= 2 * num_cores
        and len(scan.inputFiles()) < num_cores
    )


def repartition_small_scan(scan: DataFrame, key: str = "path") -> DataFrame:
    """Repartition an underpartitioned scan across all cores. Large tables are returned without a shuffle."""
    return (
        scan.repartition(scan.sparkSession.sparkContext.defaultParallelism, key)
        if is_underpartitioned(scan)
        else scan
    )
