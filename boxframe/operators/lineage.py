"""Aggregate values along run lineages, where ``prev_run_id`` links each run to its parent."""

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from boxframe.operators.skew import skew_join
from boxframe.workspace import materialize


def aggregate_lineage(
    runs: DataFrame,
    value: Column,
    combine: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """Compute each run's ``root_run_id``, its ``depth`` from the root, and the ``total`` over it and its ancestors.

    Uses pointer jumping: each iteration advances an unresolved run to its ancestor's pointer, doubling the distance
    covered, so a chain of n runs takes about log2(n) joins. Depths are contiguous, so if an iteration resolves no
    runs, all remaining runs must lead into cycles. Their results are null.
    """
    parents = runs.selectExpr("run_id AS prev_run_id", "run_id AS next_id")
    paths = skew_join(runs, parents, ["prev_run_id"]).select(
        "run_id",
        "next_id",
        F.col("run_id").alias("root_run_id"),
        F.expr("0L").alias("depth"),
        value.alias("total"),
    )
    resolved_paths = []
    while True:
        observation = Observation()
        counts = F.count("*").alias("n_walks"), F.count("next_id").alias("n_open")
        paths = materialize(paths.observe(observation, *counts), "lineage")
        all_paths = functools.reduce(DataFrame.unionByName, resolved_paths, paths)
        if observation.get["n_open"] in (0, observation.get["n_walks"]):
            break
        resolved_paths.append(paths.filter(F.isnull("next_id")))
        ancestor_paths = all_paths.selectExpr(
            "run_id AS next_id", "struct(next_id, root_run_id, depth, total) AS rest"
        )
        paths = skew_join(paths, ancestor_paths, ["next_id"], "inner").select(
            "run_id",
            "rest.next_id",
            "rest.root_run_id",
            F.expr("depth + 1 + rest.depth").alias("depth"),
            combine(F.col("total"), F.col("rest.total")).alias("total"),
        )
    result_cols = (
        F.when(F.isnull("next_id"), F.col(name)).alias(name)
        for name in ("root_run_id", "depth", "total")
    )
    return all_paths.select("run_id", *result_cols)
