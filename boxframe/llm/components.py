"""Connected components of an edge list, using iterative hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.operators.skew import skew_join
from boxframe.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest id in its component. ``edge_list`` must have two id columns.

    Root nodes have no output row. Each iteration hooks every node to its smallest neighbour and halves the remaining
    paths, using only partial aggregations and skew joins. Iterations are materialized, so losing an executor
    recomputes at most one of them.
    """
    edges = _canonicalize_edges(edge_list, *map(F.col, edge_list.columns))
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        hooked = skew_join(
            skew_join(edges, parents, ["node"]), parents.toDF("root", "above"), ["root"]
        )
        src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = _canonicalize_edges(hooked, src, F.coalesce("above", "root"))
    return edges


def with_component(
    df: DataFrame,
    components: DataFrame,
    node_col: str,
    output_col: str = "component_id",
) -> DataFrame:
    """Add the component root of ``node_col`` as ``output_col``. Roots and isolated nodes get their own id."""
    return skew_join(df, components.toDF(node_col, output_col), [node_col]).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return materialize(edges.filter("node != root").distinct(), "edges")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, true AS points), struct(root AS id, false AS points)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("n_edges")
    )
    return degrees.filter("points AND n_edges > 1").count() == 0
