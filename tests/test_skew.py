"""Check that a hot key holding a third of all rows affects neither results nor load balance across tasks."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from boxframe.operators.bloom import bloom_left_join, narrow
from boxframe.operators.images import (
    load_images_with_boxes,
    attach_images_before_shuffle,
)
from boxframe.operators.skew import (
    RunningAggregate,
    add_balanced_blocks,
    get_latest_records,
    skew_join,
    add_running_aggregates,
    repartition_with_salt,
    top_k,
)
from boxframe.operators.splits import split_dataset
from boxframe.plans import annotations, detections, status, training_logs
from boxframe.sources.record_sets import write_image_records
from boxframe.sources.tfrecords import plan_shards
from tests.support.files import encode_png
from tests.support.tables import assert_same_rows

N_ROWS = 30_000


@pytest.fixture
def skewed(spark, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 16,
        }
    )
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


def max_partition_fraction(df):
    return max(map(len, df.rdd.glom().collect())) / N_ROWS


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_window_functions(skewed, inclusive):
    df = skewed.withColumn("value", F.expr("nullif(hash(id) % 50, 7)"))
    aggregates = {
        "sum": RunningAggregate(F.sum, F.col("value")),
        "low": RunningAggregate(F.min, F.col("value")),
    }
    block = F.expr("id DIV 700")
    result_df = add_running_aggregates(
        df,
        aggregates,
        by=["key"],
        block=block,
        order=["id"],
        inclusive=inclusive,
        totals=True,
    )
    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    expected_cols = [
        aggregate("value").over(window)
        for window in (running_window, key_window)
        for aggregate in (F.sum, F.min)
    ]
    assert_same_rows(result_df, df.select("*", *expected_cols).collect())


def test_split_dataset_redistributes_hot_key_from_single_partition(skewed):
    assert max_partition_fraction(skewed.repartition("key")) > 0.33
    assert (
        max_partition_fraction(
            split_dataset(skewed.repartition("key"), ["id"], ["key"])
        )
        < 0.1
    )


def test_balanced_blocks_split_tied_keys(skewed):
    blocks_df = add_balanced_blocks(skewed, ["key", "id"])
    assert (
        blocks_df.groupBy("block").count().agg(F.max("count")).first()[0]
        < 0.12 * N_ROWS
    )
    block_ids = [row.block for row in blocks_df.orderBy("key", "id").collect()]
    assert block_ids == sorted(block_ids)


def test_salting_splits_only_hot_keys(skewed):
    salted_df = repartition_with_salt(skewed, ["key"], rows_per_task=100).withColumn(
        "task", F.spark_partition_id()
    )
    assert_same_rows(
        salted_df.groupBy("key").agg(F.count_distinct("task") > 1).filter("key = 0"),
        [(0, True)],
    )
    assert salted_df.filter("key != 0").select("key", "task").distinct().count() == 999
    assert max_partition_fraction(salted_df) < 0.12


def test_hot_key_is_spread_across_shards(skewed):
    df = skewed.selectExpr("*", "'train' AS split", "1000 AS n_bytes")
    shard_sizes_df = (
        plan_shards(df, ["id"], ["train"], ["key"], shard_bytes=10**6)
        .groupBy("key", "file")
        .count()
    )
    assert shard_sizes_df.filter("key = 0").count() == math.ceil(
        df.filter("key = 0").count() / 1000
    )
    assert shard_sizes_df.agg(F.max("count")).first()[0] < 1200


def test_skew_join_splits_partitions_between_aggregations_on_join_key(
    skewed, set_conf, capsys
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = (
        skew_join(skewed, skewed.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.expr("sum(id * count)"))
    )
    assert "skew=true" in get_final_plan(joined_df, capsys)


@pytest.fixture
def store(spark, set_conf, tmp_path):
    """Return a multi-file image table and a box table covering every tenth image, with auto-broadcast disabled."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    content = F.lit(encode_png(np.zeros((2, 2, 3)))).alias("content")
    images_df = spark.range(400, numPartitions=16).select(
        F.expr("string(id) AS path"), content
    )
    images_df.write.parquet(str(tmp_path / "store"))
    box_exprs = (
        "'cat' AS label",
        "1L AS label_id",
        "0D AS xmin",
        "0D AS ymin",
        "1D AS xmax",
        "1D AS ymax",
    )
    return spark.read.parquet(str(tmp_path / "store")), spark.range(
        0, 400, 10
    ).selectExpr("string(id) AS path", *box_exprs)


def find_operators_with_content(df, capsys):
    """Return the Bloom filter joins and shuffles that process image bytes, in order from the scan."""
    df.explain("formatted")
    pattern = r"\(\d+\) (Exchange|\w+Join).*\n(?:Input.*content|Left keys.*\n.*_word#)"
    operators = re.findall(pattern, capsys.readouterr().out)
    return ["shuffle" if operator == "Exchange" else "filter" for operator in operators]


def test_unreferenced_images_are_filtered_before_single_shuffle(spark, store, capsys):
    images_df, boxes_df = store
    assert find_operators_with_content(
        load_images_with_boxes(boxes_df, images_df), capsys
    ) == ["filter", "shuffle"]
    assert find_operators_with_content(
        attach_images_before_shuffle(boxes_df, images_df, max_broadcast_bytes=0), capsys
    ) == ["filter", "shuffle"]
    incomplete_images_df = images_df.filter("path != '10'")
    joined_dfs = (
        attach_images_before_shuffle(boxes_df, incomplete_images_df, limit).select(
            "path", "content"
        )
        for limit in (0, 10**6)
    )
    assert_same_rows(next(joined_dfs), next(joined_dfs).collect())

    manifest_df = boxes_df.selectExpr(
        "path", "'train' AS split", "1L AS n_bytes", "array(struct(*)) AS boxes"
    )
    shards_df = write_image_records(
        plan_shards(manifest_df, ["path"], ["train"]), images_df, "/never-written"
    )
    assert find_operators_with_content(shards_df, capsys).count("shuffle") == 1


def test_image_table_bucketed_by_path_is_not_shuffled(spark, store, capsys):
    images_df, boxes_df = store
    images_df.write.bucketBy(8, "path").saveAsTable("bucketed_images")
    assert find_operators_with_content(
        load_images_with_boxes(boxes_df, spark.table("bucketed_images")), capsys
    ) == ["filter"]


def test_bloom_filter_keeps_all_matches_with_few_false_positives(skewed):
    lookup_df = skewed.filter("id % 100 = 1").selectExpr("id", "-id AS value")
    assert (
        lookup_df.count()
        <= narrow(skewed, lookup_df, ["id"]).count()
        < 1.01 * lookup_df.count()
    )
    assert_same_rows(
        bloom_left_join(skewed, lookup_df, ["id"]),
        skewed.join(lookup_df, "id", "left").collect(),
    )


def test_top_k_and_latest_records_reduce_before_shuffle(skewed, capsys):
    assert "row_number(), 3, Partial" in get_final_plan(
        top_k(skewed, 3, ["key"], ["id"], "place"), capsys
    )
    assert "partial_max_by" in get_final_plan(
        get_latest_records(skewed, ["key"], ["id"]), capsys
    )


@pytest.mark.parametrize(("per_class", "n_shuffles"), [(100, 1), (10, 2)])
def test_cap_detections_applies_partial_limit_and_adds_no_shuffle_for_duplicates(
    spark, odd_dir, capsys, per_class, n_shuffles
):
    detections.cap_detections(spark, odd_dir, per_class).explain()
    *later_stages, scan_stage = capsys.readouterr().out.split("Exchange")
    assert len(later_stages) == n_shuffles
    assert f"{per_class}, Partial" in scan_stage


@pytest.mark.parametrize(
    "job",
    [
        annotations.class_counts_per_split,
        annotations.polygons_to_boxes,
        detections.cap_detections,
        status.find_unfinished_versions,
        training_logs.asof_checkpoints,
    ],
)
def test_relational_jobs_avoid_python_udfs_and_cross_joins(spark, odd_dir, capsys, job):
    plan = get_final_plan(job(spark, odd_dir), capsys)
    assert not any(
        node in plan
        for node in ("Python", "MapInArrow", "CartesianProduct", "NestedLoopJoin")
    )


def test_predicate_pushdown_and_column_pruning(spark, odd_dir, capsys):
    assert "GreaterThan(score,0.05)" in get_final_plan(
        detections.filter_by_score(spark, odd_dir), capsys
    )
    assert "content" not in get_final_plan(
        training_logs.parse_storage_paths(spark, odd_dir), capsys
    )
