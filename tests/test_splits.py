import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from boxframe.operators import splits
from boxframe.plans import annotations
from tests.support.manifests import (
    assert_exact_splits,
    expected_split_sizes,
    load_tagged_files,
)
from tests.support.tables import assert_same_rows, load, write_tables


def test_target_split_sizes(spark):
    sizes = {
        n: tuple(counts)
        for n, *counts in spark.range(400)
        .withColumns(splits.target_split_sizes(F.col("id")))
        .collect()
    }
    assert [sizes[n] for n in (34, 90, 1, 0)] == [
        (23, 5, 6),
        (63, 13, 14),
        (0, 0, 1),
        (0, 0, 0),
    ]
    assert sizes == {n: expected_split_sizes(n) for n in range(400)}


def test_each_version_has_exact_split_sizes(spark, data_dir):
    files = load_tagged_files(data_dir)
    file_counts = Counter(file["version"] for file in files)
    rows = annotations.split_dataset(spark, data_dir).collect()
    expected = [
        (
            file["file_id"],
            *file["version"],
            *expected_split_sizes(file_counts[file["version"]]),
        )
        for file in files
    ]
    assert_same_rows([row[:3] + row[4:] for row in rows], expected)
    assert_exact_splits((row[1:3], row.split) for row in rows)


def test_split_depends_only_on_seed_and_keys_within_group(spark):
    df = spark.range(3000).withColumn("version", F.least(F.col("id") % 9, F.lit(6)))

    def assign_splits(input_df, **options):
        return dict(
            splits.split_dataset(input_df, ["id"], ["version"], **options)
            .select("id", "split")
            .collect()
        )

    baseline = assign_splits(df)
    assert (
        assign_splits(df.repartition(5).sortWithinPartitions(F.desc("id"))) == baseline
    )
    assert assign_splits(df.filter("version = 6")).items() <= baseline.items()
    assert assign_splits(df, seed=7) != baseline
    assert 0.6 < sum(baseline[key] == "train" for key in range(300)) / 300 < 0.8


def test_custom_split_fractions_without_grouping(spark):
    split_df = splits.split_dataset(
        spark.range(1000), ["id"], train=0.8, val_of_rest=0.25
    )
    assert_same_rows(splits.split_sizes(split_df), [(800, 50, 150)])


def test_class_counts_match_split_assignments(spark, data_dir):
    split_by_file_id = dict(
        annotations.split_dataset(spark, data_dir).select("file_id", "split").collect()
    )
    image_counts = defaultdict(Counter)
    box_counts = defaultdict(Counter)
    for file in load_tagged_files(data_dir):
        for label_id, n in Counter(
            label_id for _, label_id, _ in file["annotations"] if label_id is not None
        ).items():
            image_counts[*file["version"], label_id][
                split_by_file_id[file["file_id"]]
            ] += 1
            box_counts[*file["version"], label_id][
                split_by_file_id[file["file_id"]]
            ] += n
    expected = []
    for key in image_counts:
        split_counts = [
            counts[key][name]
            for counts in (image_counts, box_counts)
            for name in splits.SPLITS
        ]
        expected.append(
            (*key, image_counts[key].total(), box_counts[key].total(), *split_counts)
        )
    assert_same_rows(annotations.class_counts_per_split(spark, data_dir), expected)


def test_hash_split_assigns_each_url_to_one_split(spark, data_dir):
    rows = annotations.approx_split_dataset(spark, data_dir).collect()
    expected = [
        (file["file_id"], file["url"])
        for file in load_tagged_files(data_dir)
        if file["url"] is not None
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert len({row[1:] for row in rows}) == len({row.url for row in rows})


def test_hash_split_approximates_target_fractions(spark):
    n = 50_000
    sizes = splits.split_sizes(
        splits.split_by_hash(spark.range(n).selectExpr("'img/' || id AS url"), "url")
    ).first()
    for size, fraction in zip(sizes, (0.7, 0.15, 0.15)):
        assert abs(size - n * fraction) < 4 * math.sqrt(n * fraction * (1 - fraction))


def test_image_counts_per_namespace(spark, data_dir):
    urls_by_namespace = defaultdict(list)
    for row in load(data_dir, "annotated_files"):
        if row["tags"] and row["url"] is not None:
            urls_by_namespace[row["namespace"]].append(row["url"])
            urls_by_namespace[None].append(row["url"])
    expected = [
        (namespace, len(urls), len(set(urls)))
        for namespace, urls in urls_by_namespace.items()
    ]
    assert_same_rows(annotations.approx_namespace_images(spark, data_dir), expected)


def test_large_approx_image_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    files = [
        (n, f"account {n % 2}", 1, f"img/{n}", None, [{"id": "t"}])
        for n in range(90_000)
    ]
    counts, counts_with_duplicates = (
        dict(
            annotations.approx_namespace_images(spark, tables_dir)
            .drop("n_rows")
            .collect()
        )
        for tables_dir in (
            write_tables(tmp_path / "once", annotated_files=files),
            write_tables(tmp_path / "twice", annotated_files=files[::-1] + files),
        )
    )
    assert (
        counts
        == counts_with_duplicates
        == pytest.approx(
            {"account 0": 45_000, "account 1": 45_000, None: 90_000}, rel=0.03
        )
    )
