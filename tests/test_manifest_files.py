import random
import re

from pyspark.sql import functions as F

from boxframe.functions.text import csv_fields, split_csv_records
from boxframe.operators.packing import pack_lists, union_manifests, unpack_lists
from boxframe.plans import manifest_files
from tests.support.files import parse_csv_rows
from tests.support.manifests import (
    MANIFEST_HEADER,
    assert_exact_splits,
    job_files,
    load_manifest_rows,
    unpack_boxes,
)
from tests.support.tables import (
    assert_same_rows,
    get_local_output_path,
    local,
    read_output_rows,
)


def test_csv_parsing_matches_stdlib_on_random_text(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('aé ,,""\n\r\\', k=rng.randrange(25))) for _ in range(3000)
    ]
    texts += ["\ufeffa,b\n", '"' + 'long ""field""\n' * 50_000 + '",end', "," * 100_000]
    files_df = spark.createDataFrame(
        [(text.encode(),) for text in texts], "content BINARY"
    )
    for content, rows in files_df.select(
        "content", F.transform(split_csv_records(F.col("content")), csv_fields)
    ).collect():
        if len(content) < 200_000:
            assert rows == parse_csv_rows(content), content
        else:
            assert rows == [['long "field"\n' * 50_000, "end"]]


def test_unpack_manifest_lists(spark, data_dir, output):
    rows = [
        (run_id, fields[0], unpack_boxes(fields))
        for run_id, fields in load_manifest_rows(data_dir)
    ]
    expected = [
        (run_id, path, index, *box)
        for run_id, path, boxes in rows
        for index, box in enumerate(boxes or [])
    ]
    assert_same_rows(
        manifest_files.unpack_manifest_lists(spark, data_dir, output), expected
    )
    assert len(read_output_rows(spark, output, "quarantine/rows")) == sum(
        boxes is None for _, _, boxes in rows
    )


def test_pack_unpack_round_trip(spark):
    box_type = "STRUCT<label: STRING, label_id: BIGINT, xmin: DOUBLE, ymin: DOUBLE, xmax: DOUBLE, ymax: DOUBLE>"
    rows = [
        (
            "a",
            [
                (" x ", 2**62, 5e-05, 0.1 + 0.2, -3.0, 1e300),
                ("", 1, 0.0, 0.0, 1.0, 1.0),
            ],
        ),
        ("b", []),
    ]
    row_with_separator = ("c", [("x;y", 1, 0.0, 0.0, 1.0, 1.0)])
    manifest_df = spark.createDataFrame(
        [*rows, row_with_separator], f"path STRING, boxes ARRAY<{box_type}>"
    )
    *valid_rows, rejected_row = (
        unpack_lists(pack_lists(manifest_df))
        .select("path", "boxes", "reason")
        .orderBy("path")
        .collect()
    )
    assert valid_rows == [(*row, None) for row in rows]
    assert rejected_row.reason == "separator_in_label"


def test_union_manifests_resolves_columns_by_name(spark):
    first_df = spark.createDataFrame([("a", "x")], "path STRING, name STRING")
    second_df = spark.createDataFrame([("1", "b")], "labelIds STRING, path STRING")
    assert_same_rows(
        union_manifests(first_df, second_df, first_df),
        [("a", "x", None), ("a", "x", None), ("b", None, "1")],
    )


def test_split_files_contain_each_row_exactly_once(spark, data_dir, output):
    expected = [(run_id, *fields) for run_id, fields in load_manifest_rows(data_dir)]
    rows = manifest_files.split_manifest_files(spark, data_dir, output).collect()
    assert_same_rows([row[:1] + row[2:] for row in rows], expected)
    assert_exact_splits(row[:2] for row in rows)

    written_rows = []
    for report in read_output_rows(spark, output, "reports/splits"):
        for split in ("train", "val", "test"):
            folder = report[f"{split}_folder"]
            files = [
                parse_csv_rows(file.read_bytes())
                for file in local(folder).glob("*.csv")
            ]
            assert files and all(file[0] == MANIFEST_HEADER for file in files)
            assert sum(len(file) - 1 for file in files) == report[f"n_{split}"]
            written_rows += [
                (report.run_id, split, *fields) for file in files for fields in file[1:]
            ]
    assert_same_rows(written_rows, rows)


def test_tag_maps_to_label_maps(spark, data_dir, output):
    escapes = str.maketrans(
        {"\\": r"\\", '"': r"\"", "'": r"\'", "\t": r"\t", "\n": r"\n", "\r": r"\r"}
    )
    expected = []
    for file in job_files(data_dir, r"/tag_map\.csv$"):
        rows = [(row + ["", ""])[1:3] for row in parse_csv_rows(file["content"])[1:]]
        items = [
            f'item {{\n  name: "{name.translate(escapes)}"\n  id: {int(class_id)}\n}}\n'
            for class_id, name in rows
            if name and re.fullmatch("[0-9]{1,18}", class_id)
        ]
        expected.append(
            (
                file["path"],
                file["run_id"],
                len(rows),
                len(rows) - len(items),
                "".join(items),
            )
        )

    assert_same_rows(
        manifest_files.tag_maps_to_label_maps(spark, data_dir, output), expected
    )
    assert len(read_output_rows(spark, output, "reports/skipped_rows")) == sum(
        row[3] for row in expected
    )
    label_maps = [
        file.read_bytes().decode()
        for file in get_local_output_path(spark, output).rglob("label_map.pbtxt")
    ]
    assert sorted(label_maps) == sorted(row[4] for row in expected)
