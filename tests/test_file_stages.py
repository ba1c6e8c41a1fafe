"""Tests for jobs that read files written to storage by an upstream job."""

import json
from collections import Counter, defaultdict

import pytest

from boxframe.plans import dataset_builds, manifest_files, record_builds, run_folders
from boxframe.sources import csv_files
from boxframe.sources.files import write_files
from tests.support.files import (
    encode_csv,
    parse_csv_rows,
    encode_event,
    encode_tfrecords,
    parse_event,
    parse_example,
    decode_tfrecords,
)
from tests.support.manifests import (
    MANIFEST_HEADER,
    expected_split_sizes,
    get_bounding_box,
    load_readable_images,
    total_stored_box_area,
)
from tests.support.odd_tables import IMAGE_PATHS
from tests.support.tables import (
    assert_same_rows,
    get_local_output_path,
    load,
    local,
    write_tables,
    read_output_rows,
)


def expected_server_manifests(data_dir):
    """Return ``version -> [(url, labels, boxes)]`` using the latest valid response for each page and tag dictionary."""
    pages, tag_dictionaries = {}, {}
    for row in sorted(
        load(data_dir, "server_pages"), key=lambda row: row["request_id"]
    ):
        try:
            items = json.loads(row["body"])["data"][row["endpoint"]]
        except (ValueError, TypeError, KeyError):
            continue
        version = row["namespace"], row["version_id"]
        if (
            row["http_status"] == 200
            and isinstance(items, list)
            and row["endpoint"] == "tags"
        ):
            tag_dictionaries[version] = {
                tag["id"]: tag.get("labelMapId")
                for tag in items
                if tag and tag.get("id")
            }
        elif row["http_status"] == 200 and isinstance(items, list):
            pages[version, row["page_offset"]] = items

    manifests = defaultdict(list)
    for (version, _), files in pages.items():
        for file in filter(None, files):
            boxes = [
                (
                    tag.get("name"),
                    tag_dictionaries.get(version, {}).get(tag.get("id")),
                    get_bounding_box(points(annotation)),
                )
                for tag in filter(None, file.get("tags") or [])
                for annotation in tag.get("annotations") or []
            ]
            if file.get("url") is not None and not any(
                None in box or ";" in box[0] for box in boxes
            ):
                manifests[version].append(
                    (file["url"], [box[0] for box in boxes], [box[2] for box in boxes])
                )
    return manifests


def points(annotation):
    return [
        point and {"x": None, "y": None} | point
        for point in (annotation or {}).get("boundingPoly") or []
    ]


def test_builds_validated_records_from_pages_via_intermediate_files(
    spark, data_dir, output
):
    images = load_readable_images(data_dir)
    expected = []
    for version, rows in expected_server_manifests(data_dir).items():
        records = [
            (url, boxes)
            for url, labels, boxes in rows
            if url in images and labels != [""]
        ]
        boxes, n_bytes = [
            box for _, image_boxes in records for box in image_boxes
        ], sum(len(images[url][0]) for url, _ in records)
        expected.append(
            (
                *version,
                *expected_split_sizes(len(rows)),
                len(records),
                len(boxes),
                n_bytes,
                total_stored_box_area(boxes),
            )
        )
    assert_same_rows(
        dataset_builds.build_dataset_from_pages(spark, data_dir, output), expected
    )

    files = sorted(local(output).rglob("*"))
    assert_same_rows(
        dataset_builds.build_dataset_from_pages(spark, data_dir, output), expected
    )
    assert sorted(local(output).rglob("*")) == files
    for report in read_output_rows(spark, f"{output}/split", "reports/splits"):
        for split in ("train", "val", "test"):
            parts = [
                parse_csv_rows(file.read_bytes())
                for file in local(report[f"{split}_folder"]).glob("*.csv")
            ]
            assert (
                parts and sum(len(rows) for _, *rows in parts) == report[f"n_{split}"]
            )
    label_maps = {
        row[:2]: local(row.path).read_text()
        for row in read_output_rows(spark, f"{output}/built", "label_maps/index")
    }
    assert all(label_maps[row[:2]].startswith("item {") for row in expected if row[6])

    inspection_df = run_folders.inspect_folder(spark, f"{output}/built").filter(
        "n_shards > 0"
    )
    counts = [(0, *row[5:7]) for row in expected if row[5]]
    assert_same_rows(inspection_df.select("n_damaged", "n_records", "n_boxes"), counts)


def test_stages_accept_unpartitioned_folder_and_write_header_for_empty_split(
    spark, odd_dir, tmp_path
):
    pages_dir, splits_dir, build_dir = (
        tmp_path / name for name in ("pages", "splits", "built")
    )
    pages_dir.mkdir()
    (pages_dir / "files-0.csv").write_bytes(
        encode_csv(
            MANIFEST_HEADER,
            *([path, "", "cat", 1, 0, 1, 0, 1] for path in IMAGE_PATHS[:3]),
        )
    )
    sizes_df = manifest_files.split_manifest_folder(
        spark, str(pages_dir), str(splits_dir), partitions=""
    )
    assert_same_rows(sizes_df.select("n_train", "n_val", "n_test"), [(2, 0, 1)])
    (val_file,) = get_local_output_path(spark, str(splits_dir)).glob(
        "splits/split=val/*"
    )
    assert parse_csv_rows(val_file.read_bytes()) == [MANIFEST_HEADER]

    totals_df = record_builds.split_folder_to_records(
        spark, odd_dir, str(splits_dir), str(build_dir), partitions=""
    )
    assert_same_rows(totals_df.select("n_records", "n_boxes"), [(3, 3)])
    assert run_folders.inspect_folder(spark, str(tmp_path / "absent")).collect() == []


def test_partitioned_pages_match_spark_csv_output_and_are_listed_on_executors(
    spark, tmp_path
):
    values = [
        "",
        " a ",
        'say "hi"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        "#a",
        "é+%2F/=:",
        "_a",
        "a\tb",
    ]
    rows = [
        (group or "none", *[value] * len(MANIFEST_HEADER))
        for group in values
        for value in [*values, "long" * 40_000]
    ]
    manifest_df = spark.createDataFrame(rows, ["group", *MANIFEST_HEADER])
    actual_dir = tmp_path / "ours"
    expected_dir = tmp_path / "theirs"
    csv_files.write_manifest_pages(manifest_df, str(actual_dir), ["group"], page_size=5)
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    manifest_df.write.partitionBy("group").csv(
        str(expected_dir), header=True, escape='"', emptyValue="", **no_trim_options
    )

    def count_lines(folder):
        files = folder.rglob("*.csv")
        return Counter(
            (file.parent.name, line)
            for file in files
            for line in file.read_bytes().split(b"\n")[1:-1]
        )

    assert count_lines(actual_dir) == count_lines(expected_dir)
    page_sizes_df = (
        spark.read.csv(str(actual_dir), header=True, escape='"', multiLine=True)
        .groupBy("_metadata.file_path")
        .count()
    )
    assert {page["count"] for page in page_sizes_df.collect()} == {3, 5}
    scanned_df = csv_files.scan_manifest_csv(spark, str(actual_dir), "group STRING")
    assert_same_rows(scanned_df.select(*manifest_df.columns), rows)
    assert scanned_df.inputFiles() == []


@pytest.mark.parametrize(
    ("write", "unnamed", "n_shuffles"),
    [
        (csv_files.write_manifest_pages, [None, ""], 2),
        (csv_files.write_split_csv, [None], 1),
        (csv_files.write_split_csv, [""], 1),
    ],
)
def test_csv_writers_do_not_shuffle_rows_to_compute_group_sizes(
    spark, tmp_path, monkeypatch, capsys, write, unnamed, n_shuffles
):
    def explain_and_write(df, *args, **kwargs):
        if "line" in df.columns:
            df.explain()
        return write_files(df, *args, **kwargs)

    monkeypatch.setattr(csv_files, "write_files", explain_and_write)
    groups = (*unnamed, "plain", "a/b")
    values = (None, "x", "x")
    rows = [
        (group, "train", *[value] * len(MANIFEST_HEADER))
        for group in groups
        for value in values
    ]
    write(
        spark.createDataFrame(rows, ["group", "split", *MANIFEST_HEADER]),
        str(tmp_path),
        ["group"],
    )

    partition_dirs = {folder.name for folder in tmp_path.glob("group=*")}
    assert partition_dirs == {
        "group=__HIVE_DEFAULT_PARTITION__",
        "group=plain",
        "group=a%2Fb",
    }
    scanned_df = csv_files.scan_manifest_csv(spark, str(tmp_path), "group STRING")
    assert_same_rows(
        scanned_df.select("group", "path"),
        [(group or "", path or "") for group, _, path, *_ in rows],
    )
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == n_shuffles


def test_run_folder_counts_match_stored_files(spark, data_dir, output):
    counts = defaultdict(Counter)
    steps = defaultdict(list)
    for file in load(data_dir, "job_files"):
        (payloads, is_corrupt), run_counts = (
            decode_tfrecords(file["content"]),
            counts[file["run_id"]],
        )
        run_counts.update(files=1, bytes=len(file["content"]))
        if file["path"].endswith(".tfrecords"):
            n_boxes = sum(
                len(parse_example(payload).get("image/object/bbox/xmin", []))
                for payload in payloads
            )
            run_counts.update(
                shards=1, damaged=is_corrupt, records=len(payloads), boxes=n_boxes
            )
        elif file["path"].rsplit("/", 1)[-1].startswith("events.out.tfevents."):
            events = list(map(parse_event, payloads))
            n_scalars = sum(
                scalar is not None for _, values in events for _, scalar in values
            )
            run_counts.update(
                logs=1, damaged=is_corrupt, events=len(events), scalars=n_scalars
            )
            steps[file["run_id"]] += [step for step, _ in events]
    metrics = "files bytes shards logs damaged records boxes events scalars".split()
    expected = [
        (
            run_id,
            *(counts[run_id][metric] for metric in metrics),
            max(steps[run_id], default=None),
        )
        for run_id in counts
    ]
    assert_same_rows(run_folders.inspect_run_folders(spark, data_dir, output), expected)
    assert len(read_output_rows(spark, output, "reports/damaged_files")) == sum(
        run_counts["damaged"] for run_counts in counts.values()
    )


def test_counts_include_hidden_empty_and_unusually_named_files(spark, tmp_path):
    names = [
        "_a.tfrecords",
        ".b",
        "c:[*] %20.tfrecords",
        "x/",
        "x/..",
        "x/y",
        "x//y",
        "events.out.tfevents.tfrecords",
    ]
    files = [
        *((name, -1, None, b"") for name in names),
        ("events.out.tfevents.", -1, None, encode_tfrecords(encode_event(0))),
    ]
    result_df = run_folders.inspect_run_folders(
        spark, write_tables(tmp_path, job_files=files)
    ).drop("n_bytes")
    assert_same_rows(result_df, [(-1, 9, 3, 1, 0, 0, 0, 1, 0, 0)])
