import glob
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from boxframe.operators.images import validate_images
from boxframe.plans import record_builds
from boxframe.sources.tables import read_table
from boxframe.sources.tfrecords import EXAMPLE_SCHEMA
from tests.support.evaluation import corners, all_finite
from tests.support.files import (
    parse_csv_rows,
    parse_example,
    encode_png,
    decode_tfrecords,
)
from tests.support.manifests import (
    assert_exact_splits,
    get_bounding_box,
    job_files,
    narrowed,
    load_readable_images,
    total_stored_box_area,
    load_tagged_files,
    unpack_boxes,
)
from tests.support.tables import (
    assert_same_rows,
    get_local_output_path,
    load,
    local,
    write_tables,
    read_output_rows,
)


def get_image_metadata(path, images):
    content, image_format, width, height = images[path]
    return (
        path.rsplit("/", 1)[-1],
        height,
        width,
        image_format,
        hashlib.md5(content).hexdigest(),
    )


def expected_records(data_dir):
    """Return the valid boxes in the box table, grouped by ``(split, path)``."""
    images = load_readable_images(data_dir)
    class_ids = {row["name"]: row["id"] for row in load(data_dir, "label_map")}
    records = defaultdict(list)
    for row in load(data_dir, "boxes"):
        has_valid_keys = (
            row["type"] in ("TRAIN", "VALIDATION", "TEST")
            and row["label"] in class_ids
            and row["path"] in images
        )
        if has_valid_keys and all_finite(*corners(row)):
            records[row["type"].lower(), row["path"]].append(
                (class_ids[row["label"]], corners(row), row["label"])
            )
    return records


def expected_boxes(data_dir):
    images = load_readable_images(data_dir)
    return [
        (
            split,
            *get_image_metadata(path, images),
            index,
            label,
            class_id,
            *narrowed(box),
        )
        for (split, path), boxes in expected_records(data_dir).items()
        for index, (class_id, box, label) in enumerate(sorted(boxes))
    ]


def assert_valid_shard_sets(spark, output):
    """Assert that each reported pattern matches a complete, uncorrupted shard set with all features. Return the reports."""
    reports = read_output_rows(spark, output, "reports/shard_sets")
    for report in reports:
        shards = sorted(map(local, glob.glob(str(local(report.pattern)))))
        expected_names = [
            f"{report.split}-{n:05}-of-{report.n_shards:05}.tfrecords"
            for n in range(report.n_shards)
        ]
        assert [shard.name for shard in shards] == expected_names
        payloads, is_corrupt = decode_tfrecords(
            b"".join(shard.read_bytes() for shard in shards)
        )
        assert (len(payloads), is_corrupt) == (report.n_records, False)
        assert all(
            list(parse_example(payload)) == EXAMPLE_SCHEMA.names for payload in payloads
        )
    return reports


def test_records_from_annotations(spark, data_dir, output):
    images = load_readable_images(data_dir)
    files = load_tagged_files(data_dir)
    expected = []
    for file in files:
        boxes = [
            (label, class_id, get_bounding_box(points))
            for label, class_id, points in file["annotations"]
        ]
        if file["url"] in images and not any(None in box for box in boxes):
            label_ids = ";".join(str(box[1]) for box in boxes)
            area = total_stored_box_area(box[2] for box in boxes)
            expected.append(
                (
                    *file["version"],
                    *get_image_metadata(file["url"], images),
                    label_ids,
                    area,
                )
            )

    rows = record_builds.annotations_to_records(spark, data_dir, output).collect()
    assert_same_rows([row[:2] + row[3:] for row in rows], expected)
    assert_exact_splits((row[:2], row.split) for row in rows)
    assert len(read_output_rows(spark, output, "quarantine/files")) == len(files) - len(
        expected
    )
    reports = assert_valid_shard_sets(spark, output)
    assert len(reports) == 3 * len({row[:2] for row in rows})
    assert Counter({report[:3]: report.n_records for report in reports}) == Counter(
        row[:3] for row in rows
    )
    assert len(
        list(get_local_output_path(spark, output).rglob("label_map.pbtxt"))
    ) == len({file["version"] for file in files})


def test_rerun_for_one_version_publishes_only_that_version(spark, odd_dir, output):
    all_rows = record_builds.annotations_to_records(
        spark, odd_dir, output, shard_bytes=100_000
    ).collect()
    version_rows = record_builds.annotations_to_records(
        spark, odd_dir, output, namespace="plain", version_id=2
    ).collect()
    assert_same_rows(version_rows, [row for row in all_rows if row[:2] == ("plain", 2)])
    assert (
        sum(report.n_records for report in assert_valid_shard_sets(spark, output))
        == len(version_rows)
        > 0
    )
    assert len(list(get_local_output_path(spark, output).rglob("*.tfrecords"))) == 3


def test_records_from_box_table(spark, data_dir, output):
    expected = expected_boxes(data_dir)
    assert_same_rows(
        record_builds.box_table_to_records(spark, data_dir, output, shard_bytes=20_000),
        expected,
    )
    assert len(read_output_rows(spark, output, "quarantine/boxes")) == len(
        load(data_dir, "boxes")
    ) - len(expected)
    assert max(report.n_shards for report in assert_valid_shard_sets(spark, output)) > 1


def test_box_table_supports_catalog_and_json_sources(spark, odd_dir, tmp_path):
    boxes_df = read_table(spark, odd_dir, "boxes")
    boxes_df.createOrReplaceTempView("warehouse_boxes")
    boxes_df.write.json(str(tmp_path / "boxes"))
    for source, source_format in (
        ("warehouse_boxes", "table"),
        (str(tmp_path / "boxes"), "json"),
    ):
        result_df = record_builds.box_table_to_records(
            spark, odd_dir, source=source, source_format=source_format
        )
        assert_same_rows(result_df, expected_boxes(odd_dir))


def test_images_can_be_fetched_from_storage(spark, tmp_path, output):
    content = encode_png(np.zeros((2, 3, 3), np.uint8))
    (tmp_path / "a b%20+.jpg.gz").write_bytes(content)
    (tmp_path / "text.png").write_bytes(b"no image")
    names = ("a b%20+.jpg.gz", "text.png", "absent.png")
    boxes = [
        (f"file://{tmp_path}/{name}", "TEST", "cat", 0.0, 0.0, 1.0, 0.5)
        for name in names
    ]
    tables_dir = write_tables(tmp_path, boxes=boxes, label_map=[(4, "cat")])
    result_df = record_builds.box_table_to_records(
        spark, tables_dir, output, fetch_images=True
    )
    digest = hashlib.md5(content).hexdigest()
    assert_same_rows(
        result_df,
        [("test", names[0], 2, 3, "PNG", digest, 0, "cat", 4, 0.0, 0.0, 1.0, 0.5)],
    )
    assert {
        row.reason for row in read_output_rows(spark, output, "quarantine/boxes")
    } == {"missing_image", "unreadable_image"}
    sizes = {
        report.split: report.n_records
        for report in assert_valid_shard_sets(spark, output)
    }
    assert sizes == {"train": 0, "validation": 0, "test": 1}


def test_validate_images_finds_jpeg_frame_header_at_any_offset(spark, tmp_path):
    # Synthetic JPEG headers with no pixel data.
    frame_header = b"\xff\xc0\x00\x0b\x08\x00\x02\x00\x03\x01"
    padding = b"\xff\xe1\xff\xff" + bytes(65533)
    for name, content in (
        ("early", frame_header + padding * 3),
        ("late", padding * 3 + frame_header),
    ):
        (tmp_path / name).write_bytes(b"\xff\xd8" + content)
    paths_df = spark.createDataFrame(
        [(str(tmp_path / name),) for name in ("early", "late")], "path STRING"
    )
    assert_same_rows(
        validate_images(paths_df).select("n_bytes", "width", "height", "reason"),
        [(196_623, 3, 2, None)] * 2,
    )


def test_records_from_split_files(spark, data_dir, output):
    images = load_readable_images(data_dir)
    expected = []
    n_rejected = 0
    for file in job_files(data_dir, r"/split/(train|val|test)\.csv$"):
        split = file["path"].rsplit("/", 1)[-1].removesuffix(".csv")
        for fields in parse_csv_rows(file["content"])[1:]:
            boxes = unpack_boxes(fields)
            if boxes is None or fields[0] not in images:
                n_rejected += 1
                continue
            packed_lists = (
                ";".join(str(box[field]) for box in boxes) for field in (0, 1)
            )
            area = total_stored_box_area(box[2:] for box in boxes)
            expected.append(
                (
                    file["run_id"],
                    split,
                    *get_image_metadata(fields[0], images)[:4],
                    *packed_lists,
                    area,
                )
            )
    assert_same_rows(
        record_builds.split_files_to_records(spark, data_dir, output), expected
    )
    assert len(read_output_rows(spark, output, "quarantine/rows")) == n_rejected
    assert len(assert_valid_shard_sets(spark, output)) == 3 * len(
        {row[0] for row in expected}
    )


def test_resumed_build_contains_each_record_exactly_once(spark, data_dir):
    images = load_readable_images(data_dir)
    expected = [
        (
            *get_image_metadata(path, images)[::4],
            len(boxes),
            len({box[0] for box in boxes}),
        )
        for (split, path), boxes in expected_records(data_dir).items()
        if split == "train"
    ]
    assert_same_rows(record_builds.resume_record_build(spark, data_dir), expected)


@pytest.mark.parametrize("stop_after", [0, 5])
def test_restart_skips_completed_shards_and_matches_uninterrupted_build(
    spark, odd_dir, tmp_path, stop_after
):
    def build_shards(name, **options):
        record_builds.continue_record_build(
            spark, odd_dir, str(tmp_path / name), **options
        )
        shards = (tmp_path / name / "records").glob("train-?????-of-?????.tfrecords")
        return {
            shard.name: (shard.read_bytes(), shard.stat().st_mtime_ns)
            for shard in shards
        }

    interrupted = build_shards("resumed", max_shards=stop_after)
    completed = build_shards("resumed")
    rerun = build_shards("resumed")
    assert len(interrupted) == stop_after
    assert interrupted.items() < completed.items()
    assert rerun == completed
    assert {
        name: content for name, (content, _) in build_shards("unbroken").items()
    } == {name: content for name, (content, _) in completed.items()}
    assert read_output_rows(spark, str(tmp_path / "resumed"), "reports/unknown_labels")


def test_image_deleted_after_planning_fails_build_without_partial_shards(
    spark, odd_dir, tmp_path, output
):
    record_builds.continue_record_build(spark, odd_dir, output, max_shards=0)
    with pytest.raises(Exception, match="image_lost_since_planning"):
        record_builds.continue_record_build(
            spark, write_tables(tmp_path / "emptied"), output
        )
    assert all(
        shard.read_bytes() == b"" for shard in local(output).rglob("*.tfrecords")
    )
