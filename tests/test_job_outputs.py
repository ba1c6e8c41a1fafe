"""Tests for the files that jobs write to their output folders, in addition to the rows they return."""

import glob
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boxframe.operators.box_table import flag_incomplete_boxes
from boxframe.operators.screening import filter_accepted
from boxframe.plans import (
    annotations,
    box_table,
    manifest_files,
    record_builds,
    server_pages,
    training_logs,
    training_requests,
)
from boxframe.sources.tables import read_table
from tests.support.files import parse_csv_rows
from tests.support.manifests import MANIFEST_HEADER, get_bounding_box, load_tagged_files
from tests.support.tables import (
    assert_same_rows,
    get_local_output_path,
    load,
    local,
    write_tables,
    read_output_rows,
)


def test_manifest_contains_ordered_typed_boxes(spark, odd_dir, output):
    annotations.build_manifest(spark, odd_dir, output, namespace="plain")
    files = {
        file["file_id"]: file
        for file in load_tagged_files(odd_dir)
        if file["namespace"] == "plain"
    }
    for row in read_output_rows(spark, output, "manifest"):
        file = files.pop(row.file_id)
        assert row.name == file["name"]
        assert row.boxes == [
            (label, class_id, *get_bounding_box(points))
            for label, class_id, points in file["annotations"]
        ]
    assert {
        row.file_id
        for row in read_output_rows(spark, output, "quarantine/files")
        if row.reason
    } == files.keys()


def test_invalid_files_are_reported_with_validation_errors(spark, odd_dir, output):
    versions = annotations.validate_annotations(spark, odd_dir, output).collect()
    error_counts = Counter(
        error
        for row in read_output_rows(spark, output, "reports/faulty_files")
        for error in row.faults
    )
    assert len(error_counts) == 7
    assert error_counts == {
        error: sum(row[f"n_{error}"] for row in versions) for error in error_counts
    }


def test_every_box_is_either_clean_or_quarantined(spark, odd_dir, output):
    verdict_counts = {
        row.verdict: row.n_rows
        for row in box_table.validate_box_table(spark, odd_dir, output).collect()
    }
    assert len(read_output_rows(spark, output, "clean_boxes")) == verdict_counts.pop(
        "ok"
    )
    assert (
        Counter(
            row.reason for row in read_output_rows(spark, output, "quarantine/boxes")
        )
        == verdict_counts
    )


def test_boxes_are_partitioned_by_split(spark, odd_dir, output):
    box_table.load_box_table(spark, odd_dir, output)
    folders = sorted(
        folder.name
        for folder in get_local_output_path(spark, output).glob("boxes/split=*")
    )
    assert folders == ["split=test", "split=train", "split=validation"]
    n_written = len(read_output_rows(spark, output, "boxes")) + len(
        read_output_rows(spark, output, "quarantine/boxes")
    )
    assert n_written == len(load(odd_dir, "boxes"))


def test_box_loads_are_idempotent_and_independent_of_batching(spark, odd_dir, tmp_path):
    box_table.merge_box_loads(spark, odd_dir, str(tmp_path / "by-time"))
    expected, manifest = (
        box_table.get_manifest_table(spark, str(tmp_path / name))
        for name in ("by-time", "by-hash")
    )
    boxes = filter_accepted(flag_incomplete_boxes(read_table(spark, odd_dir, "boxes")))
    for bucket in (1, 0, 1):
        box_table.apply_box_load(
            manifest, boxes.filter(F.pmod(F.hash("xmin", "loaded_at"), 2) == bucket)
        )
    assert_same_rows(manifest.read(), expected.read().collect())


def test_manifest_pages_are_plain_csv_of_at_most_200_rows(spark, data_dir, output):
    rows = server_pages.extract_manifest_pages(spark, data_dir, output).collect()
    pages = [
        parse_csv_rows(file.read_bytes())
        for file in get_local_output_path(spark, output).glob("manifests/*/*/*.csv")
    ]
    assert all(
        header == MANIFEST_HEADER and len(records) <= 200 for header, *records in pages
    )
    assert_same_rows(
        [record[:4] for _, *records in pages for record in records],
        [row[2:6] for row in rows],
    )
    tag_maps = list(get_local_output_path(spark, output).glob("tag_maps/*/*/*.csv"))
    assert len({file.parent for file in tag_maps}) == len(tag_maps) > 0
    assert all(file.read_text().startswith("id,labelMapId,name\n") for file in tag_maps)


def test_upsert_annotated_files_is_idempotent(spark, odd_dir, output):
    first, second = (
        server_pages.upsert_annotated_files(spark, odd_dir, output).collect()
        for _ in range(2)
    )
    assert_same_rows(
        [row[:3] + row[4:] for row in second], [row[:3] + row[4:] for row in first]
    )
    assert {row.action for row in second} == {"kept", "updated"}
    assert {
        row.reason for row in read_output_rows(spark, output, "quarantine/responses")
    } >= {"http_error", "invalid_json"}


def test_training_settings_reference_their_label_maps(spark, odd_dir, output):
    rows = training_requests.prepare_training(spark, odd_dir, output).collect()
    tags = sorted(load(odd_dir, "version_tags"), key=lambda tag: tag["pos"])
    for row in read_output_rows(spark, output, "settings"):
        version_tags = [
            tag
            for tag in tags
            if (tag["namespace"], tag["version_id"]) == (row.namespace, row.version_id)
        ]
        class_ids = re.findall(
            r'item {\n  name: ".+"\n  id: (\d+)\n}\n',
            local(row.label_map_path).read_text(),
        )
        assert class_ids == [
            str(tag["label_map_id"])
            for tag in version_tags
            if tag["name"] and tag["label_map_id"]
        ]
        assert row.batch_size == 8
    runs_without_checkpoint = [(row.run_id,) for row in rows if row.resume_step is None]
    assert_same_rows(
        [row[:1] for row in read_output_rows(spark, output, "reports/no_checkpoint")],
        runs_without_checkpoint,
    )


def test_trainer_configs_reference_built_shards(spark, odd_dir, tmp_path, output):
    record_builds.annotations_to_records(
        spark, odd_dir, str(tmp_path / "built"), namespace="a/b c%20=*"
    )
    records_dir = str(get_local_output_path(spark, str(tmp_path / "built")) / "records")
    training_requests.prepare_training(spark, odd_dir, output, records_dir=records_dir)
    ready_settings = [
        row
        for row in read_output_rows(spark, output, "settings")
        if row.total_steps is not None
    ]
    configs = {
        row.run_id: local(row.path).read_text()
        for row in read_output_rows(spark, output, "configs/index")
    }
    assert configs.keys() == {row.run_id for row in ready_settings}
    for row in ready_settings:
        config, architecture = configs[row.run_id], row.model_name.removesuffix(
            "_mobilenet"
        )
        assert config.startswith(
            f"model {{\n  {architecture} {{\n    num_classes: {row.num_classes}\n"
        )
        assert f"batch_size: 8\n  num_steps: {row.total_steps}\n" in config
        assert (f"delay: {row.quantization_delay}\n" in config) == (
            row.quantization_delay is not None
        )
        assert config.count(f'label_map_path: "{row.label_map_path}"') == 2
        match_counts = [
            len(glob.glob(pattern))
            for pattern in re.findall('input_path: "(.+?)"', config)
        ]
        assert match_counts == ([1, 1] if row.namespace == "a/b c%20=*" else [0, 0])


def test_only_ready_retraining_requests_get_settings(spark, odd_dir, output):
    rows = training_requests.prepare_retraining(spark, odd_dir, output).collect()
    for name, ready in (("settings", True), ("quarantine/requests", False)):
        expected = {row.run_id for row in rows if row.ready == ready}
        assert {row.run_id for row in read_output_rows(spark, output, name)} == expected


def test_step_metrics_are_stored_as_maps(spark, odd_dir, output):
    metrics_df = training_logs.merge_step_metrics(spark, odd_dir, output).drop(
        "n_logged"
    )
    stored_rows = read_output_rows(spark, output, "step_metrics")
    assert_same_rows(
        metrics_df,
        [
            (row.run_id, row.step, *entry)
            for row in stored_rows
            for entry in row.metrics.items()
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        record_builds.annotations_to_records,
        record_builds.box_table_to_records,
        record_builds.split_files_to_records,
        server_pages.extract_manifest_pages,
        manifest_files.split_manifest_files,
    ],
)
def test_rerun_creates_no_new_output_files(spark, odd_dir, output, job):
    rows = job(spark, odd_dir, output).collect()
    files = sorted(local(output).rglob("*"))
    assert_same_rows(job(spark, odd_dir, output), rows)
    assert sorted(local(output).rglob("*")) == files


def test_rerun_rebuilds_output_when_input_changes(spark, odd_dir, tmp_path, output):
    files = load(odd_dir, "job_files")
    for run_id in (1, 2):
        tables_dir = write_tables(
            tmp_path / "tables",
            job_files=[row for row in files if row["run_id"] == run_id],
        )
        assert {
            row.run_id
            for row in manifest_files.split_manifest_files(
                spark, tables_dir, output
            ).collect()
        } == {run_id}
