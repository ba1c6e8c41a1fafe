"""Small test cases with hand-computed results, for jobs that are otherwise only compared with reference SQL."""

import math
from datetime import datetime, timedelta

import pytest

from boxframe.operators.metrics import MEAN_AP_TAG
from boxframe.plans import record_shards, status, training_logs, training_requests
from tests.support.tables import assert_same_rows, write_tables

# Run 1 ties its best value, stalls, then improves. Run 2 reaches the patience limit exactly; run 3 is one step short.
METRIC_CURVES = {
    1: {10_000: 0.5, 20_000: 0.5, 40_000: 0.25, 60_000: 0.75, 70_000: 0.75},
    2: {0: 0.75, 29_999: 0.5, 30_000: 0.5},
    3: {1: 0.25, 30_000: 0.125, 90_000: math.nan},
    4: {5: 0.125},
    8: {5: 1.0},
}
# Run 5 is its own parent, and run 6 descends from that cycle. Run 8 has no job request.
PARENT_RUN_IDS = {1: None, 2: 1, 3: 2, 4: 8, 5: 5, 6: 5}


def at(hours):
    return datetime(2025, 1, 1) + timedelta(hours=hours)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    transitions_by_version = {
        1: [(0, "build"), (1, "train"), (4, "done")],
        2: [(0, "build"), (2, "train")],
        3: [(16, "build"), (26, "train")],
        4: [(43, "build"), (50, "train")],
    }
    updates = [
        (version, at(hour), step, step)
        for version, transitions in transitions_by_version.items()
        for hour, step in transitions
    ]
    updates += [(5, at(3), "note", None)]
    shard_names = "a-00000-of-00002 a-00001-of-00002 b-00000-of-00001 b-00002-of-00003 c-00001-of-00001 d-0-of-1".split()
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        metric_events=[
            (run_id, f"log {run_id}", step, None, step, ([(MEAN_AP_TAG, value)],))
            for run_id, curve in METRIC_CURVES.items()
            for step, value in curve.items()
        ],
        job_requests=[
            (
                run_id,
                "convert" if run_id == 6 else "train",
                "acme",
                2,
                at(0),
                None,
                None,
                10**run_id,
                parent_id,
            )
            for run_id, parent_id in PARENT_RUN_IDS.items()
        ],
        run_checkpoints=[
            (1, "b/ckpt-50000"),
            (1, "a/ckpt-050000"),
            (1, "ckpt-60001"),
            (2, "ckpt-1"),
            (3, "ckpt-1"),
        ],
        status_updates=[(seq, "acme", *update) for seq, update in enumerate(updates)],
        job_files=[(f"{name}.tfrecords", 1, None, b"12") for name in shard_names],
    )


def test_best_step_breaks_ties_by_earliest_step_and_ignores_nan(spark, tables):
    expected = [
        (1, 5, 60_000, 0.75, 70_000, 0.75),
        (2, 3, 0, 0.75, 30_000, 0.5),
        (3, 2, 1, 0.25, 30_000, 0.125),
    ]
    assert_same_rows(
        training_logs.best_step(spark, tables).filter("run_id <= 3"), expected
    )


def test_tied_metric_does_not_reset_early_stopping_patience(spark, tables):
    non_stalled_rows = [(run_id, None, None, None, None) for run_id in (3, 4, 8)]
    expected = [
        (1, 40_000, 10_000, 30_000, True),
        (2, 30_000, 0, 0, False),
        *non_stalled_rows,
    ]
    assert_same_rows(training_logs.find_stalled_training(spark, tables), expected)


def test_retrained_runs_are_compared_with_parent_run(spark, tables):
    comparable_rows = [
        (2, 1, 0.75, 0.75, "same"),
        (3, 2, 0.25, 0.75, "worse"),
        (4, 8, 0.125, 1.0, "worse"),
    ]
    unknown_rows = [(run_id, 5, None, None, "unknown") for run_id in (5, 6)]
    assert_same_rows(
        training_logs.compare_retrained_runs(spark, tables),
        comparable_rows + unknown_rows,
    )


def test_top_runs_break_ties_by_id_and_ignore_checkpoints_after_best_step(
    spark, tables
):
    expected = [
        (1, 1, 2, 60_000, 0.75, "a/ckpt-050000"),
        (2, 2, 2, 0, 0.75, None),
        (3, 3, 2, 1, 0.25, "ckpt-1"),
    ]
    assert_same_rows(
        training_logs.top_runs_per_namespace(spark, tables),
        [("acme", *row) for row in expected],
    )


def test_runs_in_or_descended_from_cycle_have_no_root(spark, tables):
    expected = [
        (1, 1, 0, 10),
        (2, 1, 1, 110),
        (3, 1, 2, 1110),
        (4, 4, 0, 10_000),
        (5, *[None] * 3),
        (6, *[None] * 3),
    ]
    assert_same_rows(training_requests.retrain_lineage(spark, tables), expected)


def test_median_duration_is_interpolated_for_even_count(spark, tables):
    rows_with_duration = [
        ("build", 4, 4, 18_000.0, 16_200.0, 36_000.0),
        ("train", 4, 1, 10_800.0, 10_800.0, 10_800.0),
    ]
    rows_without_duration = [
        (step, 1, 0, None, None, None) for step in ("done", "note")
    ]
    assert_same_rows(
        status.step_durations(spark, tables), rows_with_duration + rows_without_duration
    )


def test_version_inactive_for_exactly_one_day_is_not_flagged_unfinished(spark, tables):
    expected = [
        ("acme", 2, "train", "train", at(2), 5),
        ("acme", 5, None, "note", at(3), None),
    ]
    assert_same_rows(status.find_unfinished_versions(spark, tables), expected)


def test_shard_set_is_invalid_with_missing_out_of_range_or_conflicting_shards(
    spark, tables
):
    invalid_sets = [
        ("b", 1, 1, 0, 1, 2, False),
        ("b", 3, 1, 2, 1, 2, False),
        ("c", 1, 1, 1, 0, 2, False),
    ]
    assert_same_rows(
        record_shards.check_shard_sets(spark, tables),
        [("a", 2, 2, 0, 0, 4, True), *invalid_sets],
    )
