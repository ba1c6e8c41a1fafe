"""Test stream restarts, batch replays and late data. Final results are also compared with reference SQL elsewhere."""

import math
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from boxframe.operators.metrics import MEAN_AP_TAG
from boxframe.operators.status import TRAINING_STEP, fold_training_status
from boxframe.plans import streams, streams_sql
from boxframe.plans.catalog import discover_jobs
from boxframe.sources.tables import SCHEMAS, read_table
from boxframe.streaming.intake import AnnotationPageStream, ImageIngestionStream
from boxframe.streaming.logs import (
    BestStepStream,
    LogSessionStream,
    ThresholdCountStream,
)
from boxframe.streaming.progress import RequestStartStream, TrainingStatusStream
from tests.support.files import reference_parse_header
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    load,
    local,
    run_sql,
    write_tables,
)
from tests.test_jobs_against_sql import get_reference_sql


def write_landing_file(landing_dir, table_name, rows):
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_with_crash_and_restart(stream_class, spark, data_dir, landing_dir, output):
    """Ingest two batches, crash after the second is written but before Spark commits it, then restart the stream."""

    class CrashingStream(stream_class):
        def absorb(self, batch, batch_id):
            super().absorb(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up crash")

    def ingest_batch(batch_index):
        for table_name in stream_class.inputs:
            write_landing_file(
                landing_dir, table_name, load(data_dir, table_name)[batch_index::2]
            )
        CrashingStream(spark, output).catch_up(str(landing_dir))

    ingest_batch(0)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest_batch(1)
    restarted_stream = stream_class(spark, output)
    restarted_stream.catch_up(str(landing_dir))
    return restarted_stream


def expected_daily_counts(data_dir):
    stats_by_day_and_format = {}
    for row in load(data_dir, "image_files"):
        image_format, width, height = reference_parse_header(row["content"]) or (
            "unreadable",
            0,
            0,
        )
        stats_by_day_and_format.setdefault(
            (row["updated_at"].date(), image_format), []
        ).append((1, len(row["content"]), width * height))
    return [
        (*key, *map(sum, zip(*file_stats)))
        for key, file_stats in stats_by_day_and_format.items()
    ]


@pytest.mark.parametrize(
    ("stream_class", "sql"),
    [
        pytest.param(
            TrainingStatusStream, streams_sql.STREAM_TRAINING_STATUS_SQL, id="status"
        ),
        pytest.param(
            RequestStartStream, streams_sql.STREAM_REQUEST_STARTS_SQL, id="starts"
        ),
        pytest.param(BestStepStream, streams_sql.STREAM_BEST_STEP_SQL, id="best-step"),
        pytest.param(
            LogSessionStream, streams_sql.STREAM_LOG_SESSIONS_SQL, id="sessions"
        ),
        pytest.param(
            ThresholdCountStream,
            streams_sql.STREAM_THRESHOLD_COUNTS_SQL,
            id="thresholds",
        ),
        pytest.param(
            AnnotationPageStream, streams_sql.STREAM_ANNOTATION_PAGES_SQL, id="pages"
        ),
    ],
)
def test_batch_replay_does_not_drop_or_duplicate_rows(
    spark, odd_dir, tmp_path, output, stream_class, sql
):
    columns, expected = run_sql(odd_dir, sql)
    result_df = run_with_crash_and_restart(
        stream_class, spark, odd_dir, tmp_path, output
    ).result()
    assert_same_rows(
        result_df.withColumnRenamed("best_value", "best_map").select(columns), expected
    )


def test_image_ingestion_records_each_upload_once_after_crash(
    spark, odd_dir, tmp_path, output
):
    stream = run_with_crash_and_restart(
        ImageIngestionStream, spark, odd_dir, tmp_path, output
    )
    headers = {
        row["path"]: reference_parse_header(row["content"])
        for row in load(odd_dir, "image_files")
    }
    assert_same_rows(stream.result(), expected_daily_counts(odd_dir))
    images_df = stream.images.read().select("path", "format", "width", "height")
    assert_same_rows(
        images_df, [(path, *header) for path, header in headers.items() if header]
    )
    assert_same_rows(
        stream.quarantine.read().select("path"),
        [(path,) for path in headers if not headers[path]],
    )


def test_backfill_is_idempotent(spark, data_dir, output):
    for _ in range(2):
        assert_same_rows(
            streams.stream_image_intake(spark, data_dir, output),
            expected_daily_counts(data_dir),
        )


@pytest.mark.parametrize(
    "job", [job for name, job in discover_jobs().items() if name.startswith("stream_")]
)
def test_processes_files_appended_between_runs(spark, odd_dir, tmp_path, output, job):
    tables = {name: load(odd_dir, name) for name in SCHEMAS}
    for file_index in range(4):
        for name, rows in tables.items():
            write_landing_file(tmp_path / "growing", name, rows[file_index::4])
        landed_rows = {
            name: [row for i, row in enumerate(rows) if i % 4 <= file_index]
            for name, rows in tables.items()
        }
        snapshot_dir = write_tables(tmp_path / f"after-{file_index}", **landed_rows)
        expected = (
            run_sql(snapshot_dir, get_reference_sql(job))[1]
            if get_reference_sql(job)
            else expected_daily_counts(snapshot_dir)
        )
        assert_same_rows(job(spark, str(tmp_path / "growing"), output), expected)


def test_single_file_is_split_into_batches_without_changing_spark_conf(
    spark, odd_dir, output
):
    original_conf = spark.conf.getAll
    streams.stream_image_intake(spark, odd_dir, output)
    assert len(list(local(output).glob("checkpoint/commits/[0-9]*"))) == 3
    assert spark.conf.getAll == original_conf


def test_in_order_updates_are_aggregated_without_history(
    spark, odd_dir, tmp_path, output, monkeypatch
):
    updates_by_sort_key = {
        (row["ts"], row["seq"]): row for row in load(odd_dir, "status_updates")
    }
    updates = [
        updates_by_sort_key[sort_key] for sort_key in sorted(updates_by_sort_key)
    ]
    stream = TrainingStatusStream(spark, output)
    monkeypatch.setattr(
        stream.history,
        "read",
        lambda matching, read=stream.history.read: read(matching).limit(0),
    )
    for offset in range(0, len(updates), 45):
        write_landing_file(tmp_path, "status_updates", updates[offset : offset + 45])
        stream.catch_up(str(tmp_path))
    assert_same_rows(
        stream.result(),
        fold_training_status(read_table(spark, odd_dir, "status_updates")).collect(),
    )


def test_request_start_lookback_is_exactly_one_day_across_batches(
    spark, tmp_path, output
):
    start = datetime(2025, 1, 2)
    stream = RequestStartStream(spark, output)
    write_landing_file(
        tmp_path,
        "job_requests",
        [
            (hours, "train", "a", 1, start - timedelta(hours=hours))
            for hours in (24, 25)
        ],
    )
    for updates in ([(1, "a", 1, start - timedelta(hours=23))], [(2, "a", 1, start)]):
        write_landing_file(
            tmp_path,
            "status_updates",
            [(*update, TRAINING_STEP, TRAINING_STEP) for update in updates],
        )
        stream.catch_up(str(tmp_path))
    assert_same_rows(
        stream.result().select("run_id", "n_updates", "wait_seconds"),
        [(24, 2, 3600), (25, 1, 7200)],
    )


def test_overwritten_step_can_lower_or_remove_best_value(spark, tmp_path, output):
    def ingest_metrics(log_file, values_by_step):
        events = [
            (1, log_file, step, None, step, ([(MEAN_AP_TAG, value)],))
            for step, value in values_by_step.items()
        ]
        write_landing_file(tmp_path, "metric_events", events)
        stream.catch_up(str(tmp_path))
        return stream.result().select("n_steps", "best_step", "best_value")

    stream = BestStepStream(spark, output)
    assert_same_rows(ingest_metrics("b", {100: 0.5, 200: 0.75}), [(2, 200, 0.75)])
    assert_same_rows(ingest_metrics("c", {200: 0.25}), [(2, 100, 0.5)])
    assert_same_rows(ingest_metrics("d", {100: math.nan, 200: math.nan}), [])


def test_late_event_merges_two_sessions(spark, tmp_path, output):
    start = datetime(2025, 1, 1, 0, 30)
    stream = LogSessionStream(spark, output)
    for hours, expected_session_count in (([0, 2], 2), ([1], 1)):
        write_landing_file(
            tmp_path,
            "metric_events",
            [(1, "log", hour, start + timedelta(hours=hour), hour) for hour in hours],
        )
        stream.catch_up(str(tmp_path))
        assert stream.result().count() == expected_session_count
