import gc
import weakref
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boxframe.operators.screening import fail_on_rejected, flag_invalid_rows
from boxframe.sources import editions
from boxframe.sources.files import walk_folder, write_files
from boxframe.sources.job_output import get_current_output_path, job_output
from boxframe.sources.storage import create_file, file_exists, list_names, qualify_path
from boxframe.sources.stored_tables import AppendTable, UpsertTable
from boxframe.tasks import OUTPUT_BATCH_BYTES, flat_map, iter_batch_rows
from boxframe.workspace import materialize, get_shared_folder, temporary_tables
from tests.support.tables import assert_same_rows, read_output_rows


def test_gc_in_write_tasks_collects_cycles_without_scanning_imports(spark, tmp_path):
    def report_gc_state(batch):
        class Cycle:
            pass

        cycle = Cycle()
        cycle.itself, cycle_ref = cycle, weakref.ref(cycle)
        del cycle
        gc.collect()
        module_dict = vars(pa)
        imports_scanned = any(obj is module_dict for obj in gc.get_objects())
        return [
            f"imports visited: {imports_scanned}, garbage left: {cycle_ref() is not None}".encode()
        ]

    write_files(
        spark.sql("SELECT 'state' AS file"), str(tmp_path), report_gc_state
    ).collect()
    assert (
        tmp_path / "state"
    ).read_text() == "imports visited: False, garbage left: False"


def test_null_empty_and_duplicate_chunks_are_written_and_listed(spark, tmp_path):
    rows = [("a", None), ("b", b""), ("c/d", b"x"), ("c/d", None), ("c/d", b"x")]
    chunks_df = spark.createDataFrame(rows, "file STRING, piece BINARY").coalesce(1)
    for df in (chunks_df.filter("file IS NULL"), chunks_df):
        write_files(
            df, str(tmp_path), lambda batch: batch["piece"].to_pylist()
        ).collect()
    expected = [
        (f"file:{tmp_path}/{name}", size)
        for name, size in [("a", 0), ("b", 0), ("c/d", 2)]
    ]
    assert_same_rows(walk_folder(spark, str(tmp_path)), expected)


def test_rerun_overwrites_output_only_on_success(spark, output):
    def run_job(n_rows, report_expr):
        with job_output(spark, output) as writer:
            writer.table(
                "numbers",
                writer.quarantine(
                    "numbers",
                    flag_invalid_rows(spark.range(n_rows), odd=F.col("id") % 2 == 1),
                ),
            )
            writer.report(
                "summary", spark.range(1).selectExpr(f"{report_expr} AS value")
            )

    assert get_current_output_path(spark, output) is None
    run_job(10, "id")
    run_job(4, "id")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_job(6, "1 / id")
    assert_same_rows(read_output_rows(spark, output, "numbers"), [(0,), (2,)])
    assert_same_rows(
        read_output_rows(spark, output, "quarantine/numbers"), [(1, "odd"), (3, "odd")]
    )


def test_second_concurrent_run_to_commit_fails(spark, output):
    with pytest.raises(FileExistsError), job_output(spark, output), job_output(
        spark, output
    ) as first_to_commit:
        pass
    assert get_current_output_path(spark, output) == first_to_commit.folder


def test_create_file_is_atomic(tmp_path):
    with pytest.raises(InterruptedError), create_file(
        f"file:{tmp_path}/shard"
    ) as stream:
        stream.write(b"half")
        assert list_names(str(tmp_path)) == []
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []


def test_concurrent_writes_to_same_file_do_not_interleave(tmp_path):
    with create_file(f"{tmp_path}/shard") as first, create_file(
        f"{tmp_path}/shard"
    ) as second:
        for stream in (first, second, first, second):
            stream.write(b"ab")
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"abab"]


def test_qualify_path_preserves_uri_scheme(spark):
    assert qualify_path(spark, "gs://made-up/a b/") == "gs://made-up/a b"
    assert qualify_path(spark, "/a/b%20") == "file:/a/b%20"


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3), "x").inputFiles()
    )


def test_temporary_tables_deletes_only_intermediate_tables_created_in_scope(
    spark, output
):
    outer_df = materialize(spark.range(3), "x")
    with temporary_tables(), job_output(spark, output) as writer:
        inner_df = materialize(outer_df, "x")
        result_df = writer.table("result", inner_df)
    assert not any(map(file_exists, inner_df.inputFiles()))
    assert outer_df.count() == result_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_fail_on_rejected_raises_for_invalid_rows(spark):
    flagged_df = flag_invalid_rows(
        flag_invalid_rows(spark.range(5), too_large=F.col("id") > 3),
        also_large=F.col("id") > 3,
    )
    assert fail_on_rejected(flagged_df.limit(4)).count() == 4
    with pytest.raises(Exception, match="too_large"):
        fail_on_rejected(flagged_df).collect()


def test_compaction_preserves_upserts(spark, output):
    table = UpsertTable(spark, output, ["key"], precedence=["rank"], group=["key"])
    expected = {}
    table.parts_per_merge = 2
    for batch_id in range(7):
        batch_df = spark.sql(
            f"SELECT nullif((id + {batch_id}) % 6, 5) key, {batch_id % 3} rank, {batch_id} n FROM range(4)"
        )
        for key, *values in table.upsert(batch_df).collect():
            expected[key] = max(expected.get(key, values), values)
    assert [
        part["n_batches"] for part in editions.read_latest_commit(table.folder)["parts"]
    ] == [4, 2, 1]
    assert_same_rows(table.read(), [(key, *values) for key, values in expected.items()])
    for table.max_listed_groups in (1, 2):
        assert_same_rows(
            table.read(spark.range(2).toDF("key")),
            [(key, *expected[key]) for key in (0, 1)],
        )


def test_append_is_idempotent_per_batch_id(spark, output):
    table = AppendTable(spark, output)
    for batch_id in (0, 1, 1):
        assert table.append(spark.range(2), batch_id).count() == 2
    assert table.read().count() == 4
    with pytest.raises(ValueError, match="ahead"):
        table.append(spark.range(2), 0)


def test_iter_batch_rows_matches_to_pylist():
    columns = {
        "number": [2**62 + 1, None, 3, 4],
        "text": ["é", "", None, "x"],
        "lists": [[{"a": 0.5, "b": [b"x"]}], None, [None, {"a": None, "b": []}], []],
        "nothing": pa.nulls(4, pa.list_(pa.string())),
    }
    for batch in (pa.record_batch(columns).slice(start) for start in range(5)):
        assert list(iter_batch_rows(batch, batch.schema.names)) == [
            tuple(row.values()) for row in batch.to_pylist()
        ]


def test_flat_map_output_for_one_row_can_exceed_batch_size(spark):
    blob_size = OUTPUT_BATCH_BYTES // 2
    blobs_df = flat_map(
        spark.range(4).coalesce(1),
        lambda n: [(bytes(blob_size),)] * n,
        ["id"],
        "blob BINARY",
        keep=["id"],
    )
    assert_same_rows(
        blobs_df.select("id", F.length("blob")),
        [(n, blob_size) for n in range(4) for _ in range(n)],
    )
