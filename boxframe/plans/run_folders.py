"""Jobs that read training shards and event logs directly from storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions import paths
from boxframe.functions.numbers import list_size
from boxframe.operators.examples import BOX_FEATURES
from boxframe.operators.screening import REASON_COLUMN
from boxframe.operators.skew import repartition_by_hash, repartition_small_scan
from boxframe.sources import tfrecords
from boxframe.sources.event_logs import read_events
from boxframe.sources.files import walk_folder, write_files
from boxframe.sources.job_output import JobOutput, job_output, resolve_input_path
from boxframe.sources.tables import RUN_KEY, read_table

_COUNT_COLUMNS = ("n_records", "n_boxes", "n_events", "n_scalars")


def inspect_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize the shards and event logs in each subfolder of ``data_dir``, and report corrupt files.

    ``data_dir`` can be any folder, such as trainer or record build output. A missing folder returns no rows.
    """
    files_df = walk_folder(spark, resolve_input_path(spark, data_dir))
    with job_output(spark, output) as out:
        return _inspect_files(
            out,
            files_df.withColumn("folder", F.regexp_replace("path", "/[^/]*\\z", "")),
            ["folder"],
        )


def inspect_run_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ``job_files`` as files under ``runs``, then summarize each run's folder using only those files."""
    # Replace each file's parent directories with a hash, since an object key may not be a valid path.
    filename = F.regexp_replace(paths.basename("path"), r"\A\.{0,2}\z", "unnamed")
    relative_path = paths.group_file_path(
        RUN_KEY, F.concat_ws("/", F.md5("path"), filename)
    )
    files_df = repartition_small_scan(read_table(spark, data_dir, "job_files")).select(
        relative_path.alias("file"), "content"
    )
    with job_output(spark, output) as out:
        runs_dir = out.path("runs")
        write_files(
            files_df, runs_dir, lambda batch: batch["content"].to_pylist()
        ).count()
        run_id = F.regexp_extract(
            F.substr("path", F.lit(len(runs_dir) + 1)), r"\A/run_id=(-?[0-9]+)/", 1
        )
        return _inspect_files(
            out,
            walk_folder(spark, runs_dir).withColumn("run_id", run_id.cast("long")),
            RUN_KEY,
        )


def _inspect_files(
    out: JobOutput, files_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate file, record and event counts by ``group_cols``.

    Each file is read by a single task up to its first corrupt record, and reduced to one row before any shuffle.
    """
    files_df = out.table("files", files_df)
    is_shard = F.col("path").endswith(paths.SHARD_SUFFIX)
    is_log = ~is_shard & paths.basename("path").startswith(paths.EVENT_LOG_PREFIX)
    shards_df, logs_df = (
        repartition_by_hash(
            files_df.filter(condition).select(*group_cols, "path"), "path"
        )
        for condition in (is_shard, is_log)
    )

    valid_flag = F.isnull(REASON_COLUMN).cast("long")
    xmin_col = BOX_FEATURES["xmin"]
    examples_df = tfrecords.read_examples(shards_df, tfrecords.features(xmin_col))
    examples_df = examples_df.withColumns(
        {"n_records": valid_flag, "n_boxes": list_size(xmin_col)}
    )
    scalars = F.array_compact("summary.value.simple_value")
    events_df = read_events(logs_df).withColumnRenamed("file", "path")
    events_df = events_df.withColumns(
        {"n_events": valid_flag, "n_scalars": list_size(scalars)}
    )
    agg_exprs = [
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
        F.max("last_step").alias("last_step"),
    ]
    records_df = examples_df.unionByName(
        events_df.withColumnRenamed("step", "last_step"), allowMissingColumns=True
    )
    corruption_reason = F.max(
        F.nullif(REASON_COLUMN, F.lit(tfrecords.MALFORMED_RECORD_REASON))
    ).alias("damage")
    file_stats_df = out.table(
        "contents",
        records_df.groupBy(*group_cols, "path").agg(corruption_reason, *agg_exprs),
    )
    out.report("damaged_files", file_stats_df.filter(F.isnotnull("damage")))

    listing_df = files_df.withColumns({"is_shard": is_shard, "is_log": is_log})
    return (
        listing_df.unionByName(file_stats_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.count("n_bytes").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
            F.count_if("is_shard").alias("n_shards"),
            F.count_if("is_log").alias("n_logs"),
            F.count("damage").alias("n_damaged"),
            *agg_exprs,
        )
    )
