"""Backfill a streaming job by replaying stored tables in multiple micro-batches."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.sources.tables import read_table, table_path
from boxframe.streaming.runner import FILES_PER_BATCH, StreamJob, stream_table


def backfill(job: StreamJob, data_dir: str, n_chunks: int = 3) -> DataFrame:
    """Run the job over its input tables and return its result. Subsequent calls process only new files.

    A file cannot span micro-batches, so each new file is first copied to the job's landing directory as ``n_chunks``
    files. The copy is itself a streaming query, whose checkpoint tracks the processed files. For tables that are
    too large to copy, use ``StreamJob.catch_up``, which reads them in place.
    """
    landing_dir = f"{job.folder}/landing"
    for name in job.inputs:
        source_df = stream_table(job.spark, data_dir, name)
        chunk_id = F.pmod(F.xxhash64(*source_df.columns), F.lit(n_chunks))
        chunked_df = functools.reduce(
            lambda acc, df: acc.union(df),
            (source_df.filter(chunk_id == i) for i in range(n_chunks)),
        )
        writer = chunked_df.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{job.folder}/copied/{name}"
        )
        writer.start(table_path(landing_dir, name), "parquet").awaitTermination()
    n_files = min(
        len(read_table(job.spark, data_dir, name).inputFiles()) for name in job.inputs
    )
    job.catch_up(landing_dir, min(max(n_files, 1), FILES_PER_BATCH))
    return job.result()
