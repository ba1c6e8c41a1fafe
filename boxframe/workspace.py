"""Store intermediate data in the cluster's shared directory so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from boxframe.session import is_local
from boxframe.sources.storage import resolve_file_system, qualify_path

_INTERMEDIATE_TABLES: ContextVar[list[str] | None] = ContextVar(
    "intermediate tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="boxframe-"))
        folder = context.getCheckpointDir()
    return qualify_path(spark, folder)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/boxframe/{purpose}-{uuid.uuid4().hex}"


def store(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder``, which must not already exist, and read them back."""
    rows.write.options(compression="zstd").options(**options).parquet(
        folder, partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. Use this for results that several downstream steps read."""
    folder = scratch_folder(rows.sparkSession, purpose)
    stored_df = store(rows, folder)
    if (tracked_folders := _INTERMEDIATE_TABLES.get()) is not None:
        tracked_folders.append(folder)
    return stored_df


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a large table for use only within the ``with`` block, and delete it on exit."""
    folder = scratch_folder(rows.sparkSession, purpose)
    stored_df = store(rows, folder)
    try:
        yield stored_df
    finally:
        fs, path = resolve_file_system(folder)
        fs.delete_dir(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created in the block. Results must be written before then."""
    token = _INTERMEDIATE_TABLES.set(tracked_folders := [])
    try:
        yield
    finally:
        _INTERMEDIATE_TABLES.reset(token)
        for folder in tracked_folders:
            fs, path = resolve_file_system(folder)
            fs.delete_dir(path)
