"""File I/O on executors, for formats and file names that Spark's built-in data sources do not support."""

import functools
import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.operators.skew import repartition_by_hash
from boxframe.sources.storage import (
    create_file,
    file_exists,
    list_entries,
    open_file,
    qualify_path,
)
from boxframe.tasks import (
    Batches,
    flat_map,
    freeze_imports,
    map_batches,
    iter_batch_rows,
)
from boxframe.workspace import store

INDEX_DIR = "index"

Encoder = Callable[[pa.RecordBatch], Iterable[bytes | None]]


def list_files(spark: SparkSession, pattern: str, **options: str) -> DataFrame:
    """List the ``path`` of each non-empty file in a glob or directory without reading it. Missing paths yield no rows."""
    try:
        return (
            spark.read.format("binaryFile")
            .options(**options)
            .load(pattern)
            .select("path")
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path STRING")


def walk_folder(
    spark: SparkSession, folder: str, fanout_depth: int = 2, with_times: bool = False
) -> DataFrame:
    """Recursively list each file's ``path`` and ``n_bytes``, including the empty and hidden files that Spark skips.

    Listing runs on the executors: subdirectories in the first ``fanout_depth`` levels are distributed across tasks,
    and each task then lists its own recursively. ``with_times`` adds the ``modified`` time in nanoseconds.
    """

    def expand_entry(
        path: str, n_bytes: int | None, modified: int | None, recursive: bool
    ) -> list[tuple]:
        freeze_imports()
        return (
            list_entries(path, recursive)
            if n_bytes is None
            else [(path, n_bytes, modified)]
        )

    root_query = (
        "SELECT :folder AS path, bigint(NULL) AS n_bytes, bigint(NULL) AS modified"
    )
    entries_df = spark.sql(root_query, {"folder": qualify_path(spark, folder)})
    for level in range(fanout_depth + 1):
        expand_fn = functools.partial(expand_entry, recursive=level == fanout_depth)
        level_df = repartition_by_hash(entries_df, "path") if level else entries_df
        entries_df = flat_map(
            level_df,
            expand_fn,
            level_df.columns,
            "path STRING, n_bytes BIGINT, modified BIGINT",
            keep=[],
        )
    files_df = entries_df.where("n_bytes IS NOT NULL")
    return files_df if with_times else files_df.drop("modified")


def read_files(
    files_df: DataFrame,
    parse: Callable[[BinaryIO], Iterable[tuple]],
    output_schema: StructType | str,
) -> DataFrame:
    """Return one row per tuple that ``parse`` yields from each file, along with the file's other columns.

    Files are read from the ``content`` column if it exists, and are otherwise streamed from ``path``.
    """

    def parse_file(source: bytes | str) -> Iterator[tuple]:
        with (
            open_file(source) if isinstance(source, str) else io.BytesIO(source)
        ) as stream:
            yield from parse(stream)

    source_col = "content" if "content" in files_df.columns else "path"
    return flat_map(
        files_df,
        parse_file,
        [source_col],
        output_schema,
        keep=files_df.drop("content").columns,
    )


def find_missing_files(df: DataFrame, folder: str) -> DataFrame:
    """Return the rows whose ``file``, a path relative to ``folder``, does not exist."""

    def emit_if_missing(name: str) -> list[tuple]:
        return [] if file_exists(f"{folder}/{name}") else [(name,)]

    return flat_map(
        df, emit_if_missing, ["file"], "file STRING", keep=df.drop("file").columns
    )


def repartition_and_sort_by_file(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Repartition by ``file`` and sort each file's rows. The sort spills to disk, so files need not fit in memory."""
    return repartition_by_hash(df, "file").sortWithinPartitions("file", *order)


def write_files(
    sorted_df: DataFrame,
    folder: str,
    encode: Encoder,
    keep: Sequence[str] = (),
    header: bytes = b"",
) -> DataFrame:
    """Stream rows, already partitioned and sorted by ``file``, to that path under ``folder``, after a ``header``.

    ``encode`` returns the bytes for each row in a batch, or None for a placeholder row that only creates its file.
    The result lists each file's ``keep`` columns, ``path``, ``n_pieces`` and ``n_bytes``. Writing is lazy: nothing
    is written until the result is evaluated. A retried task rewrites the same files.
    """
    schema = StructType([sorted_df.schema[name] for name in keep])
    schema = schema.add("path", "string").add("n_pieces", "long").add("n_bytes", "long")
    arrow_schema = to_arrow_schema(schema)

    def encode_rows(batches: Batches) -> Iterator[tuple[tuple, bytes | None]]:
        for batch in batches:
            yield from zip(iter_batch_rows(batch, ["file", *keep]), encode(batch))

    def write_partition(batches: Batches) -> Batches:
        freeze_imports()
        written_files = []
        for (name, *keep_values), chunks in groupby(
            encode_rows(batches), key=itemgetter(0)
        ):
            path, n_chunks = f"{folder}/{name}", 0
            with create_file(path) as stream:
                n_bytes = stream.write(header)
                for _, chunk in chunks:
                    if chunk is not None:
                        n_chunks += 1
                        n_bytes += stream.write(chunk)
            written_files.append(
                dict(zip(schema.names, (*keep_values, path, n_chunks, n_bytes)))
            )
        yield pa.RecordBatch.from_pylist(written_files, arrow_schema)

    return map_batches(sorted_df, write_partition, schema)


def write_text_files(
    df: DataFrame,
    folder: str,
    file: Column,
    text: Column,
    order: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Write each row's ``text`` as UTF-8 to its ``file``, sorted by ``order``, and list the files in ``<folder>/index``."""
    folder = qualify_path(df.sparkSession, folder)
    sorted_df = repartition_and_sort_by_file(
        df.select(
            file.alias("file"), *order, *keep, text.cast("binary").alias("piece")
        ),
        order,
    )
    return store(
        write_files(sorted_df, folder, lambda batch: batch["piece"].to_pylist(), keep),
        f"{folder}/{INDEX_DIR}",
    )
