"""Read and write manifest and tag map CSV files, and parse CSV content stored in a table column."""

import csv
import io
import itertools
import re
import sys
from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from boxframe.functions import paths
from boxframe.functions.text import csv_fields, split_csv_records, null_to_empty
from boxframe.operators.packing import PACKED_COLUMNS
from boxframe.operators.skew import repartition_by_hash, repartition_with_salt
from boxframe.operators.splits import SPLITS
from boxframe.sources.files import read_files, walk_folder, write_files
from boxframe.sources.storage import create_file, file_exists, list_names, qualify_path

PAGE_SIZE = 200
# Maps each tag map CSV header name to its tag dictionary column.
TAG_MAP_COLUMNS = {"id": "tag_id", "labelMapId": "label_map_id", "name": "name"}

_PAGES_PER_TASK = 50
_SPLIT_ROWS_PER_TASK = 250_000
# Marker file for folders written by this module, whose files are known to be uncompressed and well formed.
_MARKER = "_RFC4180"
# Use RFC 4180 instead of Spark's defaults: quotes are doubled; backslashes and surrounding whitespace are literal.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def parse_csv_files(
    files: DataFrame, columns: Sequence[str], by_header: bool
) -> DataFrame:
    """Parse the CSV in each row's ``content`` into data rows of strings; missing and empty fields become ''.

    ``columns`` are matched against each file's header if ``by_header`` is set, and otherwise by position. ``path``
    is renamed to ``file``, and ``row_pos`` is the zero-based data row index. Each file is split into records in one
    task, then repartitioned so that field parsing runs in parallel even for a single large file.
    """
    files = files.withColumnRenamed("path", "file")
    passthrough_cols = files.drop("content").columns
    header = csv_fields(F.get("records", 0)) if by_header else F.lit(list(columns))
    column_indices = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in columns)
    )
    records = (
        files.select(
            *passthrough_cols, split_csv_records(F.col("content")).alias("records")
        )
        .select(*passthrough_cols, "records", header.alias("header"))
        .select(*passthrough_cols, "records", column_indices.alias("places"))
        .select(
            *passthrough_cols,
            "places",
            F.posexplode(F.slice("records", 2, F.size("records"))).alias(
                "row_pos", "record"
            ),
        )
    )
    rows = repartition_by_hash(records, "file", "row_pos").withColumn(
        "fields", csv_fields(F.col("record"))
    )
    fields = [
        null_to_empty(F.get("fields", F.col("places")[index])).alias(name)
        for index, name in enumerate(columns)
    ]
    return rows.select(*passthrough_cols, "row_pos", *fields)


def parse_manifest_pages(job_files: DataFrame) -> DataFrame:
    """Parse the manifest pages of all runs. Columns are matched by header, so they may be in any order."""
    pages = job_files.filter(F.col("path").rlike(paths.MANIFEST_PAGE_PATTERN)).select(
        "run_id", "path", "content"
    )
    return parse_csv_files(pages, PACKED_COLUMNS, by_header=True)


def parse_split_files(job_files: DataFrame) -> DataFrame:
    """Parse the train, val and test files of all runs, deriving ``split`` from the file name."""
    split = F.regexp_extract("path", paths.SPLIT_FILE_PATTERN, 1).alias("split")
    files = job_files.filter(F.col("path").rlike(paths.SPLIT_FILE_PATTERN)).select(
        "run_id", split, "path", "content"
    )
    return parse_csv_files(files, PACKED_COLUMNS, by_header=False)


def parse_partition_schema(partitions: str) -> StructType:
    return StructType.fromDDL(partitions) if partitions else StructType()


def filter_managed_folders(*folders: str | None) -> list[str]:
    """Return the folders that were written by this module, identified by their marker file."""
    return [
        folder for folder in folders if folder and file_exists(f"{folder}/{_MARKER}")
    ]


def scan_csv(
    spark: SparkSession, folder: str, columns: Sequence[str], partitions: str = ""
) -> DataFrame:
    """Read a folder of CSV files as strings, matching columns by position; ``partitions`` is the partition schema DDL.

    The schema is never inferred, since inference would turn the ID 3 into 3.0 or the name 007 into 7.
    """
    fields = [StructField(name, StringType()) for name in columns]
    schema = StructType(fields + parse_partition_schema(partitions).fields)
    if partitions and filter_managed_folders(qualify_path(spark, folder)):
        return _scan_managed_csv(
            spark,
            qualify_path(spark, folder),
            columns,
            parse_partition_schema(partitions),
        ).fillna("")
    return spark.read.schema(schema).csv(folder, multiLine=True, **_DIALECT).fillna("")


def scan_manifest_csv(
    spark: SparkSession, folder: str, partitions: str = ""
) -> DataFrame:
    return scan_csv(spark, folder, PACKED_COLUMNS, partitions)


def scan_split_csv(spark: SparkSession, folder: str, partitions: str = "") -> DataFrame:
    return scan_manifest_csv(spark, folder, f"{partitions}, split STRING".lstrip(", "))


def scan_tag_maps(spark: SparkSession, folder: str, partitions: str = "") -> DataFrame:
    """Read the tag maps under a folder. Each file is read by a single task, so ``pos`` preserves its row order."""
    tags = scan_csv(
        spark, folder, list(TAG_MAP_COLUMNS), partitions
    ).withColumnsRenamed(TAG_MAP_COLUMNS)
    class_id = F.col("label_map_id").try_cast("long")
    return tags.withColumns(
        {"label_map_id": class_id, "pos": F.monotonically_increasing_id()}
    )


def write_manifest_pages(
    packed: DataFrame, folder: str, by: Sequence[str] = (), page_size: int = PAGE_SIZE
) -> None:
    """Write the manifest partitioned by the ``by`` columns, with at most ``page_size`` rows per file."""
    rows = packed.select(*by, *PACKED_COLUMNS)
    if not by:
        rows.write.option("maxRecordsPerFile", page_size).csv(
            folder, emptyValue="", **_DIALECT
        )
        return
    row_index = (
        F.row_number().over(Window.partitionBy(*by, "_part").orderBy(*PACKED_COLUMNS))
        - 1
    )
    paged = repartition_with_salt(
        rows, by, _PAGES_PER_TASK * page_size, "_part"
    ).withColumn("_page", F.floor(row_index / page_size))
    _write_csv(
        paged,
        folder,
        by,
        PACKED_COLUMNS,
        F.format_string("part-%05d-%05d.csv", "_part", "_page"),
    )


def write_split_csv(packed: DataFrame, folder: str, by: Sequence[str] = ()) -> None:
    """Write each group's train, val and test rows to ``split=<name>`` partitions. Empty splits get a header-only file."""
    partition_cols = [*by, "split"]
    salted = repartition_with_salt(
        packed, partition_cols, _SPLIT_ROWS_PER_TASK, "_part"
    )
    _write_csv(
        salted,
        folder,
        partition_cols,
        PACKED_COLUMNS,
        F.format_string("part-%05d.csv", "_part"),
    )
    missing_splits = F.array_except(F.lit(list(SPLITS)), F.collect_set("split"))
    empty_partitions = (
        packed.groupBy(*by)
        .agg(missing_splits.alias("splits"))
        .withColumn("split", F.explode("splits"))
    )
    files = empty_partitions.select(
        F.concat(paths.partition_path(partition_cols), F.lit("/part-00000.csv")).alias(
            "file"
        )
    )
    header = _encode_header(PACKED_COLUMNS)
    write_files(
        files,
        qualify_path(packed.sparkSession, folder),
        lambda batch: [header] * len(batch),
    ).count()


def write_tag_map(tags: DataFrame, folder: str, by: Sequence[str]) -> None:
    """Write each tag dictionary as one file, ordered by ``pos`` because the last entry for a duplicate ID wins."""
    columns = [F.col(source).alias(name) for name, source in TAG_MAP_COLUMNS.items()]
    entries = repartition_by_hash(tags, *by).select(*by, "pos", *columns)
    _write_csv(
        entries,
        folder,
        by,
        list(TAG_MAP_COLUMNS),
        F.lit("part-00000.csv"),
        order=["pos"],
    )


def _scan_managed_csv(
    spark: SparkSession, folder: str, columns: Sequence[str], by: StructType
) -> DataFrame:
    """List and stream the files on the executors, to avoid collecting all partition folders on the driver."""
    n_columns = len(columns)

    def parse_records(stream: BinaryIO) -> Iterator[list[str]]:
        csv.field_size_limit(sys.maxsize)
        records = csv.reader(io.TextIOWrapper(stream, "utf-8", "replace", newline=""))
        for record in itertools.islice(filter(None, records), 1, None):
            yield record[:n_columns] + [""] * (n_columns - len(record))

    def extract_partition_value(field: StructField) -> Column:
        escaped = F.regexp_extract("name", f"/{re.escape(field.name)}=([^/]*)/", 1)
        return (
            paths.unescape_partition_value(escaped)
            .cast(field.dataType)
            .alias(field.name)
        )

    files = walk_folder(spark, folder).withColumn(
        "name", F.substr("path", F.lit(len(folder) + 1))
    )
    files = repartition_by_hash(
        files.filter(~F.col("name").rlike(r"/\.|/_[^/=]*(/|\z)")), "path"
    )
    column_renames = {f"_field_{index}": name for index, name in enumerate(columns)}
    rows = read_files(
        files.select("path", *map(extract_partition_value, by)),
        parse_records,
        ", ".join(f"{name} STRING" for name in column_renames),
    )
    return rows.select(*column_renames, *by.names).withColumnsRenamed(column_renames)


def _encode_header(columns: Sequence[str]) -> bytes:
    return ",".join(columns).encode() + b"\n"


def _write_csv(
    df: DataFrame,
    folder: str,
    by: Sequence[str],
    columns: Sequence[str],
    name: Column,
    order: Sequence[str] = (),
) -> None:
    """Write each row to the file ``name`` in its group's folder. All rows of a file must be in one Spark partition.

    The directory layout and CSV format match Spark's partitioned writer. That writer stages every folder per task
    and then moves them one at a time, which takes far longer than the write itself when there are many small groups.
    """
    folder = qualify_path(df.sparkSession, folder)
    if list_names(folder):
        raise FileExistsError(f"{folder} already holds files")
    line = F.concat(
        F.to_csv(F.struct(*columns), {**_DIALECT, "header": False, "emptyValue": ""}),
        F.lit("\n"),
    )
    file_path = F.concat_ws("/", *([paths.partition_path(by)] if by else []), name)
    lines = df.select(
        file_path.alias("file"), *order, line.cast("binary").alias("line")
    )
    sorted_lines = lines.sortWithinPartitions("file", *order)
    written_files = write_files(
        sorted_lines,
        folder,
        lambda batch: batch["line"].to_pylist(),
        header=_encode_header(columns),
    )
    written_files.write.format("noop").mode("append").save()
    for marker in (_MARKER, "_SUCCESS"):
        with create_file(f"{folder}/{marker}"):
            pass
