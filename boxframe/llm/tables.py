"""Corpus table schemas and readers, plus shared helpers for splitting, sampling and joining their rows."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.operators.bloom import bloom_left_join
from boxframe.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

MAX_SAMPLED_GROUPS = 512
_SAMPLE_HASH_RANGE = 1 << 52
_SMALL_FILE_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores. Large tables are not shuffled."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) < n_cores
        and docs.filter(F.col("_metadata.file_size") > _SMALL_FILE_BYTES).isEmpty()
    ):
        return docs.repartition(n_cores, "doc_id")
    return docs


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def row_key() -> Column:
    """Return a hash key of ``doc_id`` and ``text`` that is non-null even when they are null."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_findings(df: DataFrame, key: Column, findings: DataFrame) -> DataFrame:
    """Left-join ``findings``, a materialized table keyed by ``row_key`` that matches a small subset of ``df``.

    Its columns overwrite existing columns of the same name, and are null for unmatched rows.
    """
    key_col = temp_column_name()
    keyed_df = df.withColumn(key_col, key).drop(*findings.drop("row_key").columns)
    return bloom_left_join(
        keyed_df, findings.withColumnRenamed("row_key", key_col), [key_col]
    ).drop(key_col)


def stratified_sample(df: DataFrame, size: int, by: str | None = None) -> DataFrame:
    """Sample about ``size`` distinct rows for each non-null value of ``by``, or all rows of smaller groups.

    Rows are selected by hash, so the sample is independent of partitioning and task retries, and a heavily
    duplicated row appears at most once.
    """
    group = F.col(by) if by else F.lit("all")
    counts = (
        df.filter(group.isNotNull())
        .groupBy(group)
        .count()
        .limit(MAX_SAMPLED_GROUPS + 1)
        .collect()
    )
    if len(counts) > MAX_SAMPLED_GROUPS:
        raise ValueError(f"{by} has more than {MAX_SAMPLED_GROUPS} different values")
    if not counts:
        return df.limit(0)
    fractions = F.create_map(
        *(F.lit(item) for value, count in counts for item in (value, size / count))
    )
    return df.filter(
        F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
        < fractions[group]
    ).distinct()
