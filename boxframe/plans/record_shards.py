"""Jobs that read the training shards in run folders. A corrupt shard is read up to its first corrupt record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions import paths
from boxframe.functions.numbers import list_size
from boxframe.functions.text import join_list
from boxframe.operators.examples import BOX_FEATURES, parse_example_boxes
from boxframe.operators.skew import repartition_small_scan
from boxframe.sources import tfrecords
from boxframe.sources.job_output import job_output
from boxframe.sources.tables import read_table
from boxframe.workspace import materialize


def inspect_record_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each shard, flag corruption, and show the first record as JSON."""
    return tfrecords.inspect_records(_read_shard_files(spark, data_dir))


def scan_record_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per record, with its image replaced by an MD5 hash. Report corrupt records and their positions."""
    records_df = tfrecords.read_examples(_read_shard_files(spark, data_dir)).select(
        "path",
        "record_pos",
        *(
            F.col(f"image/{name}").alias(name)
            for name in ("filename", "source_id", "format", "height", "width")
        ),
        F.md5("image/encoded").alias("image_md5"),
        list_size(BOX_FEATURES["xmin"]).alias("n_boxes"),
        join_list(F.col(BOX_FEATURES["label"])).alias("labels"),
        join_list(F.col(BOX_FEATURES["label_id"])).alias("label_ids"),
        "reason",
    )
    with job_output(spark, output) as out:
        return out.quarantine("records", materialize(records_df, "records"))


def records_to_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract a flat ``boxes`` table from the shards, for use as evaluation ground truth or as input to a rebuild."""
    shards_df = (
        _read_shard_files(spark, data_dir)
        .withColumn("split", paths.shard_split("path"))
        .filter(F.isnotnull("split"))
    )
    examples_df = tfrecords.read_examples(
        shards_df, tfrecords.features("image/filename", *BOX_FEATURES.values())
    )
    with job_output(spark, output) as out:
        records_df = out.quarantine(
            "records", materialize(parse_example_boxes(examples_df), "records")
        )
        boxes_df = records_df.select("*", F.posexplode("boxes")).selectExpr(
            "path",
            "record_pos",
            "bigint(pos) AS box_no",
            "run_id",
            "split",
            "`image/filename` AS filename",
            "col.*",
        )
        return out.table("boxes", boxes_df)


def check_shard_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each split's shard pattern matches exactly one complete set of shards."""
    files_df = read_table(spark, data_dir, "job_files").filter(
        F.col("path").endswith(paths.SHARD_SUFFIX)
    )
    return tfrecords.validate_shard_sets(
        files_df.select("path", F.length("content").alias("n_bytes"))
    )


def _read_shard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = read_table(spark, data_dir, "job_files").select(
        "path", "run_id", "content"
    )
    return repartition_small_scan(
        files_df.filter(F.col("path").endswith(paths.SHARD_SUFFIX))
    )
