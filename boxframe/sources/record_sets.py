"""Write a manifest and its images as complete sets of TFRecord training shards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.functions import paths
from boxframe.operators.examples import (
    BOX_FEATURES,
    build_examples,
    parse_example_boxes,
)
from boxframe.operators.images import (
    attach_images,
    probe_images,
    attach_images_before_shuffle,
)
from boxframe.operators.screening import fail_on_rejected, flag_invalid_rows
from boxframe.operators.skew import repartition_by_hash
from boxframe.sources.tfrecords import features, read_examples, write_tfrecords
from boxframe.workspace import materialize

IMAGE_METADATA_COLUMNS = ("filename", "height", "width", "format")


def write_image_records(
    plan_df: DataFrame,
    image_files_df: DataFrame | None,
    folder: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Write planned manifest rows as TFRecords. The result lists the shards, which are written when it is evaluated.

    Planning has already been done on metadata-only rows. Images from a table are joined just before the shuffle
    into shards; images in storage are fetched after the shuffle, by the task that writes them.
    """

    def to_examples(images_df: DataFrame) -> DataFrame:
        is_missing = F.isnotnull("place") & F.isnull("format")
        return build_examples(
            fail_on_rejected(
                flag_invalid_rows(
                    probe_images(images_df), image_lost_since_planning=is_missing
                )
            )
        )

    keep_cols = [*group_cols, "split"]
    plan_df = plan_df.select("file", "place", *keep_cols, "path", "boxes")
    if image_files_df is None:
        return write_tfrecords(
            plan_df,
            folder,
            keep_cols,
            complete=lambda df: to_examples(attach_images(df)),
        )
    return write_tfrecords(
        attach_images_before_shuffle(materialize(plan_df, "plan"), image_files_df),
        folder,
        keep_cols,
        complete=to_examples,
    )


def describe_shard_sets(
    shards_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the trainer's input glob ``pattern`` and the shard, record and byte counts for each group and split."""
    pattern = paths.shard_glob(F.regexp_extract("path", paths.SHARD_PATTERN, 1))
    return shards_df.groupBy(*group_cols, "split", pattern.alias("pattern")).agg(
        F.count("*").alias("n_shards"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_bytes").alias("n_bytes"),
    )


def read_image_records(
    shards_df: DataFrame, metadata_cols: Sequence[str] = IMAGE_METADATA_COLUMNS
) -> DataFrame:
    """Read the listed shards into one row per record with its ``boxes``, failing on any corrupt record.

    Spark cannot push column pruning into the Python reader, so request only the ``metadata_cols`` you need.
    """
    files_df = repartition_by_hash(shards_df.drop("n_records", "n_bytes"), "path")
    required_features = features(
        "image/encoded",
        *BOX_FEATURES.values(),
        *(f"image/{name}" for name in metadata_cols),
    )
    return fail_on_rejected(
        parse_example_boxes(read_examples(files_df, required_features))
    ).select(
        *files_df.columns,
        *(F.col(f"image/{name}").alias(name) for name in metadata_cols),
        F.md5("image/encoded").alias("image_md5"),
        F.length("image/encoded").cast("long").alias("image_bytes"),
        "boxes",
    )
