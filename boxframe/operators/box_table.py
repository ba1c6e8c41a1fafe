"""Operators for the flat box table: one row per annotated box, with the dataset split in the ``type`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.functions.boxes import CORNERS, has_finite_corners, is_valid_box
from boxframe.operators.labels import join_label_names
from boxframe.operators.screening import flag_invalid_rows

TABLE_SPLITS = ("train", "validation", "test")
IMAGE_SPLIT_KEY = ("path", "type")


def filter_split(boxes: DataFrame, split: str) -> DataFrame:
    """Keep rows whose ``type`` exactly matches the upper-cased split name."""
    return boxes.filter(F.col("type") == split.upper())


def has_invalid_split() -> Column:
    return ~F.col("type").isin([name.upper() for name in TABLE_SPLITS]).eqNullSafe(True)


def flag_incomplete_boxes(boxes: DataFrame) -> DataFrame:
    """Set ``reason`` on rows with a null path, type or label, or a missing or non-finite coordinate."""
    return flag_invalid_rows(
        boxes,
        no_path=F.isnull("path"),
        no_type=F.isnull("type"),
        no_label=F.isnull("label"),
        bad_number=~has_finite_corners(),
    )


def validate_training_boxes(boxes: DataFrame, label_map: DataFrame) -> DataFrame:
    """Add ``label_id`` and set ``reason`` on rows that a trainer would reject or that would corrupt training."""
    return flag_invalid_rows(
        join_label_names(boxes, label_map),
        no_path=F.isnull("path"),
        bad_type=has_invalid_split(),
        unknown_label=F.isnull("label_id"),
        bad_number=~has_finite_corners(),
        inverted=F.expr("xmin > xmax OR ymin > ymax"),
        flat=F.expr("xmin = xmax OR ymin = ymax"),
        out_of_range=~is_valid_box(),
    )


def group_boxes(
    boxes: DataFrame,
    by: Sequence[str] = IMAGE_SPLIT_KEY,
    fields: Sequence[str] = ("label", *CORNERS),
) -> DataFrame:
    """Aggregate to one row per image, with a ``boxes`` array sorted by ``fields``.

    Each box is collected as a single struct, because separate label and coordinate arrays could become misaligned.
    """
    return boxes.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("boxes")
    )


def merge_box_load(
    load_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build manifest rows from a load of boxes, merging in the images' existing manifest rows.

    Boxes are deduplicated and load times reduce to a min and max, so the merge is idempotent and order-independent.
    """
    # Adding zero normalizes -0.0 to 0.0, which collect_set would otherwise treat as distinct inside a struct.
    box = F.struct("label", *((F.col(name) + 0.0).alias(name) for name in CORNERS))
    timestamp_cols = ("first_loaded_at", "last_loaded_at")
    boxes_df = load_df.select(
        *IMAGE_SPLIT_KEY,
        box.alias("box"),
        *(F.col("loaded_at").alias(name) for name in timestamp_cols)
    )
    if existing_df is not None:
        boxes_df = boxes_df.unionByName(
            existing_df.select(
                *IMAGE_SPLIT_KEY, F.explode("boxes").alias("box"), *timestamp_cols
            )
        )
    return boxes_df.groupBy(*IMAGE_SPLIT_KEY).agg(
        F.sort_array(F.collect_set("box")).alias("boxes"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
