"""Conversion between manifest rows and the twelve features of a TFRecord training example."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.functions.numbers import lengths_differ
from boxframe.functions.paths import basename
from boxframe.operators.screening import flag_invalid_rows
from boxframe.sources.tfrecords import EXAMPLE_SCHEMA

# Maps each box field to the list feature that stores it.
BOX_FEATURES = {
    "label": "image/object/class/text",
    "label_id": "image/object/class/label",
    "xmin": "image/object/bbox/xmin",
    "ymin": "image/object/bbox/ymin",
    "xmax": "image/object/bbox/xmax",
    "ymax": "image/object/bbox/ymax",
}


def build_examples(images: DataFrame) -> DataFrame:
    """Add feature columns to probed images with ``boxes``. Image bytes are unchanged; coordinates become float32."""
    list_features = {
        name: F.col("boxes")[field].cast(EXAMPLE_SCHEMA[name].dataType)
        for field, name in BOX_FEATURES.items()
    }
    return images.withColumns(
        {
            "image/height": F.col("height"),
            "image/width": F.col("width"),
            "image/filename": basename("path"),
            "image/source_id": basename("path"),
            "image/encoded": F.col("content"),
            "image/format": F.col("format"),
            **list_features,
        }
    )


def parse_example_boxes(examples: DataFrame) -> DataFrame:
    """Zip each example's six list features into ``boxes``, setting ``reason`` if their lengths differ."""
    boxes = F.arrays_zip(
        *(F.col(name).alias(field) for field, name in BOX_FEATURES.items())
    )
    flagged_df = flag_invalid_rows(
        examples, uneven_lists=lengths_differ(*BOX_FEATURES.values())
    )
    return flagged_df.withColumn("boxes", boxes).drop(*BOX_FEATURES.values())
