"""Jobs that run one augmentation pass over the training data and write pixels and boxes to the ``images`` table."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.formats.pixels import channel_means, mean_value
from boxframe.functions import paths
from boxframe.functions.boxes import CORNERS, is_valid_box
from boxframe.functions.numbers import list_size
from boxframe.operators import augmentation
from boxframe.operators.annotations import cap_boxes
from boxframe.operators.box_table import filter_split
from boxframe.operators.examples import BOX_FEATURES, parse_example_boxes
from boxframe.operators.images import (
    load_images_with_boxes,
    flag_unreadable,
    probe_images,
)
from boxframe.operators.rendering import Statistics
from boxframe.operators.resizing import resize_to_shape
from boxframe.operators.skew import repartition_by_hash
from boxframe.operators.splits import SEED
from boxframe.plans.images import render_and_store
from boxframe.sources import tfrecords
from boxframe.sources.tables import read_table

TRAINING_SIDE = 640

_WINDOW_COLUMNS = tuple(f"window.{name} AS crop_{name}" for name in "xywh")


def augment_flip(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Horizontally flip a random half of the training images.

    Returns one row per box with its original and new coordinates.
    """
    statistics = Statistics(
        ("left_mean",),
        lambda pixels: (mean_value(pixels[:, : (pixels.shape[1] + 1) // 2]),),
    )
    flipped = render_and_store(
        augmentation.augment_flip(_load_training_images(spark, data_dir), seed),
        statistics,
        output,
    )
    return flipped.withColumn("box", F.explode("boxes")).selectExpr(
        "path",
        "box.original.*",
        "flipped",
        "box.xmin AS new_xmin",
        "box.xmax AS new_xmax",
        "left_mean",
    )


def augment_crop(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Randomly crop each training image to between 75 and 100 percent of its area.

    Returns one row per box with its original and new coordinates.
    """
    cropped = augmentation.augment_crop(_load_training_images(spark, data_dir), seed)
    return _report_cropped_boxes(cropped, output, *_WINDOW_COLUMNS)


def augment_square_crop(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Crop each training image to a random square of 0.6 to 1.3 times its size.

    Returns one row per box with its original and new coordinates.
    """
    cropped = augmentation.augment_square_crop(
        _load_training_images(spark, data_dir), seed
    )
    return _report_cropped_boxes(
        cropped, output, *_WINDOW_COLUMNS[:2], "window.w AS side"
    )


def augment_ssd_crop(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Crop each training image to a window that covers a randomly sampled minimum fraction of a box.

    Returns one row per box with its original and new coordinates.
    """
    cropped = augmentation.augment_ssd_crop(
        _load_training_images(spark, data_dir), seed
    )
    return _report_cropped_boxes(cropped, output, "min_covered", *_WINDOW_COLUMNS)


def augment_color(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Randomly adjust each training image's hue, contrast and saturation."""
    statistics = Statistics(
        ("mean_red", "mean_green", "mean_blue", "sd_green"),
        lambda pixels: (*channel_means(pixels), float(np.std(pixels[..., 1]))),
    )
    boxes = filter_split(read_table(spark, data_dir, "boxes"), "train")
    augmented = augmentation.augment_color(
        load_images_with_boxes(boxes, read_table(spark, data_dir, "image_files")), seed
    )
    return render_and_store(augmented, statistics, output).select(
        "path",
        "width",
        "height",
        "hue_shift",
        "contrast",
        "saturation",
        *statistics.names,
    )


def build_training_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Build one epoch of model inputs from the stored train shards: decode, flip, crop, resize and cap the boxes."""
    shards = read_table(spark, data_dir, "job_files").filter(
        paths.shard_split("path") == "train"
    )
    required_features = tfrecords.features("image/encoded", *BOX_FEATURES.values())
    record_key = ["path", "record_pos"]
    # Repartition because shard sizes are skewed, and shuffling a record is much cheaper than processing its pixels.
    examples = repartition_by_hash(
        tfrecords.read_examples(shards.select("path", "content"), required_features),
        *record_key,
    )
    inputs = (
        parse_example_boxes(examples)
        .withColumnRenamed("image/encoded", "content")
        .withColumn("n_boxes", list_size("boxes"))
        .transform(probe_images)
        .transform(flag_unreadable)
        .transform(augmentation.augment_flip, seed, key=record_key)
        .transform(augmentation.augment_crop, seed, key=record_key)
        .transform(resize_to_shape, TRAINING_SIDE, TRAINING_SIDE)
        .transform(cap_boxes)
    )
    statistics = Statistics(("mean_value",), lambda pixels: (mean_value(pixels),))
    rendered = render_and_store(inputs, statistics, output, deltas=True)
    return rendered.selectExpr(
        *record_key,
        "n_boxes",
        "flipped",
        *_WINDOW_COLUMNS,
        "bigint(size(boxes)) AS n_kept",
        "mean_value",
    )


def _load_training_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training images with their valid boxes. Each box keeps an unmodified copy in its ``original`` field."""
    boxes = filter_split(read_table(spark, data_dir, "boxes"), "train").filter(
        is_valid_box()
    )
    images = load_images_with_boxes(boxes, read_table(spark, data_dir, "image_files"))
    return images.withColumn(
        "boxes", F.transform("boxes", lambda box: box.withField("original", box))
    )


def _report_cropped_boxes(
    cropped: DataFrame, output: str | None, *crop_param_exprs: str
) -> DataFrame:
    rendered = render_and_store(
        cropped,
        Statistics(("crop_mean",), lambda pixels: (mean_value(pixels),)),
        output,
    )
    boxes = rendered.withColumn("n_kept", F.size("boxes")).select(
        "*", F.posexplode(F.concat("boxes", "lost_boxes")).alias("box_no", "box")
    )
    return boxes.withColumn("kept", F.expr("box_no < n_kept")).selectExpr(
        "path",
        "box.original.*",
        "original.*",
        *crop_param_exprs,
        "kept",
        *(f"if(kept, box.{name}, NULL) AS new_{name}" for name in CORNERS),
        "crop_mean",
    )
