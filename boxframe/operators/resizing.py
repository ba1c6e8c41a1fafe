"""Resize images with ``width``, ``height`` and ``boxes`` columns. Pixel changes are deferred to ``render_images``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.formats import pixels
from boxframe.functions.boxes import scale_box
from boxframe.operators.rendering import add_edit


def resize_to_shape(
    images: DataFrame, width: Column | int, height: Column | int
) -> DataFrame:
    """Resize without preserving the aspect ratio. Boxes use normalized coordinates, so they are unchanged."""
    resized = images.withColumns(
        {"width": F.lit(width).cast("long"), "height": F.lit(height).cast("long")}
    )
    return add_edit(resized, pixels.resize, F.col("width"), F.col("height"))


def resize_to_range(images: DataFrame, short_side: int, long_side: int) -> DataFrame:
    """Scale the shorter side to ``short_side``, preserving the aspect ratio and capping the longer at ``long_side``."""
    shorter = F.least("width", "height")
    longer = F.greatest("width", "height")

    def scale_side(side: Column) -> Column:
        # Multiply before dividing so that .5 values stay exact and correctly round half to even.
        unrounded = F.least(side * short_side / shorter, side * long_side / longer)
        return F.when(unrounded < 1, 1).otherwise(F.rint(unrounded))

    return resize_to_shape(
        images, scale_side(F.col("width")), scale_side(F.col("height"))
    )


def pad_to_square(images: DataFrame, image_size: int) -> DataFrame:
    """Pad each image to a square with black on the right and bottom, and rescale its boxes to match."""
    boxes = F.transform(
        "boxes",
        lambda box: scale_box(
            box, F.col("width") / image_size, F.col("height") / image_size
        ),
    )
    padded = images.withColumn("boxes", boxes).withColumns(
        dict.fromkeys(("width", "height"), F.lit(image_size).cast("long"))
    )
    return add_edit(padded, pixels.crop, 0, 0, image_size, image_size)
