"""Random flip, crop and colour augmentations for images with ``width``, ``height`` and ``boxes`` columns.

Random values are derived from a hash of the seed and the image's ``key``, so reruns and task retries are
deterministic, and a different seed gives different augmentations. The operators can be chained in any order;
``render_images`` produces the pixels. Crops add a ``window`` (x, y, w, h) and move dropped boxes to ``lost_boxes``.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.formats import pixels
from boxframe.functions.boxes import crop_box_to_window, coverage_ratio, mirror_box
from boxframe.functions.numbers import let, seeded_hash, uniform
from boxframe.operators.columns import expand_struct
from boxframe.operators.rendering import add_edit

IMAGE_KEY = ("path",)
MAX_CROP_ATTEMPTS = 100


class CropConstraints(NamedTuple):
    """Allowed ranges for a crop window's area (as a fraction of the image) and aspect ratio (width / height)."""

    area: tuple[float, float]
    aspect: tuple[float, float]


# Augmentation settings used by the trainers.
MILD_CROP = CropConstraints(area=(0.75, 1.0), aspect=(0.75, 3.0))
SSD_CROP = CropConstraints(area=(0.1, 1.0), aspect=(0.5, 2.0))
SSD_MIN_COVERED = (0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 1.0)
SSD_NO_CROP_PROBABILITY = 0.15
SQUARE_CROP_SCALE_RANGE = (0.6, 1.3)
MAX_HUE_SHIFT = 0.02
COLOR_FACTOR_RANGE = (0.8, 1.25)

_WINDOW_SCHEMA = "STRUCT<x: BIGINT, y: BIGINT, w: BIGINT, h: BIGINT>"


def augment_flip(
    images: DataFrame,
    seed: int,
    probability: float = 0.5,
    key: Sequence[str] = IMAGE_KEY,
) -> DataFrame:
    """Randomly flip images and their boxes horizontally, adding a boolean ``flipped`` column."""
    flagged_df = images.withColumn(
        "flipped", uniform(seeded_hash(seed, *key), "flip") < probability
    )
    boxes = F.when(F.col("flipped"), F.transform("boxes", mirror_box)).otherwise(
        F.col("boxes")
    )
    return add_edit(
        flagged_df.withColumn("boxes", boxes), pixels.flip, when=F.col("flipped")
    )


def augment_crop(
    images: DataFrame,
    seed: int,
    limits: CropConstraints = MILD_CROP,
    key: Sequence[str] = IMAGE_KEY,
) -> DataFrame:
    """Crop to a random window that satisfies ``limits``, falling back to the full image if none is found."""
    return crop_images(
        images,
        F.coalesce(
            _sample_crop_window(seeded_hash(seed, F.lit("crop"), *key), limits),
            _full_image_window(),
        ),
    )


def augment_ssd_crop(
    images: DataFrame, seed: int, key: Sequence[str] = IMAGE_KEY
) -> DataFrame:
    """Apply the SSD random crop (Liu et al., 2016).

    Samples ``min_covered``, then a window that covers at least that fraction of some box. Boxes with lower coverage
    are moved to ``lost_boxes``.
    """
    row_seed = seeded_hash(seed, F.lit("ssd crop"), *key)
    coverage_index = F.floor(
        uniform(row_seed, "min covered", 0, len(SSD_MIN_COVERED))
    ).cast("int")
    with_min_covered_df = images.withColumn(
        "min_covered", F.get(F.lit(list(SSD_MIN_COVERED)), coverage_index)
    )

    def covers_any_box(window: Column) -> Column:
        return F.exists(
            "boxes", lambda box: _box_coverage(box, window) >= F.col("min_covered")
        )

    window = F.when(
        uniform(row_seed, "whole") >= SSD_NO_CROP_PROBABILITY,
        _sample_crop_window(row_seed, SSD_CROP, covers_any_box),
    )
    return crop_images(
        with_min_covered_df,
        F.coalesce(window, _full_image_window()),
        F.col("min_covered"),
    )


def augment_square_crop(
    images: DataFrame,
    seed: int,
    scale_range: tuple[float, float] = SQUARE_CROP_SCALE_RANGE,
    key: Sequence[str] = IMAGE_KEY,
) -> DataFrame:
    """Crop a square centred on a random point inside the image.

    Its side is the image's longer side multiplied by a factor sampled from ``scale_range``.
    """
    row_seed = seeded_hash(seed, F.lit("square crop"), *key)
    side = F.greatest(
        F.rint(
            uniform(row_seed, "scale", *scale_range) * F.greatest("width", "height")
        ),
        F.lit(1),
    )

    def sample_offset(size_col: str) -> Column:
        # An odd side length is centred on a pixel, an even one on the boundary between two pixels.
        min_center = F.least(1 - side % 2, F.col(size_col) - 1)
        return (
            min_center
            + F.floor(uniform(row_seed, size_col) * (F.col(size_col) - min_center))
            - F.floor(side / 2)
        )

    return crop_images(
        images,
        _make_window(sample_offset("width"), sample_offset("height"), side, side),
    )


def augment_color(
    images: DataFrame,
    seed: int,
    max_hue_shift: float = MAX_HUE_SHIFT,
    factor_range: tuple[float, float] = COLOR_FACTOR_RANGE,
    key: Sequence[str] = IMAGE_KEY,
) -> DataFrame:
    """Apply a random ``hue_shift`` (in turns), ``contrast`` factor and ``saturation`` factor, in that order."""
    row_seed = seeded_hash(seed, *key)
    adjustments = {
        "hue_shift": (pixels.shift_hue, (-max_hue_shift, max_hue_shift)),
        "contrast": (pixels.scale_contrast, factor_range),
        "saturation": (pixels.scale_saturation, factor_range),
    }
    for name, (edit, bounds) in adjustments.items():
        images = add_edit(
            images.withColumn(name, uniform(row_seed, name, *bounds)), edit, F.col(name)
        )
    return images


def crop_images(
    images: DataFrame, window: Column, min_covered: Column | float = 0.0
) -> DataFrame:
    """Crop to a window given in pixels, keeping boxes whose coverage is positive and at least ``min_covered``."""
    with_window_df = expand_struct(
        images.drop("window"), F.struct(window.alias("window"))
    )
    window = F.col("window")

    def is_kept(box: Column) -> Column:
        return let(
            _box_coverage(box, window),
            lambda coverage: (coverage > 0) & (coverage >= min_covered),
        ).eqNullSafe(True)

    def crop_box(box: Column) -> Column:
        return crop_box_to_window(box, window, F.col("width"), F.col("height"))

    # Update width and height in a separate projection; otherwise the lambdas would see the new values.
    cropped_df = (
        with_window_df.withColumn(
            "lost_boxes", F.filter("boxes", lambda box: ~is_kept(box))
        )
        .withColumn("boxes", F.transform(F.filter("boxes", is_kept), crop_box))
        .withColumns({"width": window["w"], "height": window["h"]})
    )
    return add_edit(cropped_df, pixels.crop, *(window[name] for name in "xywh"))


def _sample_crop_window(
    row_seed: Column,
    limits: CropConstraints,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the first random window that satisfies ``limits`` and ``predicate`` after rounding to whole pixels.

    The result is null if all ``MAX_CROP_ATTEMPTS`` attempts are rejected.
    """
    width, height = F.col("width"), F.col("height")
    image_area = width.cast("double") * height

    def sample_candidate(attempt_seed: Column) -> Column:
        area = uniform(attempt_seed, "area", *limits.area) * image_area
        aspect = uniform(attempt_seed, "aspect", *limits.aspect)
        w = F.rint(F.sqrt(area * aspect))
        h = F.rint(F.sqrt(area / aspect))
        x = F.floor(uniform(attempt_seed, "x") * (width - w + 1))
        y = F.floor(uniform(attempt_seed, "y") * (height - h + 1))
        return _make_window(x, y, w, h)

    def null_if_invalid(window: Column) -> Column:
        w = window["w"].cast("double")
        h = window["h"].cast("double")
        fits_image = w.between(1, width) & h.between(1, height)
        is_valid = (
            fits_image
            & (w * h / image_area).between(*limits.area)
            & F.try_divide(w, h).between(*limits.aspect)
        )
        return F.when(is_valid & predicate(window) if predicate else is_valid, window)

    def keep_first_valid(acc: Column, attempt: Column) -> Column:
        return F.coalesce(
            acc,
            let(let(F.xxhash64(row_seed, attempt), sample_candidate), null_if_invalid),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_CROP_ATTEMPTS)),
        F.lit(None).cast(_WINDOW_SCHEMA),
        keep_first_valid,
    )


def _make_window(x: Column, y: Column, w: Column, h: Column) -> Column:
    return F.struct(x, y, w, h).cast(_WINDOW_SCHEMA)


def _full_image_window() -> Column:
    return _make_window(F.lit(0), F.lit(0), F.col("width"), F.col("height"))


def _box_coverage(box: Column, window: Column) -> Column:
    return coverage_ratio(box, window, F.col("width"), F.col("height"))
