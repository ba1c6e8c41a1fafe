"""Deferred image transforms, applied in a single pass.

Resize and augmentation operators compute sizes, random values and boxes as Spark expressions, and only record the
pixel transforms in the ``edits`` column. ``render_images`` then decodes each image once and applies all its
transforms, so decoded pixels are never shuffled or passed between stages.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from boxframe.formats.exact_pixels import pack, resize_exact, unpack_image
from boxframe.formats.pixels import (
    TRANSFORMS,
    decode_deltas,
    resize,
    to_deltas,
    normalize_pixels,
    to_whole_values,
)
from boxframe.operators.decoding import MAX_PIXELS, as_pixels, decode_images
from boxframe.operators.screening import REASON_COLUMN
from boxframe.tasks import Batches, flat_map, map_batches

SERVING_SIDE = 224

Model = Callable[[np.ndarray], np.ndarray]
ModelLoader = Callable[[], Model]


class Statistics(NamedTuple):
    """Statistics to compute for each processed image while its pixels are in memory."""

    names: tuple[str, ...]
    measure: Callable[[np.ndarray], tuple[float, ...]]


NO_STATISTICS = Statistics((), lambda pixels: ())


def add_edit(
    images: DataFrame,
    transform: Callable,
    *args: Column | float,
    when: Column | bool = True,
) -> DataFrame:
    """Append a transform from ``formats.pixels.TRANSFORMS`` to the ``edits`` of images where ``when`` is true."""
    args_array = F.array(*(F.lit(arg).cast("double") for arg in args)).cast(
        "array<double>"
    )
    edit = F.when(
        F.lit(when),
        F.array(
            F.struct(
                F.lit(transform.__name__).alias("name"), args_array.alias("arguments")
            )
        ),
    )
    edit = edit.otherwise(F.array())
    return images.withColumn(
        "edits", F.concat("edits", edit) if "edits" in images.columns else edit
    )


def render_images(
    images: DataFrame,
    statistics: Statistics = NO_STATISTICS,
    max_pixels: int = MAX_PIXELS,
    deltas: bool = False,
) -> DataFrame:
    """Replace ``content`` and ``edits`` with ``pixels``, the transformed RGB bytes in row, column, channel order.

    With ``deltas``, output delta-encoded ``pixel_deltas``, which need less storage. Decode them with ``restore_pixels``.
    """
    output_args = ("pixel_deltas", to_deltas) if deltas else ("pixels",)
    return _process_decoded_images(
        decode_images(images, max_pixels), to_whole_values, statistics, *output_args
    )


def restore_pixels(images: DataFrame) -> DataFrame:
    """Losslessly decode ``pixel_deltas`` back into ``pixels``. Requires a ``width`` column."""

    def decode_row(deltas: bytes | None, width: int | None) -> Iterator[tuple]:
        yield (
            deltas
            and decode_deltas(
                np.frombuffer(deltas, np.uint8).reshape(-1, width, 3)
            ).tobytes(),
        )

    passthrough_cols = images.drop("pixel_deltas").columns
    return flat_map(
        images, decode_row, ["pixel_deltas", "width"], "pixels BINARY", passthrough_cols
    )


def preprocess_images(
    images: DataFrame,
    image_size: int = SERVING_SIDE,
    statistics: Statistics = NO_STATISTICS,
    max_pixels: int = MAX_PIXELS,
    deltas: bool = False,
) -> DataFrame:
    """Replace ``content`` with ``values``, the serving input as little-endian float32 in row, column, channel order.

    With ``deltas``, output ``value_deltas``, an exact encoding that needs less storage; see ``restore_values``.
    In both cases, ``statistics`` are computed on the floats that ``score_images`` passes to the model.
    """
    if deltas and "edits" in images.columns:
        raise ValueError(
            "deltas need whole pixel values, which images with edits may not have"
        )

    def to_serving_values(pixels: np.ndarray) -> np.ndarray:
        return _to_serving_input(pixels, image_size).astype("<f4", copy=False)

    def encode_value_deltas(pixels: np.ndarray) -> np.ndarray:
        return pack(resize_exact(pixels, image_size, image_size))

    decoded = decode_images(images, max_pixels)
    if not deltas:
        return _process_decoded_images(decoded, to_serving_values, statistics, "values")
    serving_statistics = Statistics(
        statistics.names, lambda pixels: statistics.measure(to_serving_values(pixels))
    )
    return _process_decoded_images(
        decoded, np.asarray, serving_statistics, "value_deltas", encode_value_deltas
    )


def restore_values(images: DataFrame) -> DataFrame:
    """Decode ``value_deltas`` into ``values``, rounding each exact result to the nearest float32.

    Values produced without ``deltas`` use floating-point arithmetic and differ from these by less than 1e-6.
    """

    def decode_row(deltas: bytes | None) -> Iterator[tuple]:
        yield (deltas and unpack_image(deltas).model_values().tobytes(),)

    return flat_map(
        images,
        decode_row,
        ["value_deltas"],
        "values BINARY",
        images.drop("value_deltas").columns,
    )


def score_images(
    images: DataFrame,
    load_model: ModelLoader,
    image_size: int = SERVING_SIDE,
    batch_size: int = 32,
    max_pixels: int = MAX_PIXELS,
) -> DataFrame:
    """Run batch inference, replacing ``content`` with ``predictions``. Images that fail to decode get a ``reason``.

    ``load_model`` is called once per task. The model maps an ``(n, image_size, image_size, 3)`` array to ``n``
    predictions.
    """
    passthrough_schema = images.drop("content", REASON_COLUMN).schema
    schema = (
        StructType(passthrough_schema.fields.copy())
        .add("predictions", ArrayType(DoubleType()))
        .add(REASON_COLUMN, "string")
    )

    def score_batches(batches: Batches) -> Batches:
        model = load_model()
        inputs = np.empty((batch_size, image_size, image_size, 3), np.float32)
        for batch in batches:
            predictions = [None] * batch.num_rows
            valid_indices = np.flatnonzero(batch[REASON_COLUMN].is_null()).tolist()
            for start in range(0, len(valid_indices), batch_size):
                row_indices = valid_indices[start : start + batch_size]
                for i, row_index in enumerate(row_indices):
                    inputs[i] = _to_serving_input(
                        as_pixels(batch["raster"][row_index].as_py()), image_size
                    )
                for row_index, prediction in zip(
                    row_indices, model(inputs[: len(row_indices)]), strict=True
                ):
                    predictions[row_index] = np.array(prediction, np.float64).ravel()
            columns = [
                *batch.select(passthrough_schema.names).columns,
                pa.array(predictions, pa.list_(pa.float64())),
                batch[REASON_COLUMN],
            ]
            yield pa.record_batch(columns, names=schema.names)

    return map_batches(decode_images(images, max_pixels), score_batches, schema)


def _to_serving_input(pixels: np.ndarray, image_size: int) -> np.ndarray:
    """Resize and normalize an image. Both operations are linear, so normalization runs on the smaller array."""
    if pixels.size < image_size * image_size * 3:
        return resize(normalize_pixels(pixels), image_size, image_size)
    return normalize_pixels(resize(pixels, image_size, image_size))


def _process_decoded_images(
    decoded: DataFrame,
    postprocess: Callable[[np.ndarray], np.ndarray],
    statistics: Statistics,
    output_col: str,
    encode: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    output_fields = [
        f"{REASON_COLUMN} STRING",
        *(f"{name} DOUBLE" for name in statistics.names),
        f"{output_col} BINARY",
    ]
    null_outputs = (None,) * (len(output_fields) - 1)

    def process_row(
        raster: bytes | None, edits: list[dict] | None, reason: str | None
    ) -> Iterator[tuple]:
        if reason:
            yield reason, *null_outputs
            return
        pixels = as_pixels(raster)
        for edit in edits or ():
            pixels = TRANSFORMS[edit["name"]](pixels, *edit["arguments"])
        pixels = postprocess(pixels)
        yield None, *statistics.measure(pixels), encode(pixels).tobytes()

    input_cols = ["raster", "edits", REASON_COLUMN]
    images = (
        decoded
        if "edits" in decoded.columns
        else decoded.withColumn("edits", F.lit(None).cast("string"))
    )
    return flat_map(
        images,
        process_row,
        input_cols,
        ", ".join(output_fields),
        keep=images.drop(*input_cols).columns,
    )
