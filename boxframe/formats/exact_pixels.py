"""Exact rational image resizing and a compact serialization format for the result.

The low-order bits of interpolated floats are incompressible noise. Bilinear weights are rational, however, so integers
can represent the result exactly. Those integers are piecewise linear between source pixels, so they compress well.
"""

import functools
import math
import struct
from typing import NamedTuple

import numpy as np

_HEADER = struct.Struct("<IIQ")


class ExactImage(NamedTuple):
    """A ``height x width x 3`` image with values in [0, 255], as integer numerators over a common denominator."""

    numerators: np.ndarray
    denominator: int

    def model_values(self) -> np.ndarray:
        """Apply the served model's normalization, ``value / 127 - 1``, rounded to the nearest little-endian float32."""
        scale = 127 * self.denominator
        return np.divide(
            self.numerators - scale, scale, out=np.empty(self.numerators.shape, "<f4")
        )


def resize_exact(pixels: np.ndarray, width: int, height: int) -> ExactImage:
    """Resize an integer image like ``formats.pixels.resize``, but without floating-point error."""
    passes = [
        (0, *_interpolation_weights(len(pixels), height)),
        (1, *_interpolation_weights(pixels.shape[1], width)),
    ]
    denominator = math.prod(total_weight for *_, total_weight in passes)
    dtype = _integer_dtype(denominator)
    # Gathering rows is cheaper than gathering columns, so run the horizontal pass while the image has fewer rows.
    for axis, lower, upper, weights, total_weight in (
        passes if height < len(pixels) else reversed(passes)
    ):
        lower_pixels = pixels.take(lower, axis).astype(dtype, copy=False)
        pixels = pixels.take(upper, axis).astype(dtype, copy=False)
        pixels -= lower_pixels
        pixels *= weights[:, None].repeat(3, axis=1) if axis else weights[:, None, None]
        lower_pixels *= total_weight
        pixels += lower_pixels
    return ExactImage(pixels, denominator)


@functools.lru_cache(maxsize=256)
def _interpolation_weights(
    old: int, new: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return each output pixel's lower and upper source indices, the upper pixel's weight and the total weight."""
    centres = ((2 * np.arange(new) + 1) * old - new).clip(0, 2 * new * (old - 1))
    gcd = math.gcd(2 * new, *centres.tolist())
    lower, weights = np.divmod(centres, 2 * new)
    return (
        lower,
        np.minimum(lower + 1, old - 1),
        (weights // gcd).astype(np.int32),
        2 * new // gcd,
    )


def _integer_dtype(denominator: int) -> np.dtype:
    return np.dtype("<i4" if 255 * denominator < 1 << 31 else "<i8")


def pack(image: ExactImage) -> np.ndarray:
    """Serialize the numerators as second differences (vertical, then horizontal), omitting all-zero rows and columns.

    The layout is a header (height, width, denominator), masks of the stored rows and columns, and then the
    differences split into byte planes, least significant first. Differences are zigzag-encoded so that small
    magnitudes leave the high bytes zero. A difference may overflow; the cumulative sum on decoding reverses this.
    """
    height, width, _ = image.numerators.shape
    row_mask, row_deltas = _second_differences(image.numerators)
    column_mask, deltas = _second_differences(
        np.ascontiguousarray(row_deltas.swapaxes(0, 1))
    )
    zigzag = (deltas << 1) ^ (deltas >> (8 * deltas.itemsize - 1))
    planes = zigzag.reshape(-1, 1).view(np.uint8).T
    header = np.frombuffer(_HEADER.pack(height, width, image.denominator), np.uint8)
    return np.concatenate([header, row_mask, column_mask, *planes])


def unpack_image(packed: bytes) -> ExactImage:
    height, width, denominator = _HEADER.unpack_from(packed)
    dtype = _integer_dtype(denominator)
    row_mask, column_mask, planes = np.split(
        np.frombuffer(packed, np.uint8, offset=_HEADER.size), [height, height + width]
    )
    zigzag = np.frombuffer(
        planes.reshape(dtype.itemsize, -1).T.tobytes(), f"<u{dtype.itemsize}"
    )
    deltas = (
        ((zigzag >> 1) ^ -(zigzag & 1))
        .view(dtype)
        .reshape(column_mask.sum(), row_mask.sum(), 3)
    )
    return ExactImage(
        _integrate_second_differences(
            row_mask, _integrate_second_differences(column_mask, deltas).swapaxes(0, 1)
        ),
        denominator,
    )


def _second_differences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the slices along axis 0 with a non-zero second difference, and those differences."""
    diffs = np.empty((len(values) + 1, *values.shape[1:]), values.dtype)
    diffs[0], diffs[1] = 0, values[0]
    np.subtract(values[1:], values[:-1], out=diffs[2:])
    nonzero_mask = (diffs[1:] != diffs[:-1]).any(axis=(1, 2))
    return nonzero_mask, diffs[1:][nonzero_mask] - diffs[:-1][nonzero_mask]


def _integrate_second_differences(
    nonzero_mask: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    dense_deltas = np.zeros((len(nonzero_mask), *deltas.shape[1:]), deltas.dtype)
    dense_deltas[nonzero_mask.astype(bool)] = deltas
    return dense_deltas.cumsum(axis=0, dtype=dense_deltas.dtype).cumsum(
        axis=0, dtype=dense_deltas.dtype
    )
