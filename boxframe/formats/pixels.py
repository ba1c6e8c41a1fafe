"""Image transforms on a single ``height x width x 3`` array with values in [0, 255]."""

import functools
from collections.abc import Callable

import numpy as np

# Up to this many rows, one matrix multiplication is faster than gathering two source rows per output row.
_SMALL_IMAGE_ROWS = 128
_STRIP_PIXELS = 1 << 14


def flip(pixels: np.ndarray) -> np.ndarray:
    return pixels[:, ::-1]


def crop(pixels: np.ndarray, *window: float) -> np.ndarray:
    """Crop to the window (x, y, w, h), padding any area outside the image with black."""
    x, y, width, height = map(int, window)
    cropped = pixels[max(y, 0) : max(y + height, 0), max(x, 0) : max(x + width, 0)]
    if cropped.shape[:2] == (height, width):
        return cropped
    canvas = np.zeros((height, width, 3), pixels.dtype)
    canvas[max(-y, 0) :, max(-x, 0) :][: cropped.shape[0], : cropped.shape[1]] = cropped
    return canvas


def resize(pixels: np.ndarray, width: float, height: float) -> np.ndarray:
    """Resize using bilinear interpolation with half-pixel centres and clamped edges, and no antialiasing or rounding."""
    width, height = int(width), int(height)
    if len(pixels) <= _SMALL_IMAGE_ROWS:
        rows = _interpolate(pixels, 1, width).reshape(len(pixels), -1)
        return (_row_weights(len(pixels), height) @ rows).reshape(height, width, 3)
    # Gathering rows is cheaper than gathering columns, so run the horizontal pass while the image has fewer rows.
    if height < len(pixels):
        return _interpolate(_interpolate(pixels, 0, height), 1, width)
    return _interpolate(_interpolate(pixels, 1, width), 0, height)


def _interpolate(pixels: np.ndarray, axis: int, size: int) -> np.ndarray:
    lower, upper, weights = _interpolation_neighbours(pixels.shape[axis], size)
    lower_pixels = pixels.take(lower, axis)
    result = np.subtract(pixels.take(upper, axis), lower_pixels, dtype=np.float32)
    result *= weights[:, None].repeat(3, axis=1) if axis else weights[:, None, None]
    result += lower_pixels
    return result


@functools.lru_cache(maxsize=256)
def _interpolation_neighbours(
    old: int, new: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each output pixel's lower and upper source indices and the upper pixel's weight."""
    centres = ((np.arange(new) + 0.5) * (old / new) - 0.5).clip(0, old - 1)
    lower = centres.astype(np.intp)
    return lower, np.minimum(lower + 1, old - 1), (centres - lower).astype(np.float32)


@functools.lru_cache(maxsize=256)
def _row_weights(old: int, new: int) -> np.ndarray:
    return _interpolate(np.eye(old)[..., None], 0, new)[..., 0]


def _in_strips(
    edit: Callable[[np.ndarray, float], np.ndarray],
) -> Callable[[np.ndarray, float], np.ndarray]:
    """Wrap a per-pixel transform to process a few rows at a time, keeping its intermediate arrays small."""

    @functools.wraps(edit)
    def wrapper(pixels: np.ndarray, amount: float) -> np.ndarray:
        result = np.empty(pixels.shape, np.float32)
        n_rows = max(_STRIP_PIXELS // pixels.shape[1], 1)
        for top in range(0, len(pixels), n_rows):
            result[top : top + n_rows] = edit(pixels[top : top + n_rows], amount)
        return result

    return wrapper


@_in_strips
def shift_hue(pixels: np.ndarray, turns: float) -> np.ndarray:
    red, green, blue = channels = np.moveaxis(pixels, 2, 0).astype(
        np.float32, order="C"
    )
    value = channels.max(axis=0)
    chroma = value - channels.min(axis=0)
    divisor = np.where(chroma > 0, chroma, 1)
    hue_sector = np.where(
        value == red,
        (green - blue) / divisor,
        np.where(
            value == green, 2 + (blue - red) / divisor, 4 + (red - green) / divisor
        ),
    )
    phase = ((hue_sector + 6 * turns)[..., None] + np.array([5, 3, 1], np.float32)) % 6
    return value[..., None] - chroma[..., None] * np.minimum(phase, 4 - phase).clip(
        0, 1
    )


def scale_contrast(pixels: np.ndarray, factor: float) -> np.ndarray:
    """Scale each value's distance from its channel's mean."""
    means = np.array(channel_means(pixels), np.float32)
    scaled = pixels - means
    scaled *= factor
    scaled += means
    return scaled.clip(0, 255, out=scaled)


@_in_strips
def scale_saturation(pixels: np.ndarray, factor: float) -> np.ndarray:
    """Scale the HSV saturation, capped at 1, leaving hue and value unchanged."""
    value = pixels.max(axis=2, keepdims=True).astype(np.float32)
    chroma = value - pixels.min(axis=2, keepdims=True)
    return value - (value - pixels) * np.minimum(
        factor, value / np.where(chroma > 0, chroma, 1)
    )


TRANSFORMS = {
    func.__name__: func
    for func in (flip, crop, resize, shift_hue, scale_contrast, scale_saturation)
}


def to_whole_values(pixels: np.ndarray) -> np.ndarray:
    if pixels.dtype == np.uint8:
        return pixels
    return np.rint(pixels, out=np.empty(pixels.shape, np.uint8), casting="unsafe")


def to_deltas(pixels: np.ndarray) -> np.ndarray:
    """Delta-encode uint8 pixels modulo 256, vertically then horizontally, so that smooth images compress better."""
    row_deltas = pixels.copy()
    row_deltas[1:] -= pixels[:-1]
    deltas = row_deltas.copy()
    deltas[:, 1:] -= row_deltas[:, :-1]
    return deltas


def decode_deltas(deltas: np.ndarray) -> np.ndarray:
    return deltas.cumsum(axis=0, dtype=np.uint8).cumsum(axis=1, dtype=np.uint8)


def normalize_pixels(pixels: np.ndarray) -> np.ndarray:
    """Apply the served model's normalization. It divides by 127, so 255 maps to slightly more than 1."""
    values = pixels / np.float32(127)
    values -= 1
    return values


def channel_means(pixels: np.ndarray) -> list[float]:
    """Return the mean of each RGB channel."""
    column_sums = pixels.sum(
        axis=0, dtype=np.uint32 if pixels.dtype == np.uint8 else None
    )
    return (column_sums.mean(axis=0, dtype=np.float64) / len(pixels)).tolist()


def mean_value(pixels: np.ndarray) -> float:
    return sum(channel_means(pixels)) / 3
