import colorsys
import math
import tracemalloc
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from boxframe.formats.exact_pixels import pack, resize_exact, unpack_image
from boxframe.formats.pixels import scale_contrast, scale_saturation, shift_hue
from boxframe.operators import augmentation as edits
from boxframe.operators.images import load_images_with_boxes
from boxframe.operators.rendering import (
    add_edit,
    preprocess_images,
    render_images,
)
from boxframe.operators.resizing import pad_to_square, resize_to_range
from boxframe.operators.screening import filter_accepted
from boxframe.plans import augmentation
from boxframe.sources.tables import read_table
from tests.support.evaluation import BBOX_COLUMNS, corners, all_finite
from tests.support.files import parse_example, encode_png, decode_tfrecords
from tests.support.imaging import decode_all, decoded, reference_resize
from tests.support.manifests import job_files
from tests.support.tables import assert_same_rows, load, read_output_rows


def load_training_boxes(data_dir):
    boxes = [
        row
        for row in load(data_dir, "boxes")
        if row["type"] == "TRAIN" and all_finite(*corners(row))
    ]
    valid_boxes = [
        row
        for row in boxes
        if 0 <= row["xmin"] < row["xmax"] <= 1 and 0 <= row["ymin"] < row["ymax"] <= 1
    ]
    return [
        (row["path"], row["label"], *corners(row))
        for row in valid_boxes
        if row["path"] in decoded(data_dir)
    ]


def expected_resized_size(width, height, short_side, long_side):
    scale = min(
        Fraction(short_side, min(width, height)),
        Fraction(long_side, max(width, height)),
    )
    return max(round(width * scale), 1), max(round(height * scale), 1)


def get_pixel_array(row):
    if "pixel_deltas" in row:
        deltas = np.frombuffer(row.pixel_deltas, np.uint8).reshape(
            row.height, row.width, 3
        )
        return deltas.cumsum(axis=0).cumsum(axis=1) % 256
    return np.frombuffer(row.pixels, np.uint8).reshape(row.height, row.width, 3)


def clip(box, width, height, x, y, w, h):
    """Return the fraction of the box inside the crop window and the clipped box, normalized to that window."""
    left = box[0] * width
    top = box[1] * height
    right = box[2] * width
    bottom = box[3] * height
    clipped = max(left, x), max(top, y), min(right, x + w), min(bottom, y + h)
    if not (clipped[2] > clipped[0] and clipped[3] > clipped[1]):
        return 0, None
    coverage = (
        (clipped[2] - clipped[0])
        * (clipped[3] - clipped[1])
        / ((right - left) * (bottom - top))
    )
    return coverage, (
        (clipped[0] - x) / w,
        (clipped[1] - y) / h,
        (clipped[2] - x) / w,
        (clipped[3] - y) / h,
    )


def assert_valid_crops(data_dir, rows, get_window):
    """Check boxes and pixels against each image's crop window, and return ``path -> (width, height, x, y, w, h)``."""
    assert_same_rows([row[:6] for row in rows], load_training_boxes(data_dir))
    frames = {row.path: (row.width, row.height, *get_window(row)) for row in rows}
    for row in rows:
        pixels, (x, y, w, h) = decoded(data_dir)[row.path], get_window(row)
        assert frames[row.path] == (pixels.shape[1], pixels.shape[0], x, y, w, h)
        coverage, clipped_box = clip(row[2:6], *frames[row.path])
        assert row.kept == (
            coverage > 0 and coverage >= row.asDict().get("min_covered", 0)
        )
        assert [row[f"new_{name}"] for name in BBOX_COLUMNS] == pytest.approx(
            clipped_box if row.kept else [None] * 4
        )
        assert row.crop_mean == pytest.approx(
            pixels[max(y, 0) : y + h, max(x, 0) : x + w].sum() / (3 * w * h)
        )
    return frames


def is_within_limits(frame, min_area, aspect_range):
    width, height, x, y, w, h = frame
    in_bounds = 0 <= x <= width - w and 0 <= y <= height - h
    return (
        in_bounds
        and min_area <= w * h / (width * height)
        and aspect_range[0] <= w / h <= aspect_range[1]
    )


def is_whole(frame):
    return frame[2:] == (0, 0, *frame[:2])


@pytest.mark.parametrize(
    ("height", "width", "side"),
    [
        (1, 1, 224),
        (23, 31, 224),
        (224, 224, 224),
        (375, 501, 224),
        (3, 999, 224),
        (9, 7, 1),
        (4, 6, 1459),
    ],
)
def test_packed_values_round_to_nearest_float_at_any_size(height, width, side):
    noise = np.random.default_rng(0).integers(0, 256, (height, width, 3), np.uint8)
    for pixels in (noise, np.zeros_like(noise), np.full_like(noise, 255)):
        resized = resize_exact(pixels, side, side)
        restored = unpack_image(pack(resized).tobytes())
        assert restored.denominator == resized.denominator and np.array_equal(
            restored.numerators, resized.numerators
        )
        values = restored.model_values()
        assert (
            abs(values - (reference_resize(pixels, side, side) / 127 - 1))
            <= abs(np.spacing(values)) / 2 + 1e-12
        ).all()


def test_pack_round_trip_handles_delta_overflow():
    checkerboard = (np.indices((1447, 1449, 3)).sum(axis=0) % 2 * 255).astype(np.uint8)
    resized = resize_exact(checkerboard, 1450, 1448)
    assert 255 * resized.denominator < 2**31 < 2 * int(resized.numerators.max())
    assert np.array_equal(
        unpack_image(pack(resized).tobytes()).numerators, resized.numerators
    )


def test_edited_images_are_preprocessed_without_rounding(spark):
    pixels = np.random.default_rng(0).integers(0, 256, (5, 7, 3), np.uint8)
    edited_df = add_edit(
        spark.createDataFrame([(encode_png(pixels),)], "content BINARY"),
        scale_contrast,
        0.3,
    )
    expected = reference_resize(scale_contrast(pixels, 0.3), 224, 224).ravel() / 127 - 1
    assert np.allclose(
        np.frombuffer(preprocess_images(edited_df).first()["values"], "<f4"),
        expected,
        atol=1e-5,
    )
    with pytest.raises(ValueError, match="whole pixel values"):
        preprocess_images(edited_df, deltas=True)


def test_resized_dimensions_round_half_to_even_and_are_nonzero(spark):
    sizes = [
        (640, 480),
        (2000, 500),
        (2048, 5),
        (2048, 7),
        (100_000, 1),
        *((16, side) for side in range(1, 60)),
    ]
    sizes_df = spark.createDataFrame(sizes, "width BIGINT, height BIGINT")
    resized = resize_to_range(sizes_df, 600, 1024).select("width", "height").collect()
    assert resized[:5] == [(800, 600), (1024, 256), (1024, 2), (1024, 4), (1024, 1)]
    assert resized == [expected_resized_size(*size, 600, 1024) for size in sizes]


def test_padding_aligns_image_to_top_left(spark, odd_dir):
    images_df = load_images_with_boxes(
        read_table(spark, odd_dir, "boxes"), read_table(spark, odd_dir, "image_files")
    )
    for row in filter_accepted(
        render_images(pad_to_square(resize_to_range(images_df, 10, 16), 16))
    ).collect():
        width, height = expected_resized_size(*row.original, 10, 16)
        resized = reference_resize(decoded(odd_dir)[row.path], width, height)
        assert np.allclose(
            get_pixel_array(row),
            np.pad(resized, ((0, 16 - height), (0, 16 - width), (0, 0))),
            atol=0.501,
        )


def test_augment_flip(spark, data_dir):
    rows = augmentation.augment_flip(spark, data_dir).collect()
    flipped = {row.path: row.flipped for row in rows}
    expected = []
    for path, label, xmin, ymin, xmax, ymax in load_training_boxes(data_dir):
        pixels = decoded(data_dir)[path][:, :: -1 if flipped[path] else 1]
        new_x_range = (1 - xmax, 1 - xmin) if flipped[path] else (xmin, xmax)
        left_mean = pixels[:, : math.ceil(pixels.shape[1] / 2)].mean()
        expected.append(
            (
                path,
                label,
                xmin,
                ymin,
                xmax,
                ymax,
                flipped[path],
                *new_x_range,
                left_mean,
            )
        )
    assert_same_rows(rows, expected)
    assert abs(sum(flipped.values()) - len(flipped) / 2) < 2 * math.sqrt(len(flipped))


def test_flipping_twice_restores_image_and_boxes(spark, odd_dir):
    images_df = load_images_with_boxes(
        read_table(spark, odd_dir, "boxes"), read_table(spark, odd_dir, "image_files")
    )
    flipped_twice_df = edits.augment_flip(
        edits.augment_flip(images_df.selectExpr("*", "boxes AS before"), 1, 1.0), 2, 1.0
    )
    for row in filter_accepted(render_images(flipped_twice_df)).collect():
        assert row.boxes == row.before
        assert np.array_equal(get_pixel_array(row), decoded(odd_dir)[row.path])


def test_augment_crop(spark, data_dir):
    frames = assert_valid_crops(
        data_dir,
        augmentation.augment_crop(spark, data_dir).collect(),
        lambda row: row[8:12],
    ).values()
    assert all(
        is_whole(frame) or is_within_limits(frame, 0.75, (0.75, 3)) for frame in frames
    )
    assert sum(map(is_whole, frames)) <= len(frames) / 2


def test_augment_square_crop(spark, data_dir):
    rows = augmentation.augment_square_crop(spark, data_dir).collect()
    frames = assert_valid_crops(
        data_dir, rows, lambda row: (row.crop_x, row.crop_y, row.side, row.side)
    )
    for width, height, x, y, side, _ in frames.values():
        assert (
            round(0.6 * max(width, height)) <= side <= round(1.3 * max(width, height))
        )
        assert 0 <= x + side / 2 < width and 0 <= y + side / 2 < height


def test_augment_ssd_crop(spark, data_dir):
    rows = augmentation.augment_ssd_crop(spark, data_dir).collect()
    frames = assert_valid_crops(data_dir, rows, lambda row: row[9:13])
    assert all(
        is_whole(frame) or is_within_limits(frame, 0.1, (0.5, 2))
        for frame in frames.values()
    )
    assert {
        row.path for row in rows if row.kept or row.min_covered == 0
    } == frames.keys()
    if len(frames) > 200:
        assert {row.min_covered for row in rows} == {0, 0.1, 0.3, 0.5, 0.7, 0.9, 1}
        assert 0.08 < sum(map(is_whole, frames.values())) / len(frames) < 0.3


def test_crops_are_deterministic_per_seed_and_match_output_images(
    spark, odd_dir, output
):
    first_run_rows = augmentation.augment_ssd_crop(
        spark, odd_dir, output, seed=5
    ).collect()
    assert Counter(first_run_rows) == Counter(
        augmentation.augment_ssd_crop(spark, odd_dir, seed=5).collect()
    )
    assert Counter(first_run_rows) != Counter(
        augmentation.augment_ssd_crop(spark, odd_dir, seed=6).collect()
    )
    kept_boxes = defaultdict(list)
    for row in first_run_rows:
        kept_boxes[row.path] += [
            tuple(row[f"new_{name}"] for name in BBOX_COLUMNS)
        ] * row.kept
    for row in read_output_rows(spark, output, "images"):
        if row.reason is None:
            x, y, w, h = row.window
            assert np.array_equal(
                get_pixel_array(row), decoded(odd_dir)[row.path][y : y + h, x : x + w]
            )
            assert_same_rows(map(corners, row.boxes), kept_boxes[row.path])


def test_augment_color(spark, data_dir):
    def adjust_hsv(colors, hue_shift, saturation):
        hsv_colors = (colorsys.rgb_to_hsv(*color) for color in colors.tolist())
        return np.array(
            [
                colorsys.hsv_to_rgb((h + hue_shift) % 1, min(s * saturation, 1), v)
                for h, s, v in hsv_colors
            ]
        )

    rows = augmentation.augment_color(spark, data_dir).collect()
    train_paths = {
        row["path"] for row in load(data_dir, "boxes") if row["type"] == "TRAIN"
    }
    assert sorted(row.path for row in rows) == sorted(
        train_paths & decoded(data_dir).keys()
    )
    assert len({random_param for row in rows for random_param in row[3:6]}) == 3 * len(
        rows
    )
    for row in rows:
        pixels = decoded(data_dir)[row.path]
        shifted = adjust_hsv(pixels.reshape(-1, 3), row.hue_shift, 1)
        means = shifted.mean(axis=0)
        expected = adjust_hsv(
            (means + row.contrast * (shifted - means)).clip(0, 255), 0, row.saturation
        ).round()
        assert (row.height, row.width) == pixels.shape[:2]
        assert (
            abs(row.hue_shift) <= 0.02 and 0.8 <= min(row[4:6]) <= max(row[4:6]) <= 1.25
        )
        assert row[6:] == pytest.approx(
            (*expected.mean(axis=0), expected[:, 1].std()), abs=0.2
        )


def test_color_adjustments_have_bounded_peak_memory():
    pixels = np.random.default_rng(0).integers(0, 256, (1000, 1000, 3), np.uint8)
    tracemalloc.start()
    result = scale_saturation(scale_contrast(shift_hue(pixels, 0.01), 1.1), 0.9)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2.2 * result.nbytes
    assert np.array_equal(shift_hue(pixels, 0.01)[-3:], shift_hue(pixels[-3:], 0.01))


def test_build_training_inputs(spark, data_dir):
    rows = {
        row[:2]: row
        for row in augmentation.build_training_inputs(spark, data_dir).collect()
    }
    assert rows
    for file in job_files(data_dir, r"/train-\d{5}-of-\d{5}\.tfrecords$"):
        for record_index, features in enumerate(
            map(parse_example, decode_tfrecords(file["content"])[0])
        ):
            feature_names = [
                *(f"bbox/{name}" for name in BBOX_COLUMNS),
                "class/text",
                "class/label",
            ]
            feature_lists = [
                features.get(f"image/object/{name}", []) for name in feature_names
            ]
            (pixels,) = decode_all(features.get("image/encoded", [b""]))
            if pixels is None or len(set(map(len, feature_lists))) > 1:
                continue
            row, boxes = rows.pop((file["path"], record_index)), list(
                zip(*feature_lists[:4])
            )
            if row.flipped:
                pixels, boxes = pixels[:, ::-1], [
                    (1 - xmax, ymin, 1 - xmin, ymax) for xmin, ymin, xmax, ymax in boxes
                ]
            _, _, x, y, w, h = frame = (pixels.shape[1], pixels.shape[0], *row[4:8])
            assert is_whole(frame) or is_within_limits(frame, 0.75, (0.75, 3))
            assert row.n_boxes == len(boxes)
            assert row.n_kept == min(
                100, sum(clip(box, *frame)[1] is not None for box in boxes)
            )
            resized = reference_resize(pixels[y : y + h, x : x + w], 640, 640)
            assert row.mean_value == pytest.approx(resized.mean(), abs=0.05)
    assert not rows
