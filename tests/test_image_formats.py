import itertools
import struct

import numpy as np
import pytest

from boxframe.operators.images import probe_images
from tests.support.files import encode_bmp, reference_parse_header, encode_png
from tests.support.imaging import (
    decode_all,
    decoded,
    jvm_convert,
    jvm_decode,
    reference_resize,
)
from tests.support.tables import load

NOISE_IMAGE = np.random.default_rng(3).integers(0, 256, (21, 35, 4), np.uint8)
SMOOTH_IMAGE = reference_resize(NOISE_IMAGE[:2, :3, :3], 70, 45).astype(np.uint8)


def probe_headers(spark, *contents):
    df = spark.createDataFrame(list(enumerate(contents)), "n INT, content BINARY")
    return [
        tuple(row)
        for row in probe_images(df)
        .orderBy("n")
        .select("format", "width", "height")
        .collect()
    ]


def test_probe_finds_jpeg_frame_header_after_segments_and_thumbnails(spark):
    # These headers are synthetic and contain no pixel data.
    def make_frame_header(width, height, marker=0xC0):
        return struct.pack(">BBHBHHB", 0xFF, marker, 11, 8, height, width, 1)

    def make_app1_segment(body):
        return b"\xff\xe1" + struct.pack(">H", len(body) + 2) + body

    soi_marker = b"\xff\xd8"
    thumbnail = make_app1_segment(b"\xff\xd8" + make_frame_header(8, 6))
    assert probe_headers(
        spark,
        soi_marker + thumbnail + make_frame_header(640, 480),
        soi_marker
        + thumbnail * 1000
        + b"\xff\xff\xff\x01"
        + make_frame_header(65535, 1, marker=0xC2),
        soi_marker + thumbnail,
        soi_marker + make_frame_header(640, 480)[:8],
        soi_marker + make_frame_header(640, 0),
        soi_marker + b"\xff\xe0\x00\x00" * 9,
        None,
    ) == [("JPEG", 640, 480), ("JPEG", 65535, 1), *[(None, None, None)] * 5]


def test_truncated_files_match_reference_probe_and_incomplete_pixels_do_not_decode(
    spark,
):
    # The truncated files are synthetic: every proper prefix of a valid file.
    source_png = encode_png(NOISE_IMAGE[:6, :5, :3])
    for content in (
        source_png,
        *(jvm_convert(spark, source_png, fmt) for fmt in ("jpeg", "gif", "bmp")),
    ):
        prefixes = [content[:size] for size in range(len(content))]
        assert probe_headers(spark, *prefixes) == [
            reference_parse_header(prefix) or (None, None, None) for prefix in prefixes
        ]
        assert all(
            pixels is None
            for pixels in decode_all(prefixes[: -22 if content is source_png else -5])
        )


def test_decoding_corrupt_files_does_not_raise(spark):
    # The corruption is synthetic: each byte in turn is set to 0x00 or 0xFF.
    source_png = encode_png(NOISE_IMAGE[:6, :5, :3], range(5))
    for content in (
        source_png,
        *(jvm_convert(spark, source_png, fmt) for fmt in ("jpeg", "gif", "bmp")),
    ):
        mutations = itertools.product(range(len(content)), (b"\x00", b"\xff"))
        for pixels in decode_all(
            [
                content[:offset] + value + content[offset + 1 :]
                for offset, value in mutations
            ]
        ):
            assert pixels is None or (
                pixels.size > 0 and pixels.shape[2] == 3 and pixels.dtype == np.uint8
            )


@pytest.mark.parametrize(
    "filters", [(0,), (1,), (2,), (3,), (4,), (2, 1, 2, 0), (4, 0, 3, 1, 2)]
)
@pytest.mark.parametrize(
    ("channels", "as_rgb"),
    [(1, [0, 0, 0]), (2, [0, 0, 0]), (3, [0, 1, 2]), (4, [0, 1, 2])],
)
def test_png_round_trip(spark, filters, channels, as_rgb):
    originals = (NOISE_IMAGE, NOISE_IMAGE[:1], NOISE_IMAGE[:, :1])
    results = decode_all(
        [encode_png(image[..., :channels], filters) for image in originals]
    )
    for pixels, result in zip(originals, results):
        assert np.array_equal(result, pixels[..., as_rgb])


@pytest.mark.parametrize("top_down", [False, True])
def test_bmp_round_trip(spark, top_down):
    originals = [NOISE_IMAGE[:, :width, :3] for width in range(1, 6)]
    assert all(
        map(
            np.array_equal,
            decode_all([encode_bmp(image, top_down) for image in originals]),
            originals,
        )
    )


def test_gif_frame_is_placed_at_its_canvas_offset(spark):
    gif = jvm_convert(spark, encode_png(NOISE_IMAGE[:4, :5, :3]), "gif")
    descriptor = b"," + struct.pack("<4H", 0, 0, 5, 4)
    offset_gif = (
        gif[:6]
        + struct.pack("<HH", 9, 7)
        + gif[10:].replace(descriptor, b"," + struct.pack("<4H", 3, 1, 5, 4))
    )
    assert np.array_equal(
        decode_all([offset_gif])[0],
        np.pad(NOISE_IMAGE[:4, :5, :3], ((1, 2), (3, 1), (0, 0))),
    )


def test_decodes_jpeg_with_restart_markers(spark):
    tiles = [
        jvm_convert(
            spark,
            encode_png(NOISE_IMAGE[:8, 8 * n :][:, :8, :3]),
            "jpeg",
            "TYPE_BYTE_GRAY",
        )
        for n in range(3)
    ]
    sof_offset = tiles[0].index(b"\xff\xc0")
    sos_offset = tiles[0].index(b"\xff\xda")
    widened_header = (
        tiles[0][: sof_offset + 7]
        + struct.pack(">H", 24)
        + tiles[0][sof_offset + 9 : sos_offset]
    )
    restart_interval_segment = b"\xff\xdd\x00\x04\x00\x01"
    end_markers = (b"\xff\xd0", b"\xff\xd1", b"\xff\xd9")
    scan_data = b"".join(
        tile[sos_offset + 10 : -2] + marker for tile, marker in zip(tiles, end_markers)
    )
    content = (
        widened_header
        + restart_interval_segment
        + tiles[0][sos_offset : sos_offset + 10]
        + scan_data
    )
    assert np.array_equal(
        decode_all([content])[0], np.hstack([jvm_decode(spark, tile) for tile in tiles])
    )


def test_sample_image_decoding_matches_jvm(spark, sample_dir):
    for row in load(sample_dir, "image_files"):
        pixels = decoded(sample_dir).get(row["path"])
        if pixels is None:
            with pytest.raises(Exception, match="Exception|NoneType"):
                jvm_decode(spark, row["content"])
        else:
            assert np.array_equal(pixels, jvm_decode(spark, row["content"])), row[
                "path"
            ]
