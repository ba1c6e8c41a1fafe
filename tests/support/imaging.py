"""Image test helpers: direct calls to the JVM image codecs and a reference bilinear resize."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from boxframe.operators.decoding import as_pixels, decode_images
from tests.support.tables import load


def decode_all(contents):
    """Decode each file with the library and return its pixels, or None if decoding fails."""
    files = pa.table(
        {"n": range(len(contents)), "content": pa.array(contents, pa.binary())}
    )
    rows = decode_images(
        SparkSession.active().createDataFrame(files), max_pixels=1 << 22
    ).collect()
    return [
        None if row.reason else as_pixels(bytes(row.raster)) for row in sorted(rows)
    ]


@functools.cache
def decoded(data_dir):
    """Return ``path -> pixels`` for the stored images that decode successfully."""
    rows = load(data_dir, "image_files")
    rows_with_pixels = zip(rows, decode_all([row["content"] for row in rows]))
    return {
        row["path"]: pixels for row, pixels in rows_with_pixels if pixels is not None
    }


def jvm_decode(spark, content):
    """Decode an image to RGB with ImageIO, replicating greyscale samples across channels without colour management."""
    jvm = spark._jvm
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))
    width = image.getWidth()
    height = image.getHeight()
    color_model = image.getColorModel()
    buffer = jvm.java.nio.ByteBuffer.allocate(4 * width * height)
    values = spark.sparkContext._gateway.new_array(jvm.int, width * height)
    is_greyscale = color_model.getNumColorComponents() == 1
    if is_greyscale:
        image.getRaster().getSamples(0, 0, width, height, 0, values)
    else:
        image.getRGB(0, 0, width, height, values, 0, width)
    buffer.asIntBuffer().put(values)
    return np.frombuffer(buffer.array(), np.uint8).reshape(height, width, 4)[
        ..., [3, 3, 3] if is_greyscale else [1, 2, 3]
    ]


def jvm_convert(
    spark, content, image_format, image_type="TYPE_3BYTE_BGR", progressive=False
):
    """Re-encode an image with ImageIO in the given format and pixel layout."""
    jvm = spark._jvm
    imageio = jvm.javax.imageio
    buffered_image_cls = jvm.java.awt.image.BufferedImage
    source = imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))
    width = source.getWidth()
    height = source.getHeight()
    image = buffered_image_cls(width, height, getattr(buffered_image_cls, image_type))
    image.setRGB(
        0,
        0,
        width,
        height,
        source.getRGB(0, 0, width, height, None, 0, width),
        0,
        width,
    )
    writer = imageio.ImageIO.getImageWritersByFormatName(image_format).next()
    result = jvm.java.io.ByteArrayOutputStream()
    options = writer.getDefaultWriteParam()
    stream = imageio.stream.MemoryCacheImageOutputStream(result)
    if options.canWriteProgressive():
        options.setProgressiveMode(int(progressive))
    writer.setOutput(stream)
    writer.write(None, imageio.IIOImage(image, None, None), options)
    stream.close()
    return bytes(result.toByteArray())


def reference_resize(pixels, width, height):
    """Resize with bilinear interpolation, weighting source pixels by a triangle kernel at each output pixel's centre."""

    def compute_weights(src_size, dst_size):
        centres = np.clip(
            (np.arange(dst_size) + 0.5) * src_size / dst_size - 0.5, 0, src_size - 1
        )
        return np.maximum(1 - abs(centres[:, None] - np.arange(src_size)), 0)

    planes = np.ascontiguousarray(pixels.transpose(2, 0, 1), float)
    return (
        compute_weights(pixels.shape[0], height)
        @ planes
        @ compute_weights(pixels.shape[1], width).T
    ).transpose(1, 2, 0)
