"""Image decoding with the ImageIO codecs available in every executor's JVM.

Spark's ``image`` data source only decodes files, so a small Java UDF applies the same codecs to a binary column.
The UDF is compiled and distributed to the executors on first use.
"""

import functools
import io
import struct
import zipfile
from importlib import resources

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe import formats
from boxframe.operators.columns import expand_struct
from boxframe.operators.screening import flag_invalid_rows
from boxframe.sources.storage import create_file
from boxframe.workspace import scratch_folder

# Decoding uses about 7 bytes of heap per pixel, and even a tiny file can declare arbitrarily large dimensions.
MAX_PIXELS = 1 << 27

_DECODER_CLASS = "boxframe.RgbDecoder"
_DECODER_UDF_NAME = "boxframe_decode_rgb"


def decode_images(images: DataFrame, max_pixels: int = MAX_PIXELS) -> DataFrame:
    """Replace ``content`` with a decoded RGB ``raster``, which can be read with ``as_pixels``.

    Greyscale is expanded to three channels, alpha is dropped, and animations use their first frame. Files that fail
    to decode completely are flagged ``undecodable_image``, and those over ``max_pixels`` are flagged
    ``image_too_large``.
    """
    _register_decoder(images.sparkSession)
    raster = F.call_function(
        _DECODER_UDF_NAME, F.col("content"), F.lit(max_pixels)
    ).alias("raster")
    decoded_df = expand_struct(images, F.struct(raster)).drop("content")
    return flag_invalid_rows(
        decoded_df,
        undecodable_image=F.isnull("raster"),
        image_too_large=F.length("raster") == 0,
    )


def as_pixels(raster: bytes) -> np.ndarray:
    """Return a decoded raster as a ``height x width x 3`` uint8 array."""
    return np.frombuffer(raster, np.uint8, offset=8).reshape(
        *struct.unpack_from(">II", raster), 3
    )


@functools.lru_cache(maxsize=8)
def _register_decoder(spark: SparkSession) -> None:
    jvm = spark._jvm
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.read_text(formats, "RgbDecoder.java"))
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as archive:
        archive.writestr(
            _DECODER_CLASS.replace(".", "/") + ".class",
            bytes(compiler.getBytecodes()[_DECODER_CLASS]),
        )
    jar_path = scratch_folder(spark, "decoder") + ".jar"
    with create_file(jar_path) as stream:
        stream.write(jar_buffer.getvalue())
    spark.sql(f'ADD JAR "{jar_path}"')
    decoder = compiler.getClassLoader().loadClass(_DECODER_CLASS).newInstance()
    spark._jsparkSession.udf().register(
        _DECODER_UDF_NAME, decoder, jvm.org.apache.spark.sql.types.DataTypes.BinaryType
    )
