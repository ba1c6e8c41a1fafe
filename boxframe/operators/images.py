"""Load image content and parse image headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.functions.boxes import CORNERS, has_finite_corners
from boxframe.functions.headers import parse_image_header
from boxframe.operators.bloom import narrow
from boxframe.operators.columns import expand_struct
from boxframe.operators.screening import flag_invalid_rows
from boxframe.operators.skew import repartition_by_hash, is_underpartitioned, skew_join
from boxframe.session import get_num_partitions
from boxframe.sources.storage import file_size, open_file
from boxframe.tasks import flat_map
from boxframe.workspace import materialize

MAX_BROADCAST_BYTES = 128 << 20
# Almost all headers fit within this many bytes. For those that do not, fall back to reading the whole file.
HEADER_BYTES = 96 << 10


def attach_images(df: DataFrame, image_files: DataFrame | None = None) -> DataFrame:
    """Add the binary ``content`` of the image at each row's ``path``, or null if the image is missing.

    ``image_files`` is a ``(path, content)`` table that is pre-filtered at the scan. The remaining rows are shuffled
    once, or not at all if the table is bucketed by ``path``. Without ``image_files``, each task reads its files
    directly from storage, which preserves row order and needs no shuffle.
    """
    if image_files is None:
        return flat_map(
            df,
            lambda path: [_fetch_file(path)[:1]],
            ["path"],
            "content BINARY",
            keep=df.columns,
        )
    return df.join(
        narrow(image_files.select("path", "content"), df, ["path"]), "path", "left"
    )


def attach_images_before_shuffle(
    df: DataFrame,
    image_files: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Variant of ``attach_images`` for a materialized ``df`` that is about to be shuffled on another key.

    If its estimated size is at most ``max_broadcast_bytes``, ``df`` is broadcast so image content is shuffled only once.
    """
    if (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) > max_broadcast_bytes:
        return attach_images(df, image_files)
    matched = image_files.select("path", "content").join(F.broadcast(df), "path")
    unmatched = df.join(
        narrow(image_files.select("path"), df, ["path"]), "path", "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def probe_images(images: DataFrame) -> DataFrame:
    """Add ``n_bytes`` and the header's ``format``, ``width`` and ``height``, which are null if it is unreadable."""
    return expand_struct(
        images.withColumn("n_bytes", F.length("content").cast("long")),
        parse_image_header(),
    )


def flag_unreadable(probed: DataFrame) -> DataFrame:
    return flag_invalid_rows(
        probed, missing_image=F.isnull("n_bytes"), unreadable_image=F.isnull("format")
    )


def validate_images(df: DataFrame, image_files: DataFrame | None = None) -> DataFrame:
    """Add the ``probe_images`` metadata for each row's image, and a ``reason`` if it is missing or unreadable.

    Headers are parsed before the join, so only the metadata is joined, not the image content.
    """
    if image_files is None:
        headers = _fetch_headers(
            repartition_by_hash(df.select("path").distinct(), "path")
        )
    else:
        headers = probe_images(image_files.select("path", "content")).drop("content")
    return flag_unreadable(skew_join(df, headers, ["path"]))


def load_images_with_boxes(
    boxes: DataFrame, image_files: DataFrame | None, fields: Sequence[str] = ("label",)
) -> DataFrame:
    """Return one probed image per path in a box table with its finite ``boxes``, partitioned for parallel processing.

    ``original`` preserves the width and height before any transforms. Missing and unreadable images get a ``reason``.
    """
    box = F.when(has_finite_corners(), F.struct(*fields, *CORNERS))
    boxes_by_path = (
        boxes.filter(F.isnotnull("path"))
        .groupBy("path")
        .agg(F.sort_array(F.collect_list(box)).alias("boxes"))
    )
    if image_files is None:
        with_content = attach_images(repartition_by_hash(boxes_by_path, "path"))
    else:
        filtered_files = narrow(image_files.select("path", "content"), boxes, ["path"])
        if is_underpartitioned(image_files):
            filtered_files = filtered_files.repartition(
                get_num_partitions(boxes.sparkSession), "path"
            )
        # The join key is unique on both sides, so there is no skew. A shuffle hash join avoids sorting image content.
        with_content = boxes_by_path.hint("shuffle_hash").join(
            filtered_files, "path", "left"
        )
    return flag_unreadable(probe_images(with_content)).withColumn(
        "original", F.struct("width", "height")
    )


def _fetch_headers(paths: DataFrame) -> DataFrame:
    output_schema = "content BINARY, n_bytes BIGINT"
    file_prefixes = flat_map(
        paths,
        lambda path: [_fetch_file(path, HEADER_BYTES)],
        ["path"],
        output_schema,
        keep=["path"],
    )
    probed = materialize(
        expand_struct(file_prefixes, parse_image_header()).drop("content"), "headers"
    )
    needs_full_read = F.isnull("format") & (F.zeroifnull("n_bytes") > HEADER_BYTES)
    reprobed = probe_images(
        attach_images(probed.filter(needs_full_read).select("path"))
    ).drop("content")
    return probed.filter(~needs_full_read).unionByName(reprobed)


def _fetch_file(
    path: str | None, max_bytes: int | None = None
) -> tuple[bytes | None, int | None]:
    """Return a file's content and size, both None if it is missing. Other errors propagate so Spark retries the task."""
    if not path:
        return None, None
    try:
        with open_file(path, buffered=False) as stream:
            content = stream.read(max_bytes)
    except FileNotFoundError:
        return None, None
    return content, file_size(path) if len(content) == max_bytes else len(content)
