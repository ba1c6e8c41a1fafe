"""Convert annotated files, with polygons nested under tags, to manifests: one row per image with an array of boxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.functions.boxes import CORNERS, polygon_extent
from boxframe.functions.numbers import is_finite, list_size, array_sum
from boxframe.functions.text import LIST_SEPARATOR
from boxframe.operators.columns import expand_struct
from boxframe.operators.labels import join_class_maps, join_tag_ids
from boxframe.operators.screening import flag_invalid_rows

MAX_BOXES = 100
VALIDATION_CHECKS = (
    "untagged",
    "no_url",
    "no_boxes",
    "no_class",
    "bad_label",
    "bad_polygon",
    "out_of_range",
)


def filter_version(
    df: DataFrame, namespace: str | None = None, version_id: int | None = None
) -> DataFrame:
    """Filter rows by namespace, version id, or both. ``None`` disables the corresponding filter."""
    if namespace is not None:
        df = df.filter(F.col("namespace") == namespace)
    return df if version_id is None else df.filter(F.col("version_id") == version_id)


def filter_version_files(
    files: DataFrame, namespace: str | None = None, version_id: int | None = None
) -> DataFrame:
    """Return a dataset's source files: those in the selected versions with at least one tag."""
    return filter_version(files, namespace, version_id).filter(F.size("tags") > 0)


def count_annotations(tags: Column | str) -> Column:
    return array_sum(tags, lambda tag: list_size(tag["annotations"]))


def count_points(tags: Column | str) -> Column:
    return array_sum(
        tags, lambda tag: array_sum(tag["annotations"]["bounding_poly"], list_size)
    )


def flatten_annotations(files: DataFrame) -> DataFrame:
    """Explode to one row per annotation, with ``tag_pos``, ``tag_id``, ``label``, ``ann_pos`` and ``bounding_poly``."""
    file_columns = files.drop("tags").columns
    return files.select(
        *file_columns, F.posexplode("tags").alias("tag_pos", "tag")
    ).select(
        *file_columns,
        "tag_pos",
        F.col("tag.id").alias("tag_id"),
        F.col("tag.name").alias("label"),
        F.posexplode("tag.annotations.bounding_poly").alias("ann_pos", "bounding_poly"),
    )


def polygon_to_bbox(annotations: DataFrame) -> DataFrame:
    """Replace ``bounding_poly`` with its four bounding box coordinates, all null if the polygon is invalid."""
    return expand_struct(annotations, polygon_extent(F.col("bounding_poly"))).drop(
        "bounding_poly"
    )


def extract_labelled_boxes(files: DataFrame) -> DataFrame:
    """Replace ``tags`` with ``boxes``: the labelled bounding boxes of valid polygons, in tag and annotation order."""
    boxes = F.flatten(
        F.transform(
            "tags", lambda tag: _extents_to_boxes(_tag_extents(tag), label=tag["name"])
        )
    )
    return files.withColumn(
        "boxes", F.filter(boxes, lambda box: box["xmin"].isNotNull())
    ).drop("tags")


def extract_boxes_with_class_ids(files: DataFrame, tags: DataFrame) -> DataFrame:
    """Replace ``tags`` with ``boxes``: one per annotation, in order, with nulls for missing fields.

    The remaining columns must uniquely identify a file; duplicate files are merged into one row. Polygons are reduced
    to bounding boxes before the shuffle, and each aggregation group holds only a single file's tags.
    """
    file_key = files.drop("tags").columns
    file_tags = files.select(
        *file_key, F.posexplode_outer("tags").alias("tag_pos", "tag")
    ).select(
        *file_key,
        "tag_pos",
        F.col("tag.id").alias("tag_id"),
        F.col("tag.name").alias("label"),
        _tag_extents(F.col("tag")).alias("extents"),
    )
    sorted_tags = F.sort_array(
        F.collect_set(F.struct("tag_pos", "label", "label_id", "extents"))
    )
    boxes = F.transform(
        sorted_tags,
        lambda tag: _extents_to_boxes(
            tag["extents"], label=tag["label"], label_id=tag["label_id"]
        ),
    )
    return (
        join_tag_ids(file_tags, tags)
        .groupBy(*file_key)
        .agg(F.flatten(boxes).alias("boxes"))
    )


def build_manifest(files: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per file with its ``path`` and ``boxes``, and a ``reason`` if it is invalid for training."""
    return _validate_manifest_rows(extract_boxes_with_class_ids(files, tags))


def build_page_manifest(pages: DataFrame, tags: DataFrame) -> DataFrame:
    """Like ``build_manifest``, for the ``files`` of server pages. Joining once per page avoids regrouping by file."""

    def tag_to_boxes(tag: Column) -> Column:
        return _extents_to_boxes(
            _tag_extents(tag), label=tag["name"], label_id=F.col("classes")[tag["id"]]
        )

    files = join_class_maps(pages, tags).select(
        "*", F.posexplode("files").alias("file_pos", "file")
    )
    boxes = F.coalesce(F.flatten(F.transform("file.tags", tag_to_boxes)), F.array())
    page_columns = pages.drop("files").columns
    return _validate_manifest_rows(
        files.select(
            *page_columns, "file_pos", "file.url", "file.name", boxes.alias("boxes")
        )
    )


def check_annotations(files: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per file with a failure flag for each of ``VALIDATION_CHECKS``. Untagged files fail no other check."""

    def is_out_of_range(value: Column) -> Column:
        return is_finite(value) & ~value.between(0, 1)

    def has_out_of_range_point(polygon: Column) -> Column:
        return F.exists(
            polygon,
            lambda point: is_out_of_range(point["x"]) | is_out_of_range(point["y"]),
        )

    out_of_range = F.exists(
        "tags",
        lambda tag: F.exists(
            tag["annotations"]["bounding_poly"], has_out_of_range_point
        ),
    )
    flagged_files = files.withColumns(
        {
            "untagged": list_size("tags") == 0,
            "out_of_range": out_of_range.eqNullSafe(True),
        }
    )
    checks = {
        "no_url": ~F.col("untagged") & F.isnull("url"),
        "no_boxes": ~F.col("untagged") & (F.size("boxes") == 0),
        "no_class": _any_box_missing("label_id"),
        "bad_label": F.exists(
            "boxes.label", lambda label: label.isNull() | label.contains(LIST_SEPARATOR)
        ),
        "bad_polygon": _any_box_missing("xmin"),
    }
    return (
        extract_boxes_with_class_ids(flagged_files, tags)
        .withColumns(checks)
        .drop("boxes")
    )


def cap_boxes(manifest: DataFrame, k: int = MAX_BOXES) -> DataFrame:
    """Keep the first ``k`` boxes of each image, as the trainer does, and count the rest in ``n_dropped``."""
    n_dropped = F.greatest(list_size("boxes") - k, F.lit(0))
    return manifest.withColumns(
        {"boxes": F.slice("boxes", 1, k), "n_dropped": n_dropped}
    )


def _validate_manifest_rows(files_with_boxes: DataFrame) -> DataFrame:
    return flag_invalid_rows(
        files_with_boxes.withColumnRenamed("url", "path"),
        no_url=F.isnull("path"),
        no_class=_any_box_missing("label_id"),
        no_label=_any_box_missing("label"),
        bad_polygon=_any_box_missing("xmin"),
    )


def _tag_extents(tag: Column) -> Column:
    return F.coalesce(
        F.transform(tag["annotations"]["bounding_poly"], polygon_extent), F.array()
    )


def _extents_to_boxes(extents: Column, **common_fields: Column) -> Column:
    fields = [value.alias(name) for name, value in common_fields.items()]
    return F.transform(
        extents,
        lambda extent: F.struct(
            *fields, *(extent[name].alias(name) for name in CORNERS)
        ),
    )


def _any_box_missing(field: str) -> Column:
    return F.exists(f"boxes.{field}", F.isnull)
