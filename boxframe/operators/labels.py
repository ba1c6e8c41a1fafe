"""Class ID lookups using per-version tag dictionaries or the box table's fixed label map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.operators.skew import skew_join
from boxframe.sources.tables import VERSION_KEY


def join_tag_ids(df: DataFrame, tags: DataFrame) -> DataFrame:
    """Look up ``label_id`` by version and ``tag_id``; null if unmatched. Duplicate tag IDs use their latest entry."""
    return skew_join(df, _latest_class_ids(tags), [*VERSION_KEY, "tag_id"])


def join_class_maps(df: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``classes``, a map from tag ID to class ID for each row's version. Useful for rows with many tags."""
    classes = F.map_from_entries(F.collect_list(F.struct("tag_id", "label_id"))).alias(
        "classes"
    )
    class_maps = (
        _latest_class_ids(tags)
        .dropna(subset="tag_id")
        .groupBy(*VERSION_KEY)
        .agg(classes)
    )
    return skew_join(df, class_maps, VERSION_KEY)


def join_label_names(
    boxes: DataFrame, label_map: DataFrame, how: str = "left"
) -> DataFrame:
    """Look up ``label_id`` by an exact match of ``label`` against the label map's names; null if unmatched."""
    return skew_join(
        boxes, label_map.selectExpr("name AS label", "id AS label_id"), ["label"], how
    )


def unknown_labels(boxes: DataFrame, label_map: DataFrame) -> DataFrame:
    """Return the rows whose label is null or not in the label map."""
    return join_label_names(boxes, label_map, "left_anti")


def count_classes(tags: DataFrame, by: Sequence[str] = VERSION_KEY) -> DataFrame:
    """Compute the class count passed to the trainer (the tag dictionary's row count) and validate the dictionary.

    A dictionary is ``consistent`` if its tags are unique and named, and its class IDs are exactly 1 to n.
    """
    counts = tags.groupBy(*by).agg(
        F.count("*").alias("num_classes"),
        F.count_distinct("tag_id").alias("n_tag_ids"),
        F.count_distinct("label_map_id").alias("n_class_ids"),
        F.max("label_map_id").alias("max_class_id"),
        F.expr("count_if(name IS NOT NULL AND label_map_id >= 1)").alias("n_usable"),
    )
    is_consistent = F.expr(
        "least(n_usable, n_tag_ids, n_class_ids) = num_classes AND max_class_id <=> num_classes"
    )
    return counts.withColumn("consistent", is_consistent).drop("n_usable")


def _latest_class_ids(tags: DataFrame) -> DataFrame:
    return tags.groupBy(*VERSION_KEY, "tag_id").agg(
        F.max_by("label_map_id", "pos").alias("label_id")
    )
