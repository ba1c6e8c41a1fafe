"""Label maps: text files that map class IDs to class names for training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.functions.numbers import let, list_size
from boxframe.functions.paths import group_file_path
from boxframe.functions.text import (
    csv_fields,
    split_csv_records,
    label_map_item,
    null_to_empty,
)
from boxframe.operators.skew import skew_join
from boxframe.sources.files import write_text_files
from boxframe.sources.tables import VERSION_KEY

LABEL_MAP_FILENAME = "label_map.pbtxt"


def label_map_file(group_cols: Sequence[str] = VERSION_KEY) -> Column:
    return group_file_path(group_cols, F.lit(LABEL_MAP_FILENAME))


def export_label_map(
    tags_df: DataFrame,
    groups_df: DataFrame,
    folder: str,
    group_cols: Sequence[str] = VERSION_KEY,
) -> DataFrame:
    """Write a label map for each group in ``groups_df``, one item per tag in ``pos`` order, and return the file list.

    Tags without a name or class ID are skipped, and a group with no valid tags gets an empty file.
    """
    tags_df = (
        skew_join(groups_df.select(*group_cols).distinct(), tags_df, group_cols)
        if group_cols
        else tags_df
    )
    is_valid = (F.col("name") != "") & F.isnotnull("label_map_id")
    item = F.when(is_valid, label_map_item(F.col("name"), F.col("label_map_id")))
    return write_text_files(
        tags_df,
        folder,
        label_map_file(group_cols),
        item,
        order=["pos"],
        keep=group_cols,
    )


def render_tag_maps(files_df: DataFrame) -> DataFrame:
    """Convert the tag map CSV in each row's ``content`` to ``label_map_text``.

    ``num_classes`` counts all data rows, and ``skipped`` lists those without a name or class ID.
    """

    def render_row(record: Column, row_pos: Column) -> Column:
        def render_item(fields: Column) -> Column:
            class_id = F.get(fields, 1)
            name = F.get(fields, 2)
            is_valid = (name != "") & class_id.rlike(r"\A[0-9]{1,18}\z")
            return F.when(is_valid, label_map_item(name, class_id.cast("long")))

        return F.struct(
            row_pos.alias("row_pos"),
            record.alias("record"),
            let(csv_fields(record), render_item).alias("item"),
        )

    data_rows = F.filter(
        split_csv_records(F.col("content")), lambda _, index: index > 0
    )
    return files_df.withColumn("rows", F.transform(data_rows, render_row)).select(
        *files_df.drop("content").columns,
        list_size("rows").alias("num_classes"),
        F.filter("rows", lambda row: row["item"].isNull()).alias("skipped"),
        null_to_empty(F.array_join("rows.item", "")).alias("label_map_text"),
    )
