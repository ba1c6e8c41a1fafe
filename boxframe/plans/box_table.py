"""Jobs that process the flat warehouse table of bounding boxes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions.boxes import CORNERS, area_sum, has_finite_corners
from boxframe.functions.numbers import list_size
from boxframe.functions.text import LIST_SEPARATOR, join_list
from boxframe.functions.times import time_bucket
from boxframe.operators import box_table, labels
from boxframe.operators.box_table import IMAGE_SPLIT_KEY
from boxframe.operators.screening import REASON_COLUMN, flag_invalid_rows
from boxframe.sources.job_output import job_output, resolve_output_root
from boxframe.sources.stored_tables import UpsertTable
from boxframe.sources.tables import read_table
from boxframe.workspace import materialize


def load_box_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``boxes`` with class IDs, partitioned by split, and count boxes and images per split and class."""
    boxes = labels.join_label_names(
        read_table(spark, data_dir, "boxes"), read_table(spark, data_dir, "label_map")
    )
    flagged_boxes = flag_invalid_rows(
        boxes,
        no_split=box_table.has_invalid_split(),
        no_path=F.isnull("path"),
        bad_number=~has_finite_corners(),
    )
    with job_output(spark, output) as out:
        valid_boxes = (
            out.quarantine("boxes", flagged_boxes)
            .withColumn("split", F.lower("type"))
            .drop("type")
        )
        stored_boxes = out.table("boxes", valid_boxes, partition_by=["split"])
    return stored_boxes.groupBy("split", "label_id").agg(
        F.count("*").alias("n_boxes"), F.count_distinct("path").alias("n_images")
    )


def group_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``images``, one row per image and split with parallel label and coordinate arrays, and return a summary."""
    flagged_boxes = box_table.flag_incomplete_boxes(
        read_table(spark, data_dir, "boxes")
    )
    with job_output(spark, output) as out:
        grouped = box_table.group_boxes(out.quarantine("boxes", flagged_boxes))
        array_columns = [f"boxes.{name}" for name in ("label", *CORNERS)]
        images = out.table("images", grouped.select(*IMAGE_SPLIT_KEY, *array_columns))
    has_no_separator = ~F.exists("label", lambda label: label.contains(LIST_SEPARATOR))
    return images.select(
        *IMAGE_SPLIT_KEY,
        list_size("label").alias("n_boxes"),
        F.when(has_no_separator, join_list(F.col("label"))).alias("labels"),
        F.element_at("xmin", 1).alias("first_xmin"),
        F.element_at("ymax", -1).alias("last_ymax"),
        area_sum(F.arrays_zip(*CORNERS)).alias("area_sum"),
    )


def unknown_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report boxes whose label is missing from the label map, and count them by label."""
    unmatched_boxes = labels.unknown_labels(
        read_table(spark, data_dir, "boxes"), read_table(spark, data_dir, "label_map")
    )
    with job_output(spark, output) as out:
        report = out.table("reports/unknown_labels", unmatched_boxes)
    return report.groupBy("label").agg(
        F.count("*").alias("n_boxes"),
        F.count_distinct("path").alias("n_images"),
        F.min("path").alias("first_path"),
    )


def validate_box_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid training rows to ``clean_boxes``, quarantine the rest, and count rows by validation result."""
    boxes = read_table(spark, data_dir, "boxes")
    label_map = read_table(spark, data_dir, "label_map")
    flagged_boxes = materialize(
        box_table.validate_training_boxes(boxes, label_map), "boxes"
    )
    with job_output(spark, output) as out:
        out.table("clean_boxes", out.quarantine("boxes", flagged_boxes))
    return flagged_boxes.groupBy(
        F.coalesce(REASON_COLUMN, F.lit("ok")).alias("verdict")
    ).agg(F.count("*").alias("n_rows"), F.count_distinct("path").alias("n_images"))


def merge_box_loads(
    spark: SparkSession, data_dir: str, output: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert the box table into the per-image ``manifest`` in batches of roughly equal size, split by load time."""
    root = resolve_output_root(spark, output)
    manifest = get_manifest_table(spark, root)
    boxes = read_table(spark, data_dir, "boxes")
    load_second = time_bucket(F.col("loaded_at"), 1)
    boundaries = boxes.select(load_second.alias("second")).approxQuantile(
        "second", [n / n_loads for n in range(n_loads)], 0.01
    )
    batch_index = sum(
        ((load_second >= boundary).cast("int") for boundary in boundaries[1:]), F.lit(0)
    )
    with job_output(spark, root) as out:
        valid_boxes = out.quarantine("boxes", box_table.flag_incomplete_boxes(boxes))
        for i in range(n_loads):
            apply_box_load(manifest, valid_boxes.filter(batch_index == i))
    return manifest.read().select(
        *IMAGE_SPLIT_KEY,
        list_size("boxes").alias("n_boxes"),
        list_size(F.array_distinct("boxes.label")).alias("n_labels"),
        "first_loaded_at",
        "last_loaded_at",
    )


def get_manifest_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{output}/manifest", IMAGE_SPLIT_KEY, group=IMAGE_SPLIT_KEY
    )


def apply_box_load(manifest: UpsertTable, batch: DataFrame) -> None:
    """Upsert the images affected by one batch. The operation is idempotent and independent of batch order."""
    existing_rows = manifest.read(matching=batch) if manifest.exists() else None
    manifest.upsert(box_table.merge_box_load(batch, existing_rows))
