"""Jobs that process the annotation server's files and tag dictionaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions.boxes import CORNERS, area_sum
from boxframe.functions.numbers import list_size
from boxframe.functions.text import join_list
from boxframe.operators import annotations, labels, splits
from boxframe.operators.annotations import (
    VALIDATION_CHECKS,
    MAX_BOXES,
    filter_version,
    filter_version_files,
)
from boxframe.operators.skew import repartition_small_scan
from boxframe.operators.splits import SEED, SPLITS
from boxframe.sources import label_maps
from boxframe.sources.job_output import job_output
from boxframe.sources.tables import VERSION_KEY, read_table
from boxframe.workspace import materialize

# Distinct counts are exact up to 2**14 images, and have a standard error below 1% beyond that.
SKETCH_BITS = 14


def polygons_to_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each polygon to a bounding box, with its position in the file and its class ID."""
    files = read_table(spark, data_dir, "annotated_files").select(
        "file_id", *VERSION_KEY, "tags"
    )
    boxes = annotations.polygon_to_bbox(
        annotations.flatten_annotations(repartition_small_scan(files, "file_id"))
    )
    labeled_boxes = labels.join_tag_ids(
        boxes, read_table(spark, data_dir, "version_tags")
    )
    return labeled_boxes.selectExpr(
        "file_id",
        "bigint(tag_pos) AS tag_pos",
        "bigint(ann_pos) AS ann_pos",
        "label",
        "label_id",
        *CORNERS,
    ).distinct()


def build_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
    version_id: int | None = None,
) -> DataFrame:
    """Write the typed ``manifest`` of tagged files, quarantine those invalid for training, and return a summary."""
    files = filter_version_files(
        read_table(spark, data_dir, "annotated_files"), namespace, version_id
    )
    tags = filter_version(
        read_table(spark, data_dir, "version_tags"), namespace, version_id
    )
    with job_output(spark, output) as out:
        flagged_files = materialize(
            annotations.build_manifest(repartition_small_scan(files, "file_id"), tags),
            "manifest",
        )
        manifest = out.table("manifest", out.quarantine("files", flagged_files))
    return manifest.select(
        "file_id",
        *VERSION_KEY,
        "path",
        list_size("boxes").alias("n_boxes"),
        join_list(F.col("boxes.label")).alias("labels"),
        join_list(F.col("boxes.label_id")).alias("label_ids"),
        area_sum("boxes").alias("area_sum"),
    )


def split_dataset(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split each version's tagged files into train, val and test sets with an exact 70/15/15 ratio."""
    files = filter_version_files(read_table(spark, data_dir, "annotated_files"))
    return splits.split_dataset(
        files.select("file_id", *VERSION_KEY).distinct(),
        ["file_id"],
        VERSION_KEY,
        seed=seed,
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's split sizes. They depend only on the file count, so no ranking is needed."""
    files = filter_version_files(read_table(spark, data_dir, "annotated_files"))
    sizes = splits.target_split_sizes(F.count_distinct("file_id"))
    return files.groupBy(*VERSION_KEY).agg(
        *(size.alias(name) for name, size in sizes.items())
    )


def class_counts_per_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Count images and boxes by version, class and split, to identify classes that are missing from a split."""
    tag_counts = F.expr(
        "transform(tags, tag -> named_struct('tag_id', tag.id, 'n', array_size(tag.annotations)))"
    )
    files = filter_version_files(read_table(spark, data_dir, "annotated_files"))
    files = files.select("file_id", *VERSION_KEY, tag_counts.alias("tags")).distinct()
    file_tags = splits.split_dataset(files, ["file_id"], VERSION_KEY, seed=seed).select(
        "*", F.inline("tags")
    )
    per_file_counts = (
        labels.join_tag_ids(file_tags, read_table(spark, data_dir, "version_tags"))
        .filter("n > 0 AND label_id IS NOT NULL")
        .groupBy(*VERSION_KEY, "label_id", "file_id", "split")
        .agg(F.sum("n").alias("n"))
    )
    return per_file_counts.groupBy(*VERSION_KEY, "label_id").agg(
        F.count("*").alias("n_images"),
        F.sum("n").alias("n_boxes"),
        *(
            F.expr(f"count_if(split = '{name}')").alias(f"{name}_images")
            for name in SPLITS
        ),
        *(
            F.expr(f"sum(if(split = '{name}', n, 0))").alias(f"{name}_boxes")
            for name in SPLITS
        ),
    )


def cap_boxes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_boxes: int = MAX_BOXES,
) -> DataFrame:
    """Write each file's first ``max_boxes`` boxes (the trainer ignores the rest) and count the dropped boxes."""
    files = filter_version_files(read_table(spark, data_dir, "annotated_files")).select(
        "file_id", "url", "tags"
    )
    with job_output(spark, output) as out:
        capped_files = out.table(
            "kept_boxes",
            annotations.cap_boxes(
                annotations.extract_labelled_boxes(files), max_boxes
            ).distinct(),
        )
    return capped_files.select(
        "file_id",
        list_size("boxes").alias("n_kept"),
        "n_dropped",
        F.try_element_at("boxes.label", F.lit(-1)).alias("last_label"),
        area_sum("boxes").alias("kept_area_sum"),
    )


def count_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each version's classes and check that the class IDs in its tag dictionary are consistent with the count."""
    return labels.count_classes(read_table(spark, data_dir, "version_tags"))


def export_label_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each version's label map under ``label_maps`` and return its item count and size in bytes."""
    tags = read_table(spark, data_dir, "version_tags")
    with job_output(spark, output) as out:
        files = label_maps.export_label_map(tags, tags, out.path("label_maps"))
    return files.selectExpr(*VERSION_KEY, "n_pieces AS n_items", "n_bytes")


def validate_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report files with errors that would break or corrupt a build, and count failures per version and check."""
    files = repartition_small_scan(
        read_table(spark, data_dir, "annotated_files").drop("name"), "file_id"
    )
    with job_output(spark, output) as out:
        check_results = out.table(
            "checks",
            annotations.check_annotations(
                files, read_table(spark, data_dir, "version_tags")
            ),
        )
        failed_checks = F.array_compact(
            F.array(*(F.when(F.col(name), name) for name in VALIDATION_CHECKS))
        ).alias("faults")
        out.report(
            "faulty_files",
            check_results.select("file_id", *VERSION_KEY, "url", failed_checks).filter(
                F.size("faults") > 0
            ),
        )
    return check_results.groupBy(*VERSION_KEY).agg(
        F.count("*").alias("n_files"),
        *(F.count_if(name).alias(f"n_{name}") for name in VALIDATION_CHECKS),
    )


def approx_namespace_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct annotated image count per namespace. The row with a null namespace is the grand total.

    Each task shuffles only one small theta sketch per namespace, and the total comes from the union of the sketches.
    """
    files = filter_version_files(read_table(spark, data_dir, "annotated_files")).filter(
        F.isnotnull("url")
    )
    namespace_sketches = files.groupBy("namespace").agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(F.xxhash64("url"), SKETCH_BITS).alias("sketch"),
    )
    total_sketch = namespace_sketches.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"),
    )
    sketches = namespace_sketches.unionByName(total_sketch, allowMissingColumns=True)
    return sketches.select(
        "namespace", "n_rows", F.theta_sketch_estimate("sketch").alias("n_images")
    )


def approx_split_dataset(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Split roughly 70/15/15 by URL hash, so that training images never leak into a later version's test set."""
    files = filter_version_files(read_table(spark, data_dir, "annotated_files")).filter(
        F.isnotnull("url")
    )
    return splits.split_by_hash(
        files.select("file_id", "url").distinct(), "url", seed=seed
    )
