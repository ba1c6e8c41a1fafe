"""Jobs that build TFRecord training shards. Each job returns data read back from the shards it wrote.

Shards are written under ``records``, and ``reports/shard_sets`` lists each split's size and file pattern. Images are
read from the ``image_files`` table or, with ``fetch_images``, directly from storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions.boxes import CORNERS, area_sum, has_finite_corners
from boxframe.functions.numbers import list_size
from boxframe.functions.text import join_list
from boxframe.operators.annotations import (
    build_manifest,
    filter_version,
    filter_version_files,
)
from boxframe.operators.box_table import (
    TABLE_SPLITS,
    filter_split,
    group_boxes,
    has_invalid_split,
)
from boxframe.operators.images import validate_images
from boxframe.operators.labels import join_label_names, unknown_labels
from boxframe.operators.packing import PACKED_COLUMNS, unpack_lists
from boxframe.operators.screening import flag_invalid_rows
from boxframe.operators.skew import skew_join, repartition_small_scan
from boxframe.operators.splits import SEED, SPLITS, split_dataset
from boxframe.sources import csv_files
from boxframe.sources.files import find_missing_files
from boxframe.sources.job_output import (
    JobOutput,
    build_if_stale,
    get_current_output_path,
    job_output,
    resolve_output_root,
    resolve_input_path,
)
from boxframe.sources.label_maps import export_label_map
from boxframe.sources.record_sets import (
    IMAGE_METADATA_COLUMNS,
    describe_shard_sets,
    read_image_records,
    write_image_records,
)
from boxframe.sources.tables import (
    RUN_KEY,
    VERSION_KEY,
    VERSION_PARTITION_SCHEMA,
    read_table,
    scan_box_table,
    table_path,
)
from boxframe.sources.tfrecords import SHARD_BYTES, plan_shards
from boxframe.workspace import materialize

# Minimum shard count for a resumable build, so even a small build loses only part of its work when interrupted.
RESUMABLE_SHARDS = 8


def annotations_to_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
    version_id: int | None = None,
    seed: int = SEED,
    shard_bytes: int = SHARD_BYTES,
    fetch_images: bool = False,
) -> DataFrame:
    """Split each version's annotated images 70/15/15 and write them as shards, with the version's label map."""
    files_df = filter_version_files(
        read_table(spark, data_dir, "annotated_files"), namespace, version_id
    )
    tags_df = filter_version(
        read_table(spark, data_dir, "version_tags"), namespace, version_id
    )
    images_df = _read_image_table(spark, data_dir, fetch_images)

    def build(out: JobOutput) -> None:
        out.meanwhile(
            lambda: export_label_map(tags_df, files_df, out.path("label_maps"))
        )
        flagged_df = materialize(
            validate_images(
                build_manifest(repartition_small_scan(files_df, "file_id"), tags_df),
                images_df,
            ),
            "manifest",
        )
        valid_df = out.quarantine("files", flagged_df)
        manifest_df = out.table(
            "manifest", split_dataset(valid_df, ["file_id"], VERSION_KEY, seed=seed)
        )
        _write(
            out,
            plan_shards(manifest_df, ["file_id"], SPLITS, VERSION_KEY, shard_bytes),
            images_df,
            VERSION_KEY,
        )

    source_paths = _get_source_paths(
        data_dir, fetch_images, "annotated_files", "version_tags"
    )
    options = {
        "namespace": namespace,
        "version_id": version_id,
        "seed": seed,
        "shard_bytes": shard_bytes,
    }
    records_df = _read_written_records(
        spark, build_if_stale(spark, output, build, source_paths, **options)
    )
    return records_df.select(
        *VERSION_KEY,
        "split",
        "filename",
        "height",
        "width",
        "format",
        "image_md5",
        join_list(F.col("boxes.label_id")).alias("label_ids"),
        area_sum("boxes").alias("area_sum"),
    )


def box_table_to_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
    source_format: str = "parquet",
    shard_bytes: int = SHARD_BYTES,
    fetch_images: bool = False,
) -> DataFrame:
    """Write one record per image and split from the box table, or from a ``source`` with the same columns."""
    boxes_df = scan_box_table(
        spark, source or table_path(data_dir, "boxes"), source_format
    )
    images_df = _read_image_table(spark, data_dir, fetch_images)

    def build(out: JobOutput) -> None:
        manifest_df = _build_box_manifest(
            out, boxes_df, read_table(spark, data_dir, "label_map"), images_df
        )
        _write(
            out,
            plan_shards(manifest_df, ["path"], TABLE_SPLITS, shard_bytes=shard_bytes),
            images_df,
        )

    source_paths = (
        None
        if source
        else _get_source_paths(data_dir, fetch_images, "boxes", "label_map")
    )
    records_df = _read_written_records(
        spark,
        build_if_stale(spark, output, build, source_paths, shard_bytes=shard_bytes),
    )
    return records_df.select("*", F.posexplode("boxes")).selectExpr(
        "split",
        "filename",
        "height",
        "width",
        "format",
        "image_md5",
        "bigint(pos) AS box_no",
        "col.*",
    )


def split_files_to_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shard_bytes: int = SHARD_BYTES,
    fetch_images: bool = False,
) -> DataFrame:
    """Write one record per row of each run's train, val and test CSVs."""
    unpacked_df = unpack_lists(
        csv_files.parse_split_files(read_table(spark, data_dir, "job_files"))
    )
    images_df = _read_image_table(spark, data_dir, fetch_images)

    def build(out: JobOutput) -> None:
        manifest_df = out.quarantine(
            "rows", materialize(validate_images(unpacked_df, images_df), "manifest")
        )
        _write(
            out,
            plan_shards(manifest_df, ["file", "row_pos"], SPLITS, RUN_KEY, shard_bytes),
            images_df,
            RUN_KEY,
        )

    source_paths = _get_source_paths(data_dir, fetch_images, "job_files")
    records_df = _read_written_records(
        spark,
        build_if_stale(spark, output, build, source_paths, shard_bytes=shard_bytes),
    )
    return records_df.select(
        "run_id",
        "split",
        "filename",
        "height",
        "width",
        "format",
        join_list(F.col("boxes.label")).alias("labels"),
        join_list(F.col("boxes.label_id")).alias("label_ids"),
        area_sum("boxes").alias("area_sum"),
    )


def split_folder_to_records(
    spark: SparkSession,
    data_dir: str,
    splits: str,
    output: str,
    tag_maps: str | None = None,
    partitions: str = VERSION_PARTITION_SCHEMA,
    shard_bytes: int = SHARD_BYTES,
    fetch_images: bool = False,
) -> DataFrame:
    """Write one record per row of the stored train, val and test CSVs, and return totals per partition.

    ``splits`` is the output of ``split_manifest_folder`` or ``split_manifest_files``, or any folder with the same
    layout, partitioned by the columns in ``partitions``. Label maps are also written if ``tag_maps`` points to the
    output of ``extract_manifest_pages`` or a folder of tag maps. ``data_dir`` supplies the images.
    """
    partition_cols = csv_files.parse_partition_schema(partitions).names
    images_df = _read_image_table(spark, data_dir, fetch_images)
    splits = resolve_input_path(spark, splits, "splits")
    tag_maps = tag_maps and resolve_input_path(spark, tag_maps, "tag_maps")

    def build(out: JobOutput) -> None:
        unpacked_df = unpack_lists(csv_files.scan_split_csv(spark, splits, partitions))
        flagged_df = materialize(validate_images(unpacked_df, images_df), "manifest")
        if tag_maps:
            tags_df = materialize(
                csv_files.scan_tag_maps(spark, tag_maps, partitions), "tags"
            )
            partition_keys_df = tags_df.select(*partition_cols).union(
                flagged_df.select(*partition_cols)
            )
            out.meanwhile(
                lambda: export_label_map(
                    tags_df, partition_keys_df, out.path("label_maps"), partition_cols
                )
            )
        _write(
            out,
            plan_shards(
                out.quarantine("rows", flagged_df),
                PACKED_COLUMNS,
                SPLITS,
                partition_cols,
                shard_bytes,
            ),
            images_df,
            partition_cols,
        )

    image_table_paths = _get_source_paths(data_dir, fetch_images)
    source_paths = image_table_paths and [
        *image_table_paths,
        *filter(None, [splits, tag_maps]),
    ]
    managed_folders = csv_files.filter_managed_folders(splits, tag_maps)
    output_path = build_if_stale(
        spark,
        output,
        build,
        source_paths,
        managed_folders,
        partitions=partitions,
        shard_bytes=shard_bytes,
    )
    metrics = {
        "n_boxes": list_size("boxes"),
        "image_bytes": "image_bytes",
        "area_sum": area_sum("boxes"),
    }
    agg_exprs = (F.sum(metric).alias(name) for name, metric in metrics.items())
    return (
        _read_written_records(spark, output_path, details=())
        .groupBy(*partition_cols)
        .agg(F.count("*").alias("n_records"), *agg_exprs)
    )


def resume_record_build(
    spark: SparkSession, data_dir: str, output: str | None = None, stop_after: int = 3
) -> DataFrame:
    """Build the training split in two passes: stop after ``stop_after`` shards, then resume to completion."""
    output_root = resolve_output_root(spark, output)
    continue_record_build(spark, data_dir, output_root, max_shards=stop_after)
    shards_df = continue_record_build(spark, data_dir, output_root)
    return read_image_records(shards_df).select(
        "filename",
        "image_md5",
        list_size("boxes").alias("n_boxes"),
        list_size(F.array_distinct("boxes.label_id")).alias("n_classes"),
    )


def continue_record_build(
    spark: SparkSession,
    data_dir: str,
    output: str,
    max_shards: int | None = None,
    shard_bytes: int = SHARD_BYTES,
    fetch_images: bool = False,
) -> DataFrame:
    """Write the box table's training shards missing from ``<output>/records``, and return all planned shard paths.

    The first call persists the image-to-shard assignment, and later calls reuse that plan. A shard only gets its
    final filename once it is fully written, so the existing files are exactly the completed work.
    """
    output_root = resolve_output_root(spark, output)
    images_df = _read_image_table(spark, data_dir, fetch_images)
    if get_current_output_path(spark, output_root) is None:
        boxes_df = filter_split(read_table(spark, data_dir, "boxes"), "train")
        label_map_df = read_table(spark, data_dir, "label_map")
        with job_output(spark, output_root) as out:
            out.report(
                "unknown_labels",
                unknown_labels(boxes_df, label_map_df).groupBy("label").count(),
            )
            manifest_df = _build_box_manifest(out, boxes_df, label_map_df, images_df)
            out.table(
                "plan",
                plan_shards(
                    manifest_df, ["path"], ["train"], (), shard_bytes, RESUMABLE_SHARDS
                ),
            )

    plan_df = spark.read.parquet(f"{get_current_output_path(spark, output_root)}/plan")
    records_dir = f"{output_root}/records"
    shards_df = plan_df.filter(F.isnull("place")).select("file")
    pending_shards_df = find_missing_files(shards_df, records_dir)
    if max_shards is not None:
        pending_shards_df = pending_shards_df.orderBy("file").limit(max_shards)
    pending_plan_df = skew_join(
        plan_df, materialize(pending_shards_df, "due-shards"), ["file"], "left_semi"
    )
    write_image_records(pending_plan_df, images_df, records_dir).write.format(
        "noop"
    ).mode("append").save()
    return shards_df.select(F.concat(F.lit(f"{records_dir}/"), "file").alias("path"))


def _read_image_table(
    spark: SparkSession, data_dir: str, fetch_images: bool
) -> DataFrame | None:
    return None if fetch_images else read_table(spark, data_dir, "image_files")


def _get_source_paths(
    data_dir: str, fetch_images: bool, *table_names: str
) -> list[str] | None:
    """Return the staleness check's input paths, or None to force a rebuild, as fetched images can change untracked."""
    return (
        None
        if fetch_images
        else [table_path(data_dir, name) for name in (*table_names, "image_files")]
    )


def _build_box_manifest(
    out: JobOutput,
    boxes_df: DataFrame,
    label_map_df: DataFrame,
    images_df: DataFrame | None,
) -> DataFrame:
    labeled_df = join_label_names(boxes_df, label_map_df)
    flagged_df = flag_invalid_rows(
        labeled_df,
        no_split=has_invalid_split(),
        unknown_label=F.isnull("label_id"),
        bad_number=~has_finite_corners(),
    )
    valid_df = out.quarantine(
        "boxes", materialize(validate_images(flagged_df, images_df), "boxes")
    )
    valid_df = valid_df.withColumn("split", F.lower("type"))
    return group_boxes(
        valid_df, ["path", "split", "n_bytes"], ["label_id", *CORNERS, "label"]
    )


def _write(
    out: JobOutput,
    plan_df: DataFrame,
    images_df: DataFrame | None,
    partition_cols: Sequence[str] = (),
) -> None:
    shards_df = out.table(
        "shards",
        write_image_records(plan_df, images_df, out.path("records"), partition_cols),
    )
    out.report("shard_sets", describe_shard_sets(shards_df, partition_cols))


def _read_written_records(
    spark: SparkSession,
    output_path: str,
    details: Sequence[str] = IMAGE_METADATA_COLUMNS,
) -> DataFrame:
    return read_image_records(
        spark.read.parquet(f"{output_path}/shards").filter("n_records > 0"), details
    )
