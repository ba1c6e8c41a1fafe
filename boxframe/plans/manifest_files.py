"""Jobs that process the manifest pages and tag maps in run folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions import paths
from boxframe.functions.numbers import list_size
from boxframe.operators.packing import PACKED_COLUMNS, unpack_lists
from boxframe.operators.splits import SEED, SPLITS, split_dataset, split_sizes
from boxframe.sources import csv_files
from boxframe.sources.files import write_text_files
from boxframe.sources.job_output import (
    JobOutput,
    build_if_stale,
    job_output,
    resolve_input_path,
)
from boxframe.sources.label_maps import label_map_file, render_tag_maps
from boxframe.sources.tables import (
    RUN_KEY,
    RUN_PARTITION_SCHEMA,
    VERSION_PARTITION_SCHEMA,
    read_table,
    table_path,
)
from boxframe.workspace import materialize


def unpack_manifest_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode the runs' manifest pages into one typed row per box. Rows with inconsistent lists are quarantined."""
    unpacked_df = unpack_lists(
        csv_files.parse_manifest_pages(read_table(spark, data_dir, "job_files"))
    )
    with job_output(spark, output) as out:
        manifest_df = out.quarantine("rows", materialize(unpacked_df, "manifest"))
    boxes_df = manifest_df.select("run_id", "path", F.posexplode("boxes"))
    return boxes_df.selectExpr("run_id", "path", "bigint(pos) AS box_no", "col.*")


def split_manifest_files(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Combine each run's manifest pages, write train, val and test CSVs under ``splits``, and read them back."""

    def build(out: JobOutput) -> None:
        manifest_df = csv_files.parse_manifest_pages(
            read_table(spark, data_dir, "job_files")
        )
        _write_splits(
            out,
            split_dataset(manifest_df, ["file", "row_pos"], RUN_KEY, seed=seed),
            RUN_KEY,
        )

    output_path = build_if_stale(
        spark, output, build, [table_path(data_dir, "job_files")], seed=seed
    )
    written_df = csv_files.scan_split_csv(
        spark, f"{output_path}/splits", RUN_PARTITION_SCHEMA
    )
    return written_df.select("run_id", "split", *PACKED_COLUMNS).withColumnRenamed(
        "labelIds", "label_ids"
    )


def split_manifest_folder(
    spark: SparkSession,
    data_dir: str,
    output: str,
    partitions: str = VERSION_PARTITION_SCHEMA,
    seed: int = SEED,
) -> DataFrame:
    """Split stored manifest pages into train, val and test CSVs, and return each partition's split sizes and folders.

    ``data_dir`` is the output of ``extract_manifest_pages``, or any folder of pages partitioned by the columns in
    ``partitions``. With no partition columns, all pages are treated as a single manifest.
    """
    pages_path = resolve_input_path(spark, data_dir, "manifests")
    partition_cols = csv_files.parse_partition_schema(partitions).names

    def build(out: JobOutput) -> None:
        manifest_df = materialize(
            csv_files.scan_manifest_csv(spark, pages_path, partitions), "pages"
        )
        _write_splits(
            out,
            split_dataset(manifest_df, PACKED_COLUMNS, partition_cols, seed=seed),
            partition_cols,
        )

    output_path = build_if_stale(
        spark,
        output,
        build,
        [pages_path],
        csv_files.filter_managed_folders(pages_path),
        partitions=partitions,
        seed=seed,
    )
    return spark.read.parquet(f"{output_path}/reports/splits")


def tag_maps_to_label_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Render each tag map CSV as a label map under ``label_maps``, and report any skipped rows."""
    files_df = read_table(spark, data_dir, "job_files").filter(
        F.col("path").endswith(paths.TAG_MAP_SUFFIX)
    )
    # A run can have several tag maps, so each label map's filename includes a hash of its source path.
    sources_df = files_df.select(
        "path", "run_id", F.md5("path").alias("source"), "content"
    )
    rendered_df = render_tag_maps(sources_df).withColumn(
        "file", label_map_file(["run_id", "source"])
    )
    with job_output(spark, output) as out:
        rendered_df = out.table("tag_maps", rendered_df)
        out.report(
            "skipped_rows",
            rendered_df.select("path", "run_id", F.inline("skipped")).drop("item"),
        )
        write_text_files(
            rendered_df, out.path("label_maps"), F.col("file"), F.col("label_map_text")
        )
    return rendered_df.select(
        "path",
        "run_id",
        "num_classes",
        list_size("skipped").alias("n_skipped"),
        "label_map_text",
    )


def _write_splits(
    out: JobOutput, splits_df: DataFrame, partition_cols: Sequence[str]
) -> None:
    splits_df = materialize(splits_df, "manifest")
    splits_dir = out.path("splits")
    partition_dirs = [paths.partition_path(partition_cols)] if partition_cols else []
    folder_cols = {
        f"{name}_folder": F.concat_ws(
            "/", F.lit(splits_dir), *partition_dirs, F.lit(f"split={name}")
        )
        for name in SPLITS
    }
    out.report(
        "splits", split_sizes(splits_df, partition_cols).withColumns(folder_cols)
    )
    csv_files.write_split_csv(splits_df, splits_dir, partition_cols)
