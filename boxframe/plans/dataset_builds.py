"""End-to-end pipeline from annotation server pages to training shards, as three jobs linked by intermediate files."""

from pyspark.sql import DataFrame, SparkSession

from boxframe.operators.splits import SEED, SPLITS
from boxframe.plans.manifest_files import split_manifest_folder
from boxframe.plans.record_builds import split_folder_to_records
from boxframe.plans.server_pages import extract_manifest_pages
from boxframe.sources.job_output import resolve_output_root
from boxframe.sources.tables import VERSION_KEY


def build_dataset_from_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
    version_id: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Build each version's manifest CSV, split CSV and TFRecords, and return totals read back from the shards.

    The stages write to ``extracted``, ``split`` and ``built`` under ``output``. On a rerun, a stage whose input is
    unchanged reuses its existing output, so a failed build resumes where it stopped.
    """
    root = resolve_output_root(spark, output)
    extracted_dir, split_dir, built_dir = (
        f"{root}/{stage}" for stage in ("extracted", "split", "built")
    )
    extract_manifest_pages(spark, data_dir, extracted_dir, namespace, version_id)
    split_sizes = split_manifest_folder(spark, extracted_dir, split_dir, seed=seed)
    totals = split_folder_to_records(
        spark, data_dir, split_dir, built_dir, tag_maps=extracted_dir
    )
    return (
        split_sizes.select(*VERSION_KEY, *(f"n_{name}" for name in SPLITS))
        .join(totals, list(VERSION_KEY), "left")
        .fillna(0)
    )
