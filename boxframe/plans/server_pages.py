"""Jobs that fetch and process annotation server responses."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions.boxes import area_sum
from boxframe.functions.numbers import list_size
from boxframe.operators.annotations import (
    count_annotations,
    count_points,
    filter_version,
    build_page_manifest,
)
from boxframe.operators.packing import pack_lists, unpack_lists
from boxframe.operators.skew import get_latest_records, repartition_small_scan
from boxframe.sources import csv_files
from boxframe.sources.annotation_server import (
    MAX_CONNECTIONS,
    HttpFetcher,
    fetch_annotation_pages,
)
from boxframe.sources.job_output import (
    JobOutput,
    build_if_stale,
    job_output,
    resolve_output_root,
)
from boxframe.sources.server_pages import (
    get_latest_pages,
    explode_page_files,
    compute_page_coverage,
    parse_responses,
    get_latest_tags,
)
from boxframe.sources.storage import open_file
from boxframe.sources.stored_tables import UpsertTable
from boxframe.sources.tables import (
    VERSION_KEY,
    VERSION_PARTITION_SCHEMA,
    read_table,
    table_path,
)
from boxframe.workspace import materialize

FILE_IN_VERSION = (*VERSION_KEY, "url")


def fetch_server_pages(
    spark: SparkSession,
    data_dir: str,
    base_url: str,
    output: str,
    namespace: str | None = None,
    version_id: int | None = None,
    headers_file: str | None = None,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Fetch pages for the versions requested for training into a new ``server_pages`` table, and report missing pages.

    The versioned output directory can be used as ``data_dir`` for jobs that read that table. ``headers_file`` holds
    the HTTP headers as a JSON object, which keeps credentials off the command line.
    """
    headers = {}
    if headers_file:
        with open_file(headers_file) as stream:
            headers = json.loads(stream.read())
    requests_df = filter_version(
        read_table(spark, data_dir, "job_requests"), namespace, version_id
    )
    fetcher = HttpFetcher(base_url, headers)
    responses_df = fetch_annotation_pages(
        requests_df.filter("kind = 'train'"), fetcher, connections=connections
    )
    with job_output(spark, output) as out:
        return compute_page_coverage(
            parse_responses(out.table("server_pages.parquet", responses_df))
        )


def scan_annotation_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ``files`` in each page's latest valid response, and count each file's tags, annotations and points."""
    with job_output(spark, output) as out:
        pages_df = out.quarantine(
            "responses", materialize(_read_file_responses(spark, data_dir), "responses")
        )
        files_df = out.table("files", explode_page_files(get_latest_pages(pages_df)))
    count_cols = {
        "n_tags": list_size("tags"),
        "n_annotations": count_annotations("tags"),
        "n_points": count_points("tags"),
    }
    return files_df.withColumns(
        {"file_pos": F.col("file_pos").cast("long"), **count_cols}
    ).drop("tags")


def check_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's missing page count and the offset to resume fetching from."""
    return compute_page_coverage(
        materialize(
            _read_file_responses(spark, data_dir).drop("files", "body"), "responses"
        )
    )


def export_tag_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each version's tag map as CSV under ``tag_maps`` and read it back. Report versions without one."""
    raw_df = read_table(spark, data_dir, "server_pages")
    responses_df = materialize(
        parse_responses(raw_df.filter("endpoint = 'tags'")), "responses"
    )
    with job_output(spark, output) as out:
        valid_df = out.quarantine("responses", responses_df)
        all_versions_df = raw_df.select(*VERSION_KEY).distinct()
        versions_with_tags_df = valid_df.select(*VERSION_KEY).distinct()
        out.report(
            "versions_without_tags",
            all_versions_df.join(versions_with_tags_df, list(VERSION_KEY), "left_anti"),
        )
        csv_files.write_tag_map(
            get_latest_tags(valid_df), out.path("tag_maps"), VERSION_KEY
        )
    tags_df = csv_files.scan_tag_maps(
        spark, out.path("tag_maps"), VERSION_PARTITION_SCHEMA
    )
    return tags_df.select(*VERSION_KEY, "tag_id", "label_map_id", "name")


def extract_manifest_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
    version_id: int | None = None,
) -> DataFrame:
    """Write each version's manifest as CSV pages under ``manifests``, with its tag map, and read the pages back."""
    raw_df = filter_version(
        read_table(spark, data_dir, "server_pages"), namespace, version_id
    )

    def build(out: JobOutput) -> None:
        pages_df = out.quarantine(
            "responses",
            materialize(
                parse_responses(repartition_small_scan(raw_df, "request_id")),
                "responses",
            ),
        )
        tags_df = get_latest_tags(pages_df)
        out.meanwhile(
            lambda: csv_files.write_tag_map(tags_df, out.path("tag_maps"), VERSION_KEY)
        )
        packed_df = pack_lists(build_page_manifest(get_latest_pages(pages_df), tags_df))
        packed_df = out.quarantine("files", materialize(packed_df, "manifest"))
        csv_files.write_manifest_pages(packed_df, out.path("manifests"), VERSION_KEY)

    source_paths = [table_path(data_dir, "server_pages")]
    output_path = build_if_stale(
        spark, output, build, source_paths, namespace=namespace, version_id=version_id
    )
    written_df = unpack_lists(
        csv_files.scan_manifest_csv(
            spark, f"{output_path}/manifests", VERSION_PARTITION_SCHEMA
        )
    )
    return written_df.select(
        *VERSION_KEY,
        "path",
        "name",
        "labels",
        F.col("labelIds").alias("label_ids"),
        area_sum("boxes").alias("area_sum"),
    )


def upsert_annotated_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the files from all valid responses into ``annotated_files``, and return each file's merge action.

    The target table is initialized from the input table of the same name. An upsert writes only the fetched files.
    """
    output_root = resolve_output_root(spark, output)
    target_table = UpsertTable(spark, f"{output_root}/annotated_files", FILE_IN_VERSION)
    if not target_table.exists():
        target_table.upsert(
            _deduplicate_by_url(
                read_table(spark, data_dir, "annotated_files"), "file_id"
            )
        )
    existing_keys_df = target_table.read().select(
        *FILE_IN_VERSION, F.lit(True).alias("stored")
    )

    with job_output(spark, output_root) as out:
        pages_df = out.quarantine(
            "responses", materialize(_read_file_responses(spark, data_dir), "responses")
        )
        updates_df = _deduplicate_by_url(
            explode_page_files(pages_df), "request_id", "file_pos"
        )
        target_table.upsert(updates_df)

    all_keys_df = existing_keys_df.unionByName(
        updates_df.select(*FILE_IN_VERSION, F.lit(False).alias("stored"))
    )
    action_expr = "CASE WHEN bool_and(stored) THEN 'kept' WHEN bool_or(stored) THEN 'updated' ELSE 'inserted' END"
    actions_df = all_keys_df.groupBy(*FILE_IN_VERSION).agg(
        F.expr(action_expr).alias("action")
    )
    count_cols = {
        "n_tags": list_size("tags"),
        "n_annotations": count_annotations("tags"),
    }
    return actions_df.join(
        target_table.read().withColumns(count_cols).drop("tags"), list(FILE_IN_VERSION)
    )


def _read_file_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "server_pages").filter("endpoint = 'files'")
    return parse_responses(repartition_small_scan(raw_df, "request_id"))


def _deduplicate_by_url(files: DataFrame, *order: str) -> DataFrame:
    return get_latest_records(
        files.filter(F.isnotnull("url")), FILE_IN_VERSION, order
    ).select(*FILE_IN_VERSION, "name", "tags")
