"""Jobs that process the status updates of versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions.paths import group_file_path
from boxframe.functions.text import join_list
from boxframe.functions.times import seconds_between
from boxframe.operators import status
from boxframe.operators.status import STATUS_DONE, ENTRY_KEY, MODEL_URIS
from boxframe.operators.training_requests import TRAINING_KINDS, get_latest_requests
from boxframe.sources.files import write_text_files
from boxframe.sources.job_output import job_output, resolve_output_root
from boxframe.sources.status_table import StatusTable
from boxframe.sources.tables import VERSION_KEY, read_table
from boxframe.workspace import materialize


def fold_training_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all status updates to the stored ``status`` table and return its entries."""
    entries = _build_status_table(
        spark, data_dir, resolve_output_root(spark, output)
    ).read()
    payload_pairs = F.expr(
        "transform(sort_array(map_entries(payload)), pair -> pair.key || '=' || pair.value)"
    )
    return entries.select(
        *ENTRY_KEY,
        "status",
        join_list(payload_pairs).alias("payload"),
        "started_at",
        "ended_at",
    )


def publish_model_uris(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the URIs of each version's latest converted model to ``status``; report versions without a done entry."""
    output_root = resolve_output_root(spark, output)
    exports = _exports(spark, data_dir)
    status_table = _build_status_table(spark, data_dir, output_root, exports)

    done_payload = F.any_value(
        F.when(F.col("step") == STATUS_DONE, F.col("payload")), True
    )
    versions = (
        status_table.read()
        .groupBy(*VERSION_KEY)
        .agg(F.max("status").alias("status"), done_payload.alias("done"))
    )
    publications = exports.join(versions, list(VERSION_KEY), "left").selectExpr(
        *VERSION_KEY,
        "run_id",
        "done IS NOT NULL AS published",
        "status",
        "done['deploymentUri'] AS deployment_uri",
        "done['tfliteUri'] AS tflite_uri",
        "done['tfjsUri'] AS tfjs_uri",
        f"bigint(array_size(map_keys(done)) - {len(MODEL_URIS)}) AS n_other_keys",
    )
    with job_output(spark, output_root) as out:
        publications = out.table("publications", publications)
        out.report(
            "not_done",
            publications.filter("NOT published").select(
                *VERSION_KEY, "run_id", "status"
            ),
        )
    return publications


def export_status_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each version's status, including its published model, as one JSON file under ``documents``."""
    output_root = resolve_output_root(spark, output)
    entries = _build_status_table(
        spark, data_dir, output_root, _exports(spark, data_dir)
    ).read()
    with job_output(spark, output_root) as out:
        documents = out.table("versions", status.build_status_documents(entries))
        file_path = group_file_path(VERSION_KEY, F.lit("status.json"))
        write_text_files(
            documents,
            out.path("documents"),
            file_path,
            F.col("document"),
            keep=VERSION_KEY,
        )
    return documents


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics for each step of dataset building and training."""
    entries = status.fold_training_status(read_table(spark, data_dir, "status_updates"))
    return status.step_durations(
        materialize(entries.select("step", "started_at", "ended_at"), "status")
    )


def find_unfinished_versions(
    spark: SparkSession, data_dir: str, silent_hours: float = 24
) -> DataFrame:
    """Return unfinished versions idle for more than ``silent_hours``, with the training request to resubmit."""
    updates = read_table(spark, data_dir, "status_updates")
    idle_seconds = seconds_between(F.col("last_ts"), updates.agg(F.max("ts")).scalar())
    stalled = status.get_version_progress(updates).filter(
        ~F.col("status").eqNullSafe(STATUS_DONE) & (idle_seconds > 3600 * silent_hours)
    )
    requests = get_latest_requests(
        read_table(spark, data_dir, "job_requests"), *TRAINING_KINDS
    )
    return stalled.drop("reached").join(
        requests.select(*VERSION_KEY, "run_id"), list(VERSION_KEY), "left"
    )


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_requests(read_table(spark, data_dir, "job_requests"), "convert")


def _build_status_table(
    spark: SparkSession,
    data_dir: str,
    output_root: str,
    exports: DataFrame | None = None,
) -> StatusTable:
    status_table = StatusTable(spark, output_root)
    entries = status.fold_training_status(read_table(spark, data_dir, "status_updates"))
    status_table.store(entries, exports)
    return status_table
