"""Jobs that prepare requested training runs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions import paths
from boxframe.operators.lineage import aggregate_lineage
from boxframe.operators.screening import flag_invalid_rows
from boxframe.operators.skew import skew_join
from boxframe.operators.training_requests import (
    BATCH_SIZE,
    add_resume_steps,
    add_training_settings,
)
from boxframe.sources.job_output import job_output
from boxframe.sources.label_maps import (
    LABEL_MAP_FILENAME,
    export_label_map,
    label_map_file,
)
from boxframe.sources.tables import VERSION_KEY, read_table
from boxframe.sources.trainer_configs import (
    PRETRAINED_CHECKPOINT,
    ModelFamily,
    load_model_families,
    read_configs,
    write_configs,
)
from boxframe.workspace import materialize


def prepare_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = BATCH_SIZE,
    records_dir: str | None = None,
    templates: str | None = None,
    checkpoint: str = PRETRAINED_CHECKPOINT,
) -> DataFrame:
    """Write the ``settings``, trainer config and label map of every training request; report those that cannot resume.

    Configs point to each version's shards in ``records_dir``, the ``records`` folder of ``annotations_to_records``,
    or by default in the run's own folder. See ``write_trainer_configs`` for ``templates`` and ``checkpoint``.
    """
    requests = read_table(spark, data_dir, "job_requests").filter("kind = 'train'")
    tags = read_table(spark, data_dir, "version_tags")
    settings = _load_training_settings(spark, data_dir)
    with job_output(spark, output) as out:
        label_maps_dir = out.path("label_maps")
        out.meanwhile(lambda: export_label_map(tags, requests, label_maps_dir))
        config_columns = {
            "batch_size": F.lit(batch_size),
            "label_map_path": F.concat(F.lit(f"{label_maps_dir}/"), label_map_file()),
            "train_path": _shard_path_pattern("train", records_dir),
            "eval_path": _shard_path_pattern("val", records_dir),
        }
        settings = out.table("settings", settings.withColumns(config_columns))
        out.report(
            "no_checkpoint",
            settings.filter(F.isnull("resume_step")).select(
                "run_id", *VERSION_KEY, "prev_run_id"
            ),
        )
        write_configs(
            settings.dropna(subset="total_steps"),
            load_model_families(templates, checkpoint),
            out.path("configs"),
        )
    return settings.select(
        "run_id",
        "model_name",
        "num_classes",
        "eval_count",
        "resume_step",
        "total_steps",
        "quantization_delay",
    )


def prepare_retraining(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write the ``settings`` of each retraining request that can resume; quarantine the rest."""
    requests = read_table(spark, data_dir, "job_requests").filter("kind = 'retrain'")
    requests = requests.select("run_id", *VERSION_KEY, "prev_run_id", "num_steps")
    retrain_settings = add_resume_steps(
        requests, read_table(spark, data_dir, "run_checkpoints")
    )
    flagged = flag_invalid_rows(
        retrain_settings,
        no_previous_run=F.isnull("prev_run_id"),
        no_checkpoint=F.isnull("last_step"),
        no_step_target=F.isnull("total_steps"),
    )
    with job_output(spark, output) as out:
        out.table(
            "settings",
            out.quarantine("requests", flagged).withColumn(
                "batch_size", F.lit(batch_size)
            ),
        )
    return retrain_settings.selectExpr(
        "run_id",
        "prev_run_id",
        "last_step",
        "checkpoint_path",
        "total_steps",
        "total_steps IS NOT NULL AS ready",
    )


def write_trainer_configs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = BATCH_SIZE,
    templates: str | None = None,
    checkpoint: str = PRETRAINED_CHECKPOINT,
    families: Mapping[str, ModelFamily] | None = None,
) -> DataFrame:
    """Write a complete config for every training and retraining request, and read its settings back from the file.

    A training request renders its model family's template, ``<templates>/<family>.config``, and starts from
    ``checkpoint`` with ``{family}`` substituted. Pass ``families`` to supply both directly. A retraining request
    inherits the config of the run it resumes, with a new step target. Requests that get no config are quarantined.
    """
    requests = read_table(spark, data_dir, "job_requests")
    train_settings = materialize(_load_training_settings(spark, data_dir), "settings")
    retrain_settings = add_resume_steps(
        requests.filter("kind = 'retrain'"),
        read_table(spark, data_dir, "run_checkpoints"),
    )
    step_targets = train_settings.select("run_id", "total_steps")
    step_targets = materialize(
        retrain_settings.select(*step_targets.columns, "prev_run_id").unionByName(
            step_targets, True
        ),
        "targets",
    )
    lineage = aggregate_lineage(
        step_targets, F.isnull("total_steps").cast("long")
    ).withColumnRenamed("total", "n_without_target")
    root_settings = train_settings.selectExpr(
        "run_id AS root_run_id",
        "model_name",
        "num_classes",
        "eval_count",
        "quantization_delay",
    )
    flagged = flag_invalid_rows(
        skew_join(step_targets.join(lineage, "run_id"), root_settings, ["root_run_id"]),
        no_step_target=F.isnull("total_steps"),
        retrain_cycle=F.isnull("root_run_id"),
        no_previous_config=F.isnull("model_name") | (F.col("n_without_target") > 0),
    )
    config_columns = {
        "batch_size": F.lit(batch_size),
        "label_map_path": F.format_string(
            f"%d/pipeline/{LABEL_MAP_FILENAME}", "root_run_id"
        ),
        "train_path": _shard_path_pattern("train", run="root_run_id"),
        "eval_path": _shard_path_pattern("val", run="root_run_id"),
    }
    with job_output(spark, output) as out:
        settings = out.quarantine(
            "requests", materialize(flagged, "requests")
        ).withColumns(config_columns)
        config_files = write_configs(
            settings,
            families or load_model_families(templates, checkpoint),
            out.path("configs"),
        )
    output_columns = "run_id fine_tune_checkpoint num_classes train_path eval_path label_map_path total_steps config_text"
    return read_configs(config_files).select(*output_columns.split())


def retrain_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run back to its root run, summing the requested steps along its lineage."""
    # In a cycle, sums keep doubling until the cycle is detected, so use a wide decimal to avoid overflow.
    lineage = aggregate_lineage(
        read_table(spark, data_dir, "job_requests"),
        F.zeroifnull("num_steps").cast("decimal(38, 0)"),
    )
    return lineage.selectExpr(
        "run_id", "root_run_id", "depth", "try_cast(total AS BIGINT) AS chain_steps"
    )


def _load_training_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = (
        read_table(spark, data_dir, "job_requests")
        .filter("kind = 'train'")
        .drop("kind", "tf_url", "tflite_url")
    )
    tables = (
        read_table(spark, data_dir, name)
        for name in ("version_tags", "annotated_files", "run_checkpoints")
    )
    return add_training_settings(requests, *tables)


def _shard_path_pattern(
    split: str, records_dir: str | None = None, run: str = "run_id"
) -> Column:
    pattern = paths.shard_glob(F.lit(split))
    if records_dir is None:
        return F.format_string("%d/records/%s", run, pattern)
    return F.concat(
        F.lit(f"{records_dir}/"), paths.group_file_path(VERSION_KEY, pattern)
    )
