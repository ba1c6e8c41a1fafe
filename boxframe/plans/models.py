"""Model jobs: anchor fitting and coverage checks, baseline classifier training, and detector inference."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.functions.boxes import CORNERS, is_valid_box
from boxframe.models import anchors, box_classifier, single_shot
from boxframe.operators.anchor_matching import compute_anchor_coverage
from boxframe.operators.box_table import filter_split, has_invalid_split
from boxframe.operators.checkpoints import get_latest_checkpoint
from boxframe.operators.decoding import MAX_PIXELS
from boxframe.operators.images import load_images_with_boxes
from boxframe.operators.labels import join_label_names
from boxframe.operators.screening import (
    REASON_COLUMN,
    filter_accepted,
    flag_invalid_rows,
    filter_rejected,
)
from boxframe.operators.skew import skew_join
from boxframe.sources.job_output import job_output
from boxframe.sources.tables import RUN_KEY, read_table
from boxframe.workspace import materialize


def fit_anchor_ratios(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Fit a detector's three anchor aspect ratios to the training boxes."""
    boxes_df = filter_split(read_table(spark, data_dir, "boxes"), "train").filter(
        is_valid_box()
    )
    return anchors.fit_anchor_ratios(boxes_df, iterations=iterations)


def check_anchor_coverage(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.5
) -> DataFrame:
    """Report how well the single-shot detector's anchors overlap each training box, and how many match it."""
    boxes_df = filter_split(read_table(spark, data_dir, "boxes"), "train").filter(
        F.isnotnull("path") & is_valid_box()
    )
    return compute_anchor_coverage(boxes_df, min_overlap=min_overlap)


def train_box_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on box colour features, save it as ``model``, and reload it to score the held-out splits."""
    boxes_df = read_table(spark, data_dir, "boxes").filter(
        is_valid_box() & ~has_invalid_split()
    )
    boxes_df = join_label_names(
        boxes_df, read_table(spark, data_dir, "label_map"), "inner"
    )
    columns = ("path", "type", *CORNERS, "label_id")
    boxes_df = boxes_df.select(*columns).distinct()
    images_df = load_images_with_boxes(
        boxes_df, read_table(spark, data_dir, "image_files"), ["type", "label_id"]
    )
    features_df = materialize(
        box_classifier.extract_colour_features(images_df), "colours"
    )
    train_df = features_df.filter("type = 'TRAIN'")
    holdout_df = features_df.filter("type != 'TRAIN'")
    with job_output(spark, output) as out:
        if train_df.isEmpty():
            predictions_df = holdout_df.withColumn(
                "predicted_id", F.lit(None).cast("long")
            )
        else:
            box_classifier.fit_classifier(train_df).save(out.path("model"))
            predictions_df = box_classifier.classify_boxes(
                holdout_df, PipelineModel.load(out.path("model"))
            )
        predictions_df = out.table(
            "predictions", predictions_df.select(*columns, "predicted_id")
        )
        accuracy = F.expr("avg(int(predicted_id <=> label_id))").alias("accuracy")
        out.report(
            "accuracy",
            predictions_df.groupBy("type").agg(F.count("*").alias("n_boxes"), accuracy),
        )
    return predictions_df


def detect_objects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_pixels: int = MAX_PIXELS,
) -> DataFrame:
    """Restore each run's latest checkpoint and run inference on its validation images.

    The scored boxes are written to ``detections.parquet`` with the schema the evaluation jobs expect. Runs with a
    missing or incomplete checkpoint are reported, and invalid images are quarantined.
    """
    validation_df = materialize(
        read_table(spark, data_dir, "validation_images").distinct(), "listed"
    )
    checkpoints_df = get_latest_checkpoint(
        read_table(spark, data_dir, "run_checkpoints")
    ).toDF(*RUN_KEY, "step", "path")
    runs_df = (
        validation_df.select(*RUN_KEY)
        .distinct()
        .join(checkpoints_df, list(RUN_KEY), "left")
    )
    models_df = flag_invalid_rows(
        skew_join(runs_df, read_table(spark, data_dir, "checkpoint_weights"), ["path"]),
        no_checkpoint=F.isnull("step"),
        no_weights=F.isnull("input_size"),
        broken_weights=~single_shot.is_valid_network(),
    )
    models_df = materialize(models_df, "networks")
    with job_output(spark, output) as out:
        out.report(
            "runs_without_detector",
            filter_rejected(models_df).select(*RUN_KEY, "step", "path", REASON_COLUMN),
        )
        images_df = read_table(spark, data_dir, "image_files")
        detections_df = single_shot.run_inference(
            validation_df, filter_accepted(models_df), images_df, max_pixels
        )
        detections_df = out.quarantine(
            "images", materialize(detections_df, "detections")
        )
        boxes_df = detections_df.select(
            *RUN_KEY,
            "path",
            "step",
            F.posexplode(F.arrays_zip(*single_shot.DETECTION_FIELD_TYPES))
        )
        boxes_df = boxes_df.selectExpr(
            *RUN_KEY, "path", "pos + 1L AS place", "step", "col.*"
        )
        # IDs increase with a detection's rank within its image, because evaluation breaks ties by ID.
        metadata_cols = {
            "det_id": F.expr("(xxhash64(run_id, path) << 7) + place"),
            "emitted_at": F.localtimestamp(),
        }
        return out.table(
            "detections.parquet", boxes_df.withColumns(metadata_cols)
        ).drop(*metadata_cols)
