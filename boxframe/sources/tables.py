"""Input tables and their explicit schemas. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_KEY = ("namespace", "version_id")
RUN_KEY = ("run_id",)
# Partition column schemas for reading files that are partitioned by version or by run.
VERSION_PARTITION_SCHEMA = "namespace STRING, version_id BIGINT"
RUN_PARTITION_SCHEMA = "run_id BIGINT"

FILE_TAGS_SCHEMA = """ARRAY<STRUCT<id: STRING, name: STRING,
    annotations: ARRAY<STRUCT<bounding_poly: ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>>>"""
SUMMARY_SCHEMA = "STRUCT<value: ARRAY<STRUCT<tag: STRING, simple_value: FLOAT>>>"

SCHEMAS = {
    "label_map": "id BIGINT, name STRING",
    "boxes": """path STRING, type STRING, label STRING, xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE,
        loaded_at TIMESTAMP_NTZ""",
    "detections": """det_id BIGINT, run_id BIGINT, path STRING, label_id BIGINT, score DOUBLE,
        xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE, emitted_at TIMESTAMP_NTZ""",
    "image_files": "path STRING, updated_at TIMESTAMP_NTZ, content BINARY",
    "annotated_files": f"""file_id BIGINT, namespace STRING, version_id BIGINT, url STRING, name STRING,
        tags {FILE_TAGS_SCHEMA}""",
    "version_tags": "namespace STRING, version_id BIGINT, pos INT, tag_id STRING, label_map_id BIGINT, name STRING",
    "server_pages": """request_id BIGINT, namespace STRING, version_id BIGINT, endpoint STRING, page_limit INT,
        page_offset BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING""",
    "job_requests": """run_id BIGINT, kind STRING, namespace STRING, version_id BIGINT, requested_at TIMESTAMP_NTZ,
        optimization STRING, train_method STRING, num_steps BIGINT, prev_run_id BIGINT,
        tf_url STRING, tflite_url STRING""",
    "job_files": "path STRING, run_id BIGINT, updated_at TIMESTAMP_NTZ, content BINARY",
    "metric_events": f"""run_id BIGINT, file STRING, record_pos BIGINT, wall_time TIMESTAMP_NTZ, step BIGINT,
        summary {SUMMARY_SCHEMA}""",
    "run_checkpoints": "run_id BIGINT, path STRING, saved_at TIMESTAMP_NTZ",
    "status_updates": """seq BIGINT, namespace STRING, version_id BIGINT, ts TIMESTAMP_NTZ, step STRING,
        new_step STRING, args ARRAY<STRING>""",
    "checkpoint_weights": """path STRING, input_size INT, label_ids ARRAY<BIGINT>,
        anchors ARRAY<STRUCT<width: DOUBLE, height: DOUBLE>>,
        layers ARRAY<STRUCT<kernel: INT, stride: INT, weights: ARRAY<FLOAT>, bias: ARRAY<FLOAT>>>""",
    "validation_images": "run_id BIGINT, path STRING",
}

BOX_COLUMNS = ("path", "type", "label", "xmin", "ymin", "xmax", "ymax")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_box_table(
    spark: SparkSession, source: str, source_format: str = "parquet", **options: str
) -> DataFrame:
    """Read the ``BOX_COLUMNS`` of a warehouse bounding box table.

    ``source`` is a path for any of Spark's file formats, or the name of a table in any catalog when
    ``source_format`` is ``"table"``. ``options`` are passed to the reader.
    """
    schema = StructType.fromDDL(SCHEMAS["boxes"])
    reader = spark.read.options(**options)
    if source_format == "table":
        return reader.table(source).select(
            *(F.col(name).cast(schema[name].dataType) for name in BOX_COLUMNS)
        )
    return reader.load(source, format=source_format, schema=schema).select(*BOX_COLUMNS)
