"""Read training logs (TFRecord files of ``Event`` messages) into the ``metric_events`` table schema."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxframe.formats.messages import decode_text
from boxframe.functions.paths import EVENT_LOG_PREFIX
from boxframe.functions.times import from_epoch_seconds
from boxframe.sources.files import list_files
from boxframe.sources.tables import SUMMARY_SCHEMA
from boxframe.sources.tfrecords import read_records


def read_events(files_df: DataFrame) -> DataFrame:
    """Return one row per event, with ``file``, ``record_pos``, ``wall_time``, ``step``, ``summary`` and ``reason``.

    Non-scalar summary values, such as images, keep their position in the array with a null ``simple_value``.
    """
    schema = StructType.fromDDL(
        f"wall_time DOUBLE, step BIGINT, summary {SUMMARY_SCHEMA}"
    )
    events_df = read_records(
        files_df, "Event", _event_to_row, schema
    ).withColumnRenamed("path", "file")
    return events_df.withColumn("wall_time", from_epoch_seconds(F.col("wall_time")))


def scan_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all event logs under a directory or glob. A missing directory yields no rows."""
    return read_events(
        list_files(
            spark,
            folder,
            pathGlobFilter=f"{EVENT_LOG_PREFIX}*",
            recursiveFileLookup="true",
        )
    )


def _event_to_row(event: Any) -> tuple:
    values = [
        (
            decode_text(value.tag),
            value.simple_value if value.HasField("simple_value") else None,
        )
        for value in event.summary.value
    ]
    return event.wall_time, event.step, (values,) if event.HasField("summary") else None
