"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_EPOCH_SECONDS = 253_402_300_799


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18, 6)").cast("double")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(
        (timestamp - F.expr(_EPOCH)).cast("decimal(18, 6)") / bucket_seconds
    ).cast("long")


def hour_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a ``TIMESTAMP_NTZ`` in UTC, or null if outside the years 1970 to 9999."""
    decimal_seconds = seconds.cast("decimal(18, 6)")
    return F.when(
        seconds.between(0, _MAX_EPOCH_SECONDS),
        F.expr(_EPOCH) + F.make_dt_interval(secs=decimal_seconds),
    )


def format_iso_seconds(col_name: str) -> Column:
    """Format a timestamp like 2025-01-31T09:05:00. Avoids ``date_format``, which uses the session time zone."""
    return F.replace(
        F.substring_index(F.col(col_name).cast("string"), ".", 1),
        F.lit(" "),
        F.lit("T"),
    )
