"""Default Spark configuration for these jobs, and helpers to build, configure and inspect a session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a call site for every column expression slows down the building of large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompiling the same generated code in multi-step jobs and in every streaming micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Clean up shuffle files as soon as a write finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A Python worker holds several copies of the current Arrow batch, so wide rows need small batches.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("boxframe").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether all tasks run in one local JVM. False for ``local-cluster``, which has separate executor JVMs."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_num_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages Spark cannot size by bytes. Capped in local mode, where more task waves don't help."""
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    return min(num_partitions, 2 * num_cores) if is_local(spark) else num_partitions
