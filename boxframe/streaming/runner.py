"""Base class and helpers for checkpointed streaming jobs that read from a landing directory."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxframe.session import SHUFFLE_PARTITIONS, get_num_partitions
from boxframe.sources.job_output import resolve_output_root
from boxframe.sources.storage import file_exists, qualify_path
from boxframe.sources.tables import SCHEMAS, table_path

FILES_PER_BATCH = 1000

# Use RocksDB because streams that never drop late rows accumulate more state than fits on the heap.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: int
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream. Spark only accepts a single file if it is passed as a glob."""
    path = table_path(qualify_path(spark, data_dir), name)
    source_path = f"{path[:-1]}[{path[-1]}]" if file_exists(path) else path
    return (
        spark.readStream.options(**options).schema(SCHEMAS[name]).parquet(source_path)
    )


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables under ``output`` as new files arrive for ``inputs``.

    No job sets a watermark, so late rows are never dropped. Spark replays an uncommitted micro-batch after a restart,
    so every ``absorb`` implementation must be idempotent.
    """

    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.folder = resolve_output_root(spark, output)

    def start(
        self,
        landing_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Resume from the checkpoint, reading ``<landing_dir>/<input>.parquet``. ``trigger`` is passed to Spark."""
        session = self._own_session()
        streams = [
            stream_table(session, landing_dir, name, maxFilesPerTrigger=files_per_batch)
            for name in self.inputs
        ]
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.absorb)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> None:
        """Process all currently available files, then stop."""
        self.start(landing_dir, files_per_batch, availableNow=True).awaitTermination()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query, including any stateful operators."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``prepare`` output to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the latest micro-batch."""

    def _own_session(self) -> SparkSession:
        """Clone the session and apply the streaming settings. Spark keeps one state store per shuffle partition."""
        session = self.spark.newSession()
        inherited_settings = session.conf.getAll
        settings = (
            _ROCKSDB_STATE_STORE_SETTINGS
            | self.spark.conf.getAll
            | {SHUFFLE_PARTITIONS: str(get_num_partitions(self.spark))}
        )
        for name, value in settings.items() - inherited_settings.items():
            try:
                session.conf.set(name, value)
            except AnalysisException as error:
                # Application-level configs cannot be set on a session.
                if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise
        return session


@contextmanager
def reused(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for reuse across multiple writes. Lost partitions are recomputed from the source files."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
