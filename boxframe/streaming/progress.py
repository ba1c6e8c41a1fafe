"""Streaming jobs for progress updates and training requests.

A late update can change how all subsequent updates apply, so these jobs store the history in a table and reprocess
the part that a micro-batch can affect. They use the batch operators, which distribute a skewed version across many
tasks, whereas per-key streaming state would process it in a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.operators.skew import skew_join
from boxframe.operators.status import (
    ENTRY_KEY,
    START_TIMEOUT,
    TRAINING_STEP,
    fold_training_status,
    match_request_starts,
)
from boxframe.operators.training_requests import TRAINING_KINDS
from boxframe.sources.status_table import StatusTable
from boxframe.sources.stored_tables import AppendTable, UpsertTable
from boxframe.sources.tables import RUN_KEY, VERSION_KEY
from boxframe.streaming.runner import StreamJob
from boxframe.workspace import materialize, temporary_tables


class TrainingStatusStream(StreamJob):
    """Maintain each version's status document in the ``status`` table.

    Micro-batches are applied incrementally to the stored entries. A version is recomputed from its full history only
    after a late or duplicate update.
    """

    inputs = ("status_updates",)

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.history = AppendTable(spark, f"{self.folder}/history", group=VERSION_KEY)
        self.folded = UpsertTable(
            spark, f"{self.folder}/folded", ENTRY_KEY, group=VERSION_KEY
        )
        self.status = StatusTable(spark, self.folder)

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        return updates_df

    @temporary_tables()
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        updates_df = self.history.append(batch, batch_id)
        state_df = None
        if self.folded.exists():
            state_df = materialize(self.folded.read(matching=updates_df), "entries")
            high_water_df = state_df.select(*VERSION_KEY, "reached").distinct()
            late_versions_df = (
                skew_join(updates_df, high_water_df, VERSION_KEY)
                .filter("struct(ts, seq) <= reached")
                .select(*VERSION_KEY)
                .distinct()
            )
            late_versions_df = materialize(late_versions_df, "late-versions")
            updates_df = skew_join(
                updates_df, late_versions_df, VERSION_KEY, "left_anti"
            ).unionByName(self.history.read(matching=late_versions_df))
            updates_df = materialize(updates_df, "updates")
            state_df = skew_join(state_df, late_versions_df, VERSION_KEY, "left_anti")
        self.status.store(
            self.folded.upsert(fold_training_status(updates_df, state_df))
        )

    def result(self) -> DataFrame:
        return self.status.read()


class RequestStartStream(StreamJob):
    """Join training requests to their start times in the ``starts`` table. Either side may arrive first."""

    inputs = ("job_requests", "status_updates")

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.history = AppendTable(spark, f"{self.folder}/history", group=VERSION_KEY)
        self.starts = UpsertTable(spark, f"{self.folder}/starts", RUN_KEY)

    def prepare(self, requests_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        requests_df = requests_df.filter(F.col("kind").isin(*TRAINING_KINDS)).select(
            *VERSION_KEY, "run_id", "requested_at"
        )
        starts_df = updates_df.filter(F.col("new_step") == TRAINING_STEP).select(
            *VERSION_KEY, "ts", "seq"
        )
        return requests_df.unionByName(starts_df, allowMissingColumns=True)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        appended_df = self.history.append(batch, batch_id)
        event_time = F.coalesce("requested_at", "ts")
        time_range = appended_df.agg(
            F.min(event_time).cast("string"), F.max(event_time).cast("string")
        ).first()
        min_time, max_time = (
            F.lit(bound).cast("timestamp_ntz") for bound in time_range
        )
        candidates_df = self.history.read(matching=appended_df).filter(
            event_time.between(min_time - START_TIMEOUT, max_time + START_TIMEOUT)
        )
        requests_df = candidates_df.filter(F.col("requested_at") <= max_time)
        self.starts.upsert(
            match_request_starts(requests_df, candidates_df.filter(F.isnotnull("seq")))
        )

    def result(self) -> DataFrame:
        return self.starts.read()
