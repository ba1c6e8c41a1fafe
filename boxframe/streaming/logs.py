"""Streaming aggregations over evaluation events and detections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxframe.functions.numbers import is_finite
from boxframe.functions.thresholds import ThresholdGrid
from boxframe.functions.times import hour_start, seconds_between, time_bucket
from boxframe.operators.metrics import MEAN_AP_TAG, best_step, metric_by_step
from boxframe.sources.stored_tables import UpsertTable
from boxframe.sources.tables import RUN_KEY
from boxframe.streaming.runner import StreamJob

SESSION_GAP_SECONDS = 3600


class BestStepStream(StreamJob):
    """Maintain each run's best step in the ``runs`` table.

    Logging a step again can overwrite its value, so a running maximum is not enough. Instead, the streaming state
    holds the latest value of every step, and runs with an updated step are re-ranked.
    """

    inputs = ("metric_events",)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output: str | None = None, tag: str = MEAN_AP_TAG
    ):
        super().__init__(spark, output)
        self.tag = tag
        self.steps = UpsertTable(
            spark, f"{self.folder}/steps", [*RUN_KEY, "step"], group=RUN_KEY
        )
        self.runs = UpsertTable(spark, f"{self.folder}/runs", RUN_KEY)

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return metric_by_step(events_df, self.tag)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        updated_runs_df = self.steps.upsert(batch).select(*RUN_KEY).distinct()
        # The left join gives a run with only NaN values a row of nulls, which overwrites its previous best step.
        self.runs.upsert(
            updated_runs_df.join(
                best_step(self.steps.read(matching=updated_runs_df)),
                list(RUN_KEY),
                "left",
            )
        )

    def result(self) -> DataFrame:
        return self.runs.read().filter("n_steps > 0")


class LogSessionStream(StreamJob):
    """Sessionize each run's events, starting a new session after more than ``gap_seconds`` of inactivity.

    Events in the same time bucket of that length always share a session, so the stream only stores per-bucket
    aggregates, in the ``slots`` table. Buckets are merged into sessions at read time, which lets a late event merge
    two sessions and limits even a high-volume run to one row per bucket.
    """

    inputs = ("metric_events",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        gap_seconds: int = SESSION_GAP_SECONDS,
    ):
        super().__init__(spark, output)
        self.gap_seconds = gap_seconds
        self.slots = UpsertTable(spark, f"{self.folder}/slots", [*RUN_KEY, "slot"])

    def prepare(self, events_df: DataFrame) -> DataFrame:
        deduplicated_df = events_df.drop("summary").dropDuplicates(
            ["file", "record_pos"]
        )
        return deduplicated_df.groupBy(
            *RUN_KEY, time_bucket(F.col("wall_time"), self.gap_seconds).alias("slot")
        ).agg(
            F.min("wall_time").alias("first_time"),
            F.max("wall_time").alias("last_time"),
            F.count("*").alias("n_events"),
            F.max("step").alias("max_step"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.slots.upsert(batch)

    def result(self) -> DataFrame:
        run_window = Window.partitionBy(*RUN_KEY).orderBy("slot")
        idle_seconds = seconds_between(
            F.lag("last_time").over(run_window), F.col("first_time")
        )
        return (
            self.slots.read()
            .withColumn("after_pause", idle_seconds > self.gap_seconds)
            .withColumn("spell", F.count_if("after_pause").over(run_window))
            .groupBy(*RUN_KEY, "spell")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("n_events").alias("n_events"),
                F.max("max_step").alias("max_step"),
            )
            .drop("spell")
        )


class ThresholdCountStream(StreamJob):
    """Maintain the number of detections passing each grid threshold, per run and hour, in the ``counts`` table."""

    inputs = ("detections",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        grid: ThresholdGrid = ThresholdGrid(),
    ):
        super().__init__(spark, output)
        self.grid = grid
        self.counts = UpsertTable(
            spark, f"{self.folder}/counts", [*RUN_KEY, "hour_start"]
        )

    def prepare(self, detections_df: DataFrame) -> DataFrame:
        binned_df = detections_df.filter(
            is_finite("score") & (F.col("score") > self.grid.increment)
        ).select(
            "det_id",
            *RUN_KEY,
            hour_start(F.col("emitted_at")).alias("hour_start"),
            self.grid.band("score").alias("band"),
        )
        threshold_counts = F.array(
            *(F.count_if(F.col("band") > index) for index in range(self.grid.size))
        )
        return (
            binned_df.dropDuplicates(["det_id"])
            .groupBy(*RUN_KEY, "hour_start")
            .agg(threshold_counts.alias("passing"))
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch)

    def result(self) -> DataFrame:
        counts_df = self.counts.read().select(
            *RUN_KEY,
            "hour_start",
            F.posexplode("passing").alias("below", "n_detections"),
        )
        score_pct = self.grid.percent(F.col("below") + 1).alias("score_pct")
        return counts_df.filter("n_detections > 0").select(
            *RUN_KEY, "hour_start", score_pct, "n_detections"
        )
