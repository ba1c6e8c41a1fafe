"""Build each version's status document from its progress updates.

Updates are applied in ``(ts, seq)`` order. An update overwrites the entry for its ``step`` and clears its start and
end times. If it has a ``new_step``, the version transitions to that step: the new step's entry gets a start time if
it has none, and the entry for the previous status gets an end time.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.functions.text import args_to_map, merge_maps
from boxframe.functions.times import format_iso_seconds, seconds_between, time_bucket
from boxframe.operators.skew import RunningAggregate, skew_join, add_running_aggregates
from boxframe.sources.tables import VERSION_KEY

ENTRY_KEY = (*VERSION_KEY, "step")
STATUS_DONE = "done"
TRAINING_STEP = "startTrainingJob"
# Maps the payload key of each converted model URI to its source column in the requests table.
MODEL_URIS = {"deploymentUri": "tf_url", "tfliteUri": "tflite_url"}

# Maximum delay after a request for a training start to be attributed to it.
START_TIMEOUT = datetime.timedelta(hours=24)

_BLOCK_SECONDS = 60
_MIN_SEQ = -(2**63)


def fold_training_status(
    updates: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Aggregate progress updates into one row per status entry.

    Each row has the entry's ``payload``, ``last_seq``, start and end times, and the version's ``status`` and
    ``reached``. No sequential replay is needed, because the result only depends on min/max values that support
    partial aggregation:

    * the payload comes from the entry's last write;
    * the start time is the first transition to the step after the last reset (a write that does not transition to
      the step) or, if there was no reset, the entry's first write;
    * the end time is the last transition out of the step, unless the entry was overwritten later.

    For incremental processing, pass an earlier result of this function as ``previous_state``. All updates it covers
    must precede ``updates``.
    """
    if previous_state is not None:
        updates = updates.unionByName(_to_initial_updates(previous_state))
    updates = updates.withColumn("at", _update_sort_key())
    transitions = (
        updates.filter(F.isnotnull("new_step"))
        .select(*VERSION_KEY, "at", "new_step")
        .distinct()
    )
    transitions = add_running_aggregates(
        transitions,
        {"before": RunningAggregate(F.max, F.struct("at", "new_step"))},
        by=VERSION_KEY,
        block=time_bucket(F.col("at.ts"), _BLOCK_SECONDS),
        order=["at"],
        inclusive=False,
    )
    writes = updates.selectExpr(
        *ENTRY_KEY,
        "at",
        "'write' AS event",
        "args",
        "NOT new_step <=> step AS is_reset",
    )
    start_events = updates.filter("new_step IS NOT NULL").selectExpr(
        *VERSION_KEY, "new_step AS step", "at", "'arrive' AS event"
    )
    end_events = transitions.filter("before.new_step != new_step").selectExpr(
        *VERSION_KEY, "before.new_step AS step", "at", "'leave' AS event"
    )
    if previous_state is not None:
        start_events = start_events.union(
            _to_events(previous_state, "started_at", "arrive")
        )
        end_events = end_events.union(_to_events(previous_state, "ended_at", "leave"))
    resets = (
        writes.filter("is_reset")
        .groupBy(*ENTRY_KEY)
        .agg(F.max("at").alias("last_reset"))
    )
    restarts = skew_join(start_events, resets, ENTRY_KEY, "inner").filter(
        "at > last_reset"
    )

    entries = (
        writes.unionByName(restarts, allowMissingColumns=True)
        .unionByName(end_events, allowMissingColumns=True)
        .groupBy(*ENTRY_KEY)
        .agg(
            F.expr("min(at.ts) FILTER (WHERE event = 'write')").alias("first_written"),
            F.expr("max(struct(at, args)) FILTER (WHERE event = 'write')").alias(
                "last_write"
            ),
            F.expr("min(at.ts) FILTER (WHERE event = 'arrive')").alias("restarted_at"),
            F.expr("max(at) FILTER (WHERE event = 'leave')").alias("last_left"),
            F.expr("bool_or(is_reset)").alias("was_reset"),
        )
        .filter("last_write IS NOT NULL")
    )
    return skew_join(entries, get_version_progress(updates), VERSION_KEY).select(
        *ENTRY_KEY,
        "status",
        args_to_map(F.col("last_write.args")).alias("payload"),
        F.col("last_write.at.seq").alias("last_seq"),
        F.expr("if(was_reset, restarted_at, first_written)").alias("started_at"),
        F.expr("if(last_left >= last_write.at, last_left.ts, NULL)").alias("ended_at"),
        "reached",
    )


def get_version_progress(updates: DataFrame) -> DataFrame:
    """Return each version's ``status`` and its latest update's ``last_step``, ``last_ts`` and sort key (``reached``)."""
    return updates.groupBy(*VERSION_KEY).agg(
        F.max_by("new_step", F.when(F.isnotnull("new_step"), _update_sort_key())).alias(
            "status"
        ),
        F.max_by("step", _update_sort_key()).alias("last_step"),
        F.max("ts").alias("last_ts"),
        F.max(_update_sort_key()).alias("reached"),
    )


def publish_model_uris(status: DataFrame, exports: DataFrame) -> DataFrame:
    """Return all entries, adding the exported model URIs for versions that have a ``done`` entry.

    Both URIs are merged into that entry's payload and the version's status is set to ``done``. Other payload keys
    and all timestamps are unchanged.
    """
    done_versions = status.filter(F.col("step") == STATUS_DONE).select(*VERSION_KEY)
    uri_map = F.map_from_arrays(
        F.lit(list(MODEL_URIS)), F.array(*MODEL_URIS.values())
    ).alias("addresses")
    publishable = skew_join(
        exports.select(*VERSION_KEY, uri_map), done_versions, VERSION_KEY, "left_semi"
    )
    is_published = F.isnotnull("addresses")
    merged_payload = merge_maps(F.col("payload"), F.col("addresses"))
    updated_columns = {
        "status": F.when(is_published, STATUS_DONE).otherwise(F.col("status")),
        "payload": F.when(
            is_published & (F.col("step") == STATUS_DONE), merged_payload
        ).otherwise(F.col("payload")),
    }
    return (
        skew_join(status, publishable, VERSION_KEY)
        .withColumns(updated_columns)
        .select(*status.columns)
    )


def build_status_documents(status: DataFrame) -> DataFrame:
    """Serialize each version's entries to a JSON ``document`` for the annotation server, with summary columns."""
    timestamps = F.create_map(
        F.lit("startedAt"),
        format_iso_seconds("started_at"),
        F.lit("endedAt"),
        format_iso_seconds("ended_at"),
    )
    entry = merge_maps(
        F.col("payload"), F.map_filter(timestamps, lambda _, value: value.isNotNull())
    )
    entries = F.collect_list(F.struct("step", "entry"))
    entries_by_step = F.map_from_entries(
        F.array_sort(entries, lambda a, b: F.when(a.step < b.step, -1).otherwise(1))
    )
    by_version = status.withColumn("entry", entry).groupBy(*VERSION_KEY, "status")
    document = F.struct(
        "namespace",
        F.col("status").alias("trainingStatus"),
        entries_by_step.alias("trainingData"),
    )
    return by_version.agg(
        F.min("entry.startedAt").alias("first_started"),
        F.max("entry.endedAt").alias("last_ended"),
        F.max(F.when(F.col("step") == STATUS_DONE, F.col("entry.deploymentUri"))).alias(
            "deployment_uri"
        ),
        F.to_json(document, {"ignoreNullFields": "false"}).alias("document"),
    )


def step_durations(status: DataFrame) -> DataFrame:
    """Compute the version count and the mean, exact median and maximum duration for each step."""
    seconds = F.when(
        F.expr("ended_at >= started_at"),
        seconds_between(F.col("started_at"), F.col("ended_at")),
    )
    counts = status.groupBy("step", seconds.alias("seconds")).agg(
        F.count("*").alias("n_versions")
    )
    counts = counts.withColumn("n", F.expr("if(seconds IS NULL, 0, n_versions)"))
    running_count = {"upto": RunningAggregate(F.sum, F.col("n"))}
    ranked = add_running_aggregates(
        counts,
        running_count,
        by=["step"],
        block=F.floor(F.col("seconds") / 3600),
        order=["seconds"],
        totals=True,
    )
    # A duration contributes to the median if at most half of the values are below it and at most half are above it.
    is_median = "2 * (upto - n) <= upto_total AND 2 * upto >= upto_total"
    return ranked.groupBy("step").agg(
        F.sum("n_versions").alias("n_versions"),
        F.sum("n").alias("n_timed"),
        F.expr("try_divide(sum(n * seconds), sum(n))").alias("mean_seconds"),
        F.expr(f"avg(seconds) FILTER (WHERE {is_median})").alias("median_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def match_request_starts(
    requests: DataFrame, starts: DataFrame, timeout: datetime.timedelta = START_TIMEOUT
) -> DataFrame:
    """Count the version's ``starts`` within ``timeout`` after each request, and compute the wait until the first.

    Both bounds of each interval are unioned with the start events, and the result is the difference between the
    running counts at the two bounds. This avoids a many-to-many range join for versions with many requests and starts.
    """
    bounds = F.stack(
        F.lit(2),
        F.col("requested_at"),
        F.lit(1),
        F.col("requested_at") + F.lit(timeout),
        F.lit(-1),
    )
    boundary_events = requests.select(
        *VERSION_KEY, "run_id", "requested_at", bounds.alias("ts", "side")
    )
    start_events = (
        starts.select(*VERSION_KEY, "ts", "seq").distinct().withColumn("side", F.lit(0))
    )
    is_start = F.col("side") == 0
    running_counts = add_running_aggregates(
        boundary_events.unionByName(start_events, allowMissingColumns=True),
        {
            "n_later": RunningAggregate(F.sum, is_start.cast("int")),
            "next_start": RunningAggregate(F.min, F.when(is_start, F.col("ts"))),
        },
        by=VERSION_KEY,
        block=-time_bucket(F.col("ts"), _BLOCK_SECONDS),
        order=[F.desc("ts"), "side"],
    )
    by_request = running_counts.filter(~is_start).groupBy("run_id", "requested_at")
    return (
        by_request.agg(
            F.expr("sum(side * n_later)").alias("n_updates"),
            F.min("next_start").alias("next_start"),
        )
        .withColumn("started_at", F.expr("if(n_updates > 0, next_start, NULL)"))
        .withColumn(
            "wait_seconds", seconds_between(F.col("requested_at"), F.col("started_at"))
        )
        .select("run_id", "n_updates", "started_at", "wait_seconds")
    )


def _to_initial_updates(entries: DataFrame) -> DataFrame:
    """Convert entries to synthetic updates with the minimum timestamp.

    The updates restore each version's status and then write each entry without start or end times.
    """
    args_expr = "flatten(transform(map_entries(payload), pair -> array(pair.key, pair.value))) AS args"
    stack_expr = f"stack(2, {_MIN_SEQ}, status, last_seq, NULL) AS (seq, new_step)"
    return entries.selectExpr(
        *ENTRY_KEY, "TIMESTAMP_NTZ '0001-01-01' AS ts", args_expr, stack_expr
    )


def _to_events(entries: DataFrame, timestamp_col: str, event_type: str) -> DataFrame:
    sort_key_expr = f"struct({timestamp_col} AS ts, {_MIN_SEQ} AS seq) AS at"
    return entries.filter(F.isnotnull(timestamp_col)).selectExpr(
        *ENTRY_KEY, sort_key_expr, f"'{event_type}' AS event"
    )


def _update_sort_key() -> Column:
    return F.struct("ts", "seq")
