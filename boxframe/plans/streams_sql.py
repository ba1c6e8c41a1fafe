"""DuckDB reference queries for the final result of each stream, after all input has been processed."""

from boxframe.plans.server_pages_sql import RESPONSES_CTE
from boxframe.plans.status_sql import STATUS_CTE
from boxframe.plans.training_logs_sql import METRICS_CTE

STREAM_TRAINING_STATUS_SQL = f"""
WITH RECURSIVE {STATUS_CTE}
SELECT namespace, version_id, step, status, last_seq, started_at, ended_at FROM entries"""

STREAM_REQUEST_STARTS_SQL = """
SELECT run_id, count(DISTINCT seq) AS n_updates, min(ts) AS started_at, epoch(min(ts - requested_at)) AS wait_seconds
FROM job_requests r LEFT JOIN status_updates u
    ON u.namespace = r.namespace AND u.version_id = r.version_id AND new_step = 'startTrainingJob'
    AND ts BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS
WHERE kind IN ('train', 'retrain') GROUP BY run_id"""

STREAM_BEST_STEP_SQL = (
    f"WITH {METRICS_CTE} SELECT run_id, n_steps, best_step, best_map FROM best"
)

STREAM_LOG_SESSIONS_SQL = """
WITH events AS (
    SELECT *, wall_time - lag(wall_time) OVER (PARTITION BY run_id ORDER BY wall_time) > INTERVAL 60 MINUTES AS opens
    FROM (SELECT DISTINCT run_id, file, record_pos, wall_time, step FROM metric_events)),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY wall_time) AS spell FROM events)
SELECT run_id, min(wall_time) AS first_time, max(wall_time) AS last_time, count(*) AS n_events, max(step) AS max_step
FROM numbered GROUP BY run_id, spell"""

STREAM_THRESHOLD_COUNTS_SQL = """
SELECT run_id, date_trunc('hour', emitted_at) AS hour_start, score_pct, count(DISTINCT det_id) AS n_detections
FROM (SELECT *, unnest(range(5, 100, 5)) AS score_pct FROM detections)
WHERE isfinite(score) AND score > score_pct / 100 GROUP BY ALL"""

STREAM_ANNOTATION_PAGES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT p.namespace, p.version_id, count(DISTINCT request_id) AS n_pages, count(file_pos) AS n_files,
       count(DISTINCT url) AS n_urls, coalesce(sum(n_annotations), 0)::BIGINT AS n_annotations
FROM pages p LEFT JOIN listed USING (request_id) WHERE p.is_current GROUP BY ALL"""
