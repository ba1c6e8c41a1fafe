"""DuckDB reference queries for the training log and checkpoint jobs."""

METRICS_CTE = """
entries AS (
    SELECT run_id, step, file, record_pos, wall_time, unnest(summary.value) AS entry,
           generate_subscripts(summary.value, 1) AS value_pos
    FROM (SELECT DISTINCT ON (file, record_pos) * FROM metric_events)),
merged AS (
    SELECT run_id, step, entry.tag AS tag,
           last(entry.simple_value ORDER BY file, record_pos, value_pos) AS simple_value, count(*) AS n_logged
    FROM entries WHERE entry.tag IS NOT NULL AND entry.simple_value IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT run_id, step, simple_value AS value FROM merged
    WHERE tag = 'DetectionBoxes_Precision/mAP' AND NOT isnan(simple_value)),
best AS (
    SELECT run_id, count(*) AS n_steps, first(step ORDER BY value DESC, step) AS best_step, max(value) AS best_map,
           max(step) AS last_step, last(value ORDER BY step) AS last_map
    FROM steps GROUP BY run_id)"""

_CHECKPOINT_STEP_EXPR = (
    "try_cast(regexp_extract(path, 'ckpt-([0-9]{1,18})$', 1) AS BIGINT)"
)

CHECKPOINTS_CTE = f"""
saved AS (
    SELECT run_id, {_CHECKPOINT_STEP_EXPR} AS checkpoint_step, min(path) AS checkpoint_path FROM run_checkpoints
    WHERE checkpoint_step IS NOT NULL GROUP BY ALL)"""

EXTRACT_SCALAR_METRICS_SQL = f"""
WITH {METRICS_CTE}
SELECT run_id, file, record_pos, wall_time, step, value_pos - 1 AS value_pos, entry.tag, entry.simple_value
FROM entries WHERE entry.tag IS NOT NULL AND entry.simple_value IS NOT NULL"""

MERGE_STEP_METRICS_SQL = f"WITH {METRICS_CTE} SELECT * FROM merged"

BEST_STEP_SQL = f"WITH {METRICS_CTE} SELECT * FROM best"

ASOF_CHECKPOINTS_SQL = f"""
WITH {METRICS_CTE}, {CHECKPOINTS_CTE},
evaluated AS (SELECT DISTINCT run_id, step FROM entries WHERE entry.simple_value IS NOT NULL)
SELECT e.run_id, step, checkpoint_step, checkpoint_path
FROM evaluated e ASOF LEFT JOIN saved s ON e.run_id = s.run_id AND step >= checkpoint_step"""

FIND_STALLED_TRAINING_SQL = f"""
WITH {METRICS_CTE},
so_far AS (
    SELECT run_id, now.step, first(past.step ORDER BY past.value DESC, past.step) AS leader, max(past.value) AS lead
    FROM steps now JOIN steps past USING (run_id) WHERE past.step <= now.step GROUP BY ALL),
stops AS (
    SELECT * FROM so_far WHERE step >= 20000 AND step - leader >= 30000
    QUALIFY step = min(step) OVER (PARTITION BY run_id))
SELECT run_id, step AS stop_step, leader AS best_step, last_step - step AS steps_beyond,
       if(step IS NULL, NULL, EXISTS (
           FROM steps later WHERE later.run_id = stops.run_id AND later.step > stops.step AND later.value > lead
       )) AS improved_later
FROM best LEFT JOIN stops USING (run_id)"""

COMPARE_RETRAINED_RUNS_SQL = f"""
WITH {METRICS_CTE}
SELECT r.run_id, prev_run_id, own.best_map, prev.best_map AS prev_best_map,
       CASE WHEN own.best_map IS NULL OR prev.best_map IS NULL THEN 'unknown'
            WHEN own.best_map > prev.best_map THEN 'better' WHEN own.best_map < prev.best_map THEN 'worse' ELSE 'same'
       END AS outcome
FROM job_requests r LEFT JOIN best own ON own.run_id = r.run_id LEFT JOIN best prev ON prev.run_id = prev_run_id
WHERE prev_run_id IS NOT NULL"""

TOP_RUNS_PER_NAMESPACE_SQL = f"""
WITH {METRICS_CTE}, {CHECKPOINTS_CTE}
SELECT namespace, row_number() OVER (PARTITION BY namespace ORDER BY best_map DESC, r.run_id) AS place,
       r.run_id, version_id, best_step, best_map, checkpoint_path
FROM job_requests r JOIN best USING (run_id)
ASOF LEFT JOIN saved s ON s.run_id = r.run_id AND best_step >= checkpoint_step
QUALIFY place <= 3"""

PARSE_STORAGE_PATHS_SQL = f"""
WITH cut AS (
    SELECT path, string_split(path, '/') AS pieces
    FROM (SELECT path FROM image_files UNION SELECT path FROM run_checkpoints))
SELECT path, pieces[3] AS bucket, if(len(pieces) > 3, array_to_string(pieces[4:], '/'), NULL) AS object_key,
       pieces[-1] AS basename, {_CHECKPOINT_STEP_EXPR} AS step
FROM cut"""
