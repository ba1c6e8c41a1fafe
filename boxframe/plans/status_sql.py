"""DuckDB reference queries for the status jobs. Updates are replayed sequentially for each status entry."""

STATUS_CTE = """
updates AS (
    SELECT *, row_number() OVER (PARTITION BY namespace, version_id ORDER BY ts, seq) AS n
    FROM (SELECT DISTINCT ON (seq) * FROM status_updates)),
replay AS (
    SELECT DISTINCT namespace, version_id, step, 0::BIGINT AS n, NULL::VARCHAR AS status, NULL::BIGINT AS last_seq,
           NULL::TIMESTAMP AS started_at, NULL::TIMESTAMP AS ended_at
    FROM updates
    UNION ALL
    SELECT e.namespace, e.version_id, e.step, u.n, coalesce(new_step, e.status), if(u.step = e.step, seq, e.last_seq),
           CASE WHEN new_step = e.step AND (u.step = e.step OR e.last_seq IS NOT NULL) THEN coalesce(e.started_at, ts)
                WHEN u.step != e.step THEN e.started_at END,
           CASE WHEN e.status = e.step AND new_step != e.step AND (u.step = e.step OR e.last_seq IS NOT NULL) THEN ts
                WHEN u.step != e.step THEN e.ended_at END
    FROM replay e JOIN updates u ON u.namespace = e.namespace AND u.version_id = e.version_id AND u.n = e.n + 1),
entries AS (SELECT * FROM replay QUALIFY n = max(n) OVER (PARTITION BY namespace, version_id)),
pairs AS (
    SELECT seq AS last_seq, args[i] AS key, last(args[i + 1] ORDER BY i) AS value
    FROM (SELECT seq, args, unnest(range(1, len(args), 2)) AS i FROM updates)
    WHERE args[i] IS NOT NULL AND args[i + 1] IS NOT NULL GROUP BY ALL)"""

FOLD_TRAINING_STATUS_SQL = f"""
WITH RECURSIVE {STATUS_CTE}
SELECT namespace, version_id, step, status, coalesce(string_agg(key || '=' || value, ';' ORDER BY key), '') AS payload,
       started_at, ended_at
FROM entries LEFT JOIN pairs USING (last_seq) GROUP BY ALL"""

PUBLISH_MODEL_URIS_SQL = f"""
WITH RECURSIVE {STATUS_CTE},
exports AS (
    SELECT * FROM job_requests WHERE kind = 'convert'
    QUALIFY row_number() OVER (PARTITION BY namespace, version_id ORDER BY requested_at DESC, run_id DESC) = 1),
versions AS (
    SELECT namespace, version_id, status AS old_status, max(last_seq) FILTER (step = 'done') AS done_seq
    FROM entries GROUP BY ALL)
SELECT namespace, version_id, run_id, done_seq IS NOT NULL AS published, if(published, 'done', old_status) AS status,
       if(published, tf_url, NULL) AS deployment_uri, if(published, tflite_url, NULL) AS tflite_uri,
       (SELECT value FROM pairs WHERE last_seq = done_seq AND key = 'tfjsUri') AS tfjs_uri,
       if(published,
          (SELECT count(*) FROM pairs WHERE last_seq = done_seq AND key NOT IN ('deploymentUri', 'tfliteUri')),
          NULL) AS n_other_keys
FROM exports LEFT JOIN versions USING (namespace, version_id)"""

STEP_DURATIONS_SQL = f"""
WITH RECURSIVE {STATUS_CTE},
timed AS (SELECT step, if(ended_at >= started_at, epoch(ended_at - started_at), NULL) AS seconds FROM entries)
SELECT step, count(*) AS n_versions, count(seconds) AS n_timed, avg(seconds) AS mean_seconds,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM timed GROUP BY step"""

FIND_UNFINISHED_VERSIONS_SQL = """
WITH versions AS (
    SELECT namespace, version_id, last(new_step ORDER BY ts, seq) FILTER (new_step IS NOT NULL) AS status,
           last(step ORDER BY ts, seq) AS last_step, max(ts) AS last_ts
    FROM status_updates GROUP BY ALL),
requests AS (
    SELECT namespace, version_id, last(run_id ORDER BY requested_at, run_id) AS run_id FROM job_requests
    WHERE kind IN ('train', 'retrain') GROUP BY ALL)
SELECT * FROM versions LEFT JOIN requests USING (namespace, version_id)
WHERE status IS DISTINCT FROM 'done' AND last_ts + INTERVAL 24 HOURS < (SELECT max(ts) FROM status_updates)"""
