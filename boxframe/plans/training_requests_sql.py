"""DuckDB reference queries for the training request jobs."""

from boxframe.plans.training_logs_sql import CHECKPOINTS_CTE

_LAST_CHECKPOINTS_CTE = f"""
{CHECKPOINTS_CTE},
newest AS (
    SELECT run_id AS prev_run_id, max(checkpoint_step) AS last_step,
           last(checkpoint_path ORDER BY checkpoint_step) AS checkpoint_path
    FROM saved GROUP BY run_id)"""

PREPARE_TRAINING_SQL = f"""
WITH {_LAST_CHECKPOINTS_CTE}
SELECT run_id,
       CASE WHEN train_method = 'edge' THEN 'ssd_mobilenet' WHEN optimization = 'faster-prediction' THEN 'ssd'
            ELSE 'faster_rcnn' END AS model_name,
       (SELECT count(*) FROM version_tags t WHERE t.namespace = r.namespace AND t.version_id = r.version_id)
           AS num_classes,
       (SELECT (3 * count(DISTINCT file_id) + 9) // 10 // 2 FROM annotated_files f
        WHERE f.namespace = r.namespace AND f.version_id = r.version_id AND len(tags) > 0) AS eval_count,
       if(prev_run_id IS NULL, 0, last_step) AS resume_step,
       resume_step + coalesce(num_steps, 20000) AS total_steps,
       if(model_name = 'ssd_mobilenet' AND optimization != 'high-accuracy',
          total_steps // 2 + if(abs(total_steps % 4) = 3, sign(total_steps), 0), NULL) AS quantization_delay
FROM job_requests r LEFT JOIN newest USING (prev_run_id) WHERE kind = 'train'"""

PREPARE_RETRAINING_SQL = f"""
WITH {_LAST_CHECKPOINTS_CTE}
SELECT run_id, prev_run_id, last_step, checkpoint_path, last_step + num_steps AS total_steps,
       total_steps IS NOT NULL AS ready
FROM job_requests LEFT JOIN newest USING (prev_run_id) WHERE kind = 'retrain'"""

RETRAIN_LINEAGE_SQL = """
WITH RECURSIVE traced AS (
    SELECT run_id, run_id AS root_run_id, 0::BIGINT AS depth, coalesce(num_steps, 0) AS chain_steps
    FROM job_requests r WHERE NOT EXISTS (FROM job_requests parent WHERE parent.run_id = r.prev_run_id)
    UNION ALL
    SELECT r.run_id, root_run_id, depth + 1, chain_steps + coalesce(num_steps, 0)
    FROM traced JOIN job_requests r ON r.prev_run_id = traced.run_id)
SELECT run_id, root_run_id, depth, chain_steps FROM job_requests LEFT JOIN traced USING (run_id)"""
