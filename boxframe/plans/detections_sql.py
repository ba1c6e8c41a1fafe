"""DuckDB reference queries for the raw detection jobs."""

from boxframe.plans.box_table_sql import FINITE_BOX_PREDICATE

FILTER_BY_SCORE_SQL = """
SELECT DISTINCT det_id, run_id, path, label_id, score FROM detections WHERE isfinite(score) AND score > 0.05"""

CAP_DETECTIONS_SQL = f"""
WITH usable AS (
    SELECT DISTINCT det_id, run_id, path, label_id, score FROM detections
    WHERE label_id IS NOT NULL AND isfinite(score) AND {FINITE_BOX_PREDICATE}),
best_of_class AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, path, label_id ORDER BY score DESC, det_id) AS class_rank
    FROM usable QUALIFY class_rank <= 100)
SELECT *, row_number() OVER (PARTITION BY run_id, path ORDER BY score DESC, det_id) AS image_rank
FROM best_of_class QUALIFY image_rank <= 100"""
