"""DuckDB reference queries for the box table jobs."""

FINITE_BOX_PREDICATE = (
    "isfinite(xmin) AND isfinite(ymin) AND isfinite(xmax) AND isfinite(ymax)"
)
_COMPLETE_ROW_PREDICATE = f"path IS NOT NULL AND type IS NOT NULL AND label IS NOT NULL AND {FINITE_BOX_PREDICATE}"
_BOX_ORDER_BY = "ORDER BY label, xmin, ymin, xmax, ymax"

LOAD_BOX_TABLE_SQL = f"""
SELECT lower(type) AS split, id AS label_id, count(*) AS n_boxes, count(DISTINCT path) AS n_images
FROM boxes LEFT JOIN label_map ON label = name
WHERE type IN ('TRAIN', 'VALIDATION', 'TEST') AND path IS NOT NULL AND {FINITE_BOX_PREDICATE}
GROUP BY ALL"""

GROUP_BOXES_SQL = f"""
SELECT path, type, count(*) AS n_boxes,
       if(bool_or(contains(label, ';')), NULL, string_agg(label, ';' {_BOX_ORDER_BY})) AS labels,
       first(xmin {_BOX_ORDER_BY}) AS first_xmin, last(ymax {_BOX_ORDER_BY}) AS last_ymax,
       sum((xmax - xmin) * (ymax - ymin)) AS area_sum
FROM boxes WHERE {_COMPLETE_ROW_PREDICATE} GROUP BY path, type"""

UNKNOWN_LABELS_SQL = """
SELECT label, count(*) AS n_boxes, count(DISTINCT path) AS n_images, min(path) AS first_path
FROM boxes ANTI JOIN label_map ON label = name GROUP BY label"""

VALIDATE_BOX_TABLE_SQL = f"""
SELECT CASE WHEN path IS NULL THEN 'no_path'
            WHEN (type IN ('TRAIN', 'VALIDATION', 'TEST')) IS NOT TRUE THEN 'bad_type'
            WHEN id IS NULL THEN 'unknown_label'
            WHEN ({FINITE_BOX_PREDICATE}) IS NOT TRUE THEN 'bad_number'
            WHEN xmin > xmax OR ymin > ymax THEN 'inverted'
            WHEN xmin = xmax OR ymin = ymax THEN 'flat'
            WHEN least(xmin, ymin) < 0 OR greatest(xmax, ymax) > 1 THEN 'out_of_range'
            ELSE 'ok'
       END AS verdict,
       count(*) AS n_rows, count(DISTINCT path) AS n_images
FROM boxes LEFT JOIN label_map ON label = name GROUP BY ALL"""

MERGE_BOX_LOADS_SQL = f"""
SELECT path, type, count(DISTINCT (label, xmin, ymin, xmax, ymax)) AS n_boxes, count(DISTINCT label) AS n_labels,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM boxes WHERE {_COMPLETE_ROW_PREDICATE} GROUP BY path, type"""
