"""DuckDB reference queries for the server response jobs."""

RESPONSES_CTE = """
documents AS (SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON AS doc FROM server_pages),
responses AS (
    SELECT *, coalesce(http_status = 200 AND CASE endpoint WHEN 'files' THEN json_type(doc, '$.data.files')
                                                           WHEN 'tags' THEN json_type(doc, '$.data.tags')
                                             END = 'ARRAY', false) AS good
    FROM documents),
pages AS (
    SELECT *, request_id = max(request_id) OVER (PARTITION BY namespace, version_id, page_offset) AS is_current,
           from_json(doc -> '$.data.files', '[{"url": "VARCHAR", "name": "VARCHAR", "tags": [{"id": "VARCHAR",
               "name": "VARCHAR", "annotations": [{"boundingPoly": [{"x": "DOUBLE", "y": "DOUBLE"}]}]}]}]') AS files
    FROM responses WHERE good AND endpoint = 'files'),
entries AS (
    SELECT request_id, namespace, version_id, page_offset, is_current, unnest(files) AS file,
           generate_subscripts(files, 1) - 1 AS file_pos
    FROM pages),
listed AS (
    SELECT *, file.url AS url, file.name AS name, coalesce(len(file.tags), 0) AS n_tags,
           coalesce(len(flatten([t.annotations FOR t IN file.tags])), 0) AS n_annotations
    FROM entries),
dictionaries AS (
    SELECT namespace, version_id,
           from_json(doc -> '$.data.tags', '[{"id": "VARCHAR", "labelMapId": "BIGINT", "name": "VARCHAR"}]') AS tags
    FROM responses WHERE good AND endpoint = 'tags'
    QUALIFY request_id = max(request_id) OVER (PARTITION BY namespace, version_id)),
dictionary_entries AS (
    SELECT namespace, version_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS pos FROM dictionaries)"""

SCAN_ANNOTATION_PAGES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT request_id, file_pos, namespace, version_id, page_offset, url, name, n_tags, n_annotations,
       coalesce(len(flatten([a.boundingPoly FOR a IN flatten([t.annotations FOR t IN file.tags])])), 0) AS n_points
FROM listed WHERE is_current"""

CHECK_PAGE_COVERAGE_SQL = f"""
WITH {RESPONSES_CTE},
totals AS (
    SELECT namespace, version_id, page_limit, try_cast(doc ->> '$.data.total' AS BIGINT) AS total FROM pages
    WHERE total >= 0 AND page_limit > 0
    QUALIFY request_id = max(request_id) OVER (PARTITION BY namespace, version_id)),
versions AS (
    SELECT namespace, version_id, count(*) FILTER (NOT good) AS n_bad FROM responses WHERE endpoint = 'files'
    GROUP BY ALL),
expected AS (
    SELECT *, unnest(range(0, greatest(total, 1), coalesce(page_limit, 1))) AS page_offset
    FROM versions LEFT JOIN totals USING (namespace, version_id))
SELECT namespace, version_id, total, count(*) AS n_expected, count(*) FILTER (request_id IS NULL) AS n_missing,
       n_bad, min(page_offset) FILTER (request_id IS NULL) AS resume_offset
FROM expected LEFT JOIN (FROM pages WHERE is_current) USING (namespace, version_id, page_offset) GROUP BY ALL"""

EXPORT_TAG_MAPS_SQL = f"""
WITH {RESPONSES_CTE}
SELECT namespace, version_id, coalesce(tag.id, '') AS tag_id, tag.labelMapId AS label_map_id,
       coalesce(tag.name, '') AS name
FROM dictionary_entries"""

EXTRACT_MANIFEST_PAGES_SQL = f"""
WITH {RESPONSES_CTE},
classes AS (
    SELECT namespace, version_id, tag.id AS tag_id, last(tag.labelMapId ORDER BY pos) AS label_id
    FROM dictionary_entries GROUP BY ALL),
file_tags AS (SELECT *, unnest(file.tags) AS tag, generate_subscripts(file.tags, 1) AS tag_pos FROM entries),
polygons AS (
    SELECT request_id, file_pos, namespace, version_id, tag_pos, tag.id AS tag_id, tag.name AS label,
           unnest(tag.annotations).boundingPoly AS points, generate_subscripts(tag.annotations, 1) AS ann_pos
    FROM file_tags),
annotations AS (
    SELECT request_id, file_pos, tag_pos, ann_pos, label, label_id,
           [p.x FOR p IN points] AS xs, [p.y FOR p IN points] AS ys,
           label_id IS NOT NULL AND NOT contains(label, ';') AND len(points) > 0
               AND list_count(xs) + list_count(ys) = 2 * len(points) AS usable
    FROM polygons LEFT JOIN classes USING (namespace, version_id, tag_id))
SELECT namespace, version_id, url AS path, coalesce(name, '') AS name,
       coalesce(string_agg(label, ';' ORDER BY tag_pos, ann_pos), '') AS labels,
       coalesce(string_agg(label_id, ';' ORDER BY tag_pos, ann_pos), '') AS label_ids,
       coalesce(sum((list_max(xs) - list_min(xs)) * (list_max(ys) - list_min(ys))), 0) AS area_sum
FROM listed LEFT JOIN annotations USING (request_id, file_pos)
WHERE is_current AND url IS NOT NULL
GROUP BY request_id, file_pos, namespace, version_id, url, name
HAVING count(*) FILTER (usable) = count(ann_pos)"""

UPSERT_ANNOTATED_FILES_SQL = f"""
WITH {RESPONSES_CTE},
sides AS (
    SELECT namespace, version_id, url, name, n_tags, n_annotations, [1, request_id, file_pos] AS precedence
    FROM listed
    UNION ALL
    SELECT namespace, version_id, url, name, coalesce(len(tags), 0),
           coalesce(len(flatten([t.annotations FOR t IN tags])), 0), [0, file_id]
    FROM annotated_files)
SELECT namespace, version_id, url,
       CASE WHEN max(precedence[1]) = 0 THEN 'kept' WHEN min(precedence[1]) = 1 THEN 'inserted' ELSE 'updated'
       END AS action,
       last(name ORDER BY precedence) AS name, last(n_tags ORDER BY precedence) AS n_tags,
       last(n_annotations ORDER BY precedence) AS n_annotations
FROM sides WHERE url IS NOT NULL GROUP BY namespace, version_id, url"""
