"""DuckDB reference queries for the annotation jobs."""

FILE_ANNOTATIONS_CTE = """
files AS (SELECT DISTINCT ON (file_id) * FROM annotated_files),
classes AS (
    SELECT namespace, version_id, tag_id, label_map_id AS label_id FROM version_tags
    QUALIFY row_number() OVER (PARTITION BY namespace, version_id, tag_id ORDER BY pos DESC) = 1),
file_tags AS (
    SELECT file_id, namespace, version_id, unnest(tags) AS tag, generate_subscripts(tags, 1) - 1 AS tag_pos
    FROM files),
polygons AS (
    SELECT file_id, namespace, version_id, tag_pos, tag.id AS tag_id, tag.name AS label,
           unnest(tag.annotations).bounding_poly AS points, generate_subscripts(tag.annotations, 1) - 1 AS ann_pos
    FROM file_tags),
annotations AS (
    SELECT *,
           coalesce(len(points) > 0 AND len(points) = len([p FOR p IN points IF isfinite(p.x) AND isfinite(p.y)]),
                    false) AS usable,
           if(usable, list_min([p.x FOR p IN points]), NULL) AS xmin,
           if(usable, list_min([p.y FOR p IN points]), NULL) AS ymin,
           if(usable, list_max([p.x FOR p IN points]), NULL) AS xmax,
           if(usable, list_max([p.y FOR p IN points]), NULL) AS ymax
    FROM polygons LEFT JOIN classes USING (namespace, version_id, tag_id))"""

POLYGONS_TO_BOXES_SQL = f"""
WITH {FILE_ANNOTATIONS_CTE}
SELECT file_id, tag_pos, ann_pos, label, label_id, xmin, ymin, xmax, ymax FROM annotations"""

BUILD_MANIFEST_SQL = f"""
WITH {FILE_ANNOTATIONS_CTE}
SELECT file_id, f.namespace, f.version_id, url AS path, count(ann_pos) AS n_boxes,
       coalesce(string_agg(label, ';' ORDER BY tag_pos, ann_pos), '') AS labels,
       coalesce(string_agg(label_id, ';' ORDER BY tag_pos, ann_pos), '') AS label_ids,
       coalesce(sum((xmax - xmin) * (ymax - ymin)), 0) AS area_sum
FROM files f LEFT JOIN annotations USING (file_id)
WHERE len(tags) > 0 AND url IS NOT NULL
GROUP BY ALL
HAVING least(count(label), count(label_id), count(xmin)) = count(ann_pos)"""

SPLIT_SIZES_SQL = """
SELECT namespace, version_id, n - rest AS n_train, rest // 2 AS n_val, rest - rest // 2 AS n_test
FROM (SELECT namespace, version_id, count(DISTINCT file_id) AS n, (3 * n + 9) // 10 AS rest
      FROM annotated_files WHERE len(tags) > 0 GROUP BY namespace, version_id)"""

CAP_BOXES_SQL = f"""
WITH {FILE_ANNOTATIONS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY tag_pos, ann_pos) AS n FROM annotations WHERE usable)
SELECT file_id, count(*) FILTER (n <= 100) AS n_kept, count(*) FILTER (n > 100) AS n_dropped,
       last(label ORDER BY n) FILTER (n <= 100) AS last_label,
       coalesce(sum((xmax - xmin) * (ymax - ymin)) FILTER (n <= 100), 0) AS kept_area_sum
FROM files LEFT JOIN numbered USING (file_id) WHERE len(tags) > 0 GROUP BY file_id"""

COUNT_CLASSES_SQL = """
SELECT namespace, version_id, count(*) AS num_classes, count(DISTINCT tag_id) AS n_tag_ids,
       count(DISTINCT label_map_id) AS n_class_ids, max(label_map_id) AS max_class_id,
       count(DISTINCT tag_id) = count(*) AND count(name) = count(*)
           AND list_sort(list(coalesce(label_map_id, 0))) = range(1, count(*) + 1) AS consistent
FROM version_tags GROUP BY namespace, version_id"""

EXPORT_LABEL_MAP_SQL = r"""
WITH items AS (
    SELECT namespace, version_id, regexp_replace(nullif(name, ''), '[\\"''\t\n\r]', '\\\0', 'g') AS marked,
           translate(marked, E'\t\n\r', 'tnr') AS escaped,
           E'item {\n  name: "' || escaped || E'"\n  id: ' || label_map_id || E'\n}\n' AS item
    FROM version_tags)
SELECT namespace, version_id, count(item) AS n_items, coalesce(sum(strlen(item)), 0)::BIGINT AS n_bytes
FROM items GROUP BY ALL"""

VALIDATE_ANNOTATIONS_SQL = f"""
WITH {FILE_ANNOTATIONS_CTE}
SELECT f.namespace, f.version_id, count(DISTINCT file_id) AS n_files,
       count(DISTINCT file_id) FILTER (coalesce(len(tags), 0) = 0) AS n_untagged,
       count(DISTINCT file_id) FILTER (len(tags) > 0 AND url IS NULL) AS n_no_url,
       count(DISTINCT file_id) FILTER (len(tags) > 0 AND ann_pos IS NULL) AS n_no_boxes,
       count(DISTINCT file_id) FILTER (ann_pos >= 0 AND label_id IS NULL) AS n_no_class,
       count(DISTINCT file_id) FILTER (ann_pos >= 0 AND (label IS NULL OR contains(label, ';'))) AS n_bad_label,
       count(DISTINCT file_id) FILTER (NOT usable) AS n_bad_polygon,
       count(DISTINCT file_id) FILTER (
           len([v FOR v IN flatten([[p.x, p.y] FOR p IN points]) IF isfinite(v) AND (v < 0 OR v > 1)]) > 0
       ) AS n_out_of_range
FROM files f LEFT JOIN annotations USING (file_id) GROUP BY ALL"""
