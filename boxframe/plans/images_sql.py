"""DuckDB reference queries for the image store jobs."""

ATTACH_IMAGES_SQL = """
WITH in_boxes AS (SELECT path, count(*) AS n FROM boxes GROUP BY path),
in_files AS (SELECT url AS path, count(DISTINCT file_id) AS n FROM annotated_files GROUP BY url)
SELECT path, coalesce(in_boxes.n, 0) AS n_box_rows, coalesce(in_files.n, 0) AS n_files,
       content IS NOT NULL AS found, octet_length(content) AS n_bytes, md5(content) AS image_md5
FROM in_boxes FULL JOIN in_files USING (path) LEFT JOIN image_files USING (path)
WHERE path IS NOT NULL"""
