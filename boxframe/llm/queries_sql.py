"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

_COMPONENTS_CTE = """
reached(id, root) AS (
    SELECT id, other FROM links
    UNION
    SELECT links.id, reached.root FROM links JOIN reached ON links.other = reached.id
),
components AS (SELECT id, least(id, min(root)) AS component_id FROM reached GROUP BY id)"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
starts AS (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS i FROM texts WHERE len(words) > 0),
shingles AS (SELECT DISTINCT doc_id, array_to_string(words[i:i + 4], ' ') AS shingle FROM starts),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
),{_COMPONENTS_CTE}
SELECT d.doc_id, coalesce(s.n, 0) AS n_shingles, coalesce(c.component_id, d.doc_id) AS component_id,
       coalesce(c.component_id, d.doc_id) = d.doc_id AS kept
FROM documents d LEFT JOIN sizes s ON s.doc_id = d.doc_id LEFT JOIN components c ON c.id = d.doc_id
"""

SIMILAR_EMBEDDINGS_SQL = f"""
WITH RECURSIVE
vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM vectors a JOIN vectors b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
),
degrees AS (SELECT id, count(*) AS n FROM links GROUP BY id),{_COMPONENTS_CTE}
SELECT vec_id, coalesce(d.n, 0) AS n_links, coalesce(c.component_id, vec_id) AS component_id,
       coalesce(c.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN degrees d ON d.id = vec_id LEFT JOIN components c ON c.id = vec_id
"""

WARC_ARCHIVES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
owned AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS holder FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(holder = page_id, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM owned
"""
