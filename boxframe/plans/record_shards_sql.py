"""DuckDB reference queries for the record shard jobs."""

CHECK_SHARD_SETS_SQL = """
WITH shards AS (
    SELECT path[:-26] AS prefix, path[-24:-20]::BIGINT AS shard, path[-15:-11]::BIGINT AS n_declared,
           octet_length(content) AS size, count(*) OVER (PARTITION BY path[:-26]) AS n_with_prefix
    FROM job_files WHERE regexp_matches(path, '-[0-9]{5}-of-[0-9]{5}[.]tfrecords$'))
SELECT prefix, n_declared, count(*) AS n_found, n_declared - len(list_intersect(range(n_declared), list(shard)))
           AS n_missing,
       max(n_with_prefix) - count(*) AS n_foreign, sum(size)::BIGINT AS n_bytes,
       n_missing = 0 AND n_foreign = 0 AND n_found = n_declared AS complete
FROM shards GROUP BY prefix, n_declared"""
