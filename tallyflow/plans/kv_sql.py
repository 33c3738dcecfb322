"""Plain SQL statements of what the simpler key-value jobs compute, for checking them.

Written for DuckDB over tables registered under their own names. The replay
jobs are checked against a one-command-at-a-time model instead.
"""

EXPIRE_KEYS_SQL = """
SELECT key, field, value, expires_at FROM kv_snapshot
WHERE key NOT IN (SELECT key FROM kv_snapshot WHERE expires_at <= TIMESTAMPTZ '2026-03-03 00:00:00+00')
"""

KV_HOT_KEYS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, key FROM kv_commands),
k AS (SELECT key, count(*)::BIGINT AS commands FROM c GROUP BY key)
SELECT (row_number() OVER (ORDER BY commands DESC, key))::INTEGER AS rank, key, commands,
       commands / (SELECT count(*) FROM c) AS share
FROM k ORDER BY commands DESC, key LIMIT 20
"""

MOVE_TOTALS_TO_HASH_SQL = """
WITH words AS (
  SELECT word AS field, sum(total::HUGEINT + CASE WHEN total < 0 THEN 4294967296 ELSE 0 END) AS n,
         count(total) > 0 AND min(total) >= -2147483648 AS sound
  FROM word_totals WHERE word IS NOT NULL GROUP BY word),
fields AS (
  SELECT field, value, CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS old
  FROM kv_snapshot WHERE key = 'wordcount' AND field IS NOT NULL),
both_sides AS (
  SELECT coalesce(f.field, w.field) AS field, f.old, coalesce(f.old, 0)::HUGEINT + w.n AS new,
         w.sound AND (f.field IS NULL OR f.old IS NOT NULL) AS movable
  FROM fields f FULL OUTER JOIN words w ON f.field = w.field),
decided AS (
  SELECT field, CASE WHEN movable AND new BETWEEN -9223372036854775808 AND 9223372036854775807 THEN new ELSE old END AS total
  FROM both_sides)
SELECT field, total::BIGINT AS total FROM decided WHERE total IS NOT NULL
"""
