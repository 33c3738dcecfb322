"""Plain SQL statements of what the line jobs compute, for checking them.

Each constant is one SELECT over tables registered under their own names
(``line_feed``, ``word_totals``), written for DuckDB. The jobs themselves do
not use these; tests run both and compare.
"""

# The tokens of a line, as the counting jobs split it.
LINE_TOKENS = (
    "CASE WHEN value = '' THEN [''] "
    "WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

# The start of a row's 2-second arrival batch.
BATCH_START = "make_timestamp((epoch_us(received_at) // 2000000) * 2000000)"

TOKENIZE_LINES_SQL = f"""
SELECT file_name, line_no, unnest(range(1, len(t) + 1))::INTEGER AS position, unnest(t) AS word
FROM (SELECT file_name, line_no, {LINE_TOKENS} AS t FROM line_feed)
"""

WORD_COUNT_TOTAL_SQL = f"""
SELECT word, count(*)::BIGINT AS total
FROM (SELECT unnest({LINE_TOKENS}) AS word FROM line_feed)
GROUP BY word
"""

BATCH_WORD_COUNT_SQL = f"""
SELECT batch_start, word, count(*)::BIGINT AS count
FROM (SELECT {BATCH_START} AS batch_start, unnest({LINE_TOKENS}) AS word FROM line_feed)
GROUP BY batch_start, word
"""

PREVIEW_WORDS_SQL = f"""
SELECT batch_start, word, count FROM ({BATCH_WORD_COUNT_SQL})
QUALIFY row_number() OVER (PARTITION BY batch_start ORDER BY word) <= 10
"""

TOP_WORDS_PER_BATCH_SQL = f"""
SELECT batch_start, rank::INTEGER AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word) AS rank
  FROM ({BATCH_WORD_COUNT_SQL}))
WHERE rank <= 10
"""

DISTINCT_WORDS_RUNNING_SQL = f"""
WITH words AS (SELECT {BATCH_START} AS batch_start, unnest({LINE_TOKENS}) AS word FROM line_feed),
firsts AS (SELECT word, min(batch_start) AS batch_start FROM words GROUP BY word),
batches AS (SELECT DISTINCT batch_start FROM words),
per AS (
  SELECT b.batch_start, count(f.word)::BIGINT AS new_words
  FROM batches b LEFT JOIN firsts f ON f.batch_start = b.batch_start GROUP BY b.batch_start)
SELECT batch_start, new_words,
       (sum(new_words) OVER (ORDER BY batch_start))::BIGINT AS distinct_words
FROM per
"""

SLIDING_WORD_COUNT_SQL = f"""
WITH slots AS (
  SELECT (epoch_us(received_at) // 2000000) * 2000000 AS slot, word, count(*) AS n
  FROM (SELECT received_at, unnest({LINE_TOKENS}) AS word FROM line_feed)
  GROUP BY ALL),
spread AS (
  SELECT unnest(range(slot - 598000000, slot + 2000000, 2000000)) AS s, word, n FROM slots)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, word,
       sum(n)::BIGINT AS count
FROM spread GROUP BY s, word
"""

REPEATED_SPOOL_FILES_SQL = """
WITH files AS (
  SELECT file_name, min(received_at) AS received_at, count(*)::BIGINT AS lines,
         list(line_no ORDER BY line_no) AS nos, list(value ORDER BY line_no) AS vals
  FROM line_feed GROUP BY file_name),
grouped AS (
  SELECT *, arg_min(file_name, (received_at, file_name)) OVER (PARTITION BY lines, nos, vals) AS original_file_name
  FROM files)
SELECT file_name, original_file_name, lines FROM grouped WHERE file_name <> original_file_name
"""

COUNTER_TABLE_AUDIT_SQL = """
SELECT word, count(*)::BIGINT AS rows,
  CASE WHEN count(*) > 1 THEN 'repeated'
       WHEN bool_or(total IS NULL) THEN 'null_total'
       WHEN min(total) < 0 THEN 'negative'
       WHEN max(total) >= 2000000000 THEN 'near_limit' END AS problem
FROM word_totals GROUP BY word
HAVING problem IS NOT NULL
"""
