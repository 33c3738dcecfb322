"""Plain SQL statements of what the streaming jobs end with, for checking them.

Each constant is one SELECT over tables registered under their own names,
written for DuckDB. A streaming job's stored result must equal the statement
whatever the micro-batches were.
"""

from tallyflow.plans.lines_sql import BATCH_START, LINE_TOKENS, PREVIEW_WORDS_SQL
from tallyflow.plans.log_sql import (
    BATCH_RECORD_COUNT_SQL,
    BATCHED,
    MULTI_TOPIC_WORD_COUNT_SQL,
    RECORDS,
    SAVED,
    TOPIC_BATCH_SIZES_WITH_OFFSET_TREE_SQL,
    _group_starts,
)

READ_LINES_SQL = "SELECT file_name, line_no, received_at, value FROM line_feed"

SOCKET_RUNNING_COUNT_SQL = f"""
WITH c AS (
  SELECT batch_start, word, count(*) AS n
  FROM (SELECT {BATCH_START} AS batch_start, unnest({LINE_TOKENS}) AS word FROM line_feed) GROUP BY ALL)
SELECT batch_start, word, (sum(n) OVER (PARTITION BY word ORDER BY batch_start))::BIGINT AS total FROM c
"""

SOCKET_WORDS_TO_TABLE_SQL = f"""
WITH stored AS (SELECT word, sum(total) AS s FROM word_totals GROUP BY word),
added AS (SELECT word, count(*) AS a FROM (SELECT unnest({LINE_TOKENS}) AS word FROM line_feed) GROUP BY word)
SELECT coalesce(stored.word, added.word) AS word,
       CASE WHEN s IS NULL AND a IS NULL THEN NULL ELSE (coalesce(s, 0) + coalesce(a, 0)) END::BIGINT AS total
FROM stored FULL OUTER JOIN added ON stored.word = added.word
"""


def _counter_sql(current: str, increments: str, key: str) -> str:
    """Counters after increments: integers only; non-integers that receive an increment stay out."""
    return f"""
WITH cur AS ({current}), inc AS ({increments}),
j AS (SELECT coalesce(cur.{key}, inc.{key}) AS {key}, cur.value, inc.n,
        CASE WHEN regexp_full_match(cur.value, '-?[0-9]+') THEN TRY_CAST(cur.value AS BIGINT) END AS v
      FROM cur FULL OUTER JOIN inc ON cur.{key} = inc.{key})
SELECT {key}, CASE WHEN n IS NULL THEN v
                   WHEN value IS NOT NULL AND v IS NULL THEN NULL
                   WHEN coalesce(v, 0)::HUGEINT + n > 9223372036854775807 THEN v
                   ELSE (coalesce(v, 0) + n) END::BIGINT AS total
FROM j
WHERE (CASE WHEN n IS NULL THEN v WHEN value IS NOT NULL AND v IS NULL THEN NULL ELSE 0 END) IS NOT NULL
"""


SOCKET_WORDS_TO_HASH_SQL = _counter_sql(
    "SELECT field, value FROM kv_snapshot WHERE key = 'wordcount' AND field IS NOT NULL",
    f"SELECT word AS field, count(*) AS n FROM (SELECT unnest({LINE_TOKENS}) AS word FROM line_feed) GROUP BY ALL",
    "field",
)

TOPIC_VALUES_TO_COUNTERS_SQL = _counter_sql(
    "SELECT key, value FROM kv_snapshot WHERE field IS NULL",
    f"SELECT decode(value) AS key, count(*) AS n FROM ({RECORDS}) WHERE topic = 'letters' AND value IS NOT NULL GROUP BY ALL",
    "key",
)

TOPIC_VALUES_TO_HASH_SQL = _counter_sql(
    "SELECT field, value FROM kv_snapshot WHERE key = 'keys' AND field IS NOT NULL",
    f"SELECT decode(value) AS field, count(*) AS n FROM ({RECORDS}) WHERE topic = 'letter_codes' AND value IS NOT NULL GROUP BY ALL",
    "field",
)

READ_TOPICS_SQL = f"""
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM ({RECORDS}) WHERE topic IN ('letters', 'seq_ids')
"""

EVENT_TIME_WINDOW_COUNT_SQL = f"""
SELECT topic, make_timestamp(w) AS window_start, make_timestamp(w + 600000000) AS window_end,
       count(*)::BIGINT AS records, count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values
FROM (SELECT *, (epoch_us("timestamp") // 600000000) * 600000000 AS w FROM ({RECORDS}))
GROUP BY topic, w
"""

CHECKPOINTED_TOPIC_BATCH_SIZES_SQL = f"""
SELECT batch_id, count(*)::BIGINT AS records
FROM ({BATCHED.replace("FROM message_log", "FROM message_log WHERE topic = 'notices'")}) GROUP BY ALL
"""

_RESUMED_LETTERS = f"""SELECT r.*, (row_number() OVER (PARTITION BY r."partition" ORDER BY r."offset") - 1) // 20000 AS batch_id
FROM ({RECORDS}) r JOIN ({_group_starts('tally-main')}) s USING (topic, "partition")
WHERE r.topic = 'letters' AND r."offset" >= s.start_offset"""

COMMIT_BATCH_IDEMPOTENT_SQL = f"""
SELECT decode(value) AS value, count(*)::BIGINT AS total FROM ({_RESUMED_LETTERS}) WHERE value IS NOT NULL GROUP BY ALL
"""

TOPIC_COUNT_WITH_OFFSET_LEDGER_SQL = f"""
SELECT batch_id, decode(value) AS value, count(*)::BIGINT AS count FROM ({_RESUMED_LETTERS})
WHERE value IS NOT NULL GROUP BY ALL
"""

__all__ = [
    "READ_LINES_SQL",
    "SOCKET_RUNNING_COUNT_SQL",
    "SOCKET_WORDS_TO_TABLE_SQL",
    "SOCKET_WORDS_TO_HASH_SQL",
    "TOPIC_VALUES_TO_COUNTERS_SQL",
    "TOPIC_VALUES_TO_HASH_SQL",
    "READ_TOPICS_SQL",
    "EVENT_TIME_WINDOW_COUNT_SQL",
    "CHECKPOINTED_TOPIC_BATCH_SIZES_SQL",
    "TOPIC_BATCH_SIZES_WITH_OFFSET_TREE_SQL",
    "COMMIT_BATCH_IDEMPOTENT_SQL",
    "TOPIC_COUNT_WITH_OFFSET_LEDGER_SQL",
    "SAVED",
    "MULTI_TOPIC_WORD_COUNT_SQL",
    "PREVIEW_WORDS_SQL",
    "BATCH_RECORD_COUNT_SQL",
]

ALL_SOURCE_WORD_TOTALS_SQL = f"""
WITH texts AS (
  SELECT 0 AS from_log, value FROM line_feed
  UNION ALL
  SELECT 1, decode(value) FROM ({RECORDS}) WHERE topic = 'wordfeed' AND value IS NOT NULL),
words AS (SELECT from_log, unnest({LINE_TOKENS}) AS word FROM texts)
SELECT word, count(*) FILTER (from_log = 0) AS spool_count, count(*) FILTER (from_log = 1) AS log_count, count(*) AS total
FROM words GROUP BY word
"""

# Keys and values of the published totals; their places in the topic are free.
PUBLISHED_TOTALS_SQL = f"""
WITH words AS (
  SELECT batch_id, unnest({LINE_TOKENS}) AS word
  FROM (SELECT batch_id, decode(value) AS value FROM ({BATCHED}) WHERE topic = 'wordfeed' AND value IS NOT NULL)),
counts AS (SELECT batch_id, word, count(*) AS n FROM words GROUP BY ALL)
SELECT encode(word) AS key, encode((sum(n) OVER (PARTITION BY word ORDER BY batch_id))::VARCHAR) AS value FROM counts
"""
