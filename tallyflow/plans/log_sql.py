"""Plain SQL statements of what the message-log jobs compute, for checking them.

Each constant is one SELECT over tables registered under their own names
(``message_log``, ``offset_ledger``, ``offset_history``), written for DuckDB.
The jobs themselves do not use these; tests run both and compare.
"""

# Each record once.
RECORDS = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM message_log'

# Records numbered from the oldest in each partition, in capped batches of 20,000.
BATCHED = f"""SELECT *, (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 20000 AS batch_id
FROM ({RECORDS})"""

BOUNDS = f'SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS latest FROM ({RECORDS}) GROUP BY ALL'

SAVED = 'SELECT group_id, topic, "partition", max(next_offset) AS next_offset FROM offset_ledger GROUP BY ALL'


def _group_starts(group: str) -> str:
    """Start offset per partition of the topics a group has ledger rows for."""
    return f"""SELECT b.topic, b."partition",
  CASE WHEN s.next_offset BETWEEN b.earliest AND b.latest THEN s.next_offset ELSE b.earliest END AS start_offset
FROM ({BOUNDS}) b
LEFT JOIN ({SAVED}) s ON s.group_id = '{group}' AND s.topic = b.topic AND s."partition" = b."partition"
WHERE b.topic IN (SELECT topic FROM offset_ledger WHERE group_id = '{group}')"""


def _resumed_batches(group: str) -> str:
    return f"""SELECT r.*, (row_number() OVER (PARTITION BY r.topic, r."partition" ORDER BY r."offset") - 1) // 20000 AS batch_id
FROM ({RECORDS}) r JOIN ({_group_starts(group)}) s USING (topic, "partition")
WHERE r."offset" >= s.start_offset"""


BATCH_VALUE_COUNT_SQL = f"""
SELECT batch_id, topic, decode(value) AS value, count(*)::BIGINT AS count
FROM ({BATCHED}) WHERE value IS NOT NULL GROUP BY ALL
"""

BATCH_RECORD_COUNT_SQL = f"SELECT batch_id, count(*)::BIGINT AS records FROM ({BATCHED}) GROUP BY ALL"

RUNNING_VALUE_TOTALS_SQL = f"""
WITH b AS (
  SELECT *, (row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1) // 20000 AS batch_id
  FROM ({RECORDS}) WHERE topic = 'letters'),
c AS (SELECT batch_id, decode(value) AS value, count(*) AS n FROM b WHERE value IS NOT NULL GROUP BY ALL)
SELECT batch_id, value, (sum(n) OVER (PARTITION BY value ORDER BY batch_id))::BIGINT AS total FROM c
"""

RATE_LIMITED_BATCHES_SQL = f"""
SELECT batch_id, topic, "partition", count(*)::BIGINT AS records, min("offset") AS from_offset,
       max("offset") + 1 AS until_offset
FROM ({BATCHED}) GROUP BY ALL
"""

MULTI_TOPIC_WORD_COUNT_SQL = f"""
SELECT batch_id, word, count(*)::BIGINT AS count FROM (
  SELECT batch_id, unnest(CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(v, ' '), ' ') END) AS word
  FROM (SELECT batch_id, decode(value) AS v FROM ({BATCHED.replace("FROM message_log", "FROM message_log WHERE topic IN ('wordfeed', 'digits')")})
        WHERE value IS NOT NULL))
GROUP BY ALL
"""

START_POSITIONS_SQL = f"SELECT topic, \"partition\", earliest, latest FROM ({BOUNDS})"

DEDUPE_MESSAGE_ARCHIVE_SQL = f'SELECT key, value, topic, "partition", "offset", "timestamp" FROM ({RECORDS})'

PARTITION_SKEW_SQL = f"""
SELECT topic, "partition", n AS records, n / sum(n) OVER (PARTITION BY topic) AS share,
       (row_number() OVER (PARTITION BY topic ORDER BY n DESC, "partition"))::INTEGER AS rank
FROM (SELECT topic, "partition", count(*)::BIGINT AS n FROM ({RECORDS}) GROUP BY ALL)
"""

TOP_KEYS_PER_TOPIC_SQL = f"""
WITH k AS (SELECT topic, key, count(*)::BIGINT AS records FROM ({RECORDS}) GROUP BY ALL),
t AS (SELECT topic, sum(records) AS all_records FROM k GROUP BY topic),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM k WHERE key IS NOT NULL)
SELECT r.topic, rank::INTEGER AS rank, decode(key) AS key, records, records / all_records AS share
FROM r JOIN t USING (topic) WHERE rank <= 5
"""

HOURLY_TOPIC_VOLUME_SQL = f"""
SELECT topic, make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour,
       count(*)::BIGINT AS records, count(*) FILTER (WHERE key IS NULL)::BIGINT AS null_keys,
       count(DISTINCT key)::BIGINT AS distinct_keys, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM ({RECORDS}) GROUP BY ALL
"""

LATE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", (epoch_us(m) - epoch_us("timestamp")) / 1e6 AS lateness_s
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM ({RECORDS}))
WHERE "timestamp" < m - INTERVAL 1 MINUTE
"""

OFFSET_GAP_REPORT_SQL = f"""
SELECT topic, "partition", prev + 1 AS gap_from, "offset" AS gap_until, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM ({RECORDS}))
WHERE "offset" > prev + 1
"""

TOPIC_SLIDING_WORD_COUNT_SQL = f"""
WITH words AS (
  SELECT "timestamp", unnest(CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(v, ' '), ' ') END) AS word
  FROM (SELECT "timestamp", decode(value) AS v FROM ({RECORDS}) WHERE topic = 'wordfeed' AND value IS NOT NULL)),
slots AS (SELECT (epoch_us("timestamp") // 2000000) * 2000000 AS slot, word, count(*) AS n FROM words GROUP BY ALL),
spread AS (SELECT unnest(range(slot - 598000000, slot + 2000000, 2000000)) AS s, word, n FROM slots)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, word, sum(n)::BIGINT AS count
FROM spread GROUP BY s, word
"""

LOAD_OFFSETS_SQL = f"""
SELECT topic, "partition", next_offset FROM ({SAVED})
WHERE group_id = 'tally-main' AND topic IN ('wordfeed', 'old_words')
"""

RECONCILE_PARTITIONS_SQL = f"""
SELECT b.topic, b."partition",
  CASE WHEN s.next_offset BETWEEN b.earliest AND b.latest THEN s.next_offset ELSE b.earliest END AS start_offset,
  CASE WHEN s.next_offset IS NULL THEN 'new' WHEN s.next_offset BETWEEN b.earliest AND b.latest THEN 'saved'
       ELSE 'out_of_range' END AS reason
FROM ({BOUNDS}) b LEFT JOIN ({SAVED}) s
  ON s.group_id = 'tally-audit' AND s.topic = b.topic AND s."partition" = b."partition"
WHERE b.topic = 'wordfeed'
"""

RESUME_READ_SQL = f"""
SELECT r.topic, r."partition", r."offset", r."timestamp"
FROM ({RECORDS}) r JOIN ({_group_starts('tally-main')}) s USING (topic, "partition")
WHERE r."offset" >= s.start_offset
"""

OFFSET_RANGES_SQL = f"""
SELECT batch_id, topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*)::BIGINT AS records
FROM ({_resumed_batches('tally-main')}) GROUP BY ALL
"""

CONSUMER_LAG_SQL = f"""
SELECT s.group_id, s.topic, s."partition", s.next_offset, b.latest AS log_end,
  (SELECT count(*) FROM ({RECORDS}) r WHERE r.topic = s.topic AND r."partition" = s."partition"
     AND r."offset" >= greatest(s.next_offset, b.earliest))::BIGINT AS lag_records
FROM ({SAVED}) s JOIN ({BOUNDS}) b USING (topic, "partition")
"""

CONSUMER_LAG_HISTORY_SQL = f"""
SELECT h.group_id, h.topic, h."partition", h.batch_time, h.next_offset,
  (SELECT count(*) FROM ({RECORDS}) r WHERE r.topic = h.topic AND r."partition" = h."partition"
     AND r."offset" >= h.next_offset AND r."timestamp" <= h.batch_time)::BIGINT AS behind
FROM offset_history h
WHERE (h.topic, h."partition") IN (SELECT (topic, "partition") FROM message_log)
"""

LEDGER_AUDIT_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM offset_ledger),
k AS (SELECT *, count(*) OVER (PARTITION BY group_id, topic, "partition") AS variants,
             max(next_offset) OVER (PARTITION BY group_id, topic, "partition") AS largest FROM l),
a AS (
  SELECT k.group_id, k.topic, k."partition", k.next_offset,
    CASE WHEN k.topic NOT IN (SELECT topic FROM message_log) THEN 'unknown_topic'
         WHEN b.earliest IS NULL THEN 'unknown_partition'
         WHEN variants > 1 AND k.next_offset < largest THEN 'repeated_key'
         WHEN k.next_offset < b.earliest THEN 'expired'
         WHEN k.next_offset > b.latest THEN 'beyond_end' END AS problem
  FROM k LEFT JOIN ({BOUNDS}) b USING (topic, "partition"))
SELECT * FROM a WHERE problem IS NOT NULL
"""

BACKLOG_BATCH_PLAN_SQL = f"""
WITH parts AS (
  SELECT g.group_id, b.* FROM (SELECT DISTINCT group_id, topic FROM offset_ledger) g JOIN ({BOUNDS}) b USING (topic)),
starts AS (
  SELECT p.group_id, p.topic, p."partition",
    CASE WHEN s.next_offset BETWEEN p.earliest AND p.latest THEN s.next_offset ELSE p.earliest END AS start_offset
  FROM parts p LEFT JOIN ({SAVED}) s USING (group_id, topic, "partition")),
remaining AS (
  SELECT st.group_id, st.topic, st."partition",
    (SELECT count(*) FROM ({RECORDS}) r WHERE r.topic = st.topic AND r."partition" = st."partition"
       AND r."offset" >= st.start_offset) AS n
  FROM starts st),
per AS (SELECT group_id, sum(n) AS records, max(ceil(n / 20000)) AS batches FROM remaining GROUP BY group_id)
SELECT g.group_id, coalesce(records, 0)::BIGINT AS records, coalesce(batches, 0)::BIGINT AS batches,
       (2 * coalesce(batches, 0))::BIGINT AS seconds
FROM (SELECT DISTINCT group_id FROM offset_ledger) g LEFT JOIN per USING (group_id)
"""

SAVE_OFFSETS_SQL = f"""
WITH reached AS (
  SELECT 'tally-replay' AS group_id, b.topic, b."partition", b.latest AS next_offset FROM ({BOUNDS}) b
  WHERE b.topic IN (SELECT topic FROM offset_ledger WHERE group_id = 'tally-replay'))
SELECT * FROM reached
UNION ALL
SELECT s.* FROM ({SAVED}) s
WHERE NOT EXISTS (SELECT 1 FROM reached r WHERE r.group_id = s.group_id AND r.topic = s.topic AND r."partition" = s."partition")
"""

OFFSETS_AS_OF_SQL = """
SELECT topic, "partition", next_offset, batch_time FROM offset_history
WHERE group_id = 'tally-main' AND topic = 'letters' AND batch_time <= TIMESTAMPTZ '2026-03-03 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY batch_time DESC, next_offset DESC) = 1
"""

APPEND_OFFSET_HISTORY_SQL = f"""
WITH b AS (
  SELECT *, (row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1) // 20000 AS batch_id
  FROM ({RECORDS}) WHERE topic = 'letters'),
ends AS (SELECT batch_id, "partition", max("offset") + 1 AS next_offset FROM b GROUP BY ALL),
firsts AS (SELECT "partition", min(batch_id) AS first_batch FROM ends GROUP BY ALL),
grid AS (SELECT f."partition", i.batch_id FROM firsts f JOIN (SELECT DISTINCT batch_id FROM ends) i ON i.batch_id >= f.first_batch)
SELECT 'tally-new' AS group_id, 'letters' AS topic, g."partition",
  (SELECT e.next_offset FROM ends e WHERE e."partition" = g."partition" AND e.batch_id <= g.batch_id
   ORDER BY e.batch_id DESC LIMIT 1) AS next_offset, g.batch_id
FROM grid g
"""

TOPIC_BATCH_SIZES_WITH_OFFSET_TREE_SQL = f"""
WITH starts AS (
  SELECT b.topic, b."partition",
    CASE WHEN s.next_offset BETWEEN b.earliest AND b.latest THEN s.next_offset ELSE b.earliest END AS start_offset
  FROM ({BOUNDS}) b LEFT JOIN ({SAVED}) s
    ON s.group_id = 'tally-audit' AND s.topic = b.topic AND s."partition" = b."partition"
  WHERE b.topic IN ('letters', 'notices')),
b AS (
  SELECT (row_number() OVER (PARTITION BY r.topic, r."partition" ORDER BY r."offset") - 1) // 20000 AS batch_id
  FROM ({RECORDS}) r JOIN starts s USING (topic, "partition") WHERE r."offset" >= s.start_offset)
SELECT batch_id, count(*)::BIGINT AS records FROM b GROUP BY ALL
"""

TOPIC_BATCH_SIZES_WITH_OFFSET_HISTORY_SQL = f"""
WITH snap AS (
  SELECT "partition", next_offset FROM offset_history
  WHERE group_id = 'tally-audit' AND topic = 'letters' AND batch_time <= TIMESTAMPTZ '2026-03-03 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY "partition" ORDER BY batch_time DESC, next_offset DESC) = 1),
starts AS (
  SELECT b."partition", coalesce(s.next_offset, b.earliest) AS start_offset
  FROM ({BOUNDS}) b LEFT JOIN snap s USING ("partition") WHERE b.topic = 'letters'),
b AS (
  SELECT r."partition", r."offset",
    (row_number() OVER (PARTITION BY r."partition" ORDER BY r."offset") - 1) // 20000 AS batch_id
  FROM ({RECORDS}) r JOIN starts s USING ("partition") WHERE r.topic = 'letters' AND r."offset" >= s.start_offset)
SELECT 'tally-audit' AS group_id, 'letters' AS topic, "partition", max("offset") + 1 AS next_offset, batch_id
FROM b GROUP BY ALL
"""

COMPACT_MESSAGE_LOG_SQL = f"""
SELECT topic, "partition", key, value, "offset", "timestamp" FROM (
  SELECT * FROM ({RECORDS}) WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1)
WHERE value IS NOT NULL
"""

RECOUNT_PROCESSED_MESSAGES_SQL = f"""
SELECT r.topic, decode(r.value) AS value, count(*)::BIGINT AS count
FROM ({RECORDS}) r JOIN ({_group_starts('tally-main')}) s USING (topic, "partition")
WHERE r."offset" < s.start_offset AND r.value IS NOT NULL GROUP BY ALL
"""

REPLAY_OVERCOUNT_SQL = f"""
WITH steps AS (
  SELECT group_id, topic, "partition", next_offset AS until_offset,
    lag(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY batch_time) AS from_offset
  FROM (SELECT DISTINCT * FROM offset_history)),
readings AS (
  SELECT s.group_id, r.topic, r."partition", r."offset", any_value(decode(r.value)) AS value, count(*) AS times
  FROM steps s JOIN ({RECORDS}) r
    ON r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.from_offset AND r."offset" < s.until_offset
  WHERE r.value IS NOT NULL GROUP BY ALL)
SELECT group_id, topic, value, sum(times - 1)::BIGINT AS overcount FROM readings WHERE times > 1 GROUP BY ALL
"""

LAG_TREND_SQL = f"""
WITH times AS (SELECT DISTINCT group_id, topic, batch_time FROM offset_history),
firsts AS (SELECT group_id, topic, "partition", min(batch_time) AS first_time FROM offset_history GROUP BY ALL),
grid AS (
  SELECT f.group_id, f.topic, f."partition", t.batch_time FROM firsts f JOIN times t USING (group_id, topic)
  WHERE t.batch_time >= f.first_time AND (f.topic, f."partition") IN (SELECT (topic, "partition") FROM message_log)),
placed AS (
  SELECT g.*, h.next_offset FROM grid g ASOF JOIN offset_history h
    ON h.group_id = g.group_id AND h.topic = g.topic AND h."partition" = g."partition" AND g.batch_time >= h.batch_time),
lags AS (
  SELECT p.group_id, p.topic, p."partition", p.batch_time, count(r."offset") AS lag
  FROM placed p LEFT JOIN ({RECORDS}) r
    ON r.topic = p.topic AND r."partition" = p."partition" AND r."offset" >= p.next_offset AND r."timestamp" <= p.batch_time
  GROUP BY ALL),
steps AS (
  SELECT *, lag(lag) OVER (PARTITION BY group_id, topic, "partition" ORDER BY batch_time) AS was FROM lags)
SELECT group_id, topic, "partition", count(*)::BIGINT AS snapshots, min_by(lag, batch_time)::BIGINT AS first_lag,
  max_by(lag, batch_time)::BIGINT AS last_lag, count(*) FILTER (lag > was)::BIGINT AS rises,
  count(*) FILTER (lag < was)::BIGINT AS falls, max_by(lag, batch_time) > min_by(lag, batch_time) AS growing
FROM steps GROUP BY ALL
"""

TRIM_CONSUMED_LOG_SQL = f"""
WITH starts AS (
  SELECT g.group_id, b.topic, b."partition",
    CASE WHEN s.next_offset BETWEEN b.earliest AND b.latest THEN s.next_offset ELSE b.earliest END AS start_offset
  FROM (SELECT DISTINCT group_id, topic FROM offset_ledger) g JOIN ({BOUNDS}) b USING (topic)
  LEFT JOIN ({SAVED}) s ON s.group_id = g.group_id AND s.topic = b.topic AND s."partition" = b."partition"),
slowest AS (
  SELECT DISTINCT ON (topic, "partition") * FROM starts ORDER BY topic, "partition", start_offset, group_id)
SELECT r.topic, r."partition", count(*) FILTER (r."offset" < s.start_offset) AS removed,
  count(*) FILTER (s.start_offset IS NULL OR r."offset" >= s.start_offset) AS kept, any_value(s.group_id) AS held_by
FROM ({RECORDS}) r LEFT JOIN slowest s ON s.topic = r.topic AND s."partition" = r."partition"
GROUP BY r.topic, r."partition"
"""

REWIND_GROUP_TO_TIME_SQL = f"""
WITH seen AS (
  SELECT r."offset", r.value, s.start_offset,
    min(r."offset") FILTER (r."timestamp" >= TIMESTAMPTZ '2026-03-04 00:00:00+00') OVER (PARTITION BY r."partition") AS found
  FROM ({RECORDS}) r JOIN ({_group_starts('tally-main')}) s ON s.topic = r.topic AND s."partition" = r."partition"
  WHERE r.topic = 'letters')
SELECT decode(value) AS value, count(*) AS subtract
FROM seen WHERE "offset" >= found AND "offset" < start_offset AND value IS NOT NULL GROUP BY ALL
"""

PROCESSING_DELAY_SQL = f"""
WITH saved AS (
  SELECT group_id, topic, "partition", batch_time, max(next_offset) AS until_offset FROM offset_history GROUP BY ALL),
steps AS (
  SELECT *, max(until_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY batch_time
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS from_offset FROM saved),
delays AS (
  SELECT s.group_id, s.topic, date_trunc('hour', s.batch_time) AS hour,
         epoch_us(s.batch_time) - epoch_us(r."timestamp") AS delay
  FROM ({RECORDS}) r JOIN steps s
    ON s.topic = r.topic AND s."partition" = r."partition" AND r."offset" >= s.from_offset AND r."offset" < s.until_offset),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, hour ORDER BY delay) AS place,
         count(*) OVER (PARTITION BY group_id, topic, hour) AS records FROM delays)
SELECT group_id, topic, hour, records, min(delay) FILTER (100 * place >= 50 * records) / 1000000 AS median_s,
       min(delay) FILTER (100 * place >= 95 * records) / 1000000 AS p95_s, max(delay) / 1000000 AS max_s
FROM ranked GROUP BY group_id, topic, hour, records
"""
