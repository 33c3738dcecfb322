"""Jobs over the archived message log and the consumer positions kept beside it.

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame. Jobs that store something (an archive, a
ledger, a history) write it under the session's checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import hour_start, utf8
from tallyflow.operators import log as L
from tallyflow.operators import offsets as O
from tallyflow.operators import sketches, windows
from tallyflow.operators.sequence import max_before, previous_within, running, value_before
from tallyflow.operators.words import count_by, explode_words, running_total, top_per_group
from tallyflow.session import materialize, work_path
from tallyflow.sources.tables import read_table

LETTERS = "letters"
#: Delays of one group and hour are summed in blocks of 10 seconds.
DELAY_BLOCK_MICROS = 10_000_000


def _log(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None) -> DataFrame:
    return L.of_topics(read_table(spark, tables_dir, "message_log"), topics)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offset_ledger")


def _values(batches: DataFrame) -> DataFrame:
    return batches.withColumn("value", utf8("value")).where(F.col("value").isNotNull())


# Batches of the whole log, read from the oldest record.

def batch_value_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole message values counted per topic within each capped batch."""
    batches = L.capped_batches(_log(spark, tables_dir).select(*L.RECORD_KEY, "value"))
    return count_by(_values(batches), ["batch_id", "topic", "value"])


def batch_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in each non-empty capped batch of the whole log."""
    batches = L.capped_batches(_log(spark, tables_dir).select(*L.RECORD_KEY))
    return count_by(batches, ["batch_id"], out="records")


def running_value_totals(spark: SparkSession, tables_dir: str, topic: str = LETTERS) -> DataFrame:
    """Per capped batch, the since-start total of each value occurring in it."""
    batches = L.capped_batches(_log(spark, tables_dir, [topic]).select(*L.RECORD_KEY, "value"))
    counts = count_by(_values(batches), ["batch_id", "value"])
    return running_total(counts, ["value"], "batch_id", "count", "total").select("batch_id", "value", "total")


def rate_limited_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log split into batches of at most 20,000 records per partition."""
    batches = L.capped_batches(_log(spark, tables_dir).select(*L.RECORD_KEY))
    return L.batch_ranges(batches).select("batch_id", "topic", "partition", "records", "from_offset", "until_offset")


def multi_topic_word_count(spark: SparkSession, tables_dir: str, topics: Sequence[str] = ("wordfeed", "digits")) -> DataFrame:
    """Words of message text from several topics, counted per capped batch."""
    batches = L.capped_batches(_log(spark, tables_dir, topics).select(*L.RECORD_KEY, "value"))
    return count_by(explode_words(_values(batches), keep=["batch_id"]), ["batch_id", "word"])


# Whole-log reports.

def start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, where a new consumer starts under the oldest and the newest rule."""
    return L.bounds(_log(spark, tables_dir).select(*L.RECORD_KEY)).select("topic", "partition", "earliest", "latest")


def dedupe_message_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with each record once, written as a new table (partitioned by topic)."""
    path = work_path(spark, "dedupe_message_archive")
    deduped = L.records(_log(spark, tables_dir)).sortWithinPartitions(*L.RECORD_KEY)
    deduped.write.partitionBy("topic").parquet(path)
    back = spark.read.schema(deduped.schema).parquet(path)
    return back.select("key", "value", "topic", "partition", "offset", "timestamp")


def compact_message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log reduced to the newest record of each key without deleted keys, written as a new table."""
    path = work_path(spark, "compact_message_log")
    L.latest_per_key(_log(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per partition of each topic, with its share and rank, to expose hot partitions."""
    counts = count_by(L.records(_log(spark, tables_dir).select(*L.RECORD_KEY)), L.PARTITION_KEY, out="records")
    topic = Window.partitionBy("topic")
    ranked = counts.withColumn("share", F.col("records") / F.sum("records").over(topic)).withColumn(
        "rank", F.row_number().over(topic.orderBy(F.desc("records"), "partition")).cast("int")
    )
    return ranked.select("topic", "partition", "records", "share", "rank")


def top_keys_per_topic(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` keys with the most records in each topic, with their share of the topic."""
    recs = L.records(_log(spark, tables_dir).select(*L.RECORD_KEY, "key"))
    per_key = count_by(recs, ["topic", "key"], out="records")
    topic_total = per_key.groupBy("topic").agg(F.sum("records").alias("_topic_records"))
    top = top_per_group(per_key.where(F.col("key").isNotNull()), ["topic"], [F.desc("records"), F.col("key")], k)
    return top.join(topic_total, "topic").select(
        "topic",
        "rank",
        utf8("key").alias("key"),
        "records",
        (F.col("records") / F.col("_topic_records")).alias("share"),
    )


def hourly_topic_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, null keys, distinct keys and value bytes per topic and hour."""
    # Values are reduced to their length before copies are dropped, so the
    # shuffle carries no payloads.
    slim = _log(spark, tables_dir).select(
        *L.RECORD_KEY, "key", hour_start("timestamp").alias("hour"), F.octet_length("value").alias("_bytes")
    )
    recs = L.records(slim)
    return recs.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.countDistinct("key").alias("distinct_keys"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("value_bytes"),
    )


def approx_distinct_keys_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per topic and hour (copies do not change a distinct count)."""
    keys = _log(spark, tables_dir).select("topic", "key", hour_start("timestamp").alias("hour")).where(
        F.col("key").isNotNull()
    )
    return keys.groupBy("topic", "hour").agg(
        sketches.distinct_estimate("key").alias("distinct_keys_est")
    )


def approx_value_frequency(spark: SparkSession, tables_dir: str, topic: str = "wordfeed") -> DataFrame:
    """Every value's count in a topic from a count-min sketch."""
    values = _values(L.records(_log(spark, tables_dir, [topic]).select(*L.RECORD_KEY, "value"))).select("value")
    sketch = sketches.count_min_sketch(values, "value")
    return sketches.estimate(sketch, values.distinct(), "value").withColumnRenamed("estimate", "est_count")


def late_messages(spark: SparkSession, tables_dir: str, allowed_seconds: int = 60) -> DataFrame:
    """Records produced more than a minute before a record preceding them in their partition."""
    recs = _log(spark, tables_dir).select(*L.RECORD_KEY, "timestamp")
    scanned = max_before(recs, L.PARTITION_KEY, "offset", "timestamp", "_m", null_keys=False)
    late_by = (F.unix_micros("_m") - F.unix_micros("timestamp")) / 1e6
    return scanned.where(late_by > allowed_seconds).select(*L.RECORD_KEY, "timestamp", late_by.alias("lateness_s"))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of skipped offsets between neighbouring stored offsets of each partition."""
    scanned = previous_within(_log(spark, tables_dir).select(*L.RECORD_KEY), L.PARTITION_KEY, "offset", "_prev", null_keys=False)
    return scanned.where(F.col("offset") > F.col("_prev") + 1).select(
        "topic",
        "partition",
        (F.col("_prev") + 1).alias("gap_from"),
        F.col("offset").alias("gap_until"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def topic_sliding_word_count(spark: SparkSession, tables_dir: str, topic: str = "wordfeed") -> DataFrame:
    """Word counts over 10-minute windows of record time sliding every 2 seconds."""
    recs = _values(L.records(_log(spark, tables_dir, [topic]).select(*L.RECORD_KEY, "value", "timestamp")))
    return windows.sliding_counts(explode_words(recs, keep=["timestamp"]), "timestamp", ["word"])


# Consumer positions.

def load_offsets(
    spark: SparkSession, tables_dir: str, group: str = "tally-main", topics: Sequence[str] = ("wordfeed", "old_words")
) -> DataFrame:
    """A group's saved next offsets for the given topics; no rows means a first run."""
    return L.saved_positions(_ledger(spark, tables_dir), group, topics).select("topic", "partition", "next_offset")


def reconcile_partitions(spark: SparkSession, tables_dir: str, group: str = "tally-audit", topic: str = "wordfeed") -> DataFrame:
    """Start offset and reason for every partition of a topic, for one group."""
    log_bounds = L.bounds(_log(spark, tables_dir, [topic]).select(*L.RECORD_KEY))
    saved = L.saved_positions(_ledger(spark, tables_dir), group, [topic])
    return L.reconcile(log_bounds, saved).select("topic", "partition", "start_offset", "reason")


def resume_read(spark: SparkSession, tables_dir: str, group: str = "tally-main") -> DataFrame:
    """The records a group has not processed yet, each once."""
    log = _log(spark, tables_dir).select(*L.RECORD_KEY, "timestamp")
    starts = L.group_starts(log, _ledger(spark, tables_dir), group)
    return L.records(L.from_starts(log, starts))


def offset_ranges(spark: SparkSession, tables_dir: str, group: str = "tally-main") -> DataFrame:
    """Half-open offset ranges each capped batch of a resumed group covers per partition."""
    log = _log(spark, tables_dir).select(*L.RECORD_KEY)
    starts = L.group_starts(log, _ledger(spark, tables_dir), group)
    batches = L.capped_batches(L.from_starts(log, starts))
    return L.batch_ranges(batches).select("batch_id", "topic", "partition", "from_offset", "until_offset", "records")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records each group's saved position trails the end of each partition."""
    log = _log(spark, tables_dir).select(*L.RECORD_KEY)
    saved = L.saved_positions(_ledger(spark, tables_dir)).join(L.bounds(log), L.PARTITION_KEY)
    saved = saved.withColumn("_from", F.greatest("next_offset", "earliest"))
    lagging = L.count_from(log, saved, "_from", "lag_records", O.LEDGER_KEY)
    return lagging.select(*O.LEDGER_KEY, "next_offset", F.col("latest").alias("log_end"), "lag_records")


def consumer_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At every saved snapshot, the records produced by then that the group had not read."""
    recs = _log(spark, tables_dir).select(*L.RECORD_KEY, "timestamp")
    history = read_table(spark, tables_dir, "offset_history")
    present = recs.select(*L.PARTITION_KEY).distinct()
    snaps = history.join(present, L.PARTITION_KEY, "left_semi")
    lagging = L.unread_at(recs, snaps, [*O.LEDGER_KEY, "batch_time"])
    return lagging.select(*O.LEDGER_KEY, "batch_time", "next_offset", "behind")


def lag_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition, whether its lag grew from its first saved snapshot to its last."""
    recs = _log(spark, tables_dir).select(*L.RECORD_KEY, "timestamp")
    snaps = L.full_snapshots(read_table(spark, tables_dir, "offset_history"))
    snaps = snaps.join(recs.select(*L.PARTITION_KEY).distinct(), L.PARTITION_KEY, "left_semi")
    snaps = materialize(spark, snaps, "snapshots")
    lagging = L.unread_at(recs, snaps, [*O.LEDGER_KEY, "batch_time"]).withColumn("_t", F.unix_micros("batch_time"))
    steps = value_before(lagging, O.LEDGER_KEY, "_t", "behind", "_was", L.SNAPSHOT_BLOCK_MICROS, null_keys=False)
    trend = steps.groupBy(*O.LEDGER_KEY).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("behind", "_t").alias("first_lag"),
        F.max_by("behind", "_t").alias("last_lag"),
        F.count_if(F.col("behind") > F.col("_was")).alias("rises"),
        F.count_if(F.col("behind") < F.col("_was")).alias("falls"),
    )
    return trend.withColumn("growing", F.col("last_lag") > F.col("first_lag"))


def processing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, topic and hour, how long messages waited from being sent until the group had processed them.

    ``median_s`` and ``p95_s`` are delays that occur: the smallest that half and 95 %
    of the hour's records do not exceed. Negative delays come from senders whose
    clock was ahead. Equal delays are counted together and the counts summed in
    blocks, so no task holds all records of a busy hour.
    """
    row = ["group_id", "topic", "hour"]
    history = read_table(spark, tables_dir, "offset_history")
    ranges = L.first_read_ranges(history)
    recs = _log(spark, tables_dir).select(*L.RECORD_KEY, "timestamp")
    delay = (F.unix_micros("batch_time") - F.unix_micros("timestamp")).alias("delay")
    read = L.within_ranges(recs, ranges).select("group_id", "topic", F.date_trunc("hour", "batch_time").alias("hour"), delay)
    # Each group may have read every record, and few delays are equal.
    tasks = L.tasks_for(recs.count() * history.select("group_id").distinct().count())
    counted = materialize(spark, count_by(read.repartition(tasks, *row, "delay"), [*row, "delay"], out="_n"), "delays")
    up_to = running(
        counted, row, "delay", "_n", "_up_to", block_size=DELAY_BLOCK_MICROS, null_keys=False, tasks=L.tasks_for(counted.count())
    )
    ranked = up_to.join(counted.groupBy(*row).agg(F.sum("_n").alias("records")), row)

    def reached_by(percent: int) -> Column:
        return F.min(F.when(100 * F.col("_up_to") >= percent * F.col("records"), F.col("delay"))) / 1_000_000

    return ranked.groupBy(*row, "records").agg(
        reached_by(50).alias("median_s"), reached_by(95).alias("p95_s"), (F.max("delay") / 1_000_000).alias("max_s")
    )


def recount_processed_messages(spark: SparkSession, tables_dir: str, group: str = "tally-main") -> DataFrame:
    """Value counts of the records that a group has read by its saved offsets, written as a table.

    They replace counts that were lost while the offsets were saved; the
    records from the saved offsets on are counted when the group resumes.
    """
    log = _log(spark, tables_dir).select(*L.RECORD_KEY, "value")
    starts = L.group_starts(log.select(*L.RECORD_KEY), _ledger(spark, tables_dir), group)
    path = work_path(spark, "recounted_values")
    count_by(_values(L.records(L.before_starts(log, starts))), ["topic", "value"]).write.parquet(path)
    return spark.read.parquet(path)


def replay_overcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each value's counter is too high because a group went back and read records again."""
    reread = L.reread_ranges(read_table(spark, tables_dir, "offset_history"))
    recs = _log(spark, tables_dir).select(*L.RECORD_KEY, "value")
    twice = _values(L.within_ranges(recs, reread))
    return twice.groupBy("group_id", "topic", "value").agg(F.sum("extra").cast("long").alias("overcount"))


def batch_latency(
    spark: SparkSession, tables_dir: str, cap: int = L.DEFAULT_BATCH_CAP, batch_seconds: float = 2.0
) -> DataFrame:
    """How long each capped batch takes to count and store, and whether the job keeps up with its interval.

    Batches run one after another, each timed by itself. A batch that takes
    longer than ``batch_seconds`` delays the next.
    """
    job = work_path(spark, "batch_latency")
    batches = L.capped_batches(_log(spark, tables_dir).select(*L.RECORD_KEY, "value"), cap)
    batches.write.partitionBy("batch_id").parquet(f"{job}/batches")
    stored = spark.read.parquet(f"{job}/batches")
    measured, delay = [], 0.0
    # One row per batch: their number follows the longest partition divided by the cap.
    for row in count_by(stored, ["batch_id"], out="records").orderBy("batch_id").collect():
        begun = time.monotonic()
        counts = count_by(_values(stored.where(F.col("batch_id") == row.batch_id)), ["topic", "value"])
        counts.write.parquet(f"{job}/counts/batch_id={row.batch_id}")
        took = time.monotonic() - begun
        delay = took + max(delay - batch_seconds, 0.0)
        measured.append((int(row.batch_id), row.records, took, delay, delay <= batch_seconds))
    schema = "batch_id long, records long, processing_s double, total_delay_s double, keeps_up boolean"
    return spark.createDataFrame(measured, schema)


def ledger_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every questionable ledger row, with the first problem that applies; written as a table."""
    log = _log(spark, tables_dir).select(*L.RECORD_KEY)
    ledger = _ledger(spark, tables_dir).distinct()
    topics = log.select("topic").distinct().withColumn("_topic_known", F.lit(True))
    key = Window.partitionBy(*O.LEDGER_KEY)
    rows = (
        ledger.withColumn("_variants", F.count(F.lit(1)).over(key))
        .withColumn("_largest", F.max("next_offset").over(key))
        .join(topics, "topic", "left")
        .join(L.bounds(log), L.PARTITION_KEY, "left")
    )
    problem = (
        F.when(F.col("_topic_known").isNull(), "unknown_topic")
        .when(F.col("earliest").isNull(), "unknown_partition")
        .when((F.col("_variants") > 1) & (F.col("next_offset") < F.col("_largest")), "repeated_key")
        .when(F.col("next_offset") < F.col("earliest"), "expired")
        .when(F.col("next_offset") > F.col("latest"), "beyond_end")
    )
    audit = rows.select(*O.LEDGER_KEY, "next_offset", problem.alias("problem")).where(F.col("problem").isNotNull())
    path = work_path(spark, "ledger_audit")
    audit.write.parquet(path)
    return spark.read.parquet(path)


def backlog_batch_plan(spark: SparkSession, tables_dir: str, cap: int = L.DEFAULT_BATCH_CAP, batch_seconds: int = 2) -> DataFrame:
    """Per group: records left to read, capped batches and seconds to catch up."""
    log = _log(spark, tables_dir).select(*L.RECORD_KEY)
    ledger = _ledger(spark, tables_dir)
    starts = L.all_group_starts(L.bounds(log), ledger)
    remaining = L.count_from(log, starts, "start_offset", "_remaining", O.LEDGER_KEY)
    per_group = remaining.groupBy("group_id").agg(
        F.sum("_remaining").alias("records"),
        F.max(F.ceil(F.col("_remaining") / cap)).alias("batches"),
    )
    return (
        ledger.select("group_id")
        .distinct()
        .join(per_group, "group_id", "left")
        .select(
            "group_id",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
        )
        .withColumn("seconds", (F.col("batches") * batch_seconds).cast("long"))
    )


def save_offsets(spark: SparkSession, tables_dir: str, group: str = "tally-replay") -> DataFrame:
    """The ledger after a group that read to the end saves its positions, written as a new table."""
    ledger = _ledger(spark, tables_dir)
    read = ledger.where(F.col("group_id") == group).select("topic").distinct()
    log = _log(spark, tables_dir).select(*L.RECORD_KEY).join(read, "topic", "left_semi")
    reached = L.bounds(log).select(*L.PARTITION_KEY, F.col("latest").alias("next_offset"))
    new_ledger = O.replace_group(ledger, group, reached)
    path = work_path(spark, "offset_ledger")
    new_ledger.write.parquet(path)
    return spark.read.parquet(path)


def offsets_as_of(
    spark: SparkSession, tables_dir: str, group: str = "tally-main", topic: str = LETTERS, as_of: str = "2026-03-03 12:00:00+00:00"
) -> DataFrame:
    """A group's saved offsets as of a time, from the newest snapshot of each partition."""
    history = read_table(spark, tables_dir, "offset_history")
    return O.snapshot_as_of(history, group, topic, as_of)


def append_offset_history(spark: SparkSession, tables_dir: str, group: str = "tally-new", topic: str = LETTERS) -> DataFrame:
    """Snapshots of a new group's positions after every batch, appended to a history table."""
    batches = L.capped_batches(_log(spark, tables_dir, [topic]).select(*L.RECORD_KEY))
    ends = batches.groupBy("batch_id", *L.PARTITION_KEY).agg((F.max("offset") + 1).alias("next_offset"))
    snapshots = O.carried_snapshots(ends, group)
    path = work_path(spark, "offset_history")
    snapshots.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def topic_batch_sizes_with_offset_history(
    spark: SparkSession,
    tables_dir: str,
    group: str = "tally-audit",
    topic: str = LETTERS,
    as_of: str = "2026-03-03 00:00:00+00:00",
) -> DataFrame:
    """The snapshots a group resumed from its history appends: one per batch and partition read."""
    log = _log(spark, tables_dir, [topic]).select(*L.RECORD_KEY)
    snap = O.snapshot_as_of(read_table(spark, tables_dir, "offset_history"), group, topic, as_of)
    starts = L.bounds(log).join(snap.select(*L.PARTITION_KEY, "next_offset"), L.PARTITION_KEY, "left").select(
        *L.PARTITION_KEY, F.coalesce("next_offset", "earliest").alias("start_offset")
    )
    batches = L.capped_batches(L.from_starts(log, starts))
    ends = batches.groupBy("batch_id", *L.PARTITION_KEY).agg((F.max("offset") + 1).alias("next_offset"))
    path = work_path(spark, "offset_history")
    snapshots = ends.select(F.lit(group).alias("group_id"), *L.PARTITION_KEY, "next_offset", "batch_id")
    snapshots.write.mode("append").parquet(path)
    return spark.read.parquet(path)
