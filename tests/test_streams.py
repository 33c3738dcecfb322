"""Streaming jobs: restarts, replayed batches and resumed ingestion give one run's result."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tallyflow.functions.text import tokens
from tallyflow.sources.tables import LINE_FEED, MESSAGE_LOG, stream_path
from tallyflow.streaming import log_jobs, spool_jobs

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Made-up spool files: (file name, seconds after BASE, lines).
FILES = [
    ("spool/a.txt", 0.5, ["a b c d", "a a"]),
    ("spool/b.txt", 3.1, ["b e", "", "  "]),
    ("spool/c.txt", 3.9, ["a e e", "x\ty "]),
    ("spool/d.txt", 10.0, ["a b c d", "a a"]),
]


def _drop(spark, folder, files):
    for name, secs, lines in files:
        rows = [(name, i + 1, BASE + dt.timedelta(seconds=secs), v) for i, v in enumerate(lines)]
        spark.createDataFrame(rows, LINE_FEED).coalesce(1).write.mode("append").parquet(folder)


def _lines(spark, folder):
    return spark.readStream.schema(LINE_FEED).option("maxFilesPerTrigger", 1).parquet(folder)


def _expected_running():
    totals, out = Counter(), {}
    slots = {}
    for _, secs, lines in FILES:
        slot = int(secs // 2) * 2
        for line in lines:
            words = [""] if line == "" else line.rstrip(" ").split(" ") if line.strip(" ") else []
            slots.setdefault(slot, Counter()).update(words)
    for slot in sorted(slots):
        totals.update(slots[slot])
        for w in slots[slot]:
            out[(BASE + dt.timedelta(seconds=slot), w)] = totals[w]
    return out


def _as_dict(df):
    return {(r.batch_start.replace(tzinfo=dt.timezone.utc), r.word): r.total for r in df.collect()}


def test_running_totals_survive_restarts(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    spool, job = f"{root}/spool", f"{root}/job"
    _drop(spark, spool, FILES[:1])
    spool_jobs.running_word_totals(spark, _lines(spark, spool), job, echo_rows=0)
    _drop(spark, spool, FILES[1:3])
    spool_jobs.running_word_totals(spark, _lines(spark, spool), job, echo_rows=0)
    _drop(spark, spool, FILES[3:])
    resumed = spool_jobs.running_word_totals(spark, _lines(spark, spool), job, echo_rows=0)
    whole = spool_jobs.running_word_totals(spark, _lines(spark, spool), f"{root}/one_run", echo_rows=0)
    assert _as_dict(resumed) == _as_dict(whole) == _expected_running()


def test_ingest_reads_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    spool = f"{root}/spool"
    _drop(spark, spool, FILES[:2])
    spool_jobs.ingest_lines(_lines(spark, spool), f"{root}/lines", f"{root}/checkpoint")
    _drop(spark, spool, [("spool/a (1).txt", 20, FILES[0][2])])
    spool_jobs.ingest_lines(_lines(spark, spool), f"{root}/lines", f"{root}/checkpoint")
    got = spark.read.parquet(f"{root}/lines")
    assert got.count() == 2 + 3 + 2
    assert got.where(F.col("file_name") == "spool/a (1).txt").count() == 2


def _log_rows():
    rows = []
    for p, n in ((0, 7), (1, 3)):
        for o in range(10, 10 + n):
            rows.append((None, f"v{o % 3}".encode(), "t", p, o, BASE + dt.timedelta(seconds=o)))
    rows.append(rows[0])  # a record archived twice, made up for the test
    return rows


def test_replayed_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="commit-")
    logdir = f"{root}/log"
    rows = _log_rows()
    spark.createDataFrame(rows[:6], MESSAGE_LOG).coalesce(1).write.parquet(logdir)
    spark.createDataFrame(rows[6:], MESSAGE_LOG).coalesce(1).write.mode("append").parquet(logdir)
    starts = spark.createDataFrame([("t", 0, 10), ("t", 1, 10)], "topic string, partition int, start_offset long")

    def stream():
        return spark.readStream.schema(MESSAGE_LOG).option("maxFilesPerTrigger", 1).parquet(stream_path(logdir))

    job = f"{root}/job"
    first = log_jobs.commit_counts_with_offsets(spark, stream(), job, starts)
    totals = sorted(tuple(r) for r in first.where("kind = 'count'").groupBy("value").agg(F.sum("count")).collect())
    # Forget that the last micro-batch finished: Spark delivers it again on restart.
    commits = sorted(os.listdir(f"{job}/checkpoint/commits"), key=lambda n: (len(n), n))
    os.remove(f"{job}/checkpoint/commits/{commits[-1]}")
    again = log_jobs.commit_counts_with_offsets(spark, stream(), job, starts)
    assert sorted(tuple(r) for r in again.where("kind = 'count'").groupBy("value").agg(F.sum("count")).collect()) == totals
    assert dict((v, n) for v, n in totals) == {"v0": 3, "v1": 4, "v2": 3}
    ends = {r.partition: r.m for r in again.where("kind = 'offset'").groupBy("partition").agg(F.max("next_offset").alias("m")).collect()}
    assert ends == {0: 17, 1: 13}


def test_capped_batches_continue_across_micro_batches(spark):
    root = tempfile.mkdtemp(prefix="capped-")
    logdir = f"{root}/log"
    rows = _log_rows()
    for i in range(0, len(rows), 3):
        spark.createDataFrame(rows[i:i + 3], MESSAGE_LOG).coalesce(1).write.mode("append").parquet(logdir)
    stream = spark.readStream.schema(MESSAGE_LOG).option("maxFilesPerTrigger", 1).parquet(stream_path(logdir))
    seen = []

    def handle(records, batch_id):
        seen.extend((r.partition, r.offset, r.batch_id) for r in records.collect())

    log_jobs.capped_stream(spark, stream, f"{root}/job", handle, cap=2)
    assert sorted(seen) == [(0, o, (o - 10) // 2) for o in range(10, 17)] + [(1, o, (o - 10) // 2) for o in range(10, 13)]


def test_files_out_of_offset_order_are_read_once(spark):
    logdir = f"{tempfile.mkdtemp(prefix='order-')}/log"
    records = {o: (None, b"v", "t", 0, o, BASE + dt.timedelta(seconds=o)) for o in range(10)}
    # The second file holds older records, and copies of two records of the first.
    for offsets in (range(5, 10), [0, 1, 2, 3, 4, 5, 6]):
        spark.createDataFrame([records[o] for o in offsets], MESSAGE_LOG).coalesce(1).write.mode("append").parquet(logdir)
    starts = spark.createDataFrame([("t", 0, 2)], "topic string, partition int, start_offset long")
    seen = []

    def handle(records, batch_id):
        seen.extend((r.offset, r.batch_id) for r in records.collect())

    stream = spark.readStream.schema(MESSAGE_LOG).option("maxFilesPerTrigger", 1).parquet(stream_path(logdir))
    log_jobs.capped_stream(spark, stream, f"{logdir}-job", handle, cap=4, starts=starts)
    assert sorted(offset for offset, _ in seen) == list(range(2, 10))
    assert Counter(batch for _, batch in seen) == {0: 4, 1: 4}


def test_tokens_used_by_streams(spark):
    df = spark.createDataFrame([("a  b ",)], "value string")
    assert df.select(tokens("value")).first()[0] == ["a", "", "b"]
