"""Jobs that keep running, stop between batches and continue by name, on made-up lines and messages."""

import datetime as dt
import os
import signal
import time
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyflow.functions.text import utf8
from tallyflow.operators.ranges import offset_ranges_of, outside_ranges, unread_records
from tallyflow.plans import streams
from tallyflow.session import job_path
from tallyflow.sources.tables import LINE_FEED, MESSAGE_LOG
from tallyflow.streaming import batches, log_jobs, named_runs, text_sources

NOW = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
NAMES = {"log": "log_count", "spool": "spool_count"}


def drop_lines(spark, folder, name, *lines):
    rows = [(name, i, NOW, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, LINE_FEED).coalesce(1).write.mode("append").parquet(f"{folder}/spool")


def drop_messages(spark, folder, records):
    rows = [(None, value, "t", 0, offset, NOW) for offset, value in records]
    spark.createDataFrame(rows, MESSAGE_LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")


def sources(spark, folder, *names):
    one_by_one = spark.readStream.option("maxFilesPerTrigger", 1)
    streams = {}
    for name in names:
        stream = one_by_one.schema({"spool": LINE_FEED, "log": MESSAGE_LOG}[name]).parquet(f"{folder}/{name}")
        streams[name] = stream.withColumn("value", utf8("value")) if name == "log" else stream
    return streams


def totals(spark, job):
    return {row["word"]: (row["log_count"], row["spool_count"], row["total"]) for row in text_sources.source_totals(spark, job, NAMES).collect()}


def test_sources_are_counted_together_and_alone(spark, tmp_path):
    drop_lines(spark, tmp_path, "a", "x y", "", "x ")
    drop_messages(spark, tmp_path, [(5, b"x"), (6, None), (7, b"z x")])
    count = text_sources.count_sources
    count(spark, sources(spark, tmp_path, "spool", "log"), f"{tmp_path}/both")
    # Later files: a copy of a record read before, one that arrives late, and a file sent again.
    drop_messages(spark, tmp_path, [(7, b"z x"), (3, b"y"), (9, b"x")])
    drop_lines(spark, tmp_path, "a (1)", "x y", "", "x ")
    count(spark, sources(spark, tmp_path, "log", "spool"), f"{tmp_path}/both")
    assert totals(spark, f"{tmp_path}/both") == {"x": (3, 4, 7), "y": (1, 2, 3), "z": (1, 0, 1), "": (0, 2, 2)}
    count(spark, sources(spark, tmp_path, "log"), f"{tmp_path}/alone")
    assert totals(spark, f"{tmp_path}/alone") == {"x": (3, 0, 3), "y": (1, 0, 1), "z": (1, 0, 1)}


@pytest.mark.parametrize("by_signal", [False, True])
def test_stopping_a_live_job_neither_loses_nor_repeats(spark, tmp_path, by_signal):
    expected = Counter()

    def drop(number):
        expected.update({"w": 1, f"n{number}": 1})
        drop_lines(spark, tmp_path, f"f{number}", f"w n{number}")

    for start in range(2):
        drop(start)
        job = text_sources.count_sources(spark, sources(spark, tmp_path, "spool"), f"{tmp_path}/job", every="1 second")
        for number in range(3):
            drop(10 * start + number + 2)
        while job.query.lastProgress is None:
            time.sleep(0.1)
        if by_signal:
            before = signal.getsignal(signal.SIGTERM)
            job.stop_on_signal()
            os.kill(os.getpid(), signal.SIGTERM)
            signal.signal(signal.SIGTERM, before)
        else:
            job.stop()
        assert not job.query.isActive
    text_sources.count_sources(spark, sources(spark, tmp_path, "spool"), f"{tmp_path}/job")
    assert {word: count[2] for word, count in totals(spark, f"{tmp_path}/job").items()} == expected


def test_a_failed_job_reports_its_error_when_stopped(spark, tmp_path):
    drop_lines(spark, tmp_path, "a", "x")

    def fail(batch, batch_id):
        raise ValueError("made up to fail")

    job = batches.LiveJob(sources(spark, tmp_path, "spool")["spool"], f"{tmp_path}/job", fail, "1 second")
    while job.query.isActive:
        time.sleep(0.1)
    with pytest.raises(Exception, match="made up to fail"):
        job.stop()


def test_named_runs_continue_where_the_last_one_ended(spark, tmp_path, monkeypatch):
    name, other = f"words-{uuid.uuid4().hex}", f"words-{uuid.uuid4().hex}"
    days = [dt.date(2026, 3, day) for day in range(1, 6)]

    def run(job, day):
        rows = named_runs.run_word_count(spark, sources(spark, tmp_path, "spool")["spool"], job, day).collect()
        return sorted(tuple(row)[2:] for row in rows)

    drop_lines(spark, tmp_path, "a", "x y", "x")
    drop_lines(spark, tmp_path, "b", "   ")
    first = (days[0], 2, 3, 3, 2, 3)
    assert run(name, days[0]) == [first]
    assert run(name, days[1]) == [first]  # nothing new: no row
    drop_lines(spark, tmp_path, "a", "x z", "")
    # A start that ends before its report: its batches belong to the next run.
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(named_runs.B, "write_version", lambda *_: (_ for _ in ()).throw(RuntimeError("made up")))
        run(name, days[2])
    drop_lines(spark, tmp_path, "c", "z")
    assert run(name, days[3]) == [first, (days[3], 2, 3, 4, 2, 7)]
    assert {r["word"]: r["total"] for r in named_runs.word_totals(spark, name).collect()} == {"x": 3, "y": 1, "z": 2, "": 1}
    assert run(other, days[4]) == [(days[4], 3, 6, 7, 4, 7)]
    with pytest.raises(ValueError):
        job_path(spark, "../elsewhere")


@pytest.mark.parametrize("block_size", [4, 1 << 20])
def test_ranges_tell_which_records_were_read(spark, block_size):
    schema = "topic string, partition int, offset long, value string"
    read = [(p, o) for p in (0, 1) for o in (3, 4, 5, 7, 8, 15, 16, 17) if p == 0 or o < 8]
    rows = spark.createDataFrame([("t", p, o, "v") for p, o in [*read, (0, 4)]], schema)
    ranges = offset_ranges_of(rows, block_size)
    if block_size > 4:
        assert sorted(tuple(r)[1:] for r in ranges.collect()) == [(0, 3, 5), (0, 7, 8), (0, 15, 17), (1, 3, 5), (1, 7, 7)]
    every = spark.createDataFrame([("t", p, o, "v") for p in (0, 1, 2) for o in range(20)], schema)
    overlapping = ranges.union(spark.createDataFrame([("t", 0, 3, 7)], ranges.schema))
    expected = sorted({(p, o) for p in (0, 1, 2) for o in range(20)} - set(read) - {(0, 6)})
    for left in (outside_ranges(every, overlapping, block_size), unread_records(every, overlapping)):
        assert left.columns == every.columns and sorted((r["partition"], r["offset"]) for r in left.collect()) == expected
    assert unread_records(every, ranges.where(F.lit(False))).count() == 60


def test_a_named_job_continues_from_its_checkpoint(spark, tmp_path):
    name = f"sizes-{uuid.uuid4().hex}"

    def run():
        return [tuple(r) for r in streams.checkpointed_topic_batch_sizes(spark, str(tmp_path), "t", name).collect()]

    drop_messages(spark, tmp_path, [(o, b"x") for o in range(5)])
    (tmp_path / "log").rename(tmp_path / "message_log.parquet")
    (tmp_path / "log").symlink_to(tmp_path / "message_log.parquet")
    assert run() == run() == [(0, 5)]
    drop_messages(spark, tmp_path, [(o, b"x") for o in range(3, 9)])
    assert run() == [(0, 9)]
    assert len(os.listdir(f"{job_path(spark, name)}/read")) == 2  # each file was read by one batch


def test_decoded_topics_hold_each_record_once(spark, tmp_path):
    for records in ([(0, b"a"), (2, b"\xff"), (0, b"a")], [(1, None), (2, b"\xff")]):
        drop_messages(spark, tmp_path, records)
    stream = spark.readStream.schema(MESSAGE_LOG).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/log")
    rows = log_jobs.decoded_topics(spark, stream, ["t"], f"{tmp_path}/job").orderBy("offset").collect()
    assert [(r["offset"], r["value"]) for r in rows] == [(0, "a"), (1, None), (2, "\ufffd")]
    assert log_jobs.decoded_topics(spark, stream, ["other"], f"{tmp_path}/other").isEmpty()
