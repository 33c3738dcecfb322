"""Sliding counts kept by a stream, on made-up lines cut into micro-batches in different ways."""

import datetime as dt
import random

import pytest

from tallyflow.operators.windows import sliding_counts
from tallyflow.operators.words import explode_words
from tallyflow.sources.tables import LINE_FEED
from tallyflow.streaming import sliding

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
MINUTE = 60_000_000


def lines():
    draw = random.Random(5)
    # Two hours of lines with a long pause, after which all earlier words have left their windows.
    seconds = sorted(draw.choice([0, 5_000]) + draw.random() * 900 for _ in range(80))
    return [("f", i, START + dt.timedelta(seconds=s), draw.choice(["a", "a b", "", "b  c", "a a d"])) for i, s in enumerate(seconds)]


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("files,starts", [(1, 1), (5, 1), (4, 3)])
def test_windows_do_not_depend_on_batches_or_restarts(spark, tmp_path, files, starts):
    made, spool, job = lines(), f"{tmp_path}/spool", f"{tmp_path}/job"
    step = -(-len(made) // (files * starts))
    parts = [made[i : i + step] for i in range(0, len(made), step)]
    # Lines of neighbouring files may also arrive in the wrong order.
    parts[0], parts[1:2] = parts[0][:-1], [part + parts[0][-1:] for part in parts[1:2]] or [parts[0][-1:]]
    for start in range(starts):
        for part in parts[start * files : (start + 1) * files] if starts > 1 else parts:
            spark.createDataFrame(part, LINE_FEED).coalesce(1).write.mode("append").parquet(spool)
        stream = spark.readStream.schema(LINE_FEED).option("maxFilesPerTrigger", 1).parquet(spool)
        sliding.run_sliding_counts(stream, job, MINUTE, groups=3)
        words = explode_words(spark.read.parquet(spool), keep=["received_at"])
        assert rows(sliding.sliding_windows(spark, job, MINUTE)) == rows(sliding_counts(words, "received_at", ["word"], MINUTE))
    kept = spark.read.format("statestore").load(f"{job}/checkpoint").selectExpr("explode(value.groupState.starts) start")
    assert kept.agg({"start": "min"}).first()[0] > (START.timestamp() + 4_000) * 1_000_000


def test_windows_come_in_order_of_time(spark, tmp_path):
    at = [START + dt.timedelta(minutes=10 * i) for i in range(12)]
    spark.createDataFrame([("f", i, t, "a b") for i, t in enumerate(at)], LINE_FEED).coalesce(1).write.parquet(f"{tmp_path}/spool")
    stream = spark.readStream.schema(LINE_FEED).parquet(f"{tmp_path}/spool")
    sliding.run_sliding_counts(stream, f"{tmp_path}/job", MINUTE, groups=1)
    found = sliding.sliding_windows(spark, f"{tmp_path}/job", MINUTE).where("window_start < '2026-03-02 01:30:00'")
    arrivals = [round(row.window_start.replace(tzinfo=dt.timezone.utc).timestamp() / 600) for row in found.collect()]
    assert arrivals == sorted(arrivals)


def test_no_lines_give_no_windows(spark, tmp_path):
    spark.createDataFrame([], LINE_FEED).write.parquet(f"{tmp_path}/spool")
    stream = spark.readStream.schema(LINE_FEED).parquet(f"{tmp_path}/spool")
    sliding.run_sliding_counts(stream, f"{tmp_path}/job")
    assert sliding.sliding_windows(spark, f"{tmp_path}/job").isEmpty()
