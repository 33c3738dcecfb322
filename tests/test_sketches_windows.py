"""Approximate jobs against exact counts, and sliding windows against brute force."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from tallyflow.operators import windows
from tallyflow.plans import lines_sql, log

TABLES = ["sf0.01", "odd"]


def _exact_words(d):
    return dict(duckdb.sql(lines_sql.WORD_COUNT_TOTAL_SQL.replace("line_feed", f"'{d}/line_feed.parquet'")).fetchall())


def test_value_frequency_bounds(spark, data_root):
    d = f"{data_root}/odd"
    rows = duckdb.sql(f"""SELECT decode(value), count(*) FROM (SELECT DISTINCT ON (topic, "partition", "offset") *
                          FROM '{d}/message_log.parquet') WHERE topic = 'wordfeed' AND value IS NOT NULL GROUP BY ALL""").fetchall()
    exact = dict(rows)
    n = sum(exact.values())
    est = {r.value: r.est_count for r in log.approx_value_frequency(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(est[v] >= c for v, c in exact.items())
    assert sum(1 for v, c in exact.items() if est[v] <= c + 0.001 * n) >= 0.99 * len(exact)


def test_sliding_counts_brute_force(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # made-up arrivals: a burst, a gap longer than the window, and a row on a slot edge
    times = [0, 0.5, 1.9, 2.0, 3, 599.9, 600, 601, 1500, 1500, 2400.25]
    rows = [(base + dt.timedelta(seconds=s), w) for s, w in zip(times, "aabababbaab")]
    df = spark.createDataFrame(rows, "ts timestamp, word string")
    got = Counter()
    for r in windows.sliding_counts(df, "ts", ["word"], length_micros=10_000_000, slide_micros=2_000_000).collect():
        got[(r.window_start, r.word)] = r["count"]
        assert r.window_end - r.window_start == dt.timedelta(seconds=10)
    want = Counter()
    epoch = base.timestamp()
    for ts, w in rows:
        t = ts.timestamp()
        s = (int(t) // 2) * 2
        for start in range(s - 8, s + 1, 2):
            if start <= t < start + 10:
                want[(dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None), w)] += 1
    got = Counter({(k[0].replace(tzinfo=None) if k[0].tzinfo else k[0], k[1]): v for k, v in got.items()})
    assert got == want
    assert epoch > 0


def test_windows_come_in_order_of_time(spark):
    """Written key by key, the window times of a long stretch would not compress."""
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(hours=hour, minutes=30), word) for hour in range(24) for word in "abc"]
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        found = windows.sliding_counts(spark.createDataFrame(rows, "ts timestamp, word string"), "ts", ["word"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert len(found) == 24 * 3 * 300
    hours = [(r.window_start.replace(tzinfo=dt.timezone.utc) - base) // dt.timedelta(hours=1) for r in found]
    assert hours == sorted(hours)


def test_windows_come_in_short_stretches(spark):
    """Within a stretch all words share the same few window times, which then take little room when written."""
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    arrivals = [(base + dt.timedelta(seconds=seconds), word) for word, seconds in [("a", 0), ("b", 100), ("c", 650), ("a", 900)]]
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        found = windows.sliding_counts(spark.createDataFrame(arrivals, "ts timestamp, word string"), "ts", ["word"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    got = [(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.word, r["count"]) for r in found]
    want = Counter()
    for ts, word in arrivals:
        want.update((int(ts.timestamp()) - back, word) for back in range(0, 600, 2))
    assert sorted(got) == sorted((start, word, n) for (start, word), n in want.items())
    stretch = 2 * windows.STRETCH_STARTS
    assert got == sorted(got, key=lambda row: (row[0] // stretch, row[1], row[0]))
