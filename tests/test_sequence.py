"""Ordered scans in blocks agree with plain whole-group scans."""

import random

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.sequence import max_before, number_within, previous_within, running


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for group in ["hot", "cold", None]:
        offsets = sorted(rnd.sample(range(0, 400), 120 if group == "hot" else 15))
        for o in offsets:
            ts = o * 10 - (rnd.randint(50, 500) if rnd.random() < 0.1 else 0)
            out.append((group, o, ts))
            if rnd.random() < 0.1:
                out.append((group, o, ts))  # a repeated row, made up for the test
    rnd.shuffle(out)
    return out


def model(rows):
    by = {}
    for g, o, ts in rows:
        by.setdefault(g, {})[o] = ts
    return {g: sorted(d.items()) for g, d in by.items()}


@pytest.mark.parametrize("block", [1, 3, 64, 1 << 20])
def test_number_within(spark, rows, block):
    df = spark.createDataFrame(rows, "g string, o long, ts long")
    got = {(r.g, r.o): r.n for r in number_within(df, ["g"], "o", block_size=block).collect()}
    want = {(g, o): i for g, seq in model(rows).items() for i, (o, _) in enumerate(seq)}
    assert got == want


@pytest.mark.parametrize("block", [1, 5, 1 << 20])
def test_max_before_and_previous(spark, rows, block):
    df = spark.createDataFrame(rows, "g string, o long, ts long")
    got_max = {(r.g, r.o): r.m for r in max_before(df, ["g"], "o", "ts", "m", block_size=block).collect()}
    got_prev = {(r.g, r.o): r.p for r in previous_within(df, ["g"], "o", "p", block_size=block).collect()}
    want_max, want_prev = {}, {}
    for g, seq in model(rows).items():
        best, prev = None, None
        for o, ts in seq:
            want_max[(g, o)] = best
            want_prev[(g, o)] = prev
            best = ts if best is None else max(best, ts)
            prev = o
    assert got_max == want_max
    assert got_prev == want_prev


@pytest.mark.parametrize("block", [2, 1 << 20])
def test_running_sum_and_max(spark, block):
    data = [("k", i, (i * 7) % 5) for i in range(40)] + [(None, i, 1) for i in range(5)]
    df = spark.createDataFrame(data, "k string, o long, v long")
    s = {(r.k, r.o): r.s for r in running(df, ["k"], "o", "v", "s", block_size=block).collect()}
    m = {(r.k, r.o): r.m for r in running(df, ["k"], "o", "v", "m", how="max", inclusive=False, block_size=block).collect()}
    total, best = {}, {}
    for k, o, v in data:
        assert m[(k, o)] == best.get(k)
        total[k] = total.get(k, 0) + v
        best[k] = max(best.get(k, v), v)
        assert s[(k, o)] == total[k]
    one = {r.o: r.s for r in running(df.where(F.col("k").isNotNull()), [], "o", "v", "s", block_size=block).collect()}
    assert one[39] == sum(v for k, _, v in data if k is not None)


@pytest.mark.parametrize("blocks", [(3, 7_000_000, 5_000_000), (1 << 20, 1 << 28, 3_600_000_000)])
def test_unread_at_brute_force(spark, blocks):
    import datetime as dt

    from tallyflow.operators.log import unread_at

    offset_block, time_block, hour = blocks
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    recs = []
    for p in (0, 1):
        t = 0
        for o in range(5, 60):
            if rnd.random() < 0.2:
                continue  # an offset gap
            t += rnd.randint(0, 4_000_000)
            late = rnd.randint(1_000_000, 30_000_000) if rnd.random() < 0.15 else 0  # made-up late records
            recs.append(("t", p, o, base + dt.timedelta(microseconds=t - late)))
    recs.append(recs[3])
    snaps = []
    for g in ("g1", "g2"):
        for i in range(25):
            snaps.append((g, "t", rnd.choice([0, 1]), rnd.randint(0, 70), base + dt.timedelta(microseconds=rnd.randint(0, 200_000_000))))
    snaps = list({(s[0], s[1], s[2], s[4]): s for s in snaps}.values())
    r = spark.createDataFrame(recs, "topic string, partition int, offset long, timestamp timestamp")
    q = spark.createDataFrame(snaps, "group_id string, topic string, partition int, next_offset long, batch_time timestamp")
    got = {(x.group_id, x.partition, x.batch_time): x.behind for x in unread_at(
        r, q, ["group_id", "topic", "partition", "batch_time"], hour, offset_block, time_block).collect()}
    distinct = set(recs)
    for g, _, p, o, bt in snaps:
        want = sum(1 for (_, rp, ro, ts) in distinct if rp == p and ro >= o and ts <= bt)
        assert got[(g, p, bt.replace(tzinfo=None))] == want
