"""Key-value replay against a one-command-at-a-time model, and small hand cases."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

import kv_model
from tallyflow.operators import kv
from tallyflow.plans import kv as plans
from tallyflow.session import materialize
from tallyflow.sources.tables import KV_COMMANDS, KV_SNAPSHOT


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _model(d, lifetimes):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    snap = con.sql(f"select key, field, value, epoch_us(expires_at) from '{d}/kv_snapshot.parquet'").fetchall()
    cmds = con.sql(f"select seq, epoch_us(ts), op, key, field, arg from '{d}/kv_commands.parquet'").fetchall()
    ops = {c[0]: c[2] for c in cmds}
    store, _, errors, _ = kv_model.replay(snap, cmds, lifetimes)
    return store, sorted(((s, ops[s], k, r) for s, _, k, r in errors), key=_key)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_state_without_lifetimes(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    store, _ = _model(d, False)
    got_s = sorted((tuple(r) for r in plans.key_value_state(spark, d).collect()), key=_key)
    got_f = sorted((tuple(r) for r in plans.hash_state(spark, d).collect()), key=_key)
    assert got_s == sorted(kv_model.strings(store).items(), key=_key)
    assert got_f == sorted(((k, f, v) for (k, f), v in kv_model.fields(store).items()), key=_key)
    maps = {r.key: (dict(r.fields), r.field_count) for r in plans.hash_field_map(spark, d).collect()}
    want = {}
    for (k, f), v in kv_model.fields(store).items():
        if f is not None:
            want.setdefault(k, {})[f] = v
    assert {k: m for k, (m, _) in maps.items() if m} == want


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_replay_with_lifetimes(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    store, errors = _model(d, True)
    got = plans.key_value_command_replay(spark, d).collect()
    kinds = {k: kind for k, (kind, _) in store.items()}
    assert {r.key for r in got} == set(store)
    assert sorted(((r.key, r.value) for r in got if kinds[r.key] == "string"), key=_key) == sorted(
        kv_model.strings(store).items(), key=_key
    )
    assert sorted(((r.key, r.field, r.value) for r in got if kinds[r.key] == "hash"), key=_key) == sorted(
        ((k, f, v) for (k, f), v in kv_model.fields(store).items()), key=_key
    )
    assert sorted((tuple(r) for r in plans.kv_command_errors(spark, d).collect()), key=_key) == errors


def _replay(spark, snapshot_rows, command_rows, lifetimes):
    snapshot = spark.createDataFrame(snapshot_rows, KV_SNAPSHOT)
    commands = kv.clean_commands(spark.createDataFrame(command_rows, KV_COMMANDS), lifetimes)
    evaluated, clock = kv.replay(snapshot, commands, lifetimes, lambda df: materialize(spark, df, "kv_test"))
    store = kv.final_store(evaluated, clock if lifetimes else None).collect()
    errors = sorted((r.seq, r.reason) for r in evaluated.where(F.col("reason").isNotNull() & F.col("seq").isNotNull()).collect())
    return {(r.key, r.field): r.value for r in store}, errors


T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _cmd(seq, op, key, arg=None, field=None, at=None):
    return (seq, at or T0 + dt.timedelta(seconds=seq), op, key, field, arg)


def test_small_cases(spark):
    commands = [
        _cmd(1, "SET", "a", "18"), _cmd(2, "DEL", "a"),
        _cmd(3, "incrby", "b", "10"),
        _cmd(4, "SET", "c", "5"), _cmd(5, "INCRBY", "c", "2"),
        _cmd(6, "INCRBY", "d", "9"), _cmd(7, "DEL", "d"), _cmd(8, "INCRBY", "d", "1"),
        _cmd(9, "SET", "e", "hi"), _cmd(10, "INCRBY", "e", "1"),
        _cmd(11, "HSET", "h", "20", "f"), _cmd(12, "HSET", "h", "40", "g"), _cmd(13, "HSET", "h", "21", "f"),
        _cmd(14, "INCRBY", "h", "1"), _cmd(15, "HINCRBY", "c", "1", "f"),
        _cmd(16, "INCRBY", "m", "1"), _cmd(17, "INCRBY", "m", "ten"), _cmd(18, "PING", "m"),
        _cmd(19, "HINCRBY", "h", "5", "g"),
        _cmd(20, "SET", "big", "9223372036854775806"), _cmd(21, "INCRBY", "big", "5"), _cmd(22, "INCRBY", "big", "1"),
        _cmd(21, "INCRBY", "big", "5"),
    ]
    store, errors = _replay(spark, [], commands, False)
    assert store == {
        ("b", None): "10", ("c", None): "7", ("d", None): "1", ("e", None): "hi",
        ("h", "f"): "21", ("h", "g"): "45", ("m", None): "1", ("big", None): "9223372036854775807",
    }
    assert errors == [(10, "not_integer"), (14, "wrong_type"), (15, "wrong_type"), (17, "not_integer"), (21, "overflow")]


def test_lifetimes(spark):
    snapshot = [("s", "f", "20", T0 + dt.timedelta(seconds=30)), ("old", None, "1", T0 - dt.timedelta(seconds=1))]
    commands = [
        _cmd(1, "HSET", "s", "21", "f"),
        _cmd(2, "INCRBY", "k", "1"), _cmd(3, "EXPIRE", "k", "10"),
        _cmd(40, "INCRBY", "k", "1"),
        _cmd(41, "EXPIRE", "k", "1.5"),
        _cmd(42, "SET", "late", "x", at=T0),
        _cmd(43, "EXPIRE", "late", "5", at=T0),
    ]
    store, errors = _replay(spark, snapshot, commands, True)
    # 'old' lapsed before the first command, 's' at 30 s, 'k' at 13 s (then made again by seq 40);
    # 'late' got a lifetime from its own lagging clock, already past the store's clock.
    assert store == {("k", None): "1"}
    assert errors == [(41, "not_integer")]


def test_many_lifetimes_of_few_keys(spark):
    """Keys that lapse and come back hundreds of times; the steps written must not grow with that."""
    draw = random.Random(3)
    at = {seq: T0 + dt.timedelta(seconds=seq - draw.choice([0, 0, 0, 9])) for seq in range(1, 4_000)}
    ops = ["EXPIRE"] * 6 + ["INCRBY"] * 5 + ["HSET", "HINCRBY", "SET", "DEL"]
    commands = []
    for seq in at:
        op, key = draw.choice(ops), draw.choice("abc")
        arg = None if op == "DEL" else draw.choice(["1", "4", "7", "15", "x"])
        commands.append((seq, at[seq], op, key, "f" if op.startswith("H") else None, arg))
    snapshot = [("a", None, "5", T0 + dt.timedelta(seconds=9)), ("b", "f", "5", T0), ("c", None, "5", None)]
    written = []

    def checkpoint(df):
        written.append(1)
        return materialize(spark, df, "kv_test")

    cleaned = kv.clean_commands(spark.createDataFrame(commands, KV_COMMANDS))
    evaluated, clock = kv.replay(spark.createDataFrame(snapshot, KV_SNAPSHOT), cleaned, True, checkpoint)
    assert evaluated.where("op = 'EXPIRED'").count() > 300
    errors = sorted((r.seq, r.key, r.reason) for r in evaluated.where("reason is not null and seq is not null").collect())
    got = {(r.key, r.field): r.value for r in kv.final_store(evaluated, clock).collect()}

    def micros(time):
        return int(time.timestamp()) * 1_000_000

    store, _, model_errors, _ = kv_model.replay(
        [(k, f, v, end and micros(end)) for k, f, v, end in snapshot],
        [(seq, micros(ts), *rest) for seq, ts, *rest in commands], True,
    )
    assert errors == sorted((seq, key, reason) for seq, _, key, reason in model_errors)
    assert got == {(k, None): v for k, v in kv_model.strings(store).items()} | kv_model.fields(store)
    assert len(written) < 12


def test_expire_keys_boundary(spark, tmp_path):
    at = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    rows = [("gone", "f", "1", at), ("gone", "g", "2", at), ("kept", None, "3", at + dt.timedelta(seconds=1)),
            ("forever", None, "4", None)]
    spark.createDataFrame(rows, KV_SNAPSHOT).write.parquet(f"{tmp_path}/kv_snapshot.parquet")
    kept = plans.expire_keys(spark, str(tmp_path), "2026-03-03 00:00:00+00:00")
    assert sorted(r.key for r in kept.collect()) == ["forever", "kept"]
