"""Odd values: each case here once gave a wrong result or ended a job. All rows are made up for the tests."""

import datetime

from tallyflow.functions.numbers import parse_int64
from tallyflow.functions.text import utf8
from tallyflow.operators import kv
from tallyflow.operators.users import apply_transactions
from tallyflow.session import materialize
from tallyflow.streaming import batches


def test_a_final_newline_is_no_integer(spark):
    rows = spark.createDataFrame([("7",), ("7\n",), ("-3",), ("",)], "arg string").select(parse_int64("arg")).collect()
    assert [row[0] for row in rows] == [7, None, -3, None]


def test_malformed_bytes_do_not_end_the_job(spark):
    rows = spark.createDataFrame([(bytearray(b"a\xffb"),), (None,)], "value binary").select(utf8("value")).collect()
    assert [row[0] for row in rows] == ["a�b", None]


def test_a_half_written_table_is_not_complete(spark, tmp_path):
    part = spark.range(3)
    part.write.parquet(f"{tmp_path}/whole")
    part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/part")
    assert batches.is_complete(spark, f"{tmp_path}/whole")
    assert not batches.is_complete(spark, f"{tmp_path}/part")
    assert batches.materialize_once(spark, spark.range(5), f"{tmp_path}/part").count() == 5


def test_long_chains_of_transactions_settle(spark):
    at = datetime.datetime(2026, 3, 2)
    table = spark.createDataFrame([(1, "a", None)], "id long, name string, nickname string")
    rows = [(1, 1, "insert", 1, "x", None, at)]
    for n in range(2, 7):  # each inserts the id that the one before tried to insert, and one more
        rows += [(2 * n, n, "insert", 10 + n, "x", None, at), (2 * n + 1, n, "insert", 11 + n, "x", None, at)]
    changes = spark.createDataFrame(
        rows, "change_id long, txn_id long, op string, id long, name string, nickname string, changed_at timestamp"
    )
    _, outcome = apply_transactions(table, changes)
    assert {row["txn_id"]: row["applied"] for row in outcome.collect()} == {
        1: False, 2: True, 3: False, 4: True, 5: False, 6: True,
    }


def test_a_lifetime_beyond_all_timestamps_is_never_reached(spark):
    start = datetime.datetime(2026, 3, 2)
    rows = [("SET", "a", "1"), ("EXPIRE", "a", str(2**63 - 1)), ("SET", "b", "2"), ("EXPIRE", "b", "1"), ("SET", "c", "3")]
    log = [(i, start + datetime.timedelta(seconds=i), op, key, None, arg) for i, (op, key, arg) in enumerate(rows)]
    commands = spark.createDataFrame(log, "seq long, ts timestamp, op string, key string, field string, arg string")
    snapshot = spark.createDataFrame([], "key string, field string, value string, expires_at timestamp")
    evaluated, clock = kv.replay(snapshot, kv.clean_commands(commands), True, lambda df: materialize(spark, df))
    assert {row["key"]: row["value"] for row in kv.final_store(evaluated, clock).collect()} == {"a": "1", "c": "3"}
