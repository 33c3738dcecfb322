"""User-table changes against a one-change-at-a-time model, and small hand cases."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

import users_model
from tallyflow.operators import users as U
from tallyflow.plans import users as plans
from tallyflow.sources.tables import USER_ACCOUNTS, USER_CHANGES


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_transactions_match_model(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    con = duckdb.connect()
    table, outcome = users_model.apply_transactions(
        con.sql(f"select id, name, nickname from '{d}/user_accounts.parquet'").fetchall(),
        con.sql(f"select change_id, txn_id, op, id, name, nickname from '{d}/user_changes.parquet'").fetchall(),
    )
    got = sorted(tuple(r) for r in plans.atomic_user_changes(spark, d).collect())
    assert got == sorted((t, n, ok) for t, (n, ok) in outcome.items())
    rows = plans.user_table_changes(spark, d).collect()
    kept = {k: v for k, v in table.items() if not isinstance(k, tuple)}
    assert sorted((r.id, r.name, r.nickname) for r in rows if r.id in kept) == sorted(
        (k, v[0], v[1]) for k, v in kept.items()
    )
    fresh = [r for r in rows if r.id not in kept]
    assert len({r.id for r in fresh}) == len(fresh)
    assert sorted((r.name or "", r.nickname or "") for r in fresh) == sorted(
        (v[0] or "", v[1] or "") for k, v in table.items() if isinstance(k, tuple)
    )


USERS = [(1, "ann", "a"), (2, "bo", "b"), (3, "ann", None)]


def _changes(spark, rows):
    return spark.createDataFrame(rows, USER_CHANGES)


def test_insert_update_delete_cases(spark):
    table = spark.createDataFrame(USERS, USER_ACCOUNTS)
    inserts = _changes(spark, [(1, 1, "insert", None, "cy", "c", None), (2, 2, "insert", 1, "dup", None, None),
                               (3, 3, "insert", 9, "x", None, None), (4, 4, "insert", 9, "y", None, None)])
    new, rejected = U.insert_rows(table, inserts)
    rows = new.collect()
    assert len(rows) == 5
    assert sorted(r.change_id for r in rejected.collect()) == [2, 4]
    assert {r.name for r in rows if r.id == 9} == {"x"}
    deletes = _changes(spark, [(5, 5, "delete", None, "ann", None, None), (6, 6, "delete", None, None, None, None)])
    assert sorted(r.id for r in U.delete_rows(table, U.of_op(deletes, "delete")).collect()) == [2]
    updates = _changes(spark, [(7, 7, "update", 2, "小林", None, None), (8, 8, "update", 99, "zz", "zz", None),
                               (9, 9, "update", 1, None, "n1", None), (10, 10, "update", 1, None, "n2", None)])
    got = {r.id: (r.name, r.nickname) for r in U.update_rows(table, U.of_op(updates, "update")).collect()}
    assert got == {1: ("ann", "n2"), 2: ("小林", "b"), 3: ("ann", None)}


def test_transaction_all_or_nothing(spark):
    table = spark.createDataFrame(USERS, USER_ACCOUNTS)
    feed = _changes(spark, [
        (1, 1, "insert", 4, "cy", "c", None),
        (2, 2, "insert", 5, "dee", None, None), (3, 2, "upsert", 6, "e", None, None),
        (4, 3, "delete", 1, None, None, None), (5, 3, "insert", 1, "ann2", None, None),
        (6, 4, "insert", 4, "again", None, None), (7, 4, "delete", None, "bo", None, None),
        (8, 5, "update", 3, "bo", None, None), (9, 6, "delete", None, "bo", None, None),
    ])
    new, outcome = U.apply_transactions(table, feed)
    assert sorted(tuple(r) for r in outcome.collect()) == [
        (1, 1, True), (2, 2, False), (3, 2, True), (4, 2, False), (5, 1, True), (6, 1, True)
    ]
    assert sorted(tuple(r) for r in new.collect()) == [(1, "ann2", None), (4, "cy", "c")]


def test_deletes_of_a_common_name(spark):
    """Work must grow with rows and deletes, not with their product; every kind of change mixes with them."""
    draw = random.Random(7)
    users = [(i, draw.choice(["ann", "bo", "cy"]), None) for i in range(300)]
    feed, txn = [], 0
    for change in range(1, 900):
        txn += draw.random() < 0.6
        op = draw.choice(["insert", "insert", "update", "delete", "delete", "delete", "upsert" if draw.random() < 0.1 else "update"])
        by_name = op == "delete" and draw.random() < 0.9 or op == "insert" and draw.random() < 0.3
        feed.append((change, txn, op, None if by_name else draw.randrange(330), draw.choice(["ann", "bo", "cy", "dee"]), str(change), None))
    steps = []

    def checkpoint(df):
        steps.append(df.localCheckpoint())
        return steps[-1]

    new, outcome = U.apply_transactions(spark.createDataFrame(users, USER_ACCOUNTS), _changes(spark, feed), checkpoint)
    table, applied = users_model.apply_transactions(users, [c[:6] for c in feed])
    assert sorted(tuple(r) for r in outcome.collect()) == sorted((t, n, ok) for t, (n, ok) in applied.items())
    rows = new.collect()
    assert sorted((r.name, r.nickname or "") for r in rows) == sorted((n, k or "") for n, k in table.values())
    given = {i: v for i, v in table.items() if not isinstance(i, tuple)}
    assert {r.id: (r.name, r.nickname) for r in rows if r.id in given} == given
    events = [step for step in steps if "kind" in step.columns]
    assert events and all(step.agg(F.count("*")).first()[0] < 3 * (len(users) + len(feed)) for step in events)


def test_rounds_replay_only_rows_that_inserts_name(spark):
    """A round must not meet every row of the feed again: only an insert of an id can make a transaction fail."""
    users = [(i, "ann", None) for i in range(500)]
    feed = [(i + 1, i, "update", i, "bo", None, None) for i in range(400)]
    feed += [(401, 401, "delete", 7, None, None, None), (402, 402, "insert", 7, "cy", None, None), (403, 403, "insert", 8, "cy", None, None)]
    steps = []

    def checkpoint(df):
        steps.append(df.localCheckpoint())
        return steps[-1]

    new, outcome = U.apply_transactions(spark.createDataFrame(users, USER_ACCOUNTS), _changes(spark, feed), checkpoint)
    assert [r.txn_id for r in outcome.where("not applied").collect()] == [403]
    table, _ = users_model.apply_transactions(users, [c[:6] for c in feed])
    assert {r.id: (r.name, r.nickname) for r in new.collect()} == table
    assert sum(step.count() for step in steps) < 50
