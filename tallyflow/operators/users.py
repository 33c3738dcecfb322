"""Bulk changes to a keyed table: inserts, updates and deletes from a change feed.

The table is ``id, name, nickname`` with a unique id. Changes come in
``change_id`` order; ``op`` is ``insert``, ``update`` or ``delete`` exactly.
Names compare exactly (case, blanks and Unicode matter) and a null name
matches nothing. Results are new DataFrames; nothing is written over an
input.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.shipping import ship_by_value
from tallyflow.operators.sequence import running
from tallyflow.session import materialize

ship_by_value(__name__)

OPS = ("insert", "update", "delete")


def of_op(changes: DataFrame, op: str) -> DataFrame:
    return changes.where(F.col("op") == op)


def new_ids(table: DataFrame, changes: DataFrame, inserts: DataFrame) -> DataFrame:
    """Give every insert without an id a new one, used by no row of the table or the feed.

    The new id is the insert's ``change_id`` (unique in the feed) shifted above
    the largest id anywhere, so ids follow change order and need no
    numbering pass; one small aggregate finds the shift.
    """
    ids = table.select(F.col("id").alias("_id"), F.lit(None).cast("long").alias("_cid")).unionByName(
        changes.select(F.col("id").alias("_id"), F.col("change_id").alias("_cid"))
    )
    top, first = ids.agg(F.max("_id"), F.min("_cid")).first()
    shift = max(top or 0, 0) + 1 - (first or 0)
    return inserts.withColumn("id", F.col("change_id") + F.lit(shift))


def delete_rows(table: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove rows matched by id, or by exact name where a delete has no id."""
    by_id = deletes.where(F.col("id").isNotNull()).select("id").distinct()
    by_name = deletes.where(F.col("id").isNull() & F.col("name").isNotNull()).select("name").distinct()
    return table.join(by_id, "id", "left_anti").join(by_name, "name", "left_anti").select("id", "name", "nickname")


def update_rows(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Set name and nickname on rows matched by id; the latest non-null value wins; nothing is inserted."""
    latest = updates.groupBy("id").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), F.col("change_id"))).alias("_name"),
        F.max_by("nickname", F.when(F.col("nickname").isNotNull(), F.col("change_id"))).alias("_nick"),
    )
    return table.join(latest, "id", "left").select(
        "id",
        F.coalesce("_name", "name").alias("name"),
        F.coalesce("_nick", "nickname").alias("nickname"),
    )


def insert_rows(table: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append inserts on their own: the new table and the rejected inserts.

    An insert with an id keeps it and is rejected when the table or an
    earlier accepted insert already uses it, i.e. unless it is the first
    insert of an id the table lacks.
    """
    inserts = of_op(changes, "insert")
    given = inserts.where(F.col("id").isNotNull())
    first = given.groupBy("id").agg(F.min("change_id").alias("_first"))
    given = given.join(first, "id").join(table.select("id", F.lit(True).alias("_used")), "id", "left")
    accepted_given = given.where((F.col("change_id") == F.col("_first")) & F.col("_used").isNull())
    rejected = given.where(~((F.col("change_id") == F.col("_first")) & F.col("_used").isNull())).select(
        "change_id", "id", "name", "nickname"
    )
    fresh = new_ids(table, changes, inserts.where(F.col("id").isNull()))
    added = accepted_given.select("id", "name", "nickname").unionByName(fresh.select("id", "name", "nickname"))
    return table.select("id", "name", "nickname").unionByName(added), rejected


# Transactions, all or nothing.

_EVENT_SCHEMA = T.StructType([
    T.StructField("ident", T.LongType()),
    T.StructField("change_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("failed", T.BooleanType()),
])

_OUT_SCHEMA = T.StructType([
    T.StructField("ident", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("conflict", T.BooleanType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("nickname", T.StringType()),
])


def _replay_rows(batches):
    """Row identities through their own events, transaction by transaction.

    Input batches hold events sorted by (ident, change_id); an identity may
    continue into the next batch. Events of a transaction assumed failed are
    applied to a scratch copy (so its own later inserts see them) and then
    dropped, and so are those of a transaction that inserts an id in use. Emits the transaction of each insert whose id was in use, and per
    identity its end state (``txn_id`` null).
    """
    out = {"ident": [], "txn_id": [], "conflict": [], "present": [], "name": [], "nickname": []}

    def emit(ident, txn_id, conflict, present, name, nickname):
        out["ident"].append(ident)
        out["txn_id"].append(txn_id)
        out["conflict"].append(conflict)
        out["present"].append(present)
        out["name"].append(name)
        out["nickname"].append(nickname)

    def flush():
        frame = pd.DataFrame({
            "ident": out["ident"],
            "txn_id": pd.array(out["txn_id"], dtype="Int64"),
            "conflict": pd.array(out["conflict"], dtype="boolean"),
            "present": pd.array(out["present"], dtype="boolean"),
            "name": out["name"],
            "nickname": out["nickname"],
        })
        for v in out.values():
            v.clear()
        return frame

    ident = None
    state = (False, None, None)
    work = state
    txn, txn_failed = None, False
    for pdf in batches:
        for row_ident, t, kind, e_name, e_nick, failed in zip(
            pdf["ident"].tolist(), pdf["txn_id"].tolist(), pdf["kind"].tolist(),
            pdf["name"].tolist(), pdf["nickname"].tolist(), pdf["failed"].tolist(),
        ):
            if row_ident != ident:
                if ident is not None:
                    if not txn_failed:
                        state = work
                    emit(ident, None, None, *state)
                ident, state, txn, txn_failed = row_ident, (False, None, None), None, False
                work = state
            if t != txn:
                if txn is not None and not txn_failed:
                    state = work
                work = state
                txn, txn_failed = t, bool(failed)
            p, n, k = work
            if kind == "initial":
                p, n, k = True, e_name, e_nick
            elif kind == "insert":
                if p:
                    emit(ident, t, True, None, None, None)
                    txn_failed = True
                else:
                    p, n, k = True, e_name, e_nick
            elif kind == "update":
                if p:
                    n = e_name if e_name is not None else n
                    k = e_nick if e_nick is not None else k
            elif kind == "delete_id":
                p = False
            elif kind == "delete_name":
                if p and n is not None and n == e_name:
                    p = False
            work = (p, n, k)
        if len(out["ident"]) >= 10_000:
            yield flush()
    if ident is not None:
        if not txn_failed:
            state = work
        emit(ident, None, None, *state)
    yield flush()


def _row_events(table: DataFrame, valid: DataFrame, name_deletes: DataFrame) -> DataFrame:
    """Per id that the feed names, its row in the table and the events that name it.

    A delete by name in the same transaction as a later insert of the id comes
    along: the insert sees it even if the transaction fails.
    """
    kind = F.when(F.col("op") == "delete", "delete_id").otherwise(F.col("op"))
    given = valid.where(F.col("id").isNotNull()).select(
        F.col("id").alias("ident"), "change_id", "txn_id", kind.alias("kind"), "name", "nickname"
    )
    initial = table.select(
        F.col("id").alias("ident"), F.lit(-1).cast("long").alias("change_id"), F.lit(-1).cast("long").alias("txn_id"),
        F.lit("initial").alias("kind"), "name", "nickname",
    ).join(given.select("ident"), "ident", "left_semi")
    inserted = given.where(F.col("kind") == "insert").groupBy("txn_id", "ident").agg(F.max("change_id").alias("_insert"))
    own = name_deletes.join(inserted, "txn_id").where(F.col("change_id") < F.col("_insert"))
    return initial.unionByName(given).unionByName(_delete_events(own))


def _delete_events(deletes: DataFrame) -> DataFrame:
    nickname = F.lit(None).cast("string").alias("nickname")
    return deletes.select("ident", "change_id", "txn_id", F.lit("delete_name").alias("kind"), "name", nickname)


def _next_deletes(events: DataFrame, deletes: DataFrame) -> DataFrame:
    """For each event that names a row, the next of ``deletes`` by that name.

    No later one is needed: a row that still has the name by then is gone, and
    one that gets it again does so by another event.
    """
    named = events.where(F.col("kind").isin("initial", "insert", "update") & F.col("name").isNotNull())
    # From the last change to the first, the latest delete met is the next one.
    back = (-F.col("change_id")).alias("_back")
    rows = named.select("ident", "name", back, F.lit(None).cast("struct<_back:bigint,txn_id:bigint>").alias("_delete")).unionByName(
        deletes.select(F.lit(None).cast("long").alias("ident"), "name", back, F.struct(back, "txn_id").alias("_delete"))
    )
    met = running(rows, ["name"], "_back", "_delete", "_next", how="max", inclusive=False, null_keys=False)
    found = met.where(F.col("ident").isNotNull() & F.col("_next").isNotNull())
    return _delete_events(found.select("ident", "name", (-F.col("_next._back")).alias("change_id"), "_next.txn_id").distinct())


def _replayed(events: DataFrame, deletes: DataFrame, failed: DataFrame) -> DataFrame:
    """The rows of ``events`` replayed with the deletes by name that reach them, ``failed`` transactions left out."""
    applied = deletes.join(failed, "txn_id", "left_anti")
    flagged = (
        events.unionByName(_next_deletes(events, applied))
        .join(failed.withColumn("failed", F.lit(True)), "txn_id", "left")
        .withColumn("failed", F.coalesce("failed", F.lit(False)))
    )
    ordered = flagged.select(*_EVENT_SCHEMA.names).repartition("ident").sortWithinPartitions("ident", "change_id")
    return ordered.mapInPandas(_replay_rows, _OUT_SCHEMA)


def _write_step(df: DataFrame) -> DataFrame:
    return materialize(df.sparkSession, df, "user_changes_step")


def apply_transactions(
    table: DataFrame,
    changes: DataFrame,
    checkpoint=None,
) -> tuple[DataFrame, DataFrame]:
    """Apply the feed transaction by transaction: (new table, per-transaction outcome).

    A transaction fails, changing nothing, on an unknown op or an insert of
    an id in use at that moment. Whether an id is in use depends on earlier
    transactions' outcomes, so outcomes are found in rounds. Each round
    replays the ids that an insert names, as only they can make a transaction
    fail, through their own events (a handful per row; rows are
    hash-partitioned by id and each task walks its rows in order) under the
    previous round's outcomes. Rounds stop when no outcome changes. A
    transaction's outcome depends only on earlier ones, so the stable outcome
    is the one of applying them in order; the rounds needed grow with chains of
    transactions that depend on each other, not with the feed. The other ids
    that the feed names are replayed once, under the final outcomes. Rows that
    it does not name can only be deleted by name, and new ids can not be in
    use, so both are left to two joins at the end. ``checkpoint`` writes each
    step (by default under the session's checkpoint folder).
    """
    if checkpoint is None:
        checkpoint = _write_step
    changes = changes.select("change_id", "txn_id", "op", "id", "name", "nickname")
    valid = changes.where(F.col("op").isin(*OPS))
    name_deletes = checkpoint(
        valid.where((F.col("op") == "delete") & F.col("id").isNull() & F.col("name").isNotNull()).select(
            "change_id", "txn_id", "name"
        )
    )
    claimed = of_op(valid, "insert").where(F.col("id").isNotNull()).select("id").distinct()
    contested = checkpoint(
        _row_events(table.join(claimed, "id", "left_semi"), valid.join(claimed, "id", "left_semi"), name_deletes)
    )
    # Each round's transactions: whether they fail now and whether they did in the round before.
    unknown_op = changes.where(~F.col("op").isin(*OPS)).select("txn_id", F.lit(True).alias("now"), F.lit(False).alias("before"))
    fails = checkpoint(unknown_op.distinct())
    while True:
        failed = fails.where("now").select("txn_id")
        conflicts = _replayed(contested, name_deletes, failed).where("conflict")
        now = conflicts.select("txn_id", F.lit(True).alias("now"), F.lit(False).alias("before"))
        before = failed.select("txn_id", F.lit(False).alias("now"), F.lit(True).alias("before"))
        rows = unknown_op.unionByName(now).unionByName(before)
        fails = checkpoint(rows.groupBy("txn_id").agg(F.max("now").alias("now"), F.max("before").alias("before")))
        if fails.where("now != before").isEmpty():
            break
    outcome = (
        changes.groupBy("txn_id")
        .agg(F.count(F.lit(1)).alias("changes"))
        .join(failed.withColumn("_failed", F.lit(True)), "txn_id", "left")
        .select("txn_id", "changes", F.col("_failed").isNull().alias("applied"))
    )
    applied_changes = valid.join(failed, "txn_id", "left_anti")
    applied_deletes = name_deletes.join(failed, "txn_id", "left_anti")
    events = _row_events(table, applied_changes, applied_deletes)
    replayed_rows = _replayed(events, applied_deletes, failed).where(F.col("txn_id").isNull() & F.col("present")).select(
        F.col("ident").alias("id"), "name", "nickname"
    )
    last_delete = applied_deletes.groupBy("name").agg(F.max("change_id").alias("_deleted"))
    unnamed = table.join(applied_changes.select("id"), "id", "left_anti").join(last_delete, "name", "left_anti")
    fresh = new_ids(table, changes, of_op(changes, "insert").where(F.col("id").isNull())).join(failed, "txn_id", "left_anti")
    fresh = fresh.join(last_delete, "name", "left").where(F.col("_deleted").isNull() | (F.col("_deleted") < F.col("change_id")))
    parts = [rows.select("id", "name", "nickname") for rows in (unnamed, replayed_rows, fresh)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]), outcome
