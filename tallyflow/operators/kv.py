"""Replay of a key-value command log onto a store snapshot, as DataFrame jobs.

The store holds string keys and hashes (key -> field -> value). Commands:
``SET`` stores a string (replacing any kind), ``DEL`` removes a key,
``INCRBY``/``HINCRBY`` add to a string or a hash field (missing counts as 0),
``HSET`` sets a field, ``EXPIRE`` gives the key a lifetime. A command that
meets a non-integer, an overflow or the other kind of key fails and changes
nothing. ``op`` ignores case; a ``seq`` shipped twice runs once.

Nothing here replays the log row by row. ``SET``, ``DEL`` and an expiry
reset a key: what follows does not depend on what came before. A running
count of resets cuts each key's commands into segments; one aggregation per
segment finds the command that gives the key its kind; every other command's
fate then follows from its own row and its segment's summary; and values
are a base plus running sums. Running counts and sums are scanned in blocks
of the command order, so a hot key is spread over many tasks. Only a
segment whose running sum would leave the 64-bit range is replayed in order,
by a grouped pandas function over that segment's increments.

Lifetimes: a key is gone before the first command whose time reaches its
deadline. Times are client clocks that may lag, so the store's clock at a
command is the largest command time so far. An expiry is itself a reset.
Whether an ``EXPIRE`` takes effect depends on whether the key still exists,
hence on earlier expiries. But that dependence only keeps, flips or fixes one
yes or no, so running counts settle it for all expiries of a key at once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.numbers import INT64_MAX, INT64_MIN, fits_int64, parse_int64, wide
from tallyflow.functions.shipping import ship_by_value
from tallyflow.operators.sequence import join_on, max_before, running

ship_by_value(__name__)

OPS = ("SET", "DEL", "INCRBY", "HSET", "HINCRBY", "EXPIRE")
RESETS = ("SET", "DEL", "EXPIRED")

# Rows are ordered by ord = seq * 4 + phase: an expiry found before a command
# comes first, then the command. Snapshot rows come before every command.
_STEP = 4
_SNAPSHOT_VALUE = -3
_SNAPSHOT_DEADLINE = -2
_START = -4

# A lifetime that would pass the end of the year 9999, the last time a timestamp can show, ends there.
_LAST_MICROS = 253_402_300_799_999_999
_LONGEST_SECONDS = _LAST_MICROS // 1_000_000

# So many commands in order are one task's work when the store's clock is found.
_CLOCK_BLOCK = 1 << 16

STRING, HASH, NONE = "string", "hash", "none"


def clean_commands(commands: DataFrame, lifetimes: bool = True) -> DataFrame:
    """Each ``seq`` once, ``op`` upper-cased, times as epoch microseconds, with the store's clock.

    The clock is the largest command time up to and including each command,
    over the whole log; it is left null when lifetimes are ignored.
    """
    named = commands.withColumn("op_text", F.col("op")).withColumn("op", F.upper("op")).withColumn("ts_us", F.unix_micros("ts"))
    if not lifetimes:
        return named.dropDuplicates(["seq"]).withColumn("clock", F.lit(None).cast("long"))
    once = max_before(named, [], "seq", "ts_us", "_before", block_size=_CLOCK_BLOCK, null_keys=False)
    return once.withColumn("clock", F.greatest("ts_us", "_before")).drop("_before")


def _events(snapshot: DataFrame, commands: DataFrame, lifetimes: bool, expired: DataFrame | None) -> DataFrame:
    cols = ["key", "ord", "op", "op_text", "seq", "field", "arg", "clock", "deadline"]
    snap = snapshot.select(
        "key",
        F.lit(_SNAPSHOT_VALUE).cast("long").alias("ord"),
        F.when(F.col("field").isNull(), "SET").otherwise("HSET").alias("op"),
        F.lit(None).cast("string").alias("op_text"),
        F.lit(None).cast("long").alias("seq"),
        "field",
        F.col("value").alias("arg"),
        F.lit(None).cast("long").alias("clock"),
        F.lit(None).cast("long").alias("deadline"),
    )
    cmds = commands.where(F.col("op").isin(list(OPS if lifetimes else OPS[:-1])))
    secs = parse_int64("arg")
    ends = F.col("ts_us") + F.least(secs, F.lit(_LONGEST_SECONDS)) * 1_000_000
    cmd_rows = cmds.select(
        "key",
        (F.col("seq") * _STEP + 1).alias("ord"),
        "op",
        "op_text",
        "seq",
        "field",
        "arg",
        "clock",
        F.when((F.col("op") == "EXPIRE") & (secs > 0), F.least(ends, F.lit(_LAST_MICROS))).alias("deadline"),
    )
    rows = snap.unionByName(cmd_rows)
    if lifetimes:
        deadlines = (
            snapshot.where(F.col("expires_at").isNotNull())
            .groupBy("key")
            .agg(F.max(F.unix_micros("expires_at")).alias("deadline"))
            .select(
                "key",
                F.lit(_SNAPSHOT_DEADLINE).cast("long").alias("ord"),
                F.lit("EXPIRE").alias("op"),
                F.lit(None).cast("string").alias("op_text"),
                F.lit(None).cast("long").alias("seq"),
                F.lit(None).cast("string").alias("field"),
                F.lit(None).cast("string").alias("arg"),
                F.lit(None).cast("long").alias("clock"),
                "deadline",
            )
        )
        rows = rows.unionByName(deadlines)
        if expired is not None:
            rows = rows.unionByName(
                expired.select(
                    "key",
                    (F.col("seq") * _STEP).alias("ord"),
                    F.lit("EXPIRED").alias("op"),
                    F.lit(None).cast("string").alias("op_text"),
                    F.lit(None).cast("long").alias("seq"),
                    F.lit(None).cast("string").alias("field"),
                    F.lit(None).cast("string").alias("arg"),
                    F.lit(None).cast("long").alias("clock"),
                    F.lit(None).cast("long").alias("deadline"),
                )
            )
    return rows.select(*cols)


def _segments(events: DataFrame) -> DataFrame:
    """Each row with its key segment and the segment's kind, base and creating command."""
    arg_int = parse_int64("arg")
    creating = (
        (F.col("op") == "SET")
        | (F.col("op") == "HSET")
        | (F.col("op").isin("INCRBY", "HINCRBY") & arg_int.isNotNull())
    )
    rows = events.where(F.col("key").isNotNull()).withColumn("_reset", F.col("op").isin(*RESETS).cast("long")).withColumn("_creating", creating)
    rows = running(rows, ["key"], "ord", "_reset", "kseg", null_keys=False)
    created_at = F.when(F.col("_creating"), F.col("ord"))
    summary = rows.groupBy("key", "kseg").agg(
        F.min(created_at).alias("creator_ord"),
        F.min_by(F.struct("op", "arg"), created_at).alias("_creator"),
    )
    kind = (
        F.when(F.col("_creator.op").isin("SET", "INCRBY"), STRING)
        .when(F.col("_creator.op").isin("HSET", "HINCRBY"), HASH)
        .otherwise(NONE)
    )
    base = F.when(F.col("_creator.op") == "SET", F.col("_creator.arg")).when(F.col("_creator.op") == "INCRBY", F.lit("0"))
    summary = summary.select("key", "kseg", "creator_ord", kind.alias("kind"), base.alias("base"))
    return rows.drop("_reset").join(summary, ["key", "kseg"])


def _fates(rows: DataFrame) -> DataFrame:
    """Add ``exists`` (the key exists before the row) and ``reason`` for rows that fail on their own."""
    arg_int = parse_int64("arg")
    exists = F.coalesce((F.col("kind") != NONE) & (F.col("ord") > F.col("creator_ord")), F.lit(False))
    string_now = exists & (F.col("kind") == STRING)
    hash_now = exists & (F.col("kind") == HASH)
    op = F.col("op")
    reason = (
        F.when(op.isin("INCRBY", "HINCRBY") & arg_int.isNull(), "not_integer")
        .when((op == "INCRBY") & hash_now, "wrong_type")
        .when((op == "INCRBY") & string_now & parse_int64("base").isNull(), "not_integer")
        .when(op.isin("HSET", "HINCRBY") & string_now, "wrong_type")
        .when((op == "EXPIRE") & F.col("seq").isNotNull() & F.col("deadline").isNull(), "not_integer")
    )
    return rows.withColumn("exists", exists).withColumn("reason", reason).withColumn("inc", arg_int)


_BOUNDED_SCHEMA = T.StructType([
    T.StructField("gid", T.StringType()),
    T.StructField("ord", T.LongType()),
    T.StructField("ok", T.BooleanType()),
])


def _bounded_in_order(pdf: pd.DataFrame) -> pd.DataFrame:
    """Apply one segment's increments in order, refusing any that would overflow 64 bits."""
    pdf = pdf.sort_values("ord")
    value = int(pdf["start"].iloc[0])
    ok = []
    for inc in pdf["inc"].astype(object):
        nxt = value + int(inc)
        if INT64_MIN <= nxt <= INT64_MAX:
            value = nxt
            ok.append(True)
        else:
            ok.append(False)
    return pd.DataFrame({"gid": pdf["gid"].values, "ord": pdf["ord"].values, "ok": ok})


def _sum_increments(incs: DataFrame, group: list[str], checkpoint) -> DataFrame:
    """Decide every increment of each group (rows: *group, ord, start, inc) and give the group's total.

    Returns rows ``*group, ord, ok`` for the increments and, via ``ok``, which
    ones overflowed. Groups whose running sum stays in range accept every
    increment; only the others are replayed in order.
    """
    scanned = running(incs.withColumn("_w", wide("inc")), group, "ord", "_w", "_prefix")
    scanned = scanned.withColumn("_in_range", fits_int64(wide("start") + F.col("_prefix")))
    flagged = scanned.groupBy(*group).agg(F.min(F.col("_in_range").cast("int")).alias("_clean"))
    scanned = checkpoint(join_on(scanned, flagged, group))
    clean = scanned.where(F.col("_clean") == 1).select(*group, "ord", F.lit(True).alias("ok"))
    gid = F.to_json(F.struct(*group))
    risky = scanned.where(F.col("_clean") == 0).select(*group, gid.alias("gid"), "ord", "start", "inc")
    if risky.isEmpty():
        return clean
    replayed = (
        risky.select("gid", "ord", "start", "inc")
        .groupBy("gid")
        .applyInPandas(_bounded_in_order, _BOUNDED_SCHEMA)
        .join(risky.select(*group, "gid", "ord"), ["gid", "ord"])
        .select(*group, "ord", "ok")
    )
    return clean.unionByName(replayed)


def evaluate(
    snapshot: DataFrame,
    commands: DataFrame,
    lifetimes: bool,
    expired: DataFrame | None,
    checkpoint,
) -> DataFrame:
    """Every event row with its segment, kind, field sub-segment and outcome.

    Columns include key, ord, op, op_text, seq, field, arg, kseg, kind, base,
    exists, reason (null when the command succeeds or does nothing) and
    ``applied`` for increments that took effect. ``checkpoint`` writes the
    rows between steps, which keeps each step's plan small.
    """
    rows = checkpoint(_fates(_segments(_events(snapshot, commands, lifetimes, expired))))

    # String increments: base of the segment plus the increments in order.
    s_incs = rows.where(
        (F.col("op") == "INCRBY") & F.col("reason").isNull() & (F.col("kind") == STRING)
        & (F.col("ord") >= F.col("creator_ord"))
    ).select(
        "key", "kseg", F.lit(None).cast("string").alias("field"), F.lit(-1).cast("long").alias("fseg"),
        "ord", parse_int64("base").alias("start"), "inc",
    )

    # Hash fields: HSET starts a field sub-segment; HINCRBY adds within it.
    in_hash = (F.col("kind") == HASH) & (F.col("ord") >= F.col("creator_ord")) & F.col("op").isin("HSET", "HINCRBY")
    fields = rows.where(in_hash & F.col("reason").isNull()).withColumn("_hset", (F.col("op") == "HSET").cast("long"))
    fields = running(fields, ["key", "kseg", "field"], "ord", "_hset", "fseg")
    fbase = (
        fields.where(F.col("op") == "HSET")
        .groupBy("key", "kseg", "field", "fseg")
        .agg(F.min_by("arg", "ord").alias("fbase"))
    )
    fields = join_on(fields, fbase, ["key", "kseg", "field", "fseg"], "left").withColumn(
        "fbase", F.when(F.col("fseg") == 0, F.lit("0")).otherwise(F.col("fbase"))
    )
    f_reason = F.when((F.col("op") == "HINCRBY") & parse_int64("fbase").isNull(), "not_integer")
    fields = checkpoint(fields.withColumn("f_reason", f_reason))
    f_incs = fields.where((F.col("op") == "HINCRBY") & F.col("f_reason").isNull()).select(
        "key", "kseg", "field", "fseg", "ord", parse_int64("fbase").alias("start"), "inc"
    )
    # One pass decides string and field increments together; a string's
    # group has no field and sub-segment -1.
    done = _sum_increments(s_incs.unionByName(f_incs), ["key", "kseg", "field", "fseg"], checkpoint)

    field_info = fields.select("key", "ord", "field", "fseg", "fbase", "f_reason")
    applied = done.select("key", "ord", F.col("ok").alias("_s_ok"))
    out = join_on(rows, field_info, ["key", "ord", "field"], "left").join(applied, ["key", "ord"], "left")
    reason = F.coalesce(
        F.col("reason"),
        F.col("f_reason"),
        F.when(F.col("_s_ok") == F.lit(False), F.lit("overflow")),
    )
    return checkpoint(
        out.withColumn("reason", reason)
        .withColumn("applied", F.coalesce(F.col("_s_ok"), F.lit(False)))
        .drop("_s_ok", "f_reason")
    )


def _expiries(events: DataFrame) -> DataFrame:
    """``key, seq`` of every expiry: the first command on the key whose clock reaches the deadline.

    A key's ``SET``, ``DEL`` and valid ``EXPIRE`` rows cut its commands into
    stretches. In a stretch a deadline stands still and the clock never falls, so
    what the key is at its end follows from whether it existed at its start.
    """
    op = F.col("op")
    cut = op.isin("SET", "DEL") | ((op == "EXPIRE") & F.col("deadline").isNotNull())
    creating = (op == "HSET") | (op.isin("INCRBY", "HINCRBY") & parse_int64("arg").isNotNull())
    rows = events.where(F.col("key").isNotNull()).select(
        "key", "ord", "seq", "clock", creating.alias("_creating"), F.when(cut, F.struct("ord", "op", "deadline")).alias("_cut")
    )
    rows = running(rows, ["key"], "ord", "_cut", "_from", how="max", inclusive=False, null_keys=False)
    lapsed = F.coalesce(F.col("clock") >= F.col("_from.deadline"), F.lit(False))
    stretches = rows.groupBy("key", F.coalesce("_from.ord", F.lit(_START)).alias("_at")).agg(
        F.first("_from.op", ignorenulls=True).alias("_op"),
        F.min(F.when(lapsed, F.col("seq"))).alias("seq"),
        F.max("_creating").alias("_made"),
        F.max(lapsed & F.col("_creating")).alias("_made_again"),
    )
    # Whether the key exists at the end of a stretch, if it existed at its start and if it did not.
    if_there = (F.col("_op") == "SET") | F.col("seq").isNull() | F.col("_made_again")
    fixed = F.col("_op").isNull() | F.col("_op").isin("SET", "DEL") | (if_there == F.col("_made"))
    fixed_to = F.when(F.col("_op") == "SET", F.lit(True)).otherwise(F.col("_made"))
    stretches = stretches.withColumn("_flip", F.when(fixed, 0).otherwise((~if_there).cast("int")))
    stretches = running(stretches, ["key"], "_at", "_flip", "_flips", inclusive=False, null_keys=False)
    fixed_at = F.when(fixed, F.struct("_at", ((fixed_to.cast("int") + F.col("_flips")) % 2).alias("odd")))
    stretches = stretches.withColumn("_fixed", fixed_at)
    stretches = running(stretches, ["key"], "_at", "_fixed", "_last", how="max", inclusive=False, null_keys=False)
    there = (F.col("_last.odd") + F.col("_flips")) % 2 == 1
    return stretches.where((F.col("_op") == "EXPIRE") & F.col("seq").isNotNull() & there).select("key", "seq")


def replay(
    snapshot: DataFrame,
    commands: DataFrame,
    lifetimes: bool,
    checkpoint,
) -> tuple[DataFrame, int | None]:
    """The evaluated event rows and the store's clock (epoch microseconds) at the end of the log.

    ``commands`` comes from :func:`clean_commands`. With ``lifetimes`` the
    expiries are found first, in one pass; ``checkpoint`` (a function
    DataFrame -> DataFrame, say ``DataFrame.checkpoint``) writes intermediate
    rows and cuts the lineage between steps.
    """
    commands = checkpoint(commands)
    expired = checkpoint(_expiries(_events(snapshot, commands, True, None))) if lifetimes else None
    evaluated = evaluate(snapshot, commands, lifetimes, expired, checkpoint)
    end_clock = commands.agg(F.max("clock")).first()[0]
    return evaluated, end_clock


def final_store(evaluated: DataFrame, end_clock: int | None = None) -> DataFrame:
    """Keys alive at the end: ``key, kind, field, value, deadline`` (field null for strings).

    A string's value is its base when nothing was added, else the plain
    base-10 sum; a hash field likewise. With ``end_clock`` a key whose
    deadline has passed by the end is gone.
    """
    last = evaluated.groupBy("key").agg(F.max("kseg").alias("kseg"))
    cur = evaluated.join(last, ["key", "kseg"])
    seg = cur.groupBy("key", "kseg", "kind", "base").agg(
        F.sum(F.when(F.col("applied") & (F.col("op") == "INCRBY"), wide("inc"))).alias("_added"),
        F.max(F.when((F.col("op") == "EXPIRE") & F.col("deadline").isNotNull() & F.col("exists"),
                     F.struct("ord", "deadline"))).alias("_dl"),
    )
    seg = seg.where(F.col("kind") != NONE)
    strings = seg.where(F.col("kind") == STRING).select(
        "key",
        F.lit(STRING).alias("kind"),
        F.lit(None).cast("string").alias("field"),
        F.when(F.col("_added").isNull(), F.col("base"))
        .otherwise((wide("base") + F.col("_added")).cast("string"))
        .alias("value"),
    )
    hashed = cur.where((F.col("kind") == HASH) & F.col("fseg").isNotNull())
    last_f = hashed.groupBy("key", "field").agg(F.max("fseg").alias("fseg"))
    fvals = (
        join_on(hashed, last_f, ["key", "field", "fseg"])
        .groupBy("key", "field", "fseg", "fbase")
        .agg(F.sum(F.when(F.col("applied") & (F.col("op") == "HINCRBY"), wide("inc"))).alias("_added"))
        .select(
            "key",
            F.lit(HASH).alias("kind"),
            "field",
            F.when(F.col("_added").isNull(), F.col("fbase"))
            .otherwise((wide("fbase") + F.col("_added")).cast("string"))
            .alias("value"),
        )
    )
    store = strings.unionByName(fvals).join(seg.select("key", F.col("_dl.deadline").alias("deadline")), "key")
    if end_clock is not None:
        store = store.where(F.col("deadline").isNull() | (F.col("deadline") > F.lit(end_clock)))
    return store
