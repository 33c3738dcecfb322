"""Sliding-window counts computed from change points.

A 10-minute window sliding every 2 seconds holds each row 300 times, and
``F.window`` copies every row into all of them before counting. Here rows are
first counted per key and 2-second slot; each slot count then enters the
windows at one window start and leaves them at another. A running sum of
those entries and exits per key gives the count of every run of windows with
the same content, and only the result rows are generated. The shuffled data
is one row per key and slot, whatever the window length.

Window starts are cut into blocks of time. Each key and block is summed by
itself, so a frequent key is many tasks' work. Results come in short
stretches of windows, and key by key within each: the same few window times
then follow each other for every key, and a written result takes a fraction of
the room that it takes when each key's windows are written in one go.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import BATCH_MICROS

#: A block of window starts is as long as so many windows, so a slot is in two blocks at most.
BLOCK_WINDOWS = 6
#: So many window starts of one key follow each other in the result before the next key's.
STRETCH_STARTS = 64


def sliding_counts(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    length_micros: int = 600_000_000,
    slide_micros: int = BATCH_MICROS,
    out: str = "count",
) -> DataFrame:
    """Rows per key in every window ``[s, s + length)``, ``s`` a multiple of the slide.

    Returns ``window_start, window_end, *keys, out``, one row per window and
    key occurring in it. ``length_micros`` must be a multiple of ``slide_micros``.
    """
    if length_micros % slide_micros:
        raise ValueError("window length must be a multiple of the slide")
    keys = list(keys)
    u = F.unix_micros(F.col(ts))
    slots = (
        df.select(*keys, (u - F.pmod(u, F.lit(slide_micros))).alias("_slot"))
        .groupBy(*keys, "_slot")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # A slot's rows are in the windows starting from slot - length + slide to slot.
    block_micros = BLOCK_WINDOWS * length_micros
    first = F.col("_slot") - (length_micros - slide_micros)
    blocks = F.array_distinct(F.array(block_of(first, block_micros), block_of(F.col("_slot"), block_micros)))
    placed = slots.select(*keys, "_slot", "_n", F.explode(blocks).alias("_block"))
    # In ranges, a task has few window times, whatever time the table spans; by key, a busy block is many tasks' work.
    placed = placed.repartitionByRange("_block", *keys)
    changes = placed.select(
        *keys,
        "_block",
        F.explode(
            F.array(
                F.struct(F.greatest(first, F.col("_block")).alias("_at"), F.col("_n").alias("_delta")),
                F.struct((F.col("_slot") + slide_micros).alias("_at"), (-F.col("_n")).alias("_delta")),
            )
        ).alias("_c"),
    ).select(*keys, "_block", "_c._at", "_c._delta")
    block_end = F.col("_block") + block_micros
    runs = runs_of_changes(changes.where(F.col("_at") < block_end), ["_block", *keys], block_end)
    return windows_of_runs(runs, keys, length_micros, slide_micros, out)


def block_of(start: Column, block_micros: int) -> Column:
    """The first moment of the block of time that holds a window start."""
    return start - F.pmod(start, F.lit(block_micros))


def runs_of_changes(changes: DataFrame, keys: Sequence[str], end: Column | None = None) -> DataFrame:
    """``*keys, _at, _until, _count``: the window starts between which a key's count stays the same.

    ``changes`` says by how much (``_delta``) a key's count differs from window start ``_at`` on;
    several may stand at one start. A key's last run lasts until ``end``, if that is given.
    """
    w = Window.partitionBy(*keys).orderBy("_at")
    return (
        changes.withColumn("_count", F.sum("_delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_until", F.coalesce(F.lead("_at").over(w), F.lit(None).cast("long") if end is None else end))
        .where((F.col("_count") > 0) & (F.col("_until") > F.col("_at")))
    )


def windows_of_runs(runs: DataFrame, keys: Sequence[str], length_micros: int, slide_micros: int, out: str) -> DataFrame:
    """One row per window of every run; each task's rows come in order of time, stretch by stretch."""
    stretch_micros = STRETCH_STARTS * slide_micros
    last = F.col("_until") - slide_micros
    stretches = F.sequence(block_of(F.col("_at"), stretch_micros), block_of(last, stretch_micros), F.lit(stretch_micros))
    pieces = runs.select(*keys, "_at", last.alias("_last"), "_count", F.explode(stretches).alias("_stretch")).select(
        "_stretch",
        *keys,
        F.greatest("_at", "_stretch").alias("_at"),
        F.least(F.col("_last"), F.col("_stretch") + (stretch_micros - slide_micros)).alias("_last"),
        F.col("_count").cast("long").alias(out),
    )
    starts = F.explode(F.sequence("_at", "_last", F.lit(slide_micros))).alias("_start")
    return pieces.sortWithinPartitions("_stretch", *keys, "_at").select(*keys, starts, out).select(
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + length_micros).alias("window_end"),
        *keys,
        out,
    )
