"""Tokenizing and counting of words and whole values.

Counting is a plain ``groupBy().count()``: Spark aggregates partially in each
task before the shuffle, so a very frequent word costs one row per task on
the wire, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import slot_start, tokens


def explode_words(df: DataFrame, line: str = "value", keep: Sequence[str] = (), word: str = "word") -> DataFrame:
    """One row per token of each line, with the ``keep`` columns of its line."""
    return df.select(*keep, F.explode(tokens(line)).alias(word))


def explode_positions(df: DataFrame, line: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token with its 1-based ``position`` within the line."""
    return df.select(*keep, F.posexplode(tokens(line)).alias("_pos", "word")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"), "word"
    )


def with_batch_start(df: DataFrame, ts: str = "received_at", out: str = "batch_start") -> DataFrame:
    """Tag rows with the start of their 2-second arrival batch."""
    return df.withColumn(out, slot_start(ts))


def count_by(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per distinct combination of ``keys``, as a 64-bit count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str | None = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so each task forwards at most ``k`` rows per group and a group with
    millions of candidates never meets in one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    if rank:
        return ranked.withColumnRenamed("_rn", rank).withColumn(rank, F.col(rank).cast("int"))
    return ranked.drop("_rn")


def running_total(df: DataFrame, key: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` per ``key`` in ``order``.

    Applied to per-batch counts, so a group holds one row per batch the key
    occurs in: its size grows with the number of batches, not with the data.
    """
    w = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(value).over(w).cast("long"))
