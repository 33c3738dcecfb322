"""Ordered scans within groups that stay parallel when one group is huge.

A message-log partition is ordered by offset, and several jobs need, per
record, something that depends on all records before it: its position, the
largest timestamp so far, the previous offset. A window partitioned by the
log partition alone would send a hot partition (a third of all records, say)
to one task. These operators cut each group into fixed blocks of the order
key (``offset div block_size``), scan every block as its own window, and
carry what earlier blocks contribute through a small per-block summary
table (one row per block), so no task holds more than one block.

``null_keys=False`` says that no key is null, which saves a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block at most, since order keys are distinct within a group.
DEFAULT_BLOCK = 1 << 20

_BLK = "_blk"


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", null_keys: bool = True
) -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key column.

    With ``null_keys=False`` the keys are known to hold no null. Then plain
    equality is enough, and rows already dealt by the keys are not shuffled again.
    """
    keys = list(keys)
    if not null_keys:
        return left.join(right, keys, how)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _with_block(df: DataFrame, order: str, block_size: int) -> DataFrame:
    return df.withColumn(_BLK, F.expr(f"`{order}` div {int(block_size)}"))


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str = "n",
    block_size: int = DEFAULT_BLOCK,
    null_keys: bool = True,
) -> DataFrame:
    """Keep one row per (keys, order) and number them from 0 in order.

    Rows sharing the key and the order value are taken as copies of one
    record; one of them is kept. ``out`` is the record's position among the
    distinct order values of its group.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, _BLK).orderBy(order)
    scanned = (
        _with_block(df, order, block_size)
        .withColumn("_prev", F.lag(order).over(w))
        .withColumn("_rank", F.dense_rank().over(w))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(order)))
        .drop("_prev")
    )
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        scanned.groupBy(*keys, _BLK)
        .agg(F.max("_rank").alias("_size"))
        .withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .drop("_size")
    )
    return (
        join_on(scanned, blocks, [*keys, _BLK], null_keys=null_keys)
        .withColumn(out, (F.col("_before") + F.col("_rank") - 1).cast("long"))
        .drop(_BLK, "_rank", "_before")
    )


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    block_size: int = DEFAULT_BLOCK,
    null_keys: bool = True,
) -> DataFrame:
    """Add the largest ``value`` among rows of the group with a smaller order value.

    Rows sharing the key and the order value are copies of one record and are
    kept once; the first row of a group gets null.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, _BLK).orderBy(order)
    scanned = (
        _with_block(df, order, block_size)
        .withColumn("_prev", F.lag(order).over(w))
        .withColumn("_local", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(order)))
        .drop("_prev")
    )
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        scanned.groupBy(*keys, _BLK)
        .agg(F.max(value).alias("_bmax"))
        .withColumn("_carry", F.max("_bmax").over(before))
        .drop("_bmax")
    )
    return (
        join_on(scanned, blocks, [*keys, _BLK], null_keys=null_keys)
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop(_BLK, "_local", "_carry")
    )


def previous_within(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str,
    block_size: int = DEFAULT_BLOCK,
    null_keys: bool = True,
) -> DataFrame:
    """Add the previous distinct ``order`` value of the group (null for the first).

    Copies sharing the key and order value are kept once.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, _BLK).orderBy(order)
    scanned = (
        _with_block(df, order, block_size)
        .withColumn("_lagv", F.lag(order).over(w))
        .where(F.col("_lagv").isNull() | (F.col("_lagv") != F.col(order)))
    )
    before = Window.partitionBy(*keys).orderBy(_BLK)
    blocks = (
        scanned.groupBy(*keys, _BLK)
        .agg(F.max(order).alias("_bmax"))
        .withColumn("_carry", F.lag("_bmax").over(before))
        .drop("_bmax")
    )
    return (
        join_on(scanned, blocks, [*keys, _BLK], null_keys=null_keys)
        .withColumn(out, F.coalesce("_lagv", "_carry"))
        .drop(_BLK, "_lagv", "_carry")
    )


def value_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    block_size: int = DEFAULT_BLOCK,
    null_keys: bool = True,
) -> DataFrame:
    """Add ``value`` of the group's previous row in ``order`` (null for the first).

    Order values are distinct within a group.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, _BLK).orderBy(order)
    scanned = (
        _with_block(df, order, block_size)
        .withColumn("_first", F.row_number().over(w) == 1)
        .withColumn("_local", F.lag(value).over(w))
    )
    blocks = (
        scanned.groupBy(*keys, _BLK)
        .agg(F.max_by(value, order).alias("_last"))
        .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_BLK)))
        .drop("_last")
    )
    return (
        join_on(scanned, blocks, [*keys, _BLK], null_keys=null_keys)
        .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_local")))
        .drop(_BLK, "_first", "_local", "_carry")
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    block_size: int = DEFAULT_BLOCK,
    null_keys: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Add the running ``sum`` or ``max`` of ``value`` per group in ``order``.

    ``inclusive`` counts the row itself; otherwise only rows before it. Rows
    that tie on ``order`` are taken in an arbitrary order. With no ``keys``
    the whole table is one group, still scanned block by block. ``tasks`` sets
    how many tasks share the blocks; by default Spark chooses.
    """
    keys = list(keys)
    fn = {"sum": F.sum, "max": F.max}[how]
    inside = Window.partitionBy(*keys, _BLK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    placed = _with_block(df, order, block_size)
    if tasks is not None:
        placed = placed.repartition(tasks, *keys, _BLK)
    scanned = placed.withColumn("_local", fn(value).over(inside))
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        scanned.groupBy(*keys, _BLK)
        .agg(fn(value).alias("_bagg"))
        .withColumn("_carry", fn("_bagg").over(before))
        .drop("_bagg")
    )
    if how == "sum":
        total = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        total = F.greatest("_local", "_carry")
    return join_on(scanned, blocks, [*keys, _BLK], null_keys=null_keys).withColumn(out, total).drop(_BLK, "_local", "_carry")
