"""Sets of log offsets kept as ranges, to know which records have been read.

A range ``first..last`` stands for every offset from first to last in one
partition. A consumer that reads a partition in order needs one range for
each gap between stored offsets, not one entry for each record. Everything is
scanned in fixed blocks of offsets, so a hot partition is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.operators.log import PARTITION_KEY, RECORD_KEY
from tallyflow.operators.sequence import DEFAULT_BLOCK

RANGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("first", T.LongType()),
    T.StructField("last", T.LongType()),
])


def offset_ranges_of(records: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """The runs of consecutive offsets among ``records``; a run ends at the end of its block."""
    in_block = Window.partitionBy(*PARTITION_KEY, "_block").orderBy("offset")
    placed = records.select(*RECORD_KEY, F.expr(f"offset div {int(block_size)}").alias("_block"))
    # Within a run of consecutive offsets, offset and rank rise together; copies share a rank.
    run = F.col("offset") - F.dense_rank().over(in_block)
    return (
        placed.withColumn("_run", run)
        .groupBy(*PARTITION_KEY, "_block", "_run")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .select(*PARTITION_KEY, "first", "last")
    )


def outside_ranges(records: DataFrame, ranges: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """The records whose offsets lie in none of ``ranges``, which may overlap."""
    size = int(block_size)
    # Each range joins the records of every block it reaches into, sorted by where it begins there.
    marks = ranges.select(
        *PARTITION_KEY, "first", "last", F.explode(F.expr(f"sequence(first div {size}, last div {size})")).alias("_block")
    ).select(*PARTITION_KEY, "_block", F.greatest("first", F.col("_block") * size).alias("_at"), F.col("last").alias("_last"))
    rows = records.withColumns({"_block": F.expr(f"offset div {size}"), "_at": F.col("offset")})
    before = (
        Window.partitionBy(*PARTITION_KEY, "_block")
        .orderBy("_at", F.col("_last").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    reached = rows.unionByName(marks, allowMissingColumns=True).withColumn("_reached", F.max("_last").over(before))
    unread = F.col("_reached").isNull() | (F.col("_reached") < F.col("offset"))
    return reached.where(F.col("offset").isNotNull() & unread).select(records.columns)


def unread_records(records: DataFrame, read: DataFrame) -> DataFrame:
    """The records that lie in none of the ranges ``read``.

    Records beyond all that was read of their partition are new; only the others,
    which arrived out of order or again, are looked up.
    """
    reached = F.broadcast(read.groupBy(*PARTITION_KEY).agg(F.max("last").alias("_reached")))
    placed = records.join(reached, PARTITION_KEY, "left")
    ahead = F.col("_reached").isNull() | (F.col("offset") > F.col("_reached"))
    behind = outside_ranges(placed.where(~ahead).select(records.columns), read)
    return placed.where(ahead).select(records.columns).unionByName(behind)
