"""Consumer progress kept as tables: the offset ledger and its history.

The ledger holds a group's next offset per partition; the history holds
snapshots of it by batch time. Both are ordinary tables derived from the log
by Spark, so they can be queried, audited and resumed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.log import PARTITION_KEY

LEDGER_KEY = ["group_id", *PARTITION_KEY]


def replace_group(ledger: DataFrame, group: str, positions: DataFrame) -> DataFrame:
    """The ledger after a group saves ``positions`` (topic, partition, next_offset).

    The group's saved rows for those partitions are replaced and missing ones
    added; every other key keeps its saved offset (the largest when saved
    twice). The result has one row per key.
    """
    new = positions.select(F.lit(group).alias("group_id"), *PARTITION_KEY, F.col("next_offset").cast("long"))
    kept = ledger.join(new.select(*LEDGER_KEY), LEDGER_KEY, "left_anti")
    kept = kept.groupBy(*LEDGER_KEY).agg(F.max("next_offset").alias("next_offset"))
    return kept.unionByName(new)


def snapshot_as_of(history: DataFrame, group: str, topic: str | None, as_of) -> DataFrame:
    """Per partition, the newest snapshot row at or before ``as_of``.

    Rows: topic, partition, next_offset, batch_time. Partitions idle since
    keep the value of their last snapshot.
    """
    rows = history.where((F.col("group_id") == group) & (F.col("batch_time") <= F.lit(as_of).cast("timestamp")))
    if topic is not None:
        rows = rows.where(F.col("topic") == topic)
    newest = rows.groupBy(*PARTITION_KEY).agg(
        F.max_by(F.struct("next_offset", "batch_time"), F.struct("batch_time", "next_offset")).alias("_s")
    )
    return newest.select(*PARTITION_KEY, "_s.next_offset", "_s.batch_time")


def carried_snapshots(batch_ends: DataFrame, group: str) -> DataFrame:
    """Per batch with records, every partition read so far with its next offset.

    ``batch_ends`` has one row per (batch_id, topic, partition) with records:
    the next offset after the partition's last record in that batch. Idle
    partitions repeat their previous value. The rows per partition span its
    batches (a count of batches, not of records).
    """
    per_partition = batch_ends.groupBy(*PARTITION_KEY).agg(
        F.min("batch_id").alias("_first"), F.max("batch_id").alias("_own_last")
    )
    # Every batch id up to the last one has records (the longest partition has
    # records in each), so a partition's rows run from its first batch to the
    # last batch of all; the window spans one row per partition.
    grid = per_partition.withColumn("_last", F.max("_own_last").over(Window.partitionBy())).select(
        *PARTITION_KEY, F.explode(F.sequence("_first", "_last")).alias("batch_id")
    )
    w = Window.partitionBy(*PARTITION_KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(batch_ends, [*PARTITION_KEY, "batch_id"], "left")
        .withColumn("next_offset", F.last("next_offset", ignorenulls=True).over(w))
        .select(F.lit(group).alias("group_id"), *PARTITION_KEY, "next_offset", "batch_id")
    )
