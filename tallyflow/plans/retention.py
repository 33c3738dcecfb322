"""Jobs that go back over a message log or clear what its consumers are done with.

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame. New archives and ledgers are written under
the session's checkpoint folder; the given tables stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import utf8
from tallyflow.operators import archive
from tallyflow.operators import log as L
from tallyflow.operators import offsets as O
from tallyflow.operators.words import count_by
from tallyflow.session import materialize, work_path
from tallyflow.sources.tables import read_table


def trim_consumed_log(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the log without the records that every group reading them has processed.

    Per log partition: how many records went and stayed, and the group whose
    position holds back the rest (null where no group reads the topic, which
    keeps everything). The new archive goes to ``path``, a folder that must not
    exist yet, and opens with ``read_archive``.
    """
    path = path or work_path(spark, "trimmed_log")
    log = read_table(spark, tables_dir, "message_log")
    bounds = L.bounds(log.select(*L.RECORD_KEY))
    starts = L.all_group_starts(bounds, read_table(spark, tables_dir, "offset_ledger"))
    slowest = starts.groupBy(*L.PARTITION_KEY).agg(F.min(F.struct("start_offset", "group_id")).alias("_slowest"))
    cuts = bounds.join(slowest, L.PARTITION_KEY, "left")
    cuts = materialize(
        spark,
        cuts.select(
            *L.PARTITION_KEY,
            F.coalesce("_slowest.start_offset", "earliest").alias("start_offset"),
            F.col("_slowest.group_id").alias("held_by"),
        ),
        "trim_positions",
    )
    archive.write_archive(L.from_starts(log, cuts), path)
    processed = L.records(L.before_starts(log.select(*L.RECORD_KEY), cuts))
    removed = count_by(processed, L.PARTITION_KEY, out="removed")
    kept = archive.archived_blocks(spark, path).groupBy(*L.PARTITION_KEY).agg(F.sum("records").alias("kept"))
    return (
        cuts.join(removed, L.PARTITION_KEY, "left")
        .join(kept, L.PARTITION_KEY, "left")
        .select(
            *L.PARTITION_KEY,
            F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
            F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
            "held_by",
        )
    )


def rewind_group_to_time(
    spark: SparkSession,
    tables_dir: str,
    group: str = "tally-main",
    topic: str = "letters",
    since: str = "2026-03-04 00:00:00+00:00",
    ledger_path: str | None = None,
) -> DataFrame:
    """Set a group back to the first record from ``since`` on, and tell what to take off each value's counter.

    A group never moves forward. Everything it had processed from its new
    position on will be read again, so those records' value counts are
    subtracted first. The ledger with the new positions goes to
    ``ledger_path``, a folder that must not exist yet.
    """
    log = L.of_topics(read_table(spark, tables_dir, "message_log"), [topic]).select(*L.RECORD_KEY, "timestamp", "value")
    ledger = read_table(spark, tables_dir, "offset_ledger")
    found = log.where(F.col("timestamp") >= F.lit(since).cast("timestamp")).groupBy(*L.PARTITION_KEY)
    starts = L.group_starts(log.select(*L.RECORD_KEY), ledger, group, [topic])
    moved = starts.join(found.agg(F.min("offset").alias("_found")), L.PARTITION_KEY, "left").select(
        *L.PARTITION_KEY, F.least("start_offset", "_found").alias("next_offset"), "start_offset"
    )
    moved = materialize(spark, moved, "rewound_positions")
    O.replace_group(ledger, group, moved).write.parquet(ledger_path or work_path(spark, "offset_ledger"))
    # One row per log partition, so it is broadcast.
    again = log.join(F.broadcast(moved), L.PARTITION_KEY).where(
        (F.col("offset") >= F.col("next_offset")) & (F.col("offset") < F.col("start_offset"))
    )
    values = L.records(again).select(utf8("value").alias("value")).where(F.col("value").isNotNull())
    return count_by(values, ["value"], out="subtract")
