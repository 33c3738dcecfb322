"""Records of a partitioned message log and the positions consumers keep in it.

A record is identified by (topic, partition, offset); an archive written at
least once may hold a record twice, as identical rows. Offsets rise in
arrival order within a partition and may have gaps, so positions are counted
in records, never derived from offset differences.

Consumers read each partition from a start offset in capped batches: the
n-th record read from a partition (n from 0) is in batch ``n div cap``. The
per-partition summaries used here (bounds, saved positions) have one row per
log partition, however many records the log holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import utf8
from tallyflow.operators.sequence import DEFAULT_BLOCK, max_before, number_within, running, value_before

RECORD_KEY = ["topic", "partition", "offset"]
PARTITION_KEY = ["topic", "partition"]

# 10,000 records per second and partition, over 2-second batches.
DEFAULT_BATCH_CAP = 20_000


def records(log: DataFrame) -> DataFrame:
    """Each record once: copies written by at-least-once archiving are dropped."""
    return log.dropDuplicates(RECORD_KEY)


def decoded(log: DataFrame) -> DataFrame:
    """Keys and values as text, decoded from UTF-8 without trimming."""
    return log.withColumn("key", utf8("key")).withColumn("value", utf8("value"))


def of_topics(log: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Records of the given topics (all when None); the filter reaches the scan."""
    return log if topics is None else log.where(F.col("topic").isin(list(topics)))


def bounds(log: DataFrame) -> DataFrame:
    """Per partition: ``earliest`` stored offset and ``latest`` = largest + 1."""
    return log.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("latest"),
    )


def saved_positions(ledger: DataFrame, group: str | None = None, topics: Sequence[str] | None = None) -> DataFrame:
    """One saved ``next_offset`` per (group, topic, partition): the largest when saved twice."""
    rows = ledger
    if group is not None:
        rows = rows.where(F.col("group_id") == group)
    if topics is not None:
        rows = rows.where(F.col("topic").isin(list(topics)))
    return rows.groupBy("group_id", *PARTITION_KEY).agg(F.max("next_offset").alias("next_offset"))


def reconcile(log_bounds: DataFrame, saved: DataFrame) -> DataFrame:
    """Start offset and reason for every log partition of the given bounds.

    ``saved`` holds at most one row per partition (one group). A saved position
    inside ``[earliest, latest]`` is used ('saved'); one outside falls back to
    the oldest stored record ('out_of_range'); a partition without one starts
    at the oldest record ('new'). Saved rows of partitions absent from the log
    are ignored.
    """
    joined = log_bounds.join(saved.select(*PARTITION_KEY, "next_offset"), PARTITION_KEY, "left")
    valid = (F.col("next_offset") >= F.col("earliest")) & (F.col("next_offset") <= F.col("latest"))
    return joined.select(
        *PARTITION_KEY,
        F.when(valid, F.col("next_offset")).otherwise(F.col("earliest")).alias("start_offset"),
        F.when(F.col("next_offset").isNull(), "new").when(valid, "saved").otherwise("out_of_range").alias("reason"),
        "earliest",
        "latest",
    )


def group_starts(log: DataFrame, ledger: DataFrame, group: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Start offsets of a consumer group over the topics it reads.

    Without ``topics`` the group reads the topics where it has ledger rows.
    """
    saved = saved_positions(ledger, group, topics)
    if topics is None:
        read = saved.select("topic").distinct()
        log_bounds = bounds(log.join(read, "topic", "left_semi"))
    else:
        log_bounds = bounds(of_topics(log, topics))
    return reconcile(log_bounds, saved)


def all_group_starts(log_bounds: DataFrame, ledger: DataFrame) -> DataFrame:
    """``group_id, topic, partition, start_offset`` of every group, over the topics where it has ledger rows."""
    parts = ledger.select("group_id", "topic").distinct().join(log_bounds, "topic")
    valid = F.col("next_offset").between(F.col("earliest"), F.col("latest"))
    return parts.join(saved_positions(ledger), ["group_id", *PARTITION_KEY], "left").select(
        "group_id", *PARTITION_KEY, F.when(valid, F.col("next_offset")).otherwise(F.col("earliest")).alias("start_offset")
    )


def from_starts(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's ``start_offset``; partitions without a start are left out.

    ``starts`` has one row per log partition, so it is broadcast.
    """
    return log.join(F.broadcast(starts.select(*PARTITION_KEY, "start_offset")), PARTITION_KEY).where(
        F.col("offset") >= F.col("start_offset")
    ).drop("start_offset")


def capped_batches(
    log: DataFrame,
    cap: int = DEFAULT_BATCH_CAP,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Each record once with ``n`` (position read in its partition) and ``batch_id``.

    Positions count from the first record present, so filter the log to the
    start offsets first. Numbering runs in offset blocks, so a hot partition
    is spread over many tasks.
    """
    numbered = number_within(log, PARTITION_KEY, "offset", out="n", block_size=block_size, null_keys=False)
    return numbered.withColumn("batch_id", F.expr(f"n div {int(cap)}"))


def batch_ranges(batches: DataFrame) -> DataFrame:
    """Per batch and partition: records read and the half-open offset range covered."""
    return batches.groupBy("batch_id", *PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
    )


def end_positions(batches: DataFrame) -> DataFrame:
    """Per partition: the next offset after the last record read."""
    return batches.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("next_offset"))


def count_from(
    record_keys: DataFrame,
    positions: DataFrame,
    position: str,
    out: str,
    id_cols: Sequence[str],
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add to each row of ``positions`` the records of its partition at or after ``position``.

    ``positions`` is a small table (say one row per group and partition)
    whose rows are identified by ``id_cols``, which include topic and
    partition. ``record_keys`` holds (topic, partition, offset), copies
    allowed. Records are counted per offset block once; a position adds up
    the blocks after its own and counts rows only inside the block it falls
    in, so its work does not grow with the length of the partition.
    """
    ids = list(id_cols)
    keys = record_keys.select(*RECORD_KEY).distinct().withColumn("_blk", F.expr(f"offset div {int(block_size)}"))
    per_block = keys.groupBy(*PARTITION_KEY, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    pos_keys = positions.select(*ids, F.expr(f"`{position}` div {int(block_size)}").alias("_pblk"), F.col(position).alias("_pos"))
    after = (
        pos_keys.join(per_block, PARTITION_KEY)
        .where(F.col("_blk") > F.col("_pblk"))
        .groupBy(*ids)
        .agg(F.sum("_n").alias("_after"))
    )
    inside = (
        keys.join(F.broadcast(pos_keys.withColumnRenamed("_pblk", "_blk")), [*PARTITION_KEY, "_blk"])
        .where(F.col("offset") >= F.col("_pos"))
        .groupBy(*ids)
        .agg(F.count(F.lit(1)).alias("_inside"))
    )
    return (
        positions.join(after, ids, "left")
        .join(inside, ids, "left")
        .withColumn(out, (F.coalesce("_after", F.lit(0)) + F.coalesce("_inside", F.lit(0))).cast("long"))
        .drop("_after", "_inside")
    )


def unread_at(
    records: DataFrame,
    snapshots: DataFrame,
    ids: Sequence[str],
    hour_micros: int = 3_600_000_000,
    offset_block: int = DEFAULT_BLOCK,
    time_block_micros: int = 1 << 28,
) -> DataFrame:
    """Add ``behind`` to each snapshot: records at or after its ``next_offset`` produced by its ``batch_time``.

    ``records`` holds (topic, partition, offset, timestamp), copies allowed;
    ``snapshots`` holds ``ids`` (which include topic and partition),
    ``next_offset`` and ``batch_time``. Joining every snapshot with every
    record of its partition would grow with their product. Instead let M be
    the largest timestamp up to each record in offset order; M never falls,
    so the records with M <= t are the first k(t) of the partition, and those
    at or after next_offset among them are k(t) minus the records before
    next_offset. Both counts are running counts over records and snapshots
    sorted together, scanned in blocks. What is left are late records (whose
    own time is below M) with time <= t < M; only they are joined to the
    snapshots, by hour of that interval.
    """
    ids = list(ids)
    keyed = records.select(*PARTITION_KEY, "offset", F.unix_micros("timestamp").alias("_ts"))
    scanned = max_before(keyed, PARTITION_KEY, "offset", "_ts", "_mb", block_size=offset_block, null_keys=False)
    recs = scanned.select(*PARTITION_KEY, "offset", "_ts", F.greatest("_ts", "_mb").alias("_m"))
    queries = snapshots.select(*ids, F.col("next_offset").alias("_o"), F.unix_micros("batch_time").alias("_t"))
    id_nulls = [F.lit(None).cast(snapshots.schema[c].dataType).alias(c) for c in ids if c not in PARTITION_KEY]
    id_cols = [c for c in ids if c not in PARTITION_KEY]

    def rank(record_key, query_key, out, block):
        rows = recs.select(*PARTITION_KEY, record_key.alias("_k"), F.lit(1).alias("_rec"), *id_nulls).unionByName(
            queries.select(*PARTITION_KEY, query_key.alias("_k"), F.lit(0).alias("_rec"), *id_cols)
        )
        counted = running(rows, PARTITION_KEY, "_k", "_rec", out, block_size=block, null_keys=False)
        return counted.where(F.col("_rec") == 0).select(*ids, out)

    # Records before next_offset: a snapshot sorts before a record at its own offset.
    before = rank(F.col("offset") * 2 + 1, F.col("_o") * 2, "_before", 2 * offset_block)
    # Records with M <= t: a snapshot sorts after records whose M equals its time.
    settled = rank(F.col("_m") * 2, F.col("_t") * 2 + 1, "_settled", 2 * time_block_micros)
    late = recs.where(F.col("_ts") < F.col("_m")).select(
        *PARTITION_KEY, "offset", "_ts", "_m",
        F.explode(F.sequence(F.expr(f"_ts div {hour_micros}"), F.expr(f"(_m - 1) div {hour_micros}"))).alias("_h"),
    )
    straggling = (
        queries.withColumn("_h", F.expr(f"_t div {hour_micros}"))
        .join(late, [*PARTITION_KEY, "_h"])
        .where((F.col("offset") >= F.col("_o")) & (F.col("_ts") <= F.col("_t")) & (F.col("_t") < F.col("_m")))
        .groupBy(*ids)
        .agg(F.count(F.lit(1)).alias("_late"))
    )
    return (
        snapshots.join(before, ids)
        .join(settled, ids)
        .join(straggling, ids, "left")
        .withColumn(
            "behind",
            (F.greatest(F.col("_settled") - F.col("_before"), F.lit(0)) + F.coalesce("_late", F.lit(0))).cast("long"),
        )
        .drop("_before", "_settled", "_late")
    )


# Snapshots are taken every 2 seconds at most, so a block of about 19 hours holds up to 34,000 per partition.
SNAPSHOT_BLOCK_MICROS = 1 << 36


def latest_per_key(log: DataFrame) -> DataFrame:
    """The newest record of each key in each partition; keys deleted by it and records without a key are left out.

    A null value is a deletion marker. Compacting the result again changes nothing.
    """
    newest = (
        log.where(F.col("key").isNotNull())
        .groupBy(*PARTITION_KEY, "key")
        .agg(F.max_by(F.struct("value", "offset", "timestamp"), "offset").alias("_newest"))
    )
    return newest.select(*PARTITION_KEY, "key", "_newest.*").where(F.col("value").isNotNull())


def before_starts(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Records below their partition's ``start_offset``; ``starts`` has one row per log partition."""
    first = F.broadcast(starts.select(*PARTITION_KEY, "start_offset"))
    return log.join(first, PARTITION_KEY).where(F.col("offset") < F.col("start_offset")).drop("start_offset")


def reread_ranges(history: DataFrame) -> DataFrame:
    """Offset ranges that a group read more than once, with how many ``extra`` times.

    ``history`` holds saved positions by ``batch_time``. Between two of them
    the group read from the earlier ``next_offset`` up to the later one, or
    nothing if that is not larger. Ranges ``[from_offset, until_offset)`` of
    one group and partition do not overlap.
    """
    ids = ["group_id", *PARTITION_KEY]
    saved = history.select(*ids, "next_offset", F.unix_micros("batch_time").alias("_t")).distinct()
    steps = value_before(saved, ids, "_t", "next_offset", "_from", SNAPSHOT_BLOCK_MICROS, null_keys=False)
    read = steps.where(F.col("next_offset") > F.col("_from"))
    edge = F.explode(
        F.array(
            F.struct(F.col("_from").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("next_offset").alias("at"), F.lit(-1).alias("change")),
        )
    ).alias("_edge")
    edges = read.select(*ids, edge).groupBy(*ids, F.col("_edge.at").alias("until_offset"))
    edges = edges.agg(F.sum("_edge.change").alias("_change"))
    # How often the offsets between the previous edge and this one were read.
    depth = running(edges, ids, "until_offset", "_change", "_depth", inclusive=False, null_keys=False)
    depth = depth.withColumn("_at", F.col("until_offset"))
    ranges = value_before(depth, ids, "until_offset", "_at", "from_offset", null_keys=False)
    return ranges.where(F.col("_depth") > 1).select(
        *ids, "from_offset", "until_offset", (F.col("_depth") - 1).alias("extra")
    )


def first_read_ranges(history: DataFrame) -> DataFrame:
    """Offset ranges ``[from_offset, until_offset)`` with the ``batch_time`` at which a group had first read them.

    What lies below a partition's first saved position was read at an unknown
    time and is in no range; going back and reading again changes nothing.
    """
    ids = ["group_id", *PARTITION_KEY]
    saved = history.groupBy(*ids, "batch_time").agg(F.max("next_offset").alias("until_offset"))
    saved = saved.withColumn("_t", F.unix_micros("batch_time"))
    reached = max_before(saved, ids, "_t", "until_offset", "from_offset", SNAPSHOT_BLOCK_MICROS, null_keys=False)
    return reached.where(F.col("until_offset") > F.col("from_offset")).select(*ids, "from_offset", "until_offset", "batch_time")


#: So many rows are one task's work where a job sets the number of tasks itself.
TASK_ROWS = 1 << 18


def tasks_for(rows: int) -> int:
    """The number of tasks that share ``rows`` rows: more rows have more tasks, not larger ones."""
    return rows // TASK_ROWS + 1


def within_ranges(log: DataFrame, ranges: DataFrame, block_size: int = 4096) -> DataFrame:
    """Each record, once, with every range of its partition that holds its offset.

    Both sides meet by short blocks of offsets, so a record is compared only
    with the ranges that touch its block. Copies of a record meet there too and
    one is kept.
    """
    place = [*PARTITION_KEY, "_blk"]
    blocks = F.sequence(F.expr(f"from_offset div {block_size}"), F.expr(f"(until_offset - 1) div {block_size}"))
    spread = ranges.withColumn("_blk", F.explode(blocks))
    placed = log.withColumn("_blk", F.expr(f"offset div {block_size}")).repartition(tasks_for(log.count()), *place)
    before = F.lag("offset").over(Window.partitionBy(*place).orderBy("offset"))
    once = placed.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("offset")))
    inside = (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    return once.drop("_before").join(spread, place).where(inside).drop("_blk", "from_offset", "until_offset")


def full_snapshots(history: DataFrame) -> DataFrame:
    """Every snapshot with all partitions that the group saved so far, idle ones at their last position.

    A snapshot is all rows of one group, topic and ``batch_time``. Returns one
    row for each snapshot and partition.
    """
    ids = ["group_id", *PARTITION_KEY]
    times = history.select("group_id", "topic", "batch_time").distinct()
    first = history.groupBy(*ids).agg(F.min("batch_time").alias("_first"))
    grid = first.join(times, ["group_id", "topic"]).where(F.col("batch_time") >= F.col("_first")).drop("_first")
    saved = history.groupBy(*ids, "batch_time").agg(F.max("next_offset").alias("_saved"))
    placed = grid.join(saved, [*ids, "batch_time"], "left").withColumn("_t", F.unix_micros("batch_time"))
    placed = placed.withColumn("_own", F.when(F.col("_saved").isNotNull(), F.struct("_t", "_saved")))
    carried = running(placed, ids, "_t", "_own", "_at", "max", block_size=SNAPSHOT_BLOCK_MICROS, null_keys=False)
    return carried.select(*ids, "batch_time", F.col("_at._saved").alias("next_offset"))
