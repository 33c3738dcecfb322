"""Streaming jobs over a partitioned message log, with progress kept as tables.

A consumer reads each partition from a start offset, and the n-th record it
reads from a partition lands in capped batch ``n div cap``. A micro-batch of
the stream holds a contiguous run of offsets per partition (a Kafka source
with ``maxOffsetsPerTrigger``, or an archive read in offset order); the
progress table carries, per partition, how many records were read and the
next offset, so capped batches continue across micro-batches and records
already read are skipped. Files may arrive out of order: a record below the
next offset counts if it lies in none of the ranges of offsets read so far. Every write is keyed by the micro-batch id,
so a replayed micro-batch replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.shipping import ship_by_value
from tallyflow.functions.text import utf8
from tallyflow.operators import log as L
from tallyflow.operators.ranges import RANGE_SCHEMA, offset_ranges_of, outside_ranges, unread_records
from tallyflow.operators.words import count_by, explode_words, top_per_group
from tallyflow.streaming import batches as B
from tallyflow.streaming.counters import apply_increments

ship_by_value(__name__)

PROGRESS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("records_read", T.LongType()),
    T.StructField("next_offset", T.LongType()),
])

def kafka_stream(spark: SparkSession, servers: str, topics: Sequence[str], starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The same records from a live Kafka cluster (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def unread(batch: DataFrame, progress: DataFrame, starts: DataFrame | None, read: DataFrame) -> DataFrame:
    """The records of one micro-batch that no earlier one read, from each partition's start on.

    Records from a partition's next offset on are new. Only those below it are
    looked up in ``read``, the ranges of offsets read so far.
    """
    reached = progress.select(*L.PARTITION_KEY, F.col("next_offset").alias("_next"))
    placed = batch.join(F.broadcast(reached), L.PARTITION_KEY, "left")
    ahead = placed.where(F.col("_next").isNull() | (F.col("offset") >= F.col("_next"))).drop("_next")
    behind = placed.where(F.col("offset") < F.col("_next")).drop("_next")
    if starts is not None:
        first = F.broadcast(starts.select(*L.PARTITION_KEY, "start_offset"))
        from_start = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
        behind = behind.join(first, L.PARTITION_KEY, "left").where(from_start).drop("start_offset")
    return ahead.unionByName(outside_ranges(behind, read).select(ahead.columns))


def read_ranges(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The ranges of offsets that the micro-batches before ``batch_id`` read."""
    return B.read_batches(spark, root, RANGE_SCHEMA).where(F.col("batch") < batch_id).drop("batch")


def number_batch(records: DataFrame, progress: DataFrame, cap: int) -> DataFrame:
    """Unread records of one micro-batch with ``batch_id``, each once.

    They are numbered in offset order, continuing from the records already
    read in their partition.
    """
    prior = F.broadcast(progress.select(*L.PARTITION_KEY, "records_read"))
    numbered = L.capped_batches(records.join(prior, L.PARTITION_KEY, "left"), cap=1)
    return numbered.withColumn("batch_id", F.expr(f"(coalesce(records_read, 0) + n) div {int(cap)}")).drop(
        "records_read"
    )


def advance(progress: DataFrame, records: DataFrame) -> DataFrame:
    """The progress table after reading ``records``: records read and next offset per partition."""
    moved = records.groupBy(*L.PARTITION_KEY).agg(F.count(F.lit(1)).alias("_read"), (F.max("offset") + 1).alias("_next"))
    return progress.join(moved, L.PARTITION_KEY, "full_outer").select(
        *L.PARTITION_KEY,
        (F.coalesce("records_read", F.lit(0)) + F.coalesce("_read", F.lit(0))).alias("records_read"),
        F.greatest("_next", "next_offset").alias("next_offset"),
    )


def capped_stream(
    spark: SparkSession,
    stream: DataFrame,
    job_root: str,
    handle_records,
    cap: int = L.DEFAULT_BATCH_CAP,
    starts: DataFrame | None = None,
    columns: Sequence[str] = ("value",),
) -> None:
    """Run ``handle_records(records, micro_batch_id)`` with capped batch ids on every non-empty micro-batch.

    ``starts`` (topic, partition, start_offset) seeds the progress table of a
    fresh run; partitions without a start are read from their oldest record.
    Handlers get each record's place in the log and the given ``columns``.
    The progress table is written after the handler, so a micro-batch whose
    handler fails is read again from the same positions.
    """
    progress_root, read_root = f"{job_root}/progress", f"{job_root}/read"
    if starts is not None:
        starts = B.materialize_once(spark, starts, f"{job_root}/starts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        progress = B.read_version(spark, progress_root, batch_id - 1, PROGRESS_SCHEMA)
        if batch_id == 0 and starts is not None:
            progress = starts.select(
                *L.PARTITION_KEY, F.lit(0).cast("long").alias("records_read"), F.col("start_offset").alias("next_offset")
            )
        if batch.isEmpty():
            # No records: the batch action is skipped and the positions carry over.
            B.write_version(progress, progress_root, batch_id)
            return
        stage = B.batch_path(f"{job_root}/records", batch_id)
        fresh = batch.select(*L.RECORD_KEY, *columns)
        if batch_id > 0 or starts is not None:
            fresh = unread(fresh, progress, starts, read_ranges(spark, read_root, batch_id))
        number_batch(fresh, progress, cap).write.mode("overwrite").parquet(stage)
        records = spark.read.parquet(stage)
        handle_records(records, batch_id)
        B.write_batch(offset_ranges_of(records), read_root, batch_id)
        B.write_version(advance(progress, records), progress_root, batch_id)

    B.run_to_end(stream, f"{job_root}/checkpoint", handle)


def values(records: DataFrame) -> DataFrame:
    return records.withColumn("value", utf8("value")).where(F.col("value").isNotNull())


def batch_sizes(spark: SparkSession, stream: DataFrame, job_root: str, starts: DataFrame | None = None,
                saved_offsets_root: str | None = None) -> DataFrame:
    """Records per capped batch; with ``saved_offsets_root`` the offsets that each capped batch reached are saved."""
    out = f"{job_root}/sizes"

    def handle(records: DataFrame, batch_id: int) -> None:
        B.write_batch(count_by(records, ["batch_id"], out="records"), out, batch_id)
        if saved_offsets_root:
            ends = records.groupBy("batch_id", *L.PARTITION_KEY).agg((F.max("offset") + 1).alias("next_offset"))
            B.write_batch(ends, saved_offsets_root, batch_id)

    capped_stream(spark, stream, job_root, handle, starts=starts, columns=())
    schema = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("records", T.LongType())])
    return B.read_batches(spark, out, schema).groupBy("batch_id").agg(F.sum("records").cast("long").alias("records"))


def word_counts(spark: SparkSession, stream: DataFrame, job_root: str, echo_rows: int = 10) -> DataFrame:
    """Words of message values counted per capped batch, each batch's first rows printed.

    Each micro-batch stores its counts per capped batch under its own id; a
    capped batch that spans two micro-batches is summed when read.
    """
    out = f"{job_root}/counts"

    def handle(records: DataFrame, batch_id: int) -> None:
        counts = count_by(explode_words(values(records), keep=["batch_id"]), ["batch_id", "word"])
        B.write_batch(counts, out, batch_id)
        if echo_rows:
            written = spark.read.parquet(B.batch_path(out, batch_id))
            B.echo(top_per_group(written, ["batch_id"], [F.col("word")], echo_rows, rank=None), ["batch_id", "word"])

    capped_stream(spark, stream, job_root, handle)
    schema = T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("word", T.StringType()), T.StructField("count", T.LongType()),
    ])
    return B.read_batches(spark, out, schema).groupBy("batch_id", "word").agg(F.sum("count").cast("long").alias("count"))


COMMIT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
])


def commit_counts_with_offsets(spark: SparkSession, stream: DataFrame, job_root: str, starts: DataFrame) -> DataFrame:
    """Store each capped batch's value counts and end offsets in one commit; return all commits.

    Counts and offsets are one table written in one job: both appear together or
    not at all. Batches are committed one after another, so a stop between two
    leaves a commit for each finished one. A batch that is committed already is
    skipped when it is delivered again, so totals and offsets do not change. A
    failing write fails the micro-batch. A capped batch whose records arrive in
    two micro-batches has a commit for each.
    """
    commits = f"{job_root}/commits"

    def handle(records: DataFrame, batch_id: int) -> None:
        for number in sorted(row[0] for row in records.select("batch_id").distinct().collect()):
            target = f"{B.batch_path(commits, batch_id)}/capped={number}"
            if not B.is_complete(spark, target):
                commit(records.where(F.col("batch_id") == number), target)

    def commit(records: DataFrame, target: str) -> None:
        counts = count_by(values(records), ["batch_id", "value"]).select(
            F.lit("count").alias("kind"), "batch_id", "value", "count",
            F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("next_offset"),
        )
        ends = L.end_positions(records).select(
            F.lit("offset").alias("kind"), F.lit(None).cast("long").alias("batch_id"),
            F.lit(None).cast("string").alias("value"), F.lit(None).cast("long").alias("count"),
            "topic", "partition", "next_offset",
        )
        counts.unionByName(ends).coalesce(1).write.mode("overwrite").parquet(target)

    capped_stream(spark, stream, job_root, handle, starts=starts)
    return B.read_batches(spark, commits, COMMIT_SCHEMA)


def add_values_to_counters(spark: SparkSession, stream: DataFrame, current: DataFrame, key: str, job_root: str,
                           progress_root: str | None = None):
    """Counters (``key, value``) after adding every micro-batch's value counts.

    Each micro-batch's counts are stored under its id before its progress
    is; the counters are written anew at the end of each run. Returns ``(totals,
    rejected)`` as :func:`apply_increments` does.
    """
    out = f"{job_root}/counts"

    def handle(records: DataFrame, batch_id: int) -> None:
        B.write_batch(count_by(values(records), ["value"]), out, batch_id)

    capped_stream(spark, stream, job_root, handle)
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])
    incs = B.read_batches(spark, out, schema).select(F.col("value").alias(key), F.col("count").alias("inc"))
    totals, rejected = apply_increments(current, incs, key)
    return B.stored_table(spark, totals, f"{job_root}/counters", out), rejected


DECODED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])


def decoded_topics(spark: SparkSession, stream: DataFrame, topics: Sequence[str], job_root: str) -> DataFrame:
    """Records of chosen topics with keys and values as text, each record once, appended to a table.

    Which records were read is kept as ranges of offsets, one for each gap and batch.
    """
    table, read_root = f"{job_root}/records", f"{job_root}/read"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(L.RECORD_KEY)
        if batch_id > 0:
            fresh = unread_records(fresh, read_ranges(spark, read_root, batch_id))
        text = {"key": utf8("key"), "value": utf8("value")}
        B.write_batch(fresh.withColumns(text).select(DECODED_SCHEMA.names), table, batch_id)
        B.write_batch(offset_ranges_of(batch), read_root, batch_id)

    B.run_to_end(stream.where(F.col("topic").isin(list(topics))), f"{job_root}/checkpoint", handle)
    return B.read_batches(spark, table, DECODED_SCHEMA).select(DECODED_SCHEMA.names)


def event_time_windows(spark: SparkSession, stream: DataFrame, job_root: str, window: str = "10 minutes",
                       watermark: str = "1 minute") -> DataFrame:
    """Records and null values per topic and event-time window, as a complete view.

    The aggregate runs in complete mode: every record counts in its window
    however late it arrives, and each micro-batch replaces the stored view.
    Copies of a record are dropped by its (topic, partition, offset).
    """
    out = f"{job_root}/view"
    counted = (
        stream.select(*L.RECORD_KEY, "timestamp", F.col("value").isNull().alias("_null_value"))
        .dropDuplicates(L.RECORD_KEY)
        .withWatermark("timestamp", watermark)
        .groupBy("topic", F.window("timestamp", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("_null_value"), 1)).alias("null_values"))
        .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "null_values")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        counted.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{job_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)
