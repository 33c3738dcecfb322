"""Streaming jobs over lines of files dropped into a spool.

Lines arrive as files; a line's arrival batch is the 2-second slot of its
``received_at``. A micro-batch may hold several slots (after a pause, or when
a backlog is read at once), so every job here computes per slot inside the
micro-batch and carries totals from batch to batch, and its result does not
depend on where the micro-batches were cut.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyflow.functions.shipping import ship_by_value
from tallyflow.operators.words import count_by, explode_words, top_per_group, with_batch_start
from tallyflow.streaming import batches as B
from tallyflow.streaming.counters import apply_increments

ship_by_value(__name__)

#: Groups of words whose totals are stored together.
WORD_GROUPS = 1_024

RUNNING_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("total", T.LongType()),
])

COUNTS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def ingest_lines(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append every line of newly arrived files to a line table, once.

    The file source remembers in the checkpoint which files it has read, so a
    restart reads only files that arrived since; a file dropped again under a
    new name is new input. The file sink commits each batch exactly once.
    """
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _slot_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.groupby(["word", "slot"], as_index=False).agg(n=("slot", "size"))


def _add_slots(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    totals = dict(zip(*state.get, strict=True)) if state.exists else {}
    counts = Counter()
    for frame in frames:
        for word, slot, n in zip(*(frame[name].tolist() for name in ("word", "slot", "n")), strict=True):
            counts[word, slot] += n
    rows = []
    for (word, slot), n in sorted(counts.items()):
        totals[word] = totals.get(word, 0) + n
        rows.append((slot, word, totals[word]))
    state.update((list(totals), list(totals.values())))
    yield pd.DataFrame(rows, columns=["slot", "word", "total"])


def totals_by_slot(counts: DataFrame, groups: int = WORD_GROUPS) -> DataFrame:
    """``slot, word, total`` from a stream of ``word, slot, n``: each word's sum up to and with the slot.

    The sums are kept in Spark's state store, in ``groups`` of words by their hash.
    """
    return (
        counts.withColumn("group", F.pmod(F.xxhash64("word"), F.lit(groups)))
        .groupBy("group")
        .applyInPandasWithState(
            _add_slots,
            "slot long, word string, total long",
            "words array<string>, totals array<long>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def running_word_totals(
    spark: SparkSession, stream: DataFrame, job_root: str, echo_rows: int = 10, groups: int = WORD_GROUPS
) -> DataFrame:
    """Per arrival slot and word seen in it, the word's total since the start.

    Spark's state store keeps every word's total and is checkpointed with the
    query. Words are stored in ``groups`` by their hash, so that Python is called
    once for several words; a micro-batch reads and changes only the groups of its
    own words. ``groups`` belongs to the checkpoint: choose it at the first start,
    so that a group holds some dozens of words. A micro-batch
    may hold several slots, which are added in order. Words are counted per slot
    before they meet, so a common word is a few rows. Rows are stored under their
    micro-batch's id, so a replayed batch replaces its earlier rows, and the first
    ``echo_rows`` of each slot are printed. Returns the rows of all batches so far.
    """
    out_root = f"{job_root}/out"
    slot = F.unix_micros("batch_start").alias("slot")
    words = explode_words(with_batch_start(stream), keep=["batch_start"]).select("word", slot)
    counts = words.mapInPandas(_slot_counts, "word string, slot long, n long")
    totals = totals_by_slot(counts, groups).select(F.timestamp_micros("slot").alias("batch_start"), "word", "total")

    def handle(batch: DataFrame, batch_id: int) -> None:
        B.write_batch(batch, out_root, batch_id)
        if echo_rows:
            written = spark.read.parquet(B.batch_path(out_root, batch_id))
            B.echo(top_per_group(written, ["batch_start"], [F.col("word")], echo_rows, rank=None), ["batch_start", "word"])

    B.run_to_end(totals, f"{job_root}/checkpoint", handle)
    # A slot whose files arrived in two micro-batches has a row from each; the
    # later one, with the larger total, is the slot's total.
    return B.read_batches(spark, out_root, RUNNING_SCHEMA).groupBy("batch_start", "word").agg(F.max("total").alias("total"))


def batch_previews(spark: SparkSession, stream: DataFrame, job_root: str, rows: int = 10, echo: bool = True) -> DataFrame:
    """Per arrival batch, its first ``rows`` words in byte order with their counts.

    Every micro-batch stores its counts per slot and word and prints the
    preview of the slots it holds; a slot split over micro-batches is summed
    when read, and the preview is taken after.
    """
    out_root = f"{job_root}/counts"
    schema = T.StructType([
        T.StructField("batch_start", T.TimestampType()), T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ])

    def preview(counts: DataFrame) -> DataFrame:
        return top_per_group(counts, ["batch_start"], [F.col("word")], rows, rank=None).select("batch_start", "word", "count")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = count_by(explode_words(with_batch_start(batch), keep=["batch_start"]), ["batch_start", "word"])
        B.write_batch(counts, out_root, batch_id)
        if echo:
            B.echo(preview(spark.read.parquet(B.batch_path(out_root, batch_id))), ["batch_start", "word"])

    B.run_to_end(stream, f"{job_root}/checkpoint", handle)
    stored = B.read_batches(spark, out_root, schema).groupBy("batch_start", "word").agg(
        F.sum("count").cast("long").alias("count")
    )
    return preview(stored)


def _print_lines(rows) -> None:
    for row in rows:
        print(row.value)


def add_words_to_table(
    spark: SparkSession, stream: DataFrame, totals: DataFrame, job_root: str, echo_lines: bool = True
) -> DataFrame:
    """The word-total table after adding every micro-batch's word counts.

    Each micro-batch stores its counts under its batch id (a replay replaces
    them); the merged table is the stored totals, repeated words merged, plus
    all stored counts. It is written anew at the end of each run. A word keeps a null total only if all its stored
    totals are null and it never occurs.
    """
    out_root = f"{job_root}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if echo_lines:
            batch.select("value").foreachPartition(_print_lines)
        B.write_batch(count_by(explode_words(batch), ["word"]), out_root, batch_id)

    B.run_to_end(stream, f"{job_root}/checkpoint", handle)
    added = B.read_batches(spark, out_root, COUNTS_SCHEMA).groupBy("word").agg(F.sum("count").alias("_added"))
    stored = totals.groupBy("word").agg(F.sum("total").alias("_stored"))
    merged = stored.join(added, "word", "full_outer")
    total = F.when(F.col("_stored").isNull() & F.col("_added").isNull(), F.lit(None)).otherwise(
        F.coalesce("_stored", F.lit(0)) + F.coalesce("_added", F.lit(0))
    )
    table = merged.select("word", total.cast("long").alias("total"))
    return B.stored_table(spark, table, f"{job_root}/word_totals", out_root)


def add_words_to_hash(
    spark: SparkSession, stream: DataFrame, fields: DataFrame, job_root: str
) -> tuple[DataFrame, DataFrame]:
    """A hash's fields (``field, value``) after adding every micro-batch's word counts.

    The fields are written anew at the end of each run. Returns ``(totals, rejected)`` as :func:`apply_increments` does, keyed by field.
    """
    out_root = f"{job_root}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        B.write_batch(count_by(explode_words(batch), ["word"]), out_root, batch_id)

    B.run_to_end(stream, f"{job_root}/checkpoint", handle)
    incs = B.read_batches(spark, out_root, COUNTS_SCHEMA).select(F.col("word").alias("field"), F.col("count").alias("inc"))
    totals, rejected = apply_increments(fields, incs, "field")
    return B.stored_table(spark, totals, f"{job_root}/fields", out_root), rejected
