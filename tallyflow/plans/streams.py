"""Streaming jobs over the spool and the message log, run over what is there now.

Each function starts a Structured Streaming query on the table folder (new
files are new input), runs it until everything present is processed, and
returns the job's stored result as a DataFrame. Checkpoints, state and
results live in a fresh folder under the session's checkpoint folder, one per
query run.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.shipping import ship_by_value
from tallyflow.functions.text import utf8
from tallyflow.operators import log as L
from tallyflow.operators import offsets as O
from tallyflow.operators.words import explode_words
from tallyflow.session import job_path, work_path
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.streaming import batches as B
from tallyflow.streaming import log_jobs, published_totals, sliding, spool_jobs, text_sources, user_code
from tallyflow.streaming.counters import hash_fields, string_keys
from tallyflow.streaming.publish import to_archive

ship_by_value(__name__)


def _lines(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, tables_dir, "line_feed", max_files)


def _log(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None) -> DataFrame:
    stream = stream_table(spark, tables_dir, "message_log")
    return stream if topics is None else stream.where(F.col("topic").isin(list(topics)))


# Spooled lines.

def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of spooled files appended once each to a line table with a fixed schema."""
    job = work_path(spark, "read_lines")
    spool_jobs.ingest_lines(_lines(spark, tables_dir), f"{job}/lines", f"{job}/checkpoint")
    return spark.read.parquet(f"{job}/lines").select("file_name", "line_no", "received_at", "value")


def socket_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival batch, the running totals of the words seen in it."""
    return spool_jobs.running_word_totals(spark, _lines(spark, tables_dir), work_path(spark, "running_count"))


def live_sliding_word_count(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Each word's count in ten-minute windows sliding every two seconds, kept by a stream.

    Under a ``name`` the job goes on where its last start ended, and reads new lines only.
    """
    job = job_path(spark, name) if name else work_path(spark, "sliding_count")
    sliding.run_sliding_counts(_lines(spark, tables_dir), job)
    return sliding.sliding_windows(spark, job)


def all_source_word_totals(
    spark: SparkSession, tables_dir: str, sources: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Every word's occurrences in spooled lines, in messages and in both, counted as one stream.

    ``sources`` may name other streams, as ``spool`` or ``log``; one alone gives its own counts.
    """
    if sources is None:
        messages = _log(spark, tables_dir, ["wordfeed"]).withColumn("value", utf8("value"))
        sources = {"spool": _lines(spark, tables_dir), "log": messages}
    job = work_path(spark, "source_words")
    text_sources.count_sources(spark, sources, job)
    return text_sources.source_totals(spark, job, {"spool": "spool_count", "log": "log_count"})


def preview_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable preview of each arrival batch, printed as batches arrive: first ten words by bytes, with counts."""
    return spool_jobs.batch_previews(spark, _lines(spark, tables_dir), work_path(spark, "previews"))


def socket_words_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-total table after adding every batch's word counts."""
    totals = read_table(spark, tables_dir, "word_totals")
    return spool_jobs.add_words_to_table(spark, _lines(spark, tables_dir), totals, work_path(spark, "words_to_table"))


def socket_words_to_hash(spark: SparkSession, tables_dir: str, hash_key: str = "wordcount") -> DataFrame:
    """Fields of the word-count hash after adding every batch's counts; rejected increments are written."""
    job = work_path(spark, "words_to_hash")
    fields = hash_fields(read_table(spark, tables_dir, "kv_snapshot"), hash_key)
    totals, rejected = spool_jobs.add_words_to_hash(spark, _lines(spark, tables_dir), fields, job)
    rejected.write.parquet(f"{job}/rejected")
    return totals.select("field", "total")


def fold_state_custom(spark: SparkSession, tables_dir: str, fold=user_code.sum_fold, merge=operator.add) -> DataFrame:
    """Per micro-batch, each word's state after folding its new occurrences with ``fold``.

    ``merge`` joins states folded apart; None is for folds that need all values in one place.
    """
    job = work_path(spark, "fold_state")
    words = explode_words(_lines(spark, tables_dir)).withColumn("one", F.lit(1))
    folded = user_code.fold_by_key(words, "word", "one", fold, merge)
    out = f"{job}/out"

    def handle(batch: DataFrame, batch_id: int) -> None:
        B.write_batch(batch, out, batch_id)

    query = (
        folded.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", f"{job}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(out).select("batch", "word", "state")


_PARTITION_ROWS = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def _count_partition(frames: Iterator[pd.DataFrame], batch_id: int) -> Iterator[pd.DataFrame]:
    yield pd.DataFrame({"batch": [batch_id], "rows": [sum(len(f) for f in frames)]})


def for_each_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User code run per micro-batch and per partition of the spool and log streams.

    The batch hook records each micro-batch's row count; the partition hook
    counts the rows of its partition. Returns ``source, batch, level, rows``
    (level 'batch' or 'partition'); per batch, the partition rows add up to
    the batch rows.
    """
    job = work_path(spark, "for_each_batch")
    parts = []
    for source, stream in (("line_feed", _lines(spark, tables_dir)), ("message_log", _log(spark, tables_dir))):
        root = f"{job}/{source}"

        def on_batch(batch: DataFrame, batch_id: int, root=root) -> None:
            B.write_batch(batch.agg(F.count(F.lit(1)).alias("rows")), f"{root}/batches", batch_id)

        def sink(rows: DataFrame, batch_id: int, root=root) -> None:
            B.write_batch(rows.select("rows"), f"{root}/partitions", batch_id)

        user_code.for_each_batch(stream, f"{root}/checkpoint", on_batch, _count_partition, _PARTITION_ROWS, sink)
        for level, folder in (("batch", "batches"), ("partition", "partitions")):
            parts.append(
                spark.read.parquet(f"{root}/{folder}").select(F.lit(source).alias("source"), "batch", F.lit(level).alias("level"), "rows")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_messages(spark: SparkSession, tables_dir: str, topic: str = "spool_lines") -> DataFrame:
    """Spooled non-empty lines published as keyless messages of a topic, read back from the log."""
    lines = read_table(spark, tables_dir, "line_feed").where(F.col("value") != "")
    messages = lines.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))
    log_path = work_path(spark, "published_log")
    back = to_archive(spark, messages, topic, log_path)
    return back.select("topic", "partition", "offset", "key", "value")


# The message log.

def publish_word_totals(
    spark: SparkSession, tables_dir: str, topic: str = "wordfeed", target: str = "word_totals", name: str | None = None
) -> DataFrame:
    """The words of one topic counted batch by batch, every new total published as a message of another topic.

    Under a ``name`` the job goes on where its last start ended.
    """
    job = job_path(spark, name) if name else work_path(spark, "published_totals")
    messages = published_totals.publish_totals(spark, _log(spark, tables_dir, [topic]), job, target)
    return messages.select("partition", "offset", "key", "value")


def read_topics(spark: SparkSession, tables_dir: str, topics: Sequence[str] = ("letters", "seq_ids")) -> DataFrame:
    """Records of chosen topics, keys and values decoded, each once, written to a table."""
    out = log_jobs.decoded_topics(spark, _log(spark, tables_dir), topics, work_path(spark, "read_topics"))
    return out.select("topic", "partition", "offset", "key", "value", "timestamp")


def event_time_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and null values per topic in 10-minute event-time windows, over the log as a stream."""
    return log_jobs.event_time_windows(spark, _log(spark, tables_dir), work_path(spark, "event_windows"))


def multi_topic_word_count(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] = ("wordfeed", "digits")
) -> DataFrame:
    """Words of messages from several subscribed topics, counted per capped batch, first rows printed."""
    return log_jobs.word_counts(spark, _log(spark, tables_dir, topics), work_path(spark, "multi_topic_words"))


def batch_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in each non-empty capped batch of the whole log, read as a stream; empty batches are skipped."""
    return log_jobs.batch_sizes(spark, _log(spark, tables_dir), work_path(spark, "record_counts"))


def checkpointed_topic_batch_sizes(
    spark: SparkSession, tables_dir: str, topic: str = "notices", name: str | None = None
) -> DataFrame:
    """Records per capped batch of a topic stream.

    Under a ``name`` the job continues from the checkpoint of its last start, or
    begins afresh if there is none; without one it always begins afresh.
    """
    job = job_path(spark, name) if name else work_path(spark, "batch_sizes")
    return log_jobs.batch_sizes(spark, _log(spark, tables_dir, [topic]), job)


def topic_batch_sizes_with_offset_tree(
    spark: SparkSession, tables_dir: str, group: str = "tally-audit", topics: Sequence[str] = ("letters", "notices")
) -> DataFrame:
    """Record counts of the capped batches of a group resumed from saved offsets; offsets saved after every batch."""
    job = work_path(spark, "batch_sizes_saved")
    ledger = read_table(spark, tables_dir, "offset_ledger")
    saved = L.saved_positions(ledger, group, topics)
    has_saved = not saved.isEmpty()
    log = L.of_topics(read_table(spark, tables_dir, "message_log"), topics).select(*L.RECORD_KEY)
    starts = L.reconcile(L.bounds(log), saved) if has_saved else None
    return log_jobs.batch_sizes(
        spark, _log(spark, tables_dir, topics), job, starts=starts, saved_offsets_root=f"{job}/saved_offsets"
    )


def _resumed(spark: SparkSession, tables_dir: str, group: str, topic: str):
    log = L.of_topics(read_table(spark, tables_dir, "message_log"), [topic]).select(*L.RECORD_KEY)
    ledger = read_table(spark, tables_dir, "offset_ledger")
    return ledger, L.group_starts(log, ledger, group, [topic])


def commit_batch_idempotent(spark: SparkSession, tables_dir: str, group: str = "tally-main", topic: str = "letters") -> DataFrame:
    """Totals per value over all committed batches; a batch delivered twice counts once."""
    _, starts = _resumed(spark, tables_dir, group, topic)
    commits = log_jobs.commit_counts_with_offsets(
        spark, _log(spark, tables_dir, [topic]), work_path(spark, "commit_batch"), starts
    )
    return (
        commits.where(F.col("kind") == "count")
        .groupBy("value")
        .agg(F.sum("count").cast("long").alias("total"))
    )


def topic_count_with_offset_ledger(spark: SparkSession, tables_dir: str, group: str = "tally-main", topic: str = "letters") -> DataFrame:
    """Value counts per capped batch stored with their offsets; the ledger is updated and written."""
    job = work_path(spark, "count_with_ledger")
    ledger, starts = _resumed(spark, tables_dir, group, topic)
    commits = log_jobs.commit_counts_with_offsets(spark, _log(spark, tables_dir, [topic]), job, starts)
    reached = commits.where(F.col("kind") == "offset").groupBy(*L.PARTITION_KEY).agg(F.max("next_offset").alias("next_offset"))
    O.replace_group(ledger, group, reached).write.parquet(f"{job}/ledger")
    return (
        commits.where(F.col("kind") == "count")
        .groupBy("batch_id", "value")
        .agg(F.sum("count").cast("long").alias("count"))
    )


def topic_values_to_counters(spark: SparkSession, tables_dir: str, topic: str = "letters") -> DataFrame:
    """String counters after adding each batch's value counts; rejected increments are written."""
    job = work_path(spark, "values_to_counters")
    current = string_keys(read_table(spark, tables_dir, "kv_snapshot"))
    totals, rejected = log_jobs.add_values_to_counters(spark, _log(spark, tables_dir, [topic]), current, "key", job)
    rejected.write.parquet(f"{job}/rejected")
    return totals.select("key", "total")


def topic_values_to_hash(spark: SparkSession, tables_dir: str, topic: str = "letter_codes", hash_key: str = "keys") -> DataFrame:
    """Fields of a hash after adding each batch's value counts, progress saved after each write."""
    job = work_path(spark, "values_to_hash")
    fields = hash_fields(read_table(spark, tables_dir, "kv_snapshot"), hash_key)
    totals, rejected = log_jobs.add_values_to_counters(spark, _log(spark, tables_dir, [topic]), fields, "field", job)
    rejected.write.parquet(f"{job}/rejected")
    return totals.select("field", "total")
