"""Word totals of one topic, published as messages of another for other services to follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.sequence import number_within
from tallyflow.session import materialize
from tallyflow.sources.tables import MESSAGE_LOG
from tallyflow.streaming import batches as B
from tallyflow.streaming import log_jobs, spool_jobs

COUNTS = "batch_id long, word string, count long, batch long"
#: Offsets of one publishing step start at its number times this, so later messages have larger offsets.
OFFSETS_PER_STEP = 1 << 32


def publish_totals(spark: SparkSession, stream: DataFrame, job_root: str, topic: str, partitions: int = 4) -> DataFrame:
    """Count the words of ``stream`` and publish each word's new total after every capped batch that holds it.

    The first step stores the counts of each capped batch. The second reads them as a
    stream, adds them to the totals in Spark's state store and writes the messages: the
    word as key, its total in base 10 as value. Both continue from their checkpoints,
    and a step that runs again replaces what it wrote, so no message is lost or
    sent twice. A word's messages share a partition, and their totals rise with the
    offset. Offsets have gaps between steps. Returns all messages published so far.
    """
    counts, log = f"{job_root}/counts", f"{job_root}/published"
    log_jobs.word_counts(spark, stream, job_root, echo_rows=0)
    if B.read_batches(spark, counts, MESSAGE_LOG).isEmpty():
        return spark.createDataFrame([], MESSAGE_LOG)

    def publish(totals: DataFrame, step: int) -> None:
        partition = F.pmod(F.xxhash64("word"), F.lit(partitions)).cast("int").alias("partition")
        ordered = totals.orderBy("slot", "word").select("word", "total", partition, F.monotonically_increasing_id().alias("_seq"))
        numbered = number_within(materialize(spark, ordered, "publish_stage"), ["partition"], "_seq", "offset", null_keys=False)
        messages = numbered.select(
            F.encode("word", "UTF-8").alias("key"),
            F.encode(F.col("total").cast("string"), "UTF-8").alias("value"),
            F.lit(topic).alias("topic"),
            "partition",
            (F.col("offset") + step * OFFSETS_PER_STEP).alias("offset"),
            F.current_timestamp().alias("timestamp"),
        )
        B.write_batch(messages, log, step)

    stored = spark.readStream.schema(COUNTS).parquet(counts).select("word", F.col("batch_id").alias("slot"), F.col("count").alias("n"))
    B.run_to_end(spool_jobs.totals_by_slot(stored), f"{job_root}/publish_checkpoint", publish)
    return spark.read.parquet(log).select(MESSAGE_LOG.names)
