"""Publishing rows as messages of a partitioned log.

With a Kafka cluster the rows go through Spark's Kafka sink, acknowledged by
each partition's leader (``acks=1``). Without one, the log is an archive
table with Kafka's record columns: the archive assigns each message a
partition and the next free offset of that partition, as a broker would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.sequence import number_within
from tallyflow.session import materialize


def to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write ``key, value`` rows to a Kafka topic, acknowledged by the partition leader."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "1")
        .option("topic", topic)
        .save()
    )


def to_archive(
    spark: SparkSession,
    messages: DataFrame,
    topic: str,
    log_path: str,
    partitions: int = 4,
    spread: Column | None = None,
) -> DataFrame:
    """Append ``key, value`` rows to an archived log as records of ``topic``; returns them.

    Messages without a key are spread over ``partitions`` by a hash of
    ``spread`` (default: the value); keyed ones go by a hash of the key. Each
    row is staged once with a unique id, so a retried task cannot publish a
    row twice or give it two offsets; offsets then follow the staging order
    in each partition, numbered in blocks so no partition needs one task.
    """
    by = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64(spread if spread is not None else F.col("value")))
    staged = materialize(
        spark,
        messages.select("key", "value").withColumn("partition", F.pmod(by, F.lit(partitions)).cast("int"))
        .withColumn("_seq", F.monotonically_increasing_id()),
        "publish_stage",
    )
    numbered = number_within(staged, ["partition"], "_seq", out="offset")
    records = numbered.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
    )
    records.write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path).where(F.col("topic") == topic)
