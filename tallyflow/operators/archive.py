"""A message log stored in blocks of offsets, so that a consumer opens only the files it still needs.

Each folder holds the records of one log partition whose offsets fall in one
block. A summary beside them has one row per block, from which positions and
counts are read without opening the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.operators.log import PARTITION_KEY, from_starts
from tallyflow.sources.tables import MESSAGE_LOG

BLOCK_OFFSETS = 1_000_000
BLOCK_KEY = [*PARTITION_KEY, "offset_block"]
STORED = T.StructType([*MESSAGE_LOG.fields, T.StructField("offset_block", T.LongType())])
SUMMARY = "topic string, partition int, offset_block long, first_offset long, until_offset long, records long"


def write_archive(log: DataFrame, path: str, block_offsets: int = BLOCK_OFFSETS) -> None:
    """Write each record of ``log`` once into a new archive at ``path``.

    One shuffle by block serves both dropping copies and writing, and spreads
    a hot log partition over as many tasks as it has blocks.
    """
    spark = log.sparkSession
    blocks = log.withColumn("offset_block", F.expr(f"offset div {int(block_offsets)}")).repartition(*BLOCK_KEY)
    once = blocks.dropDuplicates([*BLOCK_KEY, "offset"]).sortWithinPartitions(*BLOCK_KEY, "offset")
    once.write.partitionBy(*BLOCK_KEY).parquet(f"{path}/records")
    summary = _stored(spark, path).groupBy(*BLOCK_KEY).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    summary.write.parquet(f"{path}/blocks")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(f"{path}/records")


def archived_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per block: its log partition, the offsets it spans and its number of records."""
    return spark.read.schema(SUMMARY).parquet(f"{path}/blocks")


def archived_bounds(spark: SparkSession, path: str) -> DataFrame:
    """Per log partition, the oldest stored offset and the one after the newest."""
    return archived_blocks(spark, path).groupBy(*PARTITION_KEY).agg(
        F.min("first_offset").alias("earliest"), F.max("until_offset").alias("latest")
    )


def read_archive(spark: SparkSession, path: str, starts: DataFrame | None = None) -> DataFrame:
    """The archived records, from each log partition's ``start_offset`` on if ``starts`` are given.

    The first block needed of each log partition becomes a filter on folders,
    so earlier blocks and partitions without a start are never opened.
    """
    log = _stored(spark, path)
    if starts is None:
        return log.drop("offset_block")
    unread = archived_blocks(spark, path).join(starts.select(*PARTITION_KEY, "start_offset"), PARTITION_KEY)
    first = (
        unread.where(F.col("until_offset") > F.col("start_offset"))
        .groupBy(*PARTITION_KEY, "start_offset")
        .agg(F.min("offset_block").alias("block"))
        .collect()  # one row per log partition
    )
    if not first:
        return log.where(F.lit(False)).drop("offset_block")
    first_block = F.create_map(*(F.lit(x) for row in first for x in (f"{row.partition} {row.topic}", row.block)))
    needed = log.where(F.col("offset_block") >= first_block[F.concat(F.col("partition").cast("string"), F.lit(" "), "topic")])
    positions = spark.createDataFrame(
        [(row.topic, row.partition, row.start_offset) for row in first], "topic string, partition int, start_offset long"
    )
    return from_starts(needed, positions).select(*MESSAGE_LOG.names)
