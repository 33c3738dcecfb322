"""One word count over any number of text streams, with each stream's part of every total.

A source is any stream with a text column ``value``: lines of a spool, messages
of a topic, or whatever else Spark can read. A source that also has ``topic,
partition, offset`` is a message log, whose records may be delivered more than
once and count once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.operators.log import RECORD_KEY
from tallyflow.operators.ranges import RANGE_SCHEMA, offset_ranges_of, unread_records
from tallyflow.operators.words import count_by, explode_words
from tallyflow.streaming import batches as B

COUNTS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])


def merged_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """All sources as one stream of ``source, value, topic, partition, offset``.

    They are joined in the order of their names, so a checkpoint fits whatever
    order they are given in.
    """
    streams = []
    for name in sorted(sources):
        stream = sources[name]
        if "offset" in stream.columns:
            # Two logs may have topics of the same name.
            place = [F.concat(F.lit(f"{name}/"), "topic").alias("topic"), "partition", "offset"]
        else:
            place = [F.lit(None).cast(kind).alias(key) for key, kind in zip(RECORD_KEY, ("string", "int", "long"), strict=True)]
        streams.append(stream.select(F.lit(name).alias("source"), "value", *place))
    return reduce(DataFrame.unionByName, streams)


def count_sources(
    spark: SparkSession, sources: Mapping[str, DataFrame], job_root: str, every: str | None = None
) -> B.LiveJob | None:
    """Count the words of all sources and store the counts under ``job_root``; :func:`source_totals` reads them.

    Without ``every`` the job takes what the sources hold now and ends. With it
    (``"2 seconds"``) the job keeps running, and the returned handle stops it after
    its current batch. Either way the next start on the same ``job_root`` continues.
    """
    counts_root, read_root = f"{job_root}/counts", f"{job_root}/read"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines, records = batch.where("offset is null"), batch.where("offset is not null")
        fresh = records.dropDuplicates(RECORD_KEY)
        if batch_id > 0:
            read = B.read_batches(spark, read_root, RANGE_SCHEMA).where(F.col("batch") < batch_id)
            fresh = unread_records(fresh, read)
        B.write_batch(count_by(explode_words(lines.unionByName(fresh), keep=["source"]), ["source", "word"]), counts_root, batch_id)
        B.write_batch(offset_ranges_of(records), read_root, batch_id)

    stream = merged_sources(sources)
    if every is not None:
        return B.LiveJob(stream, f"{job_root}/checkpoint", handle, every)
    B.run_to_end(stream, f"{job_root}/checkpoint", handle)
    return None


def source_totals(spark: SparkSession, job_root: str, names: Mapping[str, str]) -> DataFrame:
    """``word``, its count in each source and ``total``; ``names`` maps sources to the names of their columns."""
    counts = B.read_batches(spark, f"{job_root}/counts", COUNTS_SCHEMA)
    parts = [
        F.coalesce(F.sum(F.when(F.col("source") == source, F.col("count"))), F.lit(0)).cast("long").alias(column)
        for source, column in names.items()
    ]
    return counts.groupBy("word").agg(*parts, F.sum("count").cast("long").alias("total"))
