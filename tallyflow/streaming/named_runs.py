"""A word count that is started again and again under one name.

What a job has read, its word totals and the report of each run lie in a folder
of its name. A start reads what arrived since the run before, reports it and
ends. If a start is cut short, the batches it finished are kept and belong to
the next run that ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.operators.words import count_by, explode_words
from tallyflow.session import job_path
from tallyflow.streaming import batches as B

FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("lines", T.LongType())])
WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
TOTALS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("total", T.LongType())])
RUN_SCHEMA = T.StructType([
    T.StructField("run", T.LongType()),
    T.StructField("last_batch", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("files", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("tokens", T.LongType()),
    T.StructField("new_words", T.LongType()),
    T.StructField("total_tokens", T.LongType()),
])


def word_totals(spark: SparkSession, name: str) -> DataFrame:
    """``word, total`` over all finished runs of a job."""
    runs = finished_runs(spark, name).agg(F.max("run")).first()[0]
    return B.read_version(spark, f"{job_path(spark, name)}/totals", -1 if runs is None else runs, TOTALS_SCHEMA)


def finished_runs(spark: SparkSession, name: str) -> DataFrame:
    """One row per finished run of a job, with the columns of ``RUN_SCHEMA``; none before its first."""
    return B.read_batches(spark, f"{job_path(spark, name)}/runs", RUN_SCHEMA).select(RUN_SCHEMA.names)


def run_word_count(spark: SparkSession, lines: DataFrame, name: str, run_date: dt.date) -> DataFrame:
    """Read all lines that no earlier run of the job read, and return the reports of all its runs.

    ``lines`` is a stream of ``file_name, value``. A run without new lines leaves
    no report. ``new_words`` are those that no earlier run counted.
    """
    home = job_path(spark, name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        B.write_batch(count_by(batch, ["file_name"], out="lines"), f"{home}/files", batch_id)
        B.write_batch(count_by(explode_words(batch), ["word"]), f"{home}/words", batch_id)

    B.run_to_end(lines, f"{home}/checkpoint", handle)
    last = finished_runs(spark, name).orderBy(F.desc("run")).first()
    run, reported, tokens_before = (last["run"] + 1, last["last_batch"], last["total_tokens"]) if last else (0, -1, 0)
    files = B.read_batches(spark, f"{home}/files", FILES_SCHEMA).where(F.col("batch") > reported)
    read = files.agg(F.max("batch"), F.count_distinct("file_name"), F.sum("lines")).first()
    if read[0] is None:
        return finished_runs(spark, name)

    fresh = B.read_batches(spark, f"{home}/words", WORDS_SCHEMA).where((F.col("batch") > reported) & (F.col("batch") <= read[0]))
    added = fresh.groupBy("word").agg(F.sum("count").alias("added"))
    before = B.read_version(spark, f"{home}/totals", run - 1, TOTALS_SCHEMA)
    B.write_version(
        before.join(added, "word", "full_outer").select(
            "word", (F.coalesce("total", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("long").alias("total")
        ),
        f"{home}/totals",
        run,
    )
    tokens, known = fresh.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0], before.count()
    new_words = B.read_version(spark, f"{home}/totals", run, TOTALS_SCHEMA).count() - known
    report = (run, read[0], run_date, read[1], read[2], tokens, new_words, tokens_before + tokens)
    # The report comes last: until it is written whole, the next start takes this run's batches again.
    B.write_batch(spark.createDataFrame([report], RUN_SCHEMA).coalesce(1), f"{home}/runs", run)
    return finished_runs(spark, name)
