"""Choosing documents that resemble a target: importance resampling on hashed word runs.

The runs of one to ``longest`` words of a text are counted in a fixed number of
buckets. Buckets that the target fills more than the corpus does raise a
document's weight. Random noise that depends on the ``doc_id`` alone turns the
highest scores into a draw without replacement.

Runs are found by a regular expression over the text with single spaces:
matches may overlap, and look-arounds hold both ends at word borders.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.totals import summed
from tallyflow.llm.workers import batch_udf
from tallyflow.session import materialize

BUCKETS = 10_000
#: Letters A-Z become lower case, and every ASCII character that is neither a letter nor a digit a space.
FOLDED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def single_spaced(text: str | None) -> bytes:
    """The words of a text, joined by single spaces."""
    return b" ".join(text.encode().translate(FOLDED).split()) if text else b""


def run_patterns(longest: int) -> list[regex.Pattern]:
    """For each length, a pattern that matches a run of so many words."""
    return [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % more) for more in range(longest)]


def run_buckets(text: str | None, patterns: list[regex.Pattern], buckets: int) -> np.ndarray:
    """The bucket of each run of words in a text."""
    data = single_spaced(text)
    hashes = [crc32(run[0]) for pattern in patterns for run in pattern.finditer(data, overlapped=True)]
    return np.array(hashes, np.int64) % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    patterns = run_patterns(longest)

    def count(batch: pd.DataFrame) -> np.ndarray:
        total = np.zeros(buckets, np.int64)
        for text in batch["text"]:
            total += np.bincount(run_buckets(text, patterns, buckets), minlength=buckets)
        return total

    return summed(texts.select("text"), buckets, count)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much likelier the target fills it, one added to each count."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weights(gains: np.ndarray, longest: int):
    """A column function: words, runs of words and the sum of their gains, for each text."""
    patterns = run_patterns(longest)

    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = run_buckets(text, patterns, len(gains))
            words = len(found) if longest == 1 else single_spaced(text).count(b" ") + bool(single_spaced(text))
            rows.append((words, len(found), int(gains[found].sum())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return batch_udf(weigh, "n_words bigint, n_features bigint, weight bigint")


def ranked(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in the given order, found without bringing them together.

    Rows are sorted in ranges. Each one's place within its range, plus the rows of
    all ranges before, is its rank; there is one row per range to add up.
    """
    spark = rows.sparkSession
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(spark, ranges.withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).agg(F.count("*")).collect())
    before, ends = 0, []
    for number, size in sizes:
        ends.append((number, before))
        before += size
    starts = F.broadcast(spark.createDataFrame(ends, "part long, before long"))
    place = F.col("place").bitwiseAND(2**33 - 1)
    return (
        placed.withColumn("part", part)
        .join(starts, "part")
        .withColumn("rank", F.col("before") + place + 1)
        .drop("place", "part", "before")
    )


def resampled(
    documents: DataFrame, target: DataFrame, longest: int = 1, percent: int = 10, least_words: int = 20, seed: str = "2024"
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank``: the documents drawn to resemble ``target``.

    ``target`` needs a ``text`` column. Of the documents with ``least_words`` or
    more, ``percent`` in a hundred are drawn and ranked by score, ties by
    ``doc_id``; the others have no rank. Words are runs of letters, digits and
    non-ASCII characters, without regard to the case of A-Z. Null and empty
    texts have no words and weigh 0. Every row gets a result row, and repeated
    rows are drawn one by one. A null ``doc_id`` draws its noise as an empty text
    and comes last among ties. Other columns are ignored.
    """
    spark = documents.sparkSession
    gains = bucket_gains(bucket_counts(documents, longest), bucket_counts(target, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    weighed = documents.select("doc_id", weights(gains, longest)("text").alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score")
    )
    weighed = materialize(spark, weighed, "weights")
    enough = F.col("n_words") >= least_words
    drawn = weighed.where(enough).count() * percent // 100
    order = [enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return ranked(weighed, order).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
