"""Exact substring deduplication with super-k-mers.

Each window of 20 words has a minimiser: the smallest hash among its runs of
five words. Consecutive windows with the same minimiser form a super-k-mer.
Equal windows have equal minimisers, so a minimiser that stands only once in
the corpus proves all its windows unique. The other super-k-mers travel as packed strings to their
minimiser's bucket, where their windows are compared word for word.

Texts that copy an earlier text whole are known by their digest and take no
further part. Only first occurrences are reported back, one row per distinct
window, so a passage shared by very many documents costs no more than a rare one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.repetition import covered
from tallyflow.llm.words import WordHashes, hashed_slices, shingle_hashes
from tallyflow.llm.workers import batch_udf
from tallyflow.session import materialize

WINDOW = 20
RUN = 5
#: The windows of a minimiser with more super-k-mers than this are dealt out one by one.
BUCKET_ROWS = 1_000_000
WORD = re.compile(r"[^ \t-\r]+")


def super_kmers(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """First window, number of windows and minimiser of each super-k-mer of the texts.

    The last result tells whether the minimiser stands more than once in it, as
    in a text that repeats itself; only then can its own windows be equal.
    """
    runs = shingle_hashes(hashes, RUN)
    # The lowest bits give way to the position, so a minimum tells where it stands.
    position = np.uint64(2 ** len(runs).bit_length() - 1)
    low = (runs & ~position) | np.arange(len(runs), dtype=np.uint64)
    width, wanted = 1, WINDOW - RUN + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        width += step
    end = np.repeat(ends, np.diff(ends, prepend=0))[: len(low)]
    windows = np.flatnonzero(np.arange(len(low)) + WINDOW <= end)
    if not len(windows):
        return windows, windows, np.zeros(0, np.int64), np.zeros(0, bool)
    place = (low[windows] & position).astype(np.int64)
    minimiser = runs[place].view(np.int64)
    new = np.ones(len(windows), bool)
    new[1:] = (np.diff(windows) != 1) | (minimiser[1:] != minimiser[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(windows)) - 1
    return windows[first], last - first + 1, minimiser[first], place[last] != place[first]


def minimisers(texts: pd.Series) -> pd.DataFrame:
    """Each text's distinct minimisers: those that stand in it once, and those that stand there again."""
    rows = []
    for _, hashes, ends in hashed_slices(texts, WordHashes()):
        first, _, minimiser, again = super_kmers(hashes, ends)
        times = 1 + again
        each = np.split(np.repeat(minimiser, times), np.searchsorted(np.repeat(first, times), ends[:-1]))
        for found in each:
            values, counts = np.unique(found, return_counts=True)
            rows.append((values[counts == 1], values[counts > 1]))
    return pd.DataFrame(rows, columns=["once", "again"])


def _known(values: pd.Series) -> np.ndarray:
    """All numbers of a column of arrays, whose nulls count as empty."""
    return np.concatenate([np.zeros(0, np.int64), *(value for value in values if value is not None)])


def packer(crowded: np.ndarray):
    """A column function that packs the super-k-mers which may hold repeated windows.

    Each travels to its minimiser's bucket as words joined by spaces. Those of
    ``crowded`` minimisers are opened: every window goes to a bucket of its own.
    """

    def pack(texts: pd.Series, unique: pd.Series) -> pd.DataFrame:
        rows, alone = [], _known(unique)
        for words, hashes, ends in hashed_slices(texts, WordHashes()):
            first, windows, bucket, _ = super_kmers(hashes, ends)
            left = ~np.isin(bucket, alone)
            first, windows, bucket = first[left], windows[left], bucket[left]
            if len(crowded) and (opened := np.isin(bucket, crowded)).any():
                times = np.where(opened, windows, 1)
                place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                first, windows = np.repeat(first, times) + place, np.repeat(np.where(opened, 1, windows), times)
                own = shingle_hashes(hashes, WINDOW)[first].view(np.int64)
                bucket = np.where(np.repeat(opened, times), own, np.repeat(bucket, times))
            spans = zip(first.tolist(), (first + windows + WINDOW - 1).tolist(), strict=True)
            packed = [b" ".join(words[begin:end]).decode() for begin, end in spans]
            begin, cuts = 0, np.searchsorted(first, ends)
            for cut, start in zip(cuts, np.concatenate([[0], ends[:-1]]), strict=True):
                rows.append((bucket[begin:cut], first[begin:cut] - start, packed[begin:cut]))
                begin = cut
        return pd.DataFrame(rows, columns=["bucket", "start", "words"])

    return batch_udf(pack, "bucket array<bigint>, start array<int>, words array<string>")


def without_repeats(texts: pd.Series, copy: pd.Series, unique: pd.Series, firsts: pd.Series) -> pd.DataFrame:
    """Each text without the words of windows that are neither unique nor a first occurrence.

    In a copy of an earlier text no window is a first occurrence.
    """
    rows, alone, at = [], _known(unique), 0
    for _, hashes, ends in hashed_slices(texts, WordHashes()):
        first, windows, minimiser, _ = super_kmers(hashes, ends)
        lengths = np.diff(ends, prepend=0)
        left = np.repeat(copy.iloc[at : at + len(ends)].to_numpy(bool), lengths)[first] | ~np.isin(minimiser, alone)
        repeated = np.zeros(len(hashes), bool)
        if left.any():
            first, windows = first[left], windows[left]
            repeated[np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())] = True
        begins = ends - lengths
        for i, (begin, length) in enumerate(zip(begins, lengths, strict=True)):
            starts = firsts.iloc[at + i]
            if starts is not None:
                repeated[starts[starts < length] + begin] = False
        removed = covered(np.flatnonzero(repeated), WINDOW, len(hashes))
        for i, (begin, end) in enumerate(zip(begins, ends, strict=True)):
            gone = removed[begin:end]
            text = texts.iloc[at + i]
            rows.append((cut_words(text, gone) if gone.any() else text, end - begin, int(gone.sum())))
        at += len(ends)
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def cut_words(text: str, gone: np.ndarray) -> str:
    """``text`` without the marked words and the white space after each of them."""
    starts = [match.start() for match in WORD.finditer(text)] + [len(text)]
    borders = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=1, append=1))
    return "".join(text[starts[i] : starts[j]] for i, j in zip(borders[::2], borders[1::2], strict=True))


def first_windows(packed: DataFrame) -> DataFrame:
    """``doc_id, start`` of the first occurrence of each distinct window in the packed super-k-mers.

    Equal strings are merged on the way; then a bucket's windows are sorted and
    compared where they lie.
    """
    distinct = packed.groupBy("bucket", "words").agg(F.min(F.struct("doc_id", "start")).alias("at"))
    windows = f"transform(sequence(1, size(words) - {WINDOW - 1}), i -> array_join(slice(words, i, {WINDOW}), ' '))"
    each = (
        distinct.repartition("bucket")
        .withColumn("words", F.split("words", " "))
        .select("bucket", "at", F.posexplode(F.expr(windows)).alias("i", "window"))
    )
    place = F.struct(F.col("at.doc_id").alias("doc_id"), (F.col("at.start") + F.col("i")).alias("start"))
    return each.groupBy("bucket", "window").agg(F.min(place).alias("at")).select("at.doc_id", "at.start")


def known_minimisers(texts: DataFrame, bucket_rows: int) -> DataFrame:
    """By document: minimisers that stand once in its text and in no other text, and crowded ones.

    Copies of a text count as one text, whose smallest ``doc_id`` gets the row.
    """
    met = texts.select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        batch_udf(minimisers, "once array<bigint>, again array<bigint>")("text").alias("m"),
    )
    # One that stands again in its own text counts as if two texts had it.
    pairs = F.expr(
        "concat(transform(m.once, x -> struct(x as minimiser, digest as digest)),"
        " transform(m.again, x -> struct(x as minimiser, 0L as digest)),"
        " transform(m.again, x -> struct(x as minimiser, 1L as digest)))"
    )
    counted = (
        met.select("doc_id", F.explode(pairs).alias("m"))
        .groupBy("m.minimiser")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("m.digest").alias("low"),
            F.max("m.digest").alias("high"),
            F.count("*").alias("n"),
        )
    )
    unique = F.col("low") == F.col("high")
    return (
        counted.where(unique | (F.col("n") > bucket_rows))
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(unique, F.col("minimiser"))).alias("unique"),
            F.collect_list(F.when(~unique, F.col("minimiser"))).alias("crowded"),
        )
    )


def without_repeated_windows(
    documents: DataFrame, bucket_rows: int = BUCKET_ROWS, carried: Sequence[str] = ()
) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: texts without passages that stand earlier.

    A word goes if it lies in a window of 20 consecutive words that also starts
    earlier: in a document with a smaller ``doc_id``, or before it in the same
    one. Windows are judged on the given texts. The ``carried`` columns follow, all
    others are ignored. Null texts stay null with no words, and rows with a null
    ``doc_id`` stay as they are.
    """
    texts = documents.select("doc_id", "text", F.struct(F.lit(0).alias("_none"), *carried).alias("_carried"))
    known = materialize(documents.sparkSession, known_minimisers(texts, bucket_rows), "minimisers")
    # At most one number for every ``bucket_rows`` super-k-mers of the corpus.
    crowded = [row[0] for row in known.select(F.explode("crowded")).collect()]
    originals = texts.groupBy(F.sha2("text", 256)).agg(F.min("doc_id").alias("doc_id"))
    marked = (
        texts.join(known.select("doc_id", "unique"), "doc_id", "left")
        .join(originals.select("doc_id", F.lit(False).alias("copy")).distinct(), "doc_id", "left")
        .withColumn("copy", F.coalesce("copy", F.lit(True)))
    )
    packed = (
        marked.where("not copy")
        .select("doc_id", packer(np.array(crowded, np.int64))("text", "unique").alias("k"))
        .select("doc_id", F.explode(F.arrays_zip("k.bucket", "k.start", "k.words")).alias("k"))
        .select("doc_id", "k.bucket", "k.start", "k.words")
    )
    firsts = first_windows(packed).groupBy("doc_id").agg(F.collect_list("start").alias("firsts"))
    # Not deterministic as far as Spark knows, so that a filter on the result does not clean each text again.
    clean = batch_udf(without_repeats, "text string, n_words bigint, n_removed bigint").asNondeterministic()
    nameless = F.col("doc_id").isNull()
    return (
        marked.join(firsts, "doc_id", "left")
        .withColumn("clean", clean("text", "copy", "unique", "firsts"))
        .select(
            "doc_id",
            F.when(nameless, F.col("text")).otherwise(F.col("clean.text")).alias("text"),
            "clean.n_words",
            F.when(nameless, 0).otherwise(F.col("clean.n_removed")).alias("n_removed"),
            *(F.col("_carried")[name].alias(name) for name in carried),
        )
    )
