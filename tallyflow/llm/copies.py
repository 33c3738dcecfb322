"""Exact deduplication by deterministic naming, without trusting any hash.

Every text is cut into blocks of fixed size. The distinct blocks are sorted and
numbered: a block's number is its name. Then adjacent names are paired and the
distinct pairs numbered in turn, until one name is left for each text. Two texts
get the same name exactly if they are equal.

Only distinct blocks travel whole. A block's name is looked up by a key of 16
bytes, after a count has shown that no two blocks of this corpus share a key;
otherwise all keys are drawn anew.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import count

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.totals import join_counted
from tallyflow.llm.workers import batch_udf
from tallyflow.session import materialize

BLOCK_BYTES = 16_384
ABOUT = ["row", "doc_id", "n_chars", "text_sha256"]


def block_key(block: bytes, seed: int) -> bytes:
    return xxhash.xxh3_128_digest(block, seed)


def without_white_space(text: str | None) -> bytes:
    """The UTF-8 bytes of ``text`` without spaces and the codes 9 to 13; null counts as empty."""
    return b"".join(text.encode().split()) if text else b""


def blocks_of(text: str | None, size: int) -> list[bytes]:
    """The blocks of a text without its white space; an empty text has one empty block."""
    data = without_white_space(text)
    return [data[i : i + size] for i in range(0, len(data) or 1, size)]


def block_keys(size: int, seed: int, key) -> Column:
    """Each text's digest and the keys of its blocks."""

    def keys(texts: pd.Series) -> pd.DataFrame:
        rows = [(sha256(without_white_space(t)).hexdigest(), [key(b, seed) for b in blocks_of(t, size)]) for t in texts]
        return pd.DataFrame(rows, columns=["text_sha256", "keys"])

    return batch_udf(keys, "text_sha256 string, keys array<binary>")("text")


def keyed_blocks(size: int, seed: int, key) -> Column:
    """The keys and contents of each text's blocks."""

    def blocks(texts: pd.Series) -> pd.DataFrame:
        cut = [blocks_of(t, size) for t in texts]
        return pd.DataFrame({"key": [[key(b, seed) for b in found] for found in cut], "block": cut})

    return batch_udf(blocks, "key array<binary>, block array<binary>")("text")


def numbered(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Name each row by its place in the sorted partitions."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def named_blocks(documents: DataFrame, size: int, key) -> tuple[DataFrame, int]:
    """``key, n, name`` of each distinct block, and the seed under which no two blocks share a key."""
    for seed in count():
        blocks = documents.select(keyed_blocks(size, seed, key).alias("b")).select(
            F.explode(F.arrays_zip("b.key", "b.block")).alias("b")
        )
        distinct = blocks.groupBy("b.key", "b.block").agg(F.count("*").alias("n"))
        names = materialize(documents.sparkSession, numbered(distinct, ["block"]).drop("block"), "blocks")
        if names.groupBy("key").count().where("count > 1").isEmpty():
            return names, seed


def paired(named: DataFrame) -> DataFrame:
    """Adjacent names of the texts that have several, as ``first, second``; an odd last name has no second."""
    even = F.col("place") % 2 == 0
    return (
        named.where("names > 1")
        .groupBy(*ABOUT, F.expr("(names + 1) div 2").alias("names"), F.expr("place div 2").alias("place"))
        .agg(F.max(F.when(even, F.col("name"))).alias("first"), F.max(F.when(~even, F.col("name"))).alias("second"))
    )


def text_names(documents: DataFrame, size: int = BLOCK_BYTES, key=block_key) -> DataFrame:
    """``row, doc_id, n_chars, text_sha256, level, name`` of each row; texts are equal if level and name are.

    ``row`` tells rows apart that share a ``doc_id``, and ``level`` how often names were paired.
    """
    spark = documents.sparkSession
    names, seed = named_blocks(documents, size, key)
    keys = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        block_keys(size, seed, key).alias("k"),
    )
    cut = materialize(
        spark,
        keys.withColumns({"text_sha256": F.col("k.text_sha256"), "names": F.size("k.keys").cast("long")}).select(
            *ABOUT, "names", F.posexplode("k.keys").alias("place", "key")
        ),
        "block_keys",
    )
    longest = cut.agg(F.max("names")).first()[0] or 1
    named = join_counted(cut, names, ["key"])
    result = named.where("names = 1").select(*ABOUT, F.lit(0).alias("level"), "name")
    for level in range(1, (longest - 1).bit_length() + 1):
        pairs = materialize(spark, paired(named), "pairs")
        distinct = pairs.groupBy("first", "second").agg(F.count("*").alias("n"))
        names = materialize(spark, numbered(distinct, ["first", "second"]), "names")
        named = join_counted(pairs, names, ["first", "second"])
        result = result.unionByName(named.where("names = 1").select(*ABOUT, F.lit(level).alias("level"), "name"))
    return result


def exact_copies(documents: DataFrame, size: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: which row of each group of equal texts stays.

    Texts are equal if they differ in white space only (spaces and the codes 9
    to 13); a null text counts as empty. Of a group the row with the most
    characters stays, then the one with the smallest ``doc_id``; a null
    ``doc_id`` comes last. Of rows that repeat a ``doc_id`` and its text one
    stays. There is a result row for every row; other columns are ignored.
    """
    spark = documents.sparkSession
    rows = materialize(spark, text_names(documents.select("doc_id", "text"), size), "text_names")
    best = F.min(F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "row"))
    groups = rows.groupBy("level", "name").agg(F.count("*").alias("n"), best.alias("best"))
    return join_counted(rows, materialize(spark, groups, "text_groups"), ["level", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
