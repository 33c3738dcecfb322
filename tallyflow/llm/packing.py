"""Best-fit packing of documents into training sequences, planned on a length histogram.

Only lengths decide which pieces fit together, and there are at most as many
lengths as a sequence has tokens. So the plan places counts of equal pieces in
runs of equal sequences, and stays small however many documents there are.
Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyflow.llm.workers import give_back_memory
from tallyflow.session import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
CACHED_WORDS = 1_000_000
RANK_BLOCK_ROWS = 1_000_000


def read_tokenizer(tokenizer_dir: str | None = None, file: str = TOKENIZER_FILE) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as json:
        return json.read()


class WordTokens(dict):
    """Each word's token ids as little-endian unsigned 32-bit bytes.

    The tokenizer drops white space and never joins words across it, so a
    text's ids are its words' ids in a row. It folds case, and takes a full stop
    or comma after a letter by itself, so such a word needs no encoding of its own.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True

    def ids(self, text: str | None) -> bytes:
        words = (text or "").encode().lower().split()
        if new := {word for word in set(words) if word not in self}:
            if len(self) > CACHED_WORDS:
                self.clear()
                new = set(words)
            self.learn(new)
        return b"".join(map(self.__getitem__, words))

    def learn(self, words: set[bytes]) -> None:
        marked = {word for word in words if word.endswith((b".", b",")) and word[-2:-1].islower()}
        parts = {part for word in marked for part in (word[:-1], word[-1:])}
        new = [word for word in (words - marked) | parts if word not in self]
        found = self.tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
        self.update((word, np.array(code.ids, "<u4").tobytes()) for word, code in zip(new, found, strict=True))
        self.update((word, self[word[:-1]] + self[word[-1:]]) for word in marked)


def token_pieces(documents: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's tokens and the end token.

    Only documents of more than ``size`` tokens are cut, every ``size`` tokens.
    A null text counts as empty and is the end token alone.
    """

    @F.pandas_udf("array<binary>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens, end = WordTokens(tokenizer_json), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for texts in batches:
            encoded = (tokens.ids(text) + end for text in texts)
            yield pd.Series([[ids[i : i + 4 * size] for i in range(0, len(ids), 4 * size)] for ids in encoded])
            give_back_memory()
        del tokens
        give_back_memory()

    return documents.select("doc_id", F.posexplode(cut("text")).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * size).alias("start"),
        F.expr("octet_length(ids) div 4").alias("length"),
        "ids",
    )


def plan(counts: Iterable[tuple[int, int]], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of equal lengths.

    Runs of consecutive sequences with equal contents are held as (free tokens,
    first sequence, number of sequences). Each result row ``(length, first_rank,
    next_rank, sequence, each, offset)`` says: pieces of that length with these
    ranks go from ``sequence`` on, ``each`` to a sequence, starting at ``offset``.
    """
    rows, runs, opened = [], [], 0
    for length, count in sorted(counts, reverse=True):
        rank = 0
        while count:
            at = bisect_left(runs, (length, -1, 0))
            if at < len(runs):
                free, first, sequences = runs.pop(at)
            else:
                each = size // length
                free, first, sequences = size, opened, -(-count // each)
                opened += sequences
            each = free // length
            full = min(sequences, count // each)
            for used, number in ((full, each), (min(1, sequences - full), count - full * each if full < sequences else 0)):
                if used and number:
                    rows.append((length, rank, rank + used * number, first, number, size - free))
                    insort(runs, (free - number * length, first, used))
                    rank, count = rank + used * number, count - used * number
                    first, sequences = first + used, sequences - used
            if sequences:
                insort(runs, (free, first, sequences))
    return rows


def packed(spark: SparkSession, pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (``doc_id, piece, length`` and any others) with ``sequence_id`` and ``offset``.

    Pieces of one length are ranked in hashed blocks whose counts add up, so a
    very common length is not one task's work.
    """
    counted = pieces.groupBy("length").count().collect()  # one row per length, at most ``size``
    if not counted:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    blocks = 1 + max(row["count"] for row in counted) // RANK_BLOCK_ROWS
    planned = spark.createDataFrame(
        plan([(row["length"], row["count"]) for row in counted], size),
        "length long, first_rank long, next_rank long, sequence long, each long, place long",
    )
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        pieces.groupBy("length", "block")
        .count()
        .select("length", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    in_block = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("in_block", F.row_number().over(in_block) - 1)
        .join(before, ["length", "block"])
        .withColumn("rank", F.col("before") + F.col("in_block"))
    )
    # The plan has a few rows per length, so it is small enough for every task.
    placed = ranked.join(
        F.broadcast(planned.withColumnRenamed("length", "planned_length")),
        (F.col("length") == F.col("planned_length"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("next_rank")),
    )
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        *(c for c in pieces.columns if c != "block"),
        (F.col("sequence") + F.expr("(rank - first_rank) div each")).alias("sequence_id"),
        (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(documents, tokenizer_json).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packed(spark, materialize(spark, pieces, "token-pieces"))
