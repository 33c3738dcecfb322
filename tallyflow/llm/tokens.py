"""Byte-level BPE encoding of whole texts in overlapping chunks, and decoding.

A long text is cut into chunks that overlap. Each chunk is cut into
pre-tokens on its own; within the overlap the two cuttings soon agree, and
from the first shared boundary on the next chunk takes over. The pieces
between such boundaries are encoded apart from each other, which gives the
same ids as encoding the text at once, because a pre-token is encoded alone.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the rank files' vocabularies cut a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000
#: Boundaries this near the end of a chunk may depend on what follows it.
MARGIN_CHARS = 8
ROWS_AT_ONCE = 200


def read_ranks(tokenizer_dir: str | None = None, file: str = RANKS_FILE) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
        return lines.read()


def ranks_of(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def few(values: pd.Series) -> Iterator[pd.Series]:
    """A batch in small parts, so that results do not pile up beside it."""
    return (values.iloc[i : i + ROWS_AT_ONCE] for i in range(0, len(values), ROWS_AT_ONCE))


def encoder(ranks: bytes):
    """A column function from text to token ids, as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks_of(ranks), special_tokens={})
        for texts in (part for batch in batches for part in few(batch)):
            yield pd.Series([np.array(coding.encode_ordinary(t or ""), "<u4").tobytes() for t in texts], dtype=object)

    return encode


def decoder(ranks: bytes):
    """A column function from token ids, as ``encoder`` gives them, to the text's bytes."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: token for token, rank in ranks_of(ranks).items()}.__getitem__
        for ids in (part for batch in batches for part in few(batch)):
            yield pd.Series([b"".join(map(token, np.frombuffer(i, "<u4").tolist())) for i in ids], dtype=object)

    return decode


def chunk_boundaries(chunks: pd.Series) -> pd.DataFrame:
    """Where pre-tokens begin in the overlaps with the chunk before (head) and after (tail)."""
    pattern = regex.compile(PATTERN)
    rows = []
    for chunk in chunks:
        starts = np.array([match.start() for match in pattern.finditer(chunk)])
        tail = starts[(starts >= CHUNK_CHARS) & (starts < len(chunk) - MARGIN_CHARS)] - CHUNK_CHARS
        rows.append((starts[starts < OVERLAP_CHARS], tail))
    return pd.DataFrame(rows, columns=["head", "tail"])


def encoded_in_chunks(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, token_ids`` of long texts, their chunks spread over the cluster."""
    text = ["doc_id", "row"]
    chunks = (
        documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
        .withColumn("last", F.floor((F.length("text") - 1) / CHUNK_CHARS).cast("int"))
        .withColumn("k", F.explode(F.sequence(F.lit(0), "last")))
        .withColumn("chunk", F.expr(f"substring(text, k * {CHUNK_CHARS} + 1, {CHUNK_CHARS + OVERLAP_CHARS})"))
        .drop("text")
        .repartition(*text, "k")
    )
    in_order = Window.partitionBy(*text).orderBy("k")
    borders = (
        chunks.select(*text, "k", "last", F.pandas_udf(chunk_boundaries, "head array<int>, tail array<int>")("chunk").alias("at"))
        .withColumn("cut", F.array_min(F.array_intersect("at.tail", F.lead("at.head").over(in_order))))
        # Agreement proves a boundary only if all earlier chunks were joined; else the rest stays one piece.
        .withColumn("joined", F.min(F.col("cut").isNotNull()).over(in_order))
        .withColumn("cut", F.when(F.col("joined"), F.col("cut")))
        .withColumn("begin", F.coalesce(F.lag("cut").over(in_order), F.lit(0)))
        .withColumn("end", F.when(F.col("k") < F.col("last"), CHUNK_CHARS + F.coalesce("cut", F.lit(0))))
        .withColumn("piece", F.count(F.lag("cut").over(in_order)).over(in_order))
        .select(*text, "k", "begin", "end", "piece")
    )
    own = F.expr(f"substring(chunk, begin + 1, coalesce(end, {CHUNK_CHARS + OVERLAP_CHARS}) - begin)")

    def joined(part: str) -> F.Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", part))), lambda p: p[part]), "")

    return (
        chunks.join(borders, [*text, "k"])
        .select(*text, "piece", F.col("k").alias("at"), own.alias("own"))
        .groupBy(*text, "piece")
        .agg(joined("own").alias("own"))
        .select(*text, F.col("piece").alias("at"), F.hex(encoder(ranks)("own")).alias("ids"))
        .groupBy(*text)
        .agg(F.unhex(joined("ids")).alias("token_ids"))
        .select("doc_id", "token_ids")
    )


def encode_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``documents``; a null text has no tokens.

    Special tokens' strings are ordinary text. Other columns are ignored, and
    repeated rows give repeated results.
    """
    size = F.coalesce(F.length("text"), F.lit(0))
    short = documents.where(size <= CHUNK_CHARS).select("doc_id", encoder(ranks)("text").alias("token_ids"))
    return short.unionByName(encoded_in_chunks(documents.where(size > CHUNK_CHARS), ranks))


def token_round_trip(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Encode each document, decode the ids again, and give counts and digests of both."""
    return (
        encode_documents(documents, ranks)
        .withColumn("decoded", decoder(ranks)("token_ids"))
        .select(
            "doc_id",
            F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
            F.sha2("token_ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )
