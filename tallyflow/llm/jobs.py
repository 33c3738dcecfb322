"""The operators as jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import (
    copies,
    language,
    minhash,
    packing,
    repetition,
    resampling,
    sharding,
    substrings,
    tokens,
    vectors,
    warc,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure symbols, repeated lines and repeated word runs of every document, and decide which to keep."""
    judged = repetition.judged(table(spark, tables_dir, "documents"))
    return judged.drop("text", "lang", "source", "n_chars")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document's tokens into as few training sequences as possible."""
    return packing.packed_documents(spark, table(spark, tables_dir, "documents"), packing.read_tokenizer())


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes."""
    return sharding.shard_documents(spark, table(spark, tables_dir, "documents"), 8)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives that hold equal payloads once, and read them back."""
    return warc.archived_pages(spark, table(spark, tables_dir, "pages"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again."""
    return tokens.token_round_trip(table(spark, tables_dir, "documents"), tokens.read_ranks())


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the labelled documents' languages and predict every document's."""
    predicted = language.with_language(table(spark, tables_dir, "documents"), language.read_pieces())
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles, and keep one of each group."""
    return minhash.near_duplicates(spark, table(spark, tables_dir, "documents"), size=3, percent=85)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 20 words and more that stand earlier in the corpus, and digest what is left."""
    cleaned = substrings.without_repeated_windows(table(spark, tables_dir, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those whose words resemble the benchmark's texts the most likely."""
    return resampling.resampled(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress every embedding to 16 bytes with codebooks learned from all of them."""
    return vectors.compressed(table(spark, tables_dir, "embeddings"))


def group_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that differ in white space only, and keep the longest of each group."""
    return copies.exact_copies(table(spark, tables_dir, "documents"))
