"""A corpus from raw documents to packed training sequences, stage by stage.

``STAGES`` lists (name, function) pairs. Each function takes the session, what
the stage before kept, and the folder of tables. All but the last return
documents: ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import language, minhash, packing, repetition, substrings
from tallyflow.llm.workers import limit_batches
from tallyflow.session import work_path

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]
#: Texts whose words speak less clearly than this for any one language are rejected.
LEAST_LANGUAGE_SCORE = 0.5


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with enough words that do not mostly repeat themselves."""
    limit_batches(spark)
    return repetition.judged(docs.select(DOCUMENT)).where("kept").select(DOCUMENT)


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the labelled languages."""
    limit_batches(spark)
    predicted = language.with_language(docs.select(DOCUMENT), language.read_pieces())
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return predicted.where(known).select(DOCUMENT)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    limit_batches(spark)
    groups = minhash.near_duplicates(spark, docs)
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.select(DOCUMENT).join(dropped, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; a document left empty goes."""
    limit_batches(spark)
    cleaned = substrings.without_repeated_windows(docs, carried=["lang", "source"])
    left = cleaned.where("n_removed = 0 or n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(DOCUMENT)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document's tokens lies in the training sequences."""
    limit_batches(spark)
    return packing.packed_documents(spark, docs, packing.read_tokenizer())


STAGES = [
    ("quality rules", keep_quality),
    ("language identification", keep_known_language),
    ("near duplicates", keep_one_of_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back before the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
