"""Jobs over the key-value store: its snapshot and the command log sent to it.

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.numbers import parse_int64, wide
from tallyflow.operators import kv
from tallyflow.session import job_path, materialize, work_path
from tallyflow.sources.tables import read_table
from tallyflow.streaming.batches import materialize_once
from tallyflow.streaming.counters import apply_increments, hash_fields


def _replay(spark: SparkSession, tables_dir: str, lifetimes: bool):
    snapshot = read_table(spark, tables_dir, "kv_snapshot")
    commands = kv.clean_commands(read_table(spark, tables_dir, "kv_commands"), lifetimes)
    return kv.replay(snapshot, commands, lifetimes, checkpoint=lambda df: materialize(spark, df, "kv_step"))


def _store(spark: SparkSession, tables_dir: str, lifetimes: bool) -> DataFrame:
    evaluated, clock = _replay(spark, tables_dir, lifetimes)
    return kv.final_store(evaluated, clock if lifetimes else None)


def key_value_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each string key's value after the whole command log (lifetimes ignored)."""
    return _store(spark, tables_dir, False).where(F.col("kind") == kv.STRING).select("key", "value")


def hash_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last value of every field of every hash after the command log (lifetimes ignored)."""
    return _store(spark, tables_dir, False).where(F.col("kind") == kv.HASH).select("key", "field", "value")


def hash_field_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hash of the final store as one row with a field -> value map.

    A map key can not be null, so a field written without a name is left out.
    """
    fields = hash_state(spark, tables_dir).where(F.col("field").isNotNull())
    return fields.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"),
        F.count(F.lit(1)).alias("field_count"),
    )


def key_value_command_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after the whole log with lifetimes; the store and its rejected commands are written."""
    evaluated, clock = _replay(spark, tables_dir, True)
    store = kv.final_store(evaluated, clock).select(
        "key", "field", "value", F.timestamp_micros("deadline").alias("expires_at")
    )
    base = work_path(spark, "kv_replay")
    _rejected(evaluated).write.parquet(f"{base}/rejected")
    store.write.parquet(f"{base}/store")
    return spark.read.parquet(f"{base}/store")


def _rejected(evaluated: DataFrame) -> DataFrame:
    return evaluated.where(F.col("seq").isNotNull() & F.col("reason").isNotNull()).select(
        "seq", F.col("op_text").alias("op"), "key", "reason"
    )


def kv_command_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands that fail and change nothing, with the reason (replay with lifetimes)."""
    evaluated, _ = _replay(spark, tables_dir, True)
    return _rejected(evaluated)


def expire_keys(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-03 00:00:00+00:00") -> DataFrame:
    """The snapshot without the keys whose lifetime has passed at ``as_of``."""
    snapshot = read_table(spark, tables_dir, "kv_snapshot")
    t = F.lit(as_of).cast("timestamp")
    lapsed = snapshot.groupBy("key").agg(F.max(F.col("expires_at") <= t).alias("_gone"))
    return snapshot.join(lapsed, "key").where(~F.coalesce("_gone", F.lit(False))).select(
        "key", "field", "value", "expires_at"
    )


def kv_hot_keys(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` keys receiving the most commands, with their share of all commands.

    Each task keeps its own top ``k`` before the final merge, so the ranking
    never gathers all keys in one place.
    """
    commands = read_table(spark, tables_dir, "kv_commands").select("seq", "key").dropDuplicates(["seq"])
    all_commands = commands.count()
    per_key = commands.groupBy("key").agg(F.count(F.lit(1)).alias("commands"))
    top = per_key.orderBy(F.desc("commands"), F.col("key")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("commands"), "key")).cast("int"))
    return ranked.select("rank", "key", "commands", (F.col("commands") / F.lit(all_commands)).alias("share"))


def repaired_totals(totals: DataFrame) -> DataFrame:
    """``field, inc, reason`` per word of a counter table: its true total, or why there is none.

    A 32-bit writer wraps a total that passes 2^31, which leaves a negative one
    that is 2^32 too low. Lower totals can not come from a single wrap.
    """
    total = F.col("total")
    true = F.when(total < 0, wide("total") + 2**32).otherwise(wide("total"))
    reason = F.when(F.count("total") == 0, "no_total").when(F.min("total") < -(2**31), "not_repairable")
    words = totals.where(F.col("word").isNotNull()).groupBy(F.col("word").alias("field"))
    return words.agg(F.sum(true).alias("inc"), reason.alias("reason"))


def move_totals_to_hash(
    spark: SparkSession, tables_dir: str, hash_key: str = "wordcount", name: str | None = None
) -> DataFrame:
    """Add the relational word totals to the fields of a hash, once, repairing wrapped totals.

    Writes the hash's new fields and the rejected words with their reason, and
    returns the fields that hold integers. A move under a ``name`` happens once:
    later calls return what the first one wrote.
    """
    job = job_path(spark, name) if name else work_path(spark, "moved_totals")
    words = repaired_totals(read_table(spark, tables_dir, "word_totals"))
    fields = hash_fields(read_table(spark, tables_dir, "kv_snapshot"), hash_key)
    added, refused = apply_increments(fields, words.where(F.col("reason").isNull()), "field")
    broken = words.where(F.col("reason").isNotNull()).select("field", "reason")
    materialize_once(spark, broken.unionByName(refused.select("field", "reason")), f"{job}/rejected")
    text = F.coalesce(F.col("total").cast("string"), "value").alias("value")
    new_fields = fields.join(added, "field", "full_outer").select("field", text)
    moved = materialize_once(spark, new_fields, f"{job}/fields")
    return moved.select("field", parse_int64("value").alias("total")).where(F.col("total").isNotNull())
