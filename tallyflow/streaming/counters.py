"""Adding counts to counters kept as text in a key-value store.

A counter holds text. An increment applies to a base-10 64-bit integer (a
missing counter counts as 0); a counter holding other text keeps it and the
increment is rejected, as is one whose sum would leave the 64-bit range.
Counts are summed per counter before they are applied, so the result does
not depend on how the input was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.numbers import fits_int64, parse_int64, wide


def apply_increments(current: DataFrame, increments: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Counters after adding ``increments`` (key, inc) to ``current`` (key, value).

    Returns ``(totals, rejected)``: totals has ``key, total`` for every counter
    whose final value is an integer; rejected has ``key, value, inc, reason``.
    """
    incs = increments.groupBy(key).agg(F.sum(wide("inc")).alias("_inc"))
    joined = current.select(key, "value").join(incs, key, "full_outer")
    stored = parse_int64("value")
    summed = wide(F.coalesce(stored, F.lit(0))) + F.col("_inc")
    reason = (
        F.when(F.col("_inc").isNull(), F.lit(None))
        .when(F.col("value").isNotNull() & stored.isNull(), "not_integer")
        .when(~fits_int64(summed), "overflow")
    )
    decided = joined.withColumn("reason", reason).withColumn(
        "total",
        F.when(F.col("_inc").isNull() | F.col("reason").isNotNull(), stored).otherwise(summed.cast("long")),
    )
    totals = decided.where(F.col("total").isNotNull()).select(key, "total")
    rejected = decided.where(F.col("reason").isNotNull()).select(key, "value", F.col("_inc").cast("decimal(38,0)").alias("inc"), "reason")
    return totals, rejected


def hash_fields(snapshot: DataFrame, hash_key: str) -> DataFrame:
    """The fields of one hash in a store snapshot as ``field, value``."""
    return snapshot.where((F.col("key") == hash_key) & F.col("field").isNotNull()).select("field", "value")


def string_keys(snapshot: DataFrame) -> DataFrame:
    """The string keys of a store snapshot as ``key, value``."""
    return snapshot.where(F.col("field").isNull()).select("key", "value")
