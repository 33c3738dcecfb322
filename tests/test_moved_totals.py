"""Moving word totals into a hash, on made-up counters."""

from tallyflow.plans import kv
from tallyflow.session import job_path

TOTALS = [
    ("a", 5), ("a", 2), ("a", None), ("wrapped", -1), ("far", -(2**31) - 1), ("far", 4), ("none", None),
    ("text", 3), ("full", 1), ("new", 0), (None, 9),
]
FIELDS = [("a", "10"), ("text", "1.5"), ("full", str(2**63 - 1)), ("kept", "-4"), ("far", "7"), (None, "1")]


def test_totals_move_once(spark, tmp_path):
    spark.createDataFrame(TOTALS, "word string, total long").write.parquet(f"{tmp_path}/word_totals.parquet")
    rows = [("wordcount", field, value, None) for field, value in FIELDS] + [("other", "a", "1", None)]
    schema = "key string, field string, value string, expires_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/kv_snapshot.parquet")
    name = f"moved-{tmp_path.name}"
    expected = {"a": 17, "wrapped": 2**32 - 1, "full": 2**63 - 1, "new": 0, "kept": -4, "far": 7}
    assert dict(kv.move_totals_to_hash(spark, str(tmp_path), name=name).collect()) == expected
    job = job_path(spark, name)
    rejected = {"far": "not_repairable", "none": "no_total", "text": "not_integer", "full": "overflow"}
    assert dict(spark.read.parquet(f"{job}/rejected").select("field", "reason").collect()) == rejected
    assert dict(spark.read.parquet(f"{job}/fields").collect())["text"] == "1.5"
    spark.createDataFrame([("a", 1)], "word string, total long").write.mode("append").parquet(f"{tmp_path}/word_totals.parquet")
    assert dict(kv.move_totals_to_hash(spark, str(tmp_path), name=name).collect()) == expected
