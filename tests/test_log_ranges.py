"""Records that meet ranges of offsets: copies, and how the work is shared out."""

from pyspark.sql import functions as F

from tallyflow.operators import log as L
from tallyflow.operators.sequence import running


def test_more_records_have_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(L, "TASK_ROWS", 1000)
    # A log is too large to be broadcast; this one must not be either.
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    log = spark.range(20_000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    log = log.unionByName(log.where("offset < 50"))
    ranges = spark.createDataFrame(
        [("g", "t", 0, 10, 19_990), ("h", "t", 0, 40, 60)],
        "group_id string, topic string, partition int, from_offset long, until_offset long",
    )
    try:
        met = L.within_ranges(log, ranges, block_size=100)
        counts = met.groupBy("group_id").agg(F.count("*").alias("n"), F.countDistinct("offset").alias("d"))
        assert {r.group_id: (r.n, r.d) for r in counts.collect()} == {"g": (19_980, 19_980), "h": (20, 20)}
        per_task = met.where("group_id = 'g'").groupBy(F.spark_partition_id()).count()
        assert per_task.agg(F.max("count")).first()[0] < 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_running_sum_in_a_given_number_of_tasks(spark):
    rows = spark.range(2000).select((F.col("id") % 2).alias("k"), "id", F.lit(1).alias("v"))
    summed = running(rows, ["k"], "id", "v", "n", block_size=50, null_keys=False, tasks=20)
    assert {(r.id, r.n) for r in summed.collect()} == {(i, i // 2 + 1) for i in range(2000)}
    assert summed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 500
