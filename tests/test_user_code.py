"""User code in streams, publishing, and reads by id range."""

import operator
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyflow.functions.text import tokens
from tallyflow.plans import streams
from tallyflow.sources.jdbc import range_conditions, read_parquet_by_id_ranges, split_points
from tallyflow.sources.tables import USER_ACCOUNTS, read_table
from tallyflow.streaming import user_code


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("merge", [None, operator.add])
def test_folded_state_equals_word_counts(spark, tables, merge):
    def total_and_calls(values, previous):
        # Each call adds a million, so the state also tells how often a word was folded.
        return (previous or 0) + sum(values) + 1_000_000

    words = read_table(spark, tables, "line_feed").select(F.explode(tokens("value")).alias("word"))
    expected = {row["word"]: row["count"] for row in words.groupBy("word").count().collect()}
    folded = streams.fold_state_custom(spark, tables, total_and_calls, merge).collect()
    assert {row["word"]: row["state"] % 1_000_000 for row in folded} == expected
    if merge is None:
        assert {row["state"] // 1_000_000 for row in folded} == {1}


def test_folded_state_goes_on_and_can_be_dropped(spark, tmp_path):
    def until_ten(values, previous):
        total = (previous or 0) + sum(values)
        return total if total < 10 else None

    for rows in ([("a", 4), ("a", 3), ("b", 1)], [("a", 5), ("b", 2)], [("a", 1)]):
        spark.createDataFrame(rows, "word string, n int").coalesce(1).write.mode("append").parquet(f"{tmp_path}/rows")
    stream = spark.readStream.schema("word string, n int").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/rows")
    seen = defaultdict(list)

    def handle(batch, batch_id):
        for row in batch.collect():
            seen[row["word"]].append(row["state"])

    folded = user_code.fold_by_key(stream, "word", "n", until_ten)
    query = folded.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{tmp_path}/c")
    query.trigger(availableNow=True).start().awaitTermination()
    assert seen == {"a": [7, None, 1], "b": [1, 3]}


def test_user_code_sees_every_row_of_a_batch(spark, tables):
    rows = streams.for_each_batch(spark, tables).collect()
    for source in ("line_feed", "message_log"):
        sums = Counter()
        for row in rows:
            if row["source"] == source:
                sums[row["level"], row["batch"]] += row["rows"]
        batches = {batch for _, batch in sums}
        assert all(sums["batch", b] == sums["partition", b] for b in batches)
        assert sum(sums["batch", b] for b in batches) == read_table(spark, tables, source).count()


def test_published_lines_come_back_as_records(spark, tables):
    lines = [r["value"] for r in read_table(spark, tables, "line_feed").where("value != ''").collect()]
    records = streams.publish_messages(spark, tables).collect()
    assert Counter(bytes(r["value"]).decode() for r in records) == Counter(lines)
    assert all(r["key"] is None and r["topic"] == "spool_lines" for r in records)
    offsets = defaultdict(list)
    for r in records:
        offsets[r["partition"]].append(r["offset"])
    assert all(sorted(found) == list(range(len(found))) for found in offsets.values())


def test_id_ranges_are_equally_full(spark, tmp_path):
    ids = [*range(3_000), *range(10**12, 10**12 + 1_000), -5, None]
    rows = spark.createDataFrame([(i, "n", None) for i in ids], USER_ACCOUNTS)
    rows.write.parquet(f"{tmp_path}/users")
    points = split_points(rows, "id", 8)
    sizes = [rows.where(condition).count() for condition in range_conditions("id", points)]
    assert len(sizes) == 8 and sum(sizes) == len(ids) and max(sizes) < 1.3 * len(ids) / 8
    table = read_parquet_by_id_ranges(spark, f"{tmp_path}/users", USER_ACCOUNTS, "id", 8)
    assert table.rdd.getNumPartitions() >= 8 and Counter(r["id"] for r in table.collect()) == Counter(ids)
    assert read_parquet_by_id_ranges(spark, f"{tmp_path}/users", USER_ACCOUNTS, "id", 1).count() == len(ids)
    assert range_conditions("id", split_points(rows.where("id is null"), "id", 4)) == ["1 = 1"]
