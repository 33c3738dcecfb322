"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

A record's slot is a hash of its key and never changes. Only the small map
from slots to shards does: rebalancing takes slots from shards above their
share and gives them to the lightest ones, so few records move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.session import materialize, work_path

SLOTS = 4096


def virtual_slot(key: str | Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """``virtual_slot, bytes, rows`` of records that have ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def rebalanced(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A slot-to-shard map (``virtual_slot, shard``) with nearly equal bytes per shard.

    ``current`` is the map in force, if any. Each shard keeps its largest slots
    up to an equal share of all bytes; slots beyond that, of removed shards or
    without a shard go, largest first, to the shard with the fewest bytes.
    There are at most as many rows as slots, a fixed number, so one array holds
    them all.
    """
    if current is None:
        placed = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        placed = sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
    placed = placed.withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    filled = F.sum("bytes").over(
        Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = placed.select(
        "virtual_slot", "bytes", F.when(F.col("shard").isNotNull() & (filled <= share), F.col("shard")).alias("shard")
    )
    slots = F.sort_array(F.collect_list(F.struct(F.col("bytes"), F.col("virtual_slot"), F.col("shard"))), asc=False)
    dealt = (
        placed.agg(slots.alias("slots"))
        .withColumn("kept", F.expr("filter(slots, s -> s.shard is not null)"))
        .withColumn("loose", F.expr("filter(slots, s -> s.shard is null)"))
        .withColumn(
            "loads",
            F.expr(
                f"transform(sequence(0, {shards - 1}), i ->"
                " aggregate(filter(kept, s -> s.shard = i), 0L, (sum, s) -> sum + s.bytes))"
            ),
        )
        .withColumn(
            "picks",
            F.expr(
                "aggregate(loose, named_struct('loads', loads, 'picks', cast(array() as array<int>)), (state, s) ->"
                " named_struct("
                "  'loads', transform(state.loads, (load, i) ->"
                "    if(i = array_position(state.loads, array_min(state.loads)) - 1, load + s.bytes, load)),"
                "  'picks', concat(state.picks,"
                "    array(cast(array_position(state.loads, array_min(state.loads)) - 1 as int))))).picks"
            ),
        )
    )
    return dealt.select(
        F.explode(
            F.expr(
                "concat(transform(kept, s -> struct(s.virtual_slot, s.shard)),"
                " transform(loose, (s, i) -> struct(s.virtual_slot, picks[i] as shard)))"
            )
        ).alias("row")
    ).select("row.virtual_slot", "row.shard")


def save_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store a map as one version of the table in ``folder``; earlier versions stay readable."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def shard_documents(spark: SparkSession, documents: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes.

    A document weighs the UTF-8 bytes of its text plus 1; a null text has no
    bytes. Its slot follows from ``doc_id`` (a null id has a slot like any
    other). Result: ``doc_id``, ``size``, ``text_crc32``, ``law`` (``bytes``:
    shards have near-equal sizes), ``shard``, ``slot`` (the document's place in
    its shard, without gaps from 0), ``grown_shard`` (null: this law does not
    fix where documents go after growth) and ``virtual_slot``.
    """
    text = F.coalesce("text", F.lit(""))
    records = materialize(
        spark,
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            virtual_slot("doc_id", slots).alias("virtual_slot"),
        ),
        "sharded-records",
    )
    sizes = slot_sizes(records)
    slot_map = save_map(rebalanced(sizes, shards), work_path(spark, "slot-map"), 1)
    # Places count on from slot to slot within a shard, so no task sees a whole shard.
    before = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_map = slot_map.join(sizes, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(before, F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        records.withColumn("place", place - 1)
        .join(F.broadcast(slot_map), "virtual_slot")  # at most ``slots`` rows
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("before") + F.col("place")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            "virtual_slot",
        )
    )
