"""Schemas and readers of the service's tables.

Every reader declares its schema instead of inferring it, so a batch job and
a stream over the same folder see the same columns. Tables are Parquet files
or folders; a table is addressed by the folder holding it and its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

LINE_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

OFFSET_LEDGER = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
])

OFFSET_HISTORY = T.StructType(OFFSET_LEDGER.fields + [T.StructField("batch_time", T.TimestampType())])

WORD_TOTALS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("total", T.LongType()),
])

KV_SNAPSHOT = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("expires_at", T.TimestampType()),
])

KV_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("arg", T.StringType()),
])

USER_ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("nickname", T.StringType()),
])

USER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "message_log": MESSAGE_LOG,
    "line_feed": LINE_FEED,
    "offset_ledger": OFFSET_LEDGER,
    "offset_history": OFFSET_HISTORY,
    "word_totals": WORD_TOTALS,
    "kv_snapshot": KV_SNAPSHOT,
    "kv_commands": KV_COMMANDS,
    "user_accounts": USER_ACCOUNTS,
    "user_changes": USER_CHANGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table file or folder.

    The stream source lists what a glob matches; bracketing the last character
    turns a path into a glob that matches exactly that file or folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of the files that land in it."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(table_path(tables_dir, name)))
