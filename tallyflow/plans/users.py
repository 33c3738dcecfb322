"""Jobs over the user table and its change feed.

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame. Jobs that produce a new table write it under
the session's checkpoint folder, never over their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import users as U
from tallyflow.session import materialize, work_path
from tallyflow.sources.jdbc import read_parquet_by_id_ranges
from tallyflow.sources.tables import USER_ACCOUNTS, read_table, table_path


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_accounts")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_changes")


def read_user_table(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """The user table as typed rows, read in parallel id ranges."""
    return read_parquet_by_id_ranges(spark, table_path(tables_dir, "user_accounts"), USER_ACCOUNTS, "id", partitions)


def filter_users(spark: SparkSession, tables_dir: str, name: str | None = None, nickname: str | None = None) -> DataFrame:
    """Rows with the bound name (default: the most common one) and, if given, nickname.

    The predicates are plain equalities, so they reach the scan (or the
    database) as pushed filters.
    """
    users = _users(spark, tables_dir)
    if name is None:
        top = (
            users.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.col("name"))
            .limit(1)
            .first()
        )
        if top is None:
            return users.limit(0)
        name = top["name"]
    rows = users.where(F.col("name") == F.lit(name))
    if nickname is not None:
        rows = rows.where(F.col("nickname") == F.lit(nickname))
    return rows.select("id", "name", "nickname")


def insert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table with the requested inserts appended; rejected inserts are written beside it."""
    table, rejected = U.insert_rows(_users(spark, tables_dir), _changes(spark, tables_dir))
    base = work_path(spark, "insert_users")
    rejected.write.parquet(f"{base}/rejected")
    table.write.parquet(f"{base}/table")
    return spark.read.parquet(f"{base}/table")


def delete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table without the rows matched by the feed's deletes (by id or exact name)."""
    return U.delete_rows(_users(spark, tables_dir), U.of_op(_changes(spark, tables_dir), "delete"))


def update_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after the feed's updates; ids not in the table change nothing."""
    return U.update_rows(_users(spark, tables_dir), U.of_op(_changes(spark, tables_dir), "update"))


def _transactions(spark: SparkSession, tables_dir: str):
    return U.apply_transactions(
        _users(spark, tables_dir),
        _changes(spark, tables_dir),
        checkpoint=lambda df: materialize(spark, df, "user_txn_step"),
    )


def atomic_user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction of the feed: its size and whether it was applied."""
    _, outcome = _transactions(spark, tables_dir)
    return outcome


def user_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table after the whole feed, transactions all or nothing, written as a new table."""
    table, _ = _transactions(spark, tables_dir)
    return materialize(spark, table, "user_accounts")
