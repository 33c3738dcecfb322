"""Reading keyed tables in parallel id ranges.

A table is read with one query per id range, so every task pulls its own
slice. The ranges hold about equally many rows, however the ids are spread:
they are cut at approximate quantiles of the ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def split_points(ids: DataFrame, column: str, ranges: int) -> list[int]:
    """Up to ``ranges - 1`` ids that cut the table into ranges of about equally many rows."""
    shares = [i / ranges for i in range(1, ranges)]
    return sorted({int(point) for point in ids.approxQuantile(column, shares, 0.1 / ranges)}) if shares else []


def range_conditions(column: str, points: Sequence[int]) -> list[str]:
    """One SQL condition for each range between the points; every row meets exactly one, null ids the first."""
    if not points:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(points, points[1:])]
    return [f"({column} < {points[0]} OR {column} IS NULL)", *between, f"{column} >= {points[-1]}"]


def read_jdbc_by_id_ranges(
    spark: SparkSession, url: str, table: str, column: str, ranges: int, properties: dict[str, str] | None = None
) -> DataFrame:
    """A database table, read by one query for each range of ``column``."""
    properties = dict(properties or {})
    ids = spark.read.jdbc(url, f"(SELECT {column} FROM {table}) ids", properties=properties)
    conditions = range_conditions(column, split_points(ids, column, ranges))
    return spark.read.jdbc(url, table, predicates=conditions, properties=properties)


def read_parquet_by_id_ranges(spark: SparkSession, path: str, schema: T.StructType, column: str, ranges: int) -> DataFrame:
    """A Parquet table, read by one scan for each range of ``column``; row groups of other ranges are skipped."""
    table = spark.read.schema(schema).parquet(path)
    conditions = range_conditions(column, split_points(table.select(column), column, ranges))
    return reduce(DataFrame.unionAll, [table.where(condition) for condition in conditions])
