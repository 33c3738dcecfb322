"""Whole-file checks over the spooled lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per file: its line count, arrival time and a 128-bit content hash.

    The hash XORs a hash of every (line_no, value) pair, so it does not
    depend on row order and needs no sort or collection of a file's lines.
    """
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("received_at").alias("received_at"),
        F.bit_xor(F.xxhash64(F.col("line_no"), F.col("value"))).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), F.col("value"), F.col("line_no"))).alias("_h2"),
    )


def repeated_files(lines: DataFrame) -> DataFrame:
    """Files whose lines equal those of an earlier file: ``file_name, original_file_name, lines``.

    Files are grouped by fingerprint; the original of a group is the earliest
    arrival, ties by smaller name. Each other file is then compared line by
    line with its original only (never all pairs of a group), so a hash
    collision can not make two different files look like copies.
    """
    prints = file_fingerprints(lines)
    originals = prints.groupBy("lines", "_h1", "_h2").agg(
        F.min(F.struct("received_at", "file_name")).getField("file_name").alias("original_file_name"),
        F.count(F.lit(1)).alias("_files"),
    ).where(F.col("_files") > 1)
    candidates = (
        prints.join(originals, ["lines", "_h1", "_h2"])
        .where(F.col("file_name") != F.col("original_file_name"))
        .select("file_name", "original_file_name", "lines")
    )
    copy_lines = lines.select("file_name", "line_no", "value").join(candidates, "file_name")
    original_lines = lines.select(
        F.col("file_name").alias("original_file_name"), "line_no", F.col("value").alias("_original_value")
    )
    matched = (
        copy_lines.join(original_lines, ["original_file_name", "line_no"])
        .where(F.col("value") == F.col("_original_value"))
        .groupBy("file_name", "original_file_name", "lines")
        .agg(F.count(F.lit(1)).alias("_equal"))
    )
    return matched.where(F.col("_equal") == F.col("lines")).select("file_name", "original_file_name", "lines")
