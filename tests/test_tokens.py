"""Tokenizing: the split rule of the counting jobs."""

import pytest

from tallyflow.functions.numbers import is_int64, parse_int64
from tallyflow.functions.text import slot_start, tokens

CASES = [
    ("a  a", ["a", "", "a"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    (" ", []),
    ("   ", []),
    ("", [""]),
    ("a\ta", ["a\ta"]),
    ("A a, 你好", ["A", "a,", "你好"]),
    ("x \t", ["x", "\t"]),
    ("word\r", ["word\r"]),
    ("  two  spaces  ", ["", "", "two", "", "spaces"]),
    (None, None),
]


def java_split(line):
    """String.split(" ") of the JVM: split at every space, trailing empty tokens dropped."""
    if line is None:
        return None
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("line,want", CASES)
def test_cases_match_the_jvm_rule(line, want):
    assert java_split(line) == want


def test_tokens_expression(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", tokens("line").alias("t")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]


def test_tokens_on_every_short_string(spark):
    alphabet = ["a", " ", "\t"]
    strings = [""]
    frontier = [""]
    for _ in range(5):
        frontier = [s + c for s in frontier for c in alphabet]
        strings += frontier
    df = spark.createDataFrame([(s,) for s in strings], "line string")
    got = {r.line: r.t for r in df.select("line", tokens("line").alias("t")).collect()}
    assert all(got[s] == java_split(s) for s in strings)


def test_strict_integers(spark):
    values = ["7", "-7", "007", " 7", "7 ", "+7", "1.5", "", "ten", "9223372036854775807",
              "9223372036854775808", "-9223372036854775808", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: (r.n, r.ok) for r in df.select("v", parse_int64("v").alias("n"), is_int64("v").alias("ok")).collect()}
    assert got["7"] == (7, True) and got["-7"] == (-7, True) and got["007"] == (7, True)
    for bad in [" 7", "7 ", "+7", "1.5", "", "ten", "9223372036854775808", None]:
        assert got[bad] == (None, False), bad
    assert got["9223372036854775807"][0] == 2**63 - 1
    assert got["-9223372036854775808"][0] == -(2**63)


def test_slots_are_epoch_aligned(spark):
    df = spark.sql("SELECT timestamp'2026-03-02 00:00:03.5' AS ts, timestamp'2026-03-02 00:00:04' AS even")
    row = df.select(slot_start("ts").alias("s"), slot_start("even").alias("e")).first()
    assert row.s == row.e.replace(second=2)
    assert row.e.second == 4
