"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "message_log",
    "line_feed",
    "offset_ledger",
    "offset_history",
    "word_totals",
    "kv_snapshot",
    "kv_commands",
    "user_accounts",
    "user_changes",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(records: list[tuple], columns: list[str]) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, repr(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows([tuple(r) for r in df.collect()], df.columns)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return rows([tuple(r[i] for i in idx) for r in got], columns)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(got: list[tuple], want: list[tuple], limit: int = 5) -> str | None:
    """None when equal; else a short description of the first differences."""
    if len(got) == len(want) and all(len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(got, want)):
        return None
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:limit]
    missing = [r for r in want if r not in gs][:limit]
    return f"rows {len(got)} vs {len(want)}; extra {extra}; missing {missing}"


def diff_large(con, df, sql: str, scratch: str) -> str | None:
    """Compare through files, for results too large to collect: both EXCEPT ALL ways must be empty."""
    df.write.mode("overwrite").parquet(scratch)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    got = f"SELECT {cols} FROM read_parquet('{scratch}/*.parquet')"
    want = f"SELECT {cols} FROM ({sql})"
    extra = con.sql(f"SELECT count(*) FROM ({got} EXCEPT ALL {want})").fetchall()[0][0]
    missing = con.sql(f"SELECT count(*) FROM ({want} EXCEPT ALL {got})").fetchall()[0][0]
    if extra == 0 and missing == 0:
        return None
    return f"{extra} extra rows, {missing} missing rows"
