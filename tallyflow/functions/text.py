"""Column expressions for text: tokens and arrival slots.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrival batches are 2-second slots of the epoch.
BATCH_MICROS = 2_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: str | Column) -> Column:
    """The tokens of a line, split at every single space.

    The counting jobs split the way the JVM's ``String.split(" ")`` does: empty
    tokens at the end are dropped, so ``"a "`` gives ``["a"]`` and a line of
    spaces gives nothing, while an empty line gives one empty token. Inner and
    leading empty tokens stay (``"a  a"`` gives ``["a", "", "a"]``). Tabs,
    carriage returns, case and punctuation are kept. A null line gives no
    tokens.

    ``rtrim`` removes trailing spaces (U+0020 only), which are exactly the
    trailing empty tokens; the split then keeps every other token.
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def slot_start(ts: str | Column, micros: int = BATCH_MICROS) -> Column:
    """The start of the fixed slot of ``micros`` microseconds holding ``ts``.

    Computed on epoch microseconds, so it does not depend on the session time
    zone; 2-second slots are the arrival batches of the spool jobs.
    """
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def hour_start(ts: str | Column) -> Column:
    """``ts`` truncated to the hour in UTC."""
    return slot_start(ts, 3_600_000_000)


def utf8(c: str | Column) -> Column:
    """Binary message bytes as UTF-8 text; malformed bytes become replacement characters, null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))
