"""Strict parsing of counter values kept as text.

Counters in the key-value store and the increments sent to them are text. A
value counts as an integer only when it is plain base 10 (an optional ``-``
followed by ASCII digits) and fits in 64 bits; ``" 7"``, ``"1.5"``, ``"+3"``
and ``""`` do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT64_MAX = 9_223_372_036_854_775_807
INT64_MIN = -9_223_372_036_854_775_808

_BASE10 = r"^-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int64(c: str | Column) -> Column:
    """The 64-bit value of a strict base-10 integer text, else null."""
    c = _col(c)
    return F.when(c.rlike(_BASE10), c.try_cast("bigint"))


def is_int64(c: str | Column) -> Column:
    """True when the text is a strict base-10 integer that fits in 64 bits."""
    return F.coalesce(parse_int64(c).isNotNull(), F.lit(False))


def wide(c: str | Column) -> Column:
    """A 64-bit integer widened to a decimal, so sums can be checked for overflow."""
    return _col(c).cast("decimal(38,0)")


def fits_int64(c: str | Column) -> Column:
    """True when a decimal lies in the 64-bit range."""
    c = _col(c)
    return (c >= F.lit(INT64_MIN).cast("decimal(38,0)")) & (c <= F.lit(INT64_MAX).cast("decimal(38,0)"))
