"""Python workers that hold little memory between batches and tasks.

Spark keeps its Python workers for later tasks, and freed memory stays with
them: after a few kinds of work each holds the peak of all. So it goes back to
the system after every batch, and long texts come in small batches.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

TEXTS_PER_BATCH = 1_000
BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand Python workers at most ``TEXTS_PER_BATCH`` rows at once, for all later queries.

    Spark's default of 10,000 suits short rows; of whole texts, the JVM and the
    worker would each hold many megabytes several times. A smaller number stays.
    """
    rows = int(spark.conf.get(BATCH_ROWS_KEY))
    if rows <= 0 or rows > TEXTS_PER_BATCH:
        spark.conf.set(BATCH_ROWS_KEY, TEXTS_PER_BATCH)


def give_back_memory() -> None:
    """Return freed memory to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def batch_udf(function: Callable[..., pd.Series | pd.DataFrame], returns: str):
    """A pandas UDF that applies ``function`` to the columns of each batch."""

    def run(batches: Iterator) -> Iterator:
        for columns in batches:
            result = function(*columns) if isinstance(columns, tuple) else function(columns)
            del columns
            yield result
            del result
            give_back_memory()

    return F.pandas_udf(run, returns, F.PandasUDFType.SCALAR_ITER)
