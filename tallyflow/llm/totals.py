"""Sums over all rows that fit one short vector, and joins that spread hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.workers import give_back_memory
from tallyflow.operators.sequence import join_on

#: A key with more than this part of all rows is hot, so there are never more hot keys than this.
HOT_KEYS = 1_000


def summed(rows: DataFrame, length: int, count: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """The sum of the integer vectors of ``length`` that ``count`` returns for the batches of ``rows``.

    Each task adds up its own batches first, and Spark the tasks, so the driver
    gets ``length`` numbers at most.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            total += count(batch)
            give_back_memory()
        place = np.flatnonzero(total)
        yield pd.DataFrame({"place": place, "n": total[place]})

    result = np.zeros(length, np.int64)
    parts = rows.mapInPandas(add_up, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    for place, n in parts.collect():
        result[place] = n
    return result


def join_counted(rows: DataFrame, keyed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of ``keyed``, which holds each key of ``rows`` once with its number of rows ``n``.

    Hot keys are broadcast, so their rows stay where they are; all others meet
    in a shuffle. Null equals null.
    """
    total = keyed.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(keyed.where(F.col("n") * HOT_KEYS > total))
    rest = join_on(rows, hot.select(*keys), keys, "left_anti")
    return join_on(rows, hot, keys).unionByName(join_on(rest, keyed, keys))
