"""Hooks for user code inside a stream: per micro-batch, per partition and per key.

``for_each_batch`` calls user code once per micro-batch and once per
partition of it. ``fold_by_key`` keeps one state value per key and folds each
micro-batch's new values into it with a user function, through Spark's
state store (``applyInPandasWithState``), so the state is checkpointed and
restored with the query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyflow.functions.shipping import ship_by_value

ship_by_value(__name__)


def sum_fold(values: list[int], previous: int | None) -> int | None:
    """The default fold: add the new values to the previous total."""
    return (previous or 0) + sum(values)


def fold_by_key(
    stream: DataFrame,
    key: str,
    value: str,
    fold: Callable[[list[int], int | None], int | None] = sum_fold,
    merge: Callable[[int, int], int] | None = None,
) -> DataFrame:
    """Per micro-batch, each key with new values and its state after ``fold``.

    ``fold(new_values, previous_state)`` returns the new state, or None to
    drop the key's state. Output rows: ``key, state`` (update mode).

    A fold whose states can be joined by ``merge(state, state)`` first folds the
    values where they lie, from no state. Only these parts meet, so a common key
    is a few rows. Without ``merge`` all new values of a key come to one task.
    """
    out_schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("state", T.LongType())])
    state_schema = T.StructType([T.StructField("state", T.LongType())])

    def step(k: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new_values = [int(v) for frame in frames for v in frame[value].tolist()]
        previous = state.get[0] if state.exists else None
        if merge is None:
            folded = fold(new_values, previous)
        else:
            folded = reduce(merge, new_values if previous is None else [previous, *new_values])
        if folded is None:
            state.remove()
        else:
            state.update((int(folded),))
        yield pd.DataFrame({key: [k[0]], "state": pd.array([folded], dtype="Int64")})

    def fold_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = {k: fold(group.tolist(), None) for k, group in frame.groupby(key, dropna=False)[value]}
            kept = {k: part for k, part in parts.items() if part is not None}
            yield pd.DataFrame({key: kept.keys(), value: kept.values()})

    values = stream.select(key, value)
    if merge is not None:
        values = values.mapInPandas(fold_parts, T.StructType([out_schema[0], T.StructField(value, T.LongType())]))
    return values.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    on_partition: Callable[[Iterator[pd.DataFrame], int], Iterator[pd.DataFrame]] | None = None,
    partition_schema: T.StructType | None = None,
    partition_sink: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Run ``on_batch`` once per micro-batch and ``on_partition`` once per partition of it.

    ``on_partition`` gets the partition's rows as pandas batches and the
    micro-batch id, and yields result rows of ``partition_schema``, which are
    handed to ``partition_sink`` with the micro-batch id. Runs over what the
    source holds now and stops.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        on_batch(batch, batch_id)
        if on_partition is not None:
            per_partition = batch.mapInPandas(lambda frames: on_partition(frames, batch_id), partition_schema)
            partition_sink(per_partition, batch_id)

    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
