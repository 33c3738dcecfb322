"""Sliding word counts as a lasting stream.

Per word, the state holds only the window starts from which its count will
differ: a slot's lines enter the windows at one start and leave them at another.
Once no more lines can reach a window, the stretch of windows up to there is
written with its count, and an event-time timer wakes words that get no new
lines. So a stretch is written once, however the input was cut into
micro-batches, and the state of a word ends with its last window.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyflow.functions.shipping import ship_by_value
from tallyflow.functions.text import BATCH_MICROS
from tallyflow.operators.windows import runs_of_changes, windows_of_runs
from tallyflow.operators.words import explode_words, with_batch_start
from tallyflow.streaming import batches as B

ship_by_value(__name__)

RUNS = "word string, _at long, _until long, _count long"
STATE = "words array<string>, starts array<long>, deltas array<long>"


def _slot_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.groupby(["group", "word", "slot"], as_index=False).agg(n=("slot", "size"))


def finished_runs(changes: dict[str, Counter], final: int) -> list[tuple[str, int, int, int]]:
    """Take the stretches of windows that end at or before start ``final`` out of ``changes``.

    What a word still counts there stays behind as one change.
    """
    runs = []
    for word, deltas in changes.items():
        count, since = 0, 0
        for start in sorted(start for start in deltas if start <= final):
            if count:
                runs.append((word, since, start, count))
            count, since = count + deltas.pop(start), start
        if count:
            deltas[since] = count
    return runs


def window_tracker(length_micros: int):
    def track(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        changes: dict[str, Counter] = defaultdict(Counter)
        if state.exists:
            for word, start, delta in zip(*state.get, strict=True):
                changes[word][start] += delta
        if not state.hasTimedOut:
            for frame in frames:
                slots = frame["slot"].astype("datetime64[us]").astype("int64")
                for word, slot, n in zip(frame["word"].tolist(), slots.tolist(), frame["n"].tolist(), strict=True):
                    changes[word][slot - length_micros + BATCH_MICROS] += n
                    changes[word][slot + BATCH_MICROS] -= n
        # Lines up to the watermark are complete, and so are windows that end with its slot.
        reach = length_micros - BATCH_MICROS
        final = state.getCurrentWatermarkMs() * 1_000 - reach
        runs = finished_runs(changes, final)
        left = [(word, start, delta) for word, deltas in changes.items() for start, delta in deltas.items() if delta]
        if left:
            state.update(tuple(map(list, zip(*left, strict=True))))
            state.setTimeoutTimestamp((min(start for _, start, _ in left if start > final) + reach) // 1_000)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(runs, columns=["word", "_at", "_until", "_count"])

    return track


def run_sliding_counts(
    stream: DataFrame, job_root: str, length_micros: int = 600_000_000, late_by: str = "10 minutes", groups: int = 1_024
) -> None:
    """Count words in sliding windows over all lines there are now; a later call on ``job_root`` goes on.

    A line may be read up to ``late_by`` after lines that arrived later; Spark drops
    lines that are later still. Words are stored in ``groups`` by their hash.
    ``length_micros`` and ``groups`` belong to the checkpoint.
    """
    if length_micros % BATCH_MICROS:
        raise ValueError("window length must be a multiple of the slide")
    group = F.pmod(F.xxhash64("word"), F.lit(groups)).alias("group")
    words = explode_words(with_batch_start(stream), keep=["batch_start"])
    runs = (
        words.select(group, "word", F.col("batch_start").alias("slot"))
        .mapInPandas(_slot_counts, "group long, word string, slot timestamp, n long")
        .withWatermark("slot", late_by)
        .groupBy("group")
        .applyInPandasWithState(window_tracker(length_micros), RUNS, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )
    B.run_to_end(runs, f"{job_root}/checkpoint", lambda batch, number: B.write_batch(batch, f"{job_root}/runs", number))


def sliding_windows(spark: SparkSession, job_root: str, length_micros: int = 600_000_000) -> DataFrame:
    """``window_start, window_end, word, count`` over all lines read so far.

    Written stretches are final. Windows that later lines may still reach are read
    from the job's state.
    """
    root, checkpoint = f"{job_root}/runs", f"{job_root}/checkpoint"
    runs = spark.createDataFrame([], RUNS)
    if B.is_complete(spark, B.batch_path(root, 0)):
        # A batch that was written but not recorded is written again at the next start.
        recorded = spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]
        written = spark.read.parquet(root).where(F.col("batch") <= recorded).select(runs.columns)
        stored = spark.read.format("statestore").option("batchId", recorded).load(checkpoint).select("value.groupState.*")
        changes = stored.select(F.explode(F.arrays_zip("words", "starts", "deltas")).alias("_c")).select(
            F.col("_c.words").alias("word"), F.col("_c.starts").alias("_at"), F.col("_c.deltas").alias("_delta")
        )
        runs = written.unionByName(runs_of_changes(changes, ["word"]).select(runs.columns))
    return windows_of_runs(runs, ["word"], length_micros, BATCH_MICROS, "count")
