"""Running micro-batch jobs, and tables that survive replays and restarts.

Structured Streaming hands ``foreachBatch`` the same rows under the same
batch id when a batch is run again after a failure. Every sink here writes a
batch's results under a folder named by that id, replacing what an earlier
attempt wrote, so running a batch twice leaves one copy. State carried from
batch to batch is a versioned table: batch ``m`` reads version ``m - 1`` and
writes version ``m``.
"""

from __future__ import annotations

import signal
import threading
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


LEFT_FOR_NEXT_START = "stop requested: this batch is left for the next start"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the rows stored for one batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if the table at ``path`` was written to its end: Spark adds the marker file last."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every stored batch, with its ``batch`` id as a column; empty when none was stored."""
    try:
        return spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))


def read_version(spark: SparkSession, root: str, version: int, schema: T.StructType) -> DataFrame:
    """State version ``version``, or an empty table before the first one."""
    if version < 0:
        return spark.createDataFrame([], schema)
    path = f"{root}/v={int(version)}"
    if not is_complete(spark, path):
        raise FileNotFoundError(f"state version {version} is missing or incomplete: {path}")
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={int(version)}")


def stored_table(spark: SparkSession, table: DataFrame, root: str, batches_root: str) -> DataFrame:
    """``table`` written as the version that holds all batches stored so far, and read back."""
    stored = read_batches(spark, batches_root, T.StructType([])).agg(F.max("batch")).first()[0]
    version = -1 if stored is None else stored
    write_version(table, root, version)
    return spark.read.parquet(f"{root}/v={version}")


def run_to_end(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``handle`` on every micro-batch of what the source holds now, then stop.

    Micro-batches respect the source's per-trigger limits. The checkpoint records
    which input was read, so a later run on it reads only what is new.
    """
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class LiveJob:
    """A job that looks for new input at fixed intervals until it is asked to stop.

    :meth:`stop` waits for the batch at work to be handled and recorded. A batch
    that begins after the request is not handled at all: the next start on the same
    checkpoint gets it whole, so stopping neither loses nor repeats anything.
    """

    def __init__(
        self, stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], every: str = "2 seconds"
    ):
        self._turn = threading.Lock()
        self._stopping = False

        def handle_unless_stopping(batch: DataFrame, batch_id: int) -> None:
            with self._turn:
                if self._stopping:
                    raise RuntimeError(LEFT_FOR_NEXT_START)
                handle(batch, batch_id)

        writer = stream.writeStream.foreachBatch(handle_unless_stopping).option("checkpointLocation", checkpoint)
        self.query = writer.trigger(processingTime=every).start()

    def stop(self) -> None:
        """Stop after the current batch; an error that ended the job earlier is raised here."""
        with self._turn:
            self._stopping = True
        while self.query.isActive and self.query.status["isTriggerActive"]:
            time.sleep(0.05)
        self.query.stop()
        error = self.query.exception()
        if error is not None and LEFT_FOR_NEXT_START not in str(error):
            raise error

    def stop_on_signal(self, number: int = signal.SIGTERM) -> None:
        """Stop in the same way when the process is asked to end. Call it from the main thread."""
        signal.signal(number, lambda *_: self.stop())


def echo(df: DataFrame, order: Sequence[str]) -> None:
    """Print rows in order, fetching one partition at a time."""
    for row in df.orderBy(*order).toLocalIterator():
        print(*row, sep="\t")


def materialize_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """``df`` written at ``path`` on the first call and read back on every later one.

    A job that restarts on its checkpoint reuses the table it started from.
    """
    if not is_complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
