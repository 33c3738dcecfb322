"""Session settings and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or their results
put them under the folder named by ``spark.checkpoint.dir``: on a cluster that
is a shared file system every executor can reach, so a lost executor never
takes written data with it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tallyflow",
    driver_memory: str = "16g",
) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and shuffle widths at run time; times are
    UTC so that hour and 2-second slots mean the same everywhere.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session must name a shared folder, because a machine-local one
    would vanish with the executor that wrote it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tallyflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tallyflow/{name}-{uuid.uuid4().hex}"


def job_path(spark: SparkSession, name: str) -> str:
    """The lasting folder of the job called ``name``: each start under that name finds what the last one left."""
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(f"a job's name may hold letters, digits, '_', '-' and '.': {name!r}")
    return f"{checkpoint_root(spark)}/tallyflow/jobs/{name}"


def materialize(spark: SparkSession, df, name: str = "stage"):
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Used between steps of iterative jobs: the written table survives the loss
    of any executor, and the plan that follows starts from it instead of
    carrying every earlier step.
    """
    path = work_path(spark, name)
    df.write.parquet(path)
    # With the schema given, no job has to find it in the files.
    return spark.read.schema(df.schema).parquet(path)
