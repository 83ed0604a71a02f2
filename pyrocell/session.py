"""Session settings the jobs rely on, and where jobs put the folders they write."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall clock for labels and ISO text, microsecond Parquet
# timestamps so snapshots round-trip exactly, and adaptive execution for skewed cells.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "pyrocell",
                  driver_memory: str = "8g", shared_folder: str | None = None) -> SparkSession:
    """A local session for tests and small runs; clusters bring their own session.

    ``shared_folder`` is used for job outputs only where ``spark.checkpoint.dir`` is unset.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if shared_folder and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(shared_folder)
    return configure(spark)


def shared_root(spark: SparkSession) -> str:
    """The shared folder in which jobs keep their outputs: the one ``spark.checkpoint.dir`` names.

    Where that setting is absent, the checkpoint folder given to the session is used.  With
    neither, the job stops before it writes anything.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of one job."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
