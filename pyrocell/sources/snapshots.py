"""Snapshot folders: one Parquet folder per fetch label under a root, newest label wins.

A snapshot is complete when its folder holds the ``_SUCCESS`` marker that Spark's file
committer writes last; folders without it (a write still running or one that failed) are
skipped.  A plain ``<label>.parquet`` file also counts as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_snapshots(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """``(label, path)`` of every complete snapshot directly under ``root``, sorted by label."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        full = status.getPath().toString()
        if status.isDirectory():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(full + "/" + SUCCESS_MARKER)):
                found.append((name, full))
        elif name.endswith(".parquet"):
            found.append((name[: -len(".parquet")], full))
    return sorted(found)


def subfolders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(name, path)`` of every folder directly under ``path``."""
    fs, p = _fs(spark, path)
    return [(s.getPath().getName(), s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def latest_snapshot(spark: SparkSession, root: str) -> tuple[str, str]:
    """The complete snapshot with the greatest label; ``FileNotFoundError`` when there is none."""
    snaps = list_snapshots(spark, root)
    if not snaps:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return snaps[-1]


def read_latest_snapshot(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """The label and rows of the newest complete snapshot, read with its stored schema."""
    label, path = latest_snapshot(spark, root)
    return label, spark.read.parquet(path)


def greatest_label(df: DataFrame, label_col: str = "snapshot") -> str | None:
    """The greatest label in a table: one aggregate, answered from Parquet statistics where possible."""
    return df.agg(F.max(label_col)).first()[0]


def rows_of_latest_label(df: DataFrame, label_col: str = "snapshot") -> tuple[str, DataFrame]:
    """The greatest label of a labelled table and its rows; the literal filter reaches the scan.

    Raises ``FileNotFoundError`` for an empty table, as no snapshot exists.
    """
    label = greatest_label(df, label_col)
    if label is None:
        raise FileNotFoundError("no snapshot: the table has no labelled rows")
    return label, df.where(F.col(label_col) == F.lit(label))


def labels_ranked(df: DataFrame, n: int, label_col: str = "snapshot") -> list[str]:
    """The ``n`` greatest distinct labels, greatest first (a top-n over the distinct labels)."""
    rows = df.select(label_col).distinct().orderBy(F.col(label_col).desc()).limit(n).collect()
    return [r[0] for r in rows]
