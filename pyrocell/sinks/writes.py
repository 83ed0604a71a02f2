"""Sinks on plain Parquet folders.

Served tables are folders of versions.  Replacing a table writes a complete new version next to
the old ones; a version counts only once its ``_SUCCESS`` marker exists, and readers take the
newest counted version.  A write that fails part-way therefore leaves the previous contents
readable, and a reader never sees rows of two runs.  Old versions are kept; pruning them is an
operational step outside these jobs.  On object stores the marker check is as strong as the
store's listing consistency.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from pyrocell.sources.snapshots import SUCCESS_MARKER, _fs, list_snapshots, path_exists


class SnapshotExistsError(FileExistsError):
    """A snapshot label that already exists was written again."""


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a table to a new Parquet dataset at ``path``; an existing path is refused, never
    deleted.  To replace a table's contents, publish a new version with ``replace_table``."""
    df.write.mode("errorifexists").parquet(path)


def write_snapshot(df: DataFrame, root: str, label: str) -> str:
    """Write one snapshot folder ``root/label``; an existing label is rejected, not overwritten.

    An empty frame still writes a file with the full schema.  Timestamps are stored in
    microseconds when the session uses ``TIMESTAMP_MICROS`` (see ``pyrocell.session``).
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{label}"
    if path_exists(spark, path):
        raise SnapshotExistsError(f"snapshot {label} already exists under {root}")
    df.write.mode("errorifexists").parquet(path)
    return path


def write_snapshots(df: DataFrame, root: str, label_col: str = "snapshot", expected: list[str] | None = None) -> list[str]:
    """Write every label of ``df`` as its own snapshot folder in one distributed job.

    Each of the ``expected`` labels gets a folder: without rows, an empty snapshot with the full schema.

    Rows are written once, partitioned by a copy of the label, into a private staging folder;
    each label folder is then moved under ``root`` and given its own completion marker.  If any
    label already exists nothing is written.  Returns the labels written, in order.
    """
    spark = df.sparkSession
    existing = {label for label, _ in list_snapshots(spark, root)}
    fs, root_path = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    labels_present = [r[0] for r in df.select(label_col).distinct().collect()]
    empty = sorted(set(expected or []) - set(labels_present))
    clash = sorted((set(labels_present) | set(empty)) & existing)
    if clash:
        raise SnapshotExistsError(f"snapshots already exist under {root}: {clash[:5]}")
    for label in labels_present + empty:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{label}")):
            raise SnapshotExistsError(f"snapshot {label} already exists under {root}")
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    part = "_label"
    # Gathers the rows of a label in few files; a label with very many rows is spread over several tasks.
    df.withColumn(part, F.col(label_col)).hint("rebalance", part).write.partitionBy(part).parquet(staging)
    fs.mkdirs(root_path)
    written = []
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging)):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(part + "=")):
            continue
        label = _unescape(name[len(part) + 1:])
        target = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{label}")
        if not fs.rename(status.getPath(), target):
            raise SnapshotExistsError(f"could not place snapshot {label} under {root}")
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{label}/{SUCCESS_MARKER}")).close()
        written.append(label)
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    for label in empty:
        written.append(label)
        write_snapshot(spark.createDataFrame([], df.schema), root, label)
    return sorted(written)


def _unescape(name: str) -> str:
    """Undo Hive-style ``%XX`` escaping of a partition folder name."""
    out, i = [], 0
    while i < len(name):
        if name[i] == "%" and i + 3 <= len(name):
            try:
                out.append(chr(int(name[i + 1:i + 3], 16)))
                i += 3
                continue
            except ValueError:
                pass
        out.append(name[i])
        i += 1
    return "".join(out)


def _new_version_label() -> str:
    return f"v{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, root: str) -> str:
    """Publish ``df`` as the new contents of the served table at ``root``; returns its version path."""
    path = f"{root.rstrip('/')}/{_new_version_label()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_once(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as the complete folder ``root/name`` unless a complete one exists already.

    For outputs keyed by a replayable id (a micro-batch): a replay finds the complete folder and
    writes nothing; an attempt that died part-way left no marker, so the rewrite goes to a fresh
    sibling ``name~<suffix>`` and readers take one complete folder per name.  Returns whether it
    wrote.
    """
    complete = {label.split("~")[0] for label, _ in list_snapshots(df.sparkSession, root)}
    if name in complete:
        return False
    path = f"{root.rstrip('/')}/{name}"
    if path_exists(df.sparkSession, path):
        path = f"{path}~{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(path)
    return True


def complete_parts(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """``(name, path)`` of one complete folder per name written by ``write_once``, in name order."""
    seen: dict[str, str] = {}
    for label, path in list_snapshots(spark, root):
        seen.setdefault(label.split("~")[0], path)
    return sorted(seen.items())


def replace_table_as(df: DataFrame, root: str, version: str, partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as the version named ``version`` (names must sort in publication order).

    A complete version of that name is refused.  An attempt that died part-way left a folder
    without its marker; the retry goes to a fresh sibling ``version~<suffix>``, which sorts right
    after ``version`` and before any later name.
    """
    spark = df.sparkSession
    if any(label.split("~")[0] == version for label, _ in list_snapshots(spark, root)):
        raise SnapshotExistsError(f"version {version} of the table at {root} exists already")
    path = f"{root.rstrip('/')}/{version}"
    if path_exists(spark, path):
        path = f"{path}~{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(path)
    return path


def read_served(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of a served table; ``FileNotFoundError`` if it has none."""
    snaps = list_snapshots(spark, root)
    if not snaps:
        raise FileNotFoundError(f"no complete version of the table at {root}")
    return spark.read.parquet(snaps[-1][1])


def append_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> None:
    """Append rows to an append-only table; nothing is deduplicated.  ``partition_by`` files the
    rows under ``col=value`` folders so readers can prune by those columns."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(root)


def load_if_empty(df: DataFrame, root: str) -> bool:
    """Load ``df`` into the served table only when it is missing or holds no rows.

    Returns whether it loaded.  A target that exists but cannot be read raises instead of being
    reloaded, so a metadata error never replaces good data.
    """
    spark = df.sparkSession
    if list_snapshots(spark, root):
        if not read_served(spark, root).isEmpty():
            return False
    replace_table(df, root)
    return True
