"""Lifecycle of snapshot folders and served tables, and the SQLite source."""

import os
import sqlite3
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pyrocell.session import fresh_dir, local_path
from pyrocell.sinks.writes import (
    SnapshotExistsError, append_table, load_if_empty, read_served, replace_table, write_snapshot, write_snapshots,
)
from pyrocell.sources.database import read_sqlite_table
from pyrocell.sources.snapshots import latest_snapshot, list_snapshots, read_latest_snapshot


def _frame(spark, n, ts=datetime(2024, 1, 1, 0, 0, 7, 179575)):
    return spark.createDataFrame([(i, f"L{i % 3}", ts) for i in range(n)], "id bigint, snapshot string, t timestamp")


def test_snapshot_keeps_microseconds_and_rejects_repeats(spark):
    root = fresh_dir(spark, "t_snap")
    write_snapshot(_frame(spark, 5), root, "20240101_000007")
    back = spark.read.parquet(f"{root}/20240101_000007")
    assert back.first()["t"] == datetime(2024, 1, 1, 0, 0, 7, 179575)
    with pytest.raises(SnapshotExistsError):
        write_snapshot(_frame(spark, 2), root, "20240101_000007")
    assert spark.read.parquet(f"{root}/20240101_000007").count() == 5


def test_empty_snapshot_keeps_schema(spark):
    root = fresh_dir(spark, "t_empty")
    write_snapshot(_frame(spark, 3).where(F.lit(False)), root, "20240101_000000")
    back = spark.read.parquet(f"{root}/20240101_000000")
    assert back.columns == ["id", "snapshot", "t"] and back.count() == 0


def test_snapshots_one_folder_per_label(spark):
    root = fresh_dir(spark, "t_snaps")
    assert write_snapshots(_frame(spark, 30), root) == ["L0", "L1", "L2"]
    labels = [lb for lb, _ in list_snapshots(spark, root)]
    assert labels == ["L0", "L1", "L2"]
    assert all(os.path.exists(os.path.join(local_path(p), "_SUCCESS")) for _, p in list_snapshots(spark, root))
    assert spark.read.parquet(f"{root}/L1").where("snapshot = 'L1'").count() == 10
    with pytest.raises(SnapshotExistsError):
        write_snapshots(_frame(spark, 3), root)


def test_latest_snapshot_skips_incomplete_and_other_files(spark):
    root = fresh_dir(spark, "t_latest")
    write_snapshot(_frame(spark, 2), root, "20240101_000000")
    write_snapshot(_frame(spark, 3), root, "20240102_000000")
    newer = os.path.join(local_path(root), "20240103_000000")
    os.makedirs(newer)
    open(os.path.join(newer, "part-0.parquet"), "w").close()
    open(os.path.join(local_path(root), "notes.txt"), "w").close()
    label, df = read_latest_snapshot(spark, root)
    assert label == "20240102_000000" and df.count() == 3


def test_no_snapshot_raises(spark):
    with pytest.raises(FileNotFoundError):
        latest_snapshot(spark, fresh_dir(spark, "t_none"))


def test_replace_keeps_last_good_contents_on_failure(spark):
    root = fresh_dir(spark, "t_replace")
    replace_table(_frame(spark, 4), root)
    replace_table(_frame(spark, 6), root)
    assert read_served(spark, root).count() == 6
    failing = _frame(spark, 6).withColumn("id", F.when(F.col("id") == 5, F.raise_error("boom")).otherwise(F.col("id")))
    with pytest.raises(Exception):
        replace_table(failing, root)
    assert read_served(spark, root).count() == 6


def test_append_twice_doubles(spark):
    root = fresh_dir(spark, "t_append")
    append_table(_frame(spark, 4), root)
    append_table(_frame(spark, 4), root)
    assert spark.read.parquet(root).count() == 8


def test_load_if_empty(spark):
    root = fresh_dir(spark, "t_once")
    assert load_if_empty(_frame(spark, 0), root)          # missing: load (empty)
    assert load_if_empty(_frame(spark, 3), root)          # empty: load
    assert not load_if_empty(_frame(spark, 9), root)      # populated: skip
    assert read_served(spark, root).count() == 3
    broken = fresh_dir(spark, "t_broken")
    os.makedirs(os.path.join(local_path(broken), "v1"))
    with open(os.path.join(local_path(broken), "v1", "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    open(os.path.join(local_path(broken), "v1", "_SUCCESS"), "w").close()
    with pytest.raises(Exception):
        load_if_empty(_frame(spark, 2), broken)


def test_sqlite_table_in_partitions_without_shape(spark):
    folder = local_path(fresh_dir(spark, "t_sqlite"))
    os.makedirs(folder)
    db = os.path.join(folder, "fires.sqlite")
    con = sqlite3.connect(db)
    con.execute('CREATE TABLE "Fires" (FOD_ID INTEGER, FIRE_NAME TEXT, FIRE_SIZE REAL, Shape BLOB)')
    con.executemany("INSERT INTO Fires (rowid, FOD_ID, FIRE_NAME, FIRE_SIZE, Shape) VALUES (?, ?, ?, ?, ?)",
                    [(r, r, f"fire {r}", r / 10, b"\x00\x01") for r in list(range(1, 40)) + [100, 250, 251]])
    con.commit()
    con.close()
    df = read_sqlite_table(spark, db, "Fires", partitions=4, exclude=["Shape"])
    assert df.columns == ["FOD_ID", "FIRE_NAME", "FIRE_SIZE"]
    assert df.rdd.getNumPartitions() > 1
    ids = sorted(r[0] for r in df.select("FOD_ID").collect())
    assert ids == list(range(1, 40)) + [100, 250, 251]
    with pytest.raises(ValueError):
        read_sqlite_table(spark, db, "Fires", exclude=["Geometry"])


def test_write_once_skips_replays_and_survives_partial_attempts(spark):
    from pyrocell.sinks.writes import complete_parts, write_once
    root = fresh_dir(spark, "t_once_batches")
    assert write_once(_frame(spark, 3), root, "batch_000000000000")
    assert not write_once(_frame(spark, 3), root, "batch_000000000000")
    partial = os.path.join(local_path(root), "batch_000000000001")
    os.makedirs(partial)
    open(os.path.join(partial, "part-0.parquet"), "w").close()
    assert write_once(_frame(spark, 2), root, "batch_000000000001")
    parts = complete_parts(spark, root)
    assert [n for n, _ in parts] == ["batch_000000000000", "batch_000000000001"]
    assert spark.read.parquet(*[p for _, p in parts]).count() == 5
