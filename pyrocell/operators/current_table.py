"""The stored table of current detections, brought up to date without rewriting what did not change.

The table is a folder of versions, each named by the newest fetch label it merged and holding only
the acquisition days that its fetches touched, one folder a day.  For each day readers take the
newest version that has it.  A version counts once its completion marker exists, so the name of the
newest complete version is the watermark: contents and watermark change in one step, and a run that
died is simply repeated.  Old files of a rewritten day stay until they are pruned, which is an
operational step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pyrocell.functions.grid import valid_point
from pyrocell.operators.identity import CURRENT_VALUES, IDENTITY, MERGED_COLUMNS
from pyrocell.sinks.writes import replace_table_as
from pyrocell.sources.snapshots import list_snapshots, subfolders

SCHEMA = (
    "latitude double, longitude double, acq_date string, acq_time bigint, satellite string, bright_ti4 double, bright_ti5 double, frp double, "
    "confidence string, daynight string, version string, first_snapshot string, last_snapshot string, n_fetches bigint"
)
DAY = "_day"


def watermark(spark: SparkSession, root: str) -> str | None:
    """The greatest label merged so far; null for a table that does not exist yet."""
    versions = list_snapshots(spark, root)
    return versions[-1][0].split("~")[0] if versions else None


def day_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder that holds the current rows of each acquisition day."""
    folders = {}
    for _, version in list_snapshots(spark, root):
        folders.update(subfolders(spark, version))
    return folders


def read_current(spark: SparkSession, root: str, days: DataFrame | None = None) -> DataFrame:
    """The table's rows; ``days`` (one column of acquisition days) narrows what is read to their folders."""
    folders = day_folders(spark, root)
    if days is not None:
        named = days.select(F.coalesce(F.concat(F.lit(f"{DAY}="), days.columns[0]), F.lit(f"{DAY}=__HIVE_DEFAULT_PARTITION__"))).distinct()
        asked = {r[0] for r in named.collect()}
        # Folder names escape some characters; a day that needs it is always read, and so written again.
        folders = {name: path for name, path in folders.items() if name in asked or "%" in name}
    return spark.read.schema(SCHEMA).parquet(*folders.values()) if folders else spark.createDataFrame([], SCHEMA)


def upsert_newer(current: DataFrame, fetches: DataFrame) -> DataFrame:
    """``current`` after merging fetches whose labels are all newer, in label order.

    A known detection takes the values of its newest row and counts each new label that holds it
    once.  One aggregation with one shuffle.
    """
    stored = current.select(
        *IDENTITY, F.struct(F.col("last_snapshot").alias("snapshot"), F.lit(None).cast("long").alias("source_row"), *CURRENT_VALUES).alias("newest"),
        F.col("first_snapshot").alias("first"), F.col("n_fetches").alias("n"), F.lit(None).cast("string").alias("label"))
    new = fetches.where(valid_point()).select(
        *IDENTITY, F.struct("snapshot", "source_row", *CURRENT_VALUES).alias("newest"),
        F.col("snapshot").alias("first"), F.lit(0).cast("long").alias("n"), F.col("snapshot").alias("label"))
    merged = stored.unionByName(new).groupBy(*IDENTITY).agg(
        F.max("newest").alias("newest"), F.min("first").alias("first_snapshot"), (F.sum("n") + F.size(F.collect_set("label"))).alias("n_fetches"))
    return merged.select(*IDENTITY, *[F.col("newest")[c].alias(c) for c in CURRENT_VALUES], "first_snapshot",
                         F.col("newest.snapshot").alias("last_snapshot"), "n_fetches").select(*MERGED_COLUMNS)


def merge_newer(fires: DataFrame, root: str) -> str | None:
    """Merge the fetches newer than the table's watermark; returns the new watermark.

    Only days with a detection in those fetches are read and written.  Without newer fetches nothing
    changes.
    """
    spark = fires.sparkSession
    merged = watermark(spark, root)
    newer = fires if merged is None else fires.where(F.col("snapshot") > F.lit(merged))
    label = newer.agg(F.max("snapshot")).first()[0]
    if label is None:
        return merged
    touched = newer.where(valid_point()).select("acq_date").distinct()
    rows = upsert_newer(read_current(spark, root, touched), newer).withColumn(DAY, F.col("acq_date"))
    replace_table_as(rows.hint("rebalance", DAY), root, label, partition_by=[DAY])
    return label
