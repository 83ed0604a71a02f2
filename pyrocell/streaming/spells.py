"""Burning spells: how long each grid cell keeps burning before it goes quiet.

Detections arrive in any order, some of them days late.  So no spell is ever closed in memory: each
micro-batch adds the spells among its own new detections, and the reader joins those that lie close
enough together.  A late detection may then extend a reported spell, or join two of them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pyrocell.functions.dates import acquired_at
from pyrocell.functions.grid import grid_cell, is_missing
from pyrocell.operators.cleaning import CELL
from pyrocell.session import configure, fresh_dir
from pyrocell.sinks.writes import complete_parts, write_once
from pyrocell.streaming.feed import FIRE_GLOB, new_detection_alerts

#: A cell without a detection for longer than this has gone quiet.
QUIET_HOURS = 24

SCHEMA = "lat_round double, lon_round double, spell_start timestamp, spell_end timestamp, n_detections long, total_frp double, latest timestamp"


def joined_spells(spells: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Spells of one cell become one where the next starts at most ``quiet_hours`` after all before it end."""
    in_order = Window.partitionBy(*CELL).orderBy("spell_start")
    burnt_until = F.max("spell_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("spell_start") > burnt_until + F.make_dt_interval(hours=F.lit(quiet_hours)), F.lit(True))
    numbered = spells.withColumn("opens", opens.cast("long")).withColumn("spell", F.sum("opens").over(in_order))
    return numbered.groupBy(*CELL, "spell").agg(
        F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"),
        F.sum("n_detections").alias("n_detections"), F.sum("total_frp").alias("total_frp")).drop("spell")


def spells_of(detections: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Spells among distinct detections; those without a valid time are left out.

    Detections of one minute are added up first, so a busy cell has at most one row a minute to order.
    """
    timed = detections.select(*grid_cell("latitude", "longitude"), acquired_at("acq_date", "acq_time").alias("spell_start"), F.when(~is_missing("frp"), F.col("frp")).alias("frp"))
    minutes = timed.where("spell_start is not null").groupBy(*CELL, "spell_start").agg(F.count("*").alias("n_detections"), F.sum("frp").alias("total_frp"))
    return joined_spells(minutes.withColumn("spell_end", F.col("spell_start")), quiet_hours)


def follow_spells(spark: SparkSession, source: str, alerts: str, table: str, checkpoint: str, glob: str | None = None, quiet_hours: int = QUIET_HOURS) -> None:
    """Add the spells of detections that have arrived since the last run; ``read_spells`` reads them.

    Each detection counts once, with the values of its first fetch.  A repeated batch adds nothing.
    """
    def add(new: DataFrame, name: str, latest: datetime | None) -> None:
        heard = new.sparkSession.createDataFrame([(latest,)], "latest timestamp")
        write_once(spells_of(new, quiet_hours).unionByName(heard, allowMissingColumns=True), table, name)

    new_detection_alerts(spark, source, alerts, checkpoint, glob, add)


def read_spells(spark: SparkSession, table: str, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Every spell so far; it has ``ended`` if the feed went on for over ``quiet_hours`` without adding to it."""
    parts = [p for _, p in complete_parts(spark, table)]
    added = spark.read.schema(SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], SCHEMA)
    latest = added.agg(F.max("latest")).first()[0]
    ended = F.lit(latest) > F.col("spell_end") + F.make_dt_interval(hours=F.lit(quiet_hours))
    return joined_spells(added.where("spell_start is not null"), quiet_hours).withColumn("ended", ended)


def stream_burning_spells(spark: SparkSession, folder: str) -> DataFrame:
    """When each cell caught fire, when it went quiet, and whether it still burns."""
    configure(spark)
    root = fresh_dir(spark, "spells")
    follow_spells(spark, folder, f"{root}/alerts", f"{root}/table", f"{root}/_checkpoint", FIRE_GLOB)
    return read_spells(spark, f"{root}/table")
