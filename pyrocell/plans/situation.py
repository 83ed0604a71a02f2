"""The situation report: every fire that burns on the latest day, with its weather and past fires.

A fire is a track of burning cells over consecutive days.  All that is added to it is first reduced
to one row a cell, so a cell that holds a large part of all detections is one row in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pyrocell.functions.grid import grid_cell, is_missing, round_half_away
from pyrocell.operators.cleaning import CELL
from pyrocell.plans.archive import archive_clean_of
from pyrocell.plans.detections import merged_detections_of
from pyrocell.plans.events import event_tracks_of
from pyrocell.plans.fire_weather_gaps import fill_weather
from pyrocell.session import configure, shared_root
from pyrocell.sources.snapshots import greatest_label
from pyrocell.sources.tables import read_table

FIRE = ["track_date", "track_lat", "track_lon", "n_days"]
AREA = ["area_lat", "area_lon"]


def cell_weather(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """Extremes of the newest fetch's weather in each cell where that fetch has fires."""
    newest = F.col("snapshot") == F.lit(greatest_label(fires))
    return fill_weather(fires.where(newest), weather.where(newest)).groupBy(*CELL).agg(
        F.max("temperature").alias("max_temperature"), F.min("humidity").alias("min_humidity"), F.max("wind_speed").alias("max_wind_speed"))


def situation_of(fires: DataFrame, weather: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per fire that burns on the latest acquisition day.

    ``n_new_cells`` counts cells that never burned before, ``n_past_fires`` the archived fires in the
    tenth-of-a-degree areas where the fire burns that day.  A fire without weather or without power
    readings has nulls there.  Without any dated detection the report is empty.
    """
    merged = merged_detections_of(fires, ["frp"]).checkpoint()
    dated = merged.where(F.try_to_date("acq_date", "yyyy-MM-dd").isNotNull())
    today = F.col("acq_date") == F.lit(dated.agg(F.max("acq_date")).first()[0])
    burning = event_tracks_of(dated).where(today).select(*FIRE, *CELL).checkpoint()

    located = dated.select("*", *grid_cell("latitude", "longitude"))
    power = F.when(today & ~is_missing("frp"), F.col("frp"))
    cells = located.groupBy(*CELL).agg(F.count(F.when(today, 1)).alias("n_detections"), F.sum(power).alias("frp"), F.min(today).alias("new"))
    report = burning.join(cells, CELL).join(cell_weather(fires, weather), CELL, "left").groupBy(*FIRE).agg(
        F.count("*").alias("n_cells"), F.count_if("new").alias("n_new_cells"), F.sum("n_detections").alias("n_detections"), F.sum("frp").alias("total_frp"),
        F.max("max_temperature").alias("max_temperature"), F.min("min_humidity").alias("min_humidity"), F.max("max_wind_speed").alias("max_wind_speed"))

    past = archive_clean_of(archive).select(*grid_cell("LATITUDE", "LONGITUDE", 1, AREA)).groupBy(*AREA).agg(F.count("*").alias("n"))
    areas = located.where(today).select(*CELL, round_half_away("latitude", 1).alias(AREA[0]), round_half_away("longitude", 1).alias(AREA[1])).distinct()
    around = burning.join(areas, CELL).select(*FIRE, *AREA).distinct().join(past, AREA).groupBy(*FIRE).agg(F.sum("n").alias("n_past_fires"))
    return report.join(around, FIRE, "left").withColumn("n_past_fires", F.coalesce("n_past_fires", F.lit(0)))


def fire_situation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every fire burning on the latest day: size, growth, power, weather, and past fires around it."""
    configure(spark)
    shared_root(spark)
    return situation_of(*(read_table(spark, folder, name) for name in ("fire_detections", "weather_readings", "fire_archive")))
