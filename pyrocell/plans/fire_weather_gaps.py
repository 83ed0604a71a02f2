"""Weather for fires that have none in their own cell or at the time of the fetch.

``fill_fire_weather`` takes the nearest cells that were looked up in the same fetch,
``weather_at_detection`` the newest reading in the cell that is not later than the detection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pyrocell.functions.dates import acquired_at
from pyrocell.functions.grid import grid_cell, is_missing, valid_point
from pyrocell.operators.cleaning import CELL, WEATHER_MEASURES, clean_weather
from pyrocell.operators.identity import IDENTITY
from pyrocell.plans.detections import merged_detections_of
from pyrocell.session import configure
from pyrocell.sources.tables import read_table

#: Greatest distance in hundredths of a degree at which a reading still counts for a fire.
REACH = 10
AT = ["snapshot", "y", "x"]


def _grid_index(lat: str, lon: str) -> list[Column]:
    return [F.round(F.col(c) * 100).cast("long").alias(name) for c, name in ((lat, "y"), (lon, "x"))]


def nearest_readings(cells: DataFrame, readings: DataFrame, reach: int = REACH) -> DataFrame:
    """For each cell (``snapshot``, ``y``, ``x``) the readings of its fetch at the least distance up to ``reach``.

    The map is cut into blocks: a cell lies in one, and a reading goes to each block it reaches, at most
    four.  So a cell meets all readings around it in its block.  The least distance is found first, and
    only the readings at that distance are added up.
    Columns: ``distance``, ``n_readings`` and the mean of each measure; cells without a reading are absent.
    """
    number = lambda m: F.nanvl(F.col(m).cast("double"), F.lit(None).cast("double"))
    sums = [e for m in WEATHER_MEASURES for e in (F.sum(number(m)).alias(f"{m}_sum"), F.count(number(m)).alias(f"{m}_n"))]
    per_cell = readings.groupBy(*AT).agg(F.count("*").alias("n_readings"), *sums)
    parts = ["n_readings", *[f"{m}_{part}" for m in WEATHER_MEASURES for part in ("sum", "n")]]
    width = 2 * reach + 1
    reached = [F.explode(F.array_distinct(F.array(*[F.floor((F.col(c) + d) / width) for d in (-reach, reach)]))).alias(f"{c}_block") for c in ("y", "x")]
    placed = per_cell.select("*", reached[0]).select("*", reached[1])
    away = F.greatest(F.abs(F.col("y") - F.col("_y")), F.abs(F.col("x") - F.col("_x")))
    cell = ["snapshot", "_y", "_x"]

    def around(asked: DataFrame) -> DataFrame:
        asked = asked.withColumns({f"{c}_block": F.floor(F.col(f"_{c}") / width) for c in ("y", "x")})
        # Merged, as the planner takes the placed readings for no larger than the readings and would gather them all in the driver.
        return asked.join(placed.hint("merge"), ["snapshot", "y_block", "x_block"])

    # Both steps group by the cell alone: each then ends its task there, which holds less memory than a task doing both.
    least = around(cells.select("snapshot", F.col("y").alias("_y"), F.col("x").alias("_x"))).where(away <= reach).groupBy(*cell).agg(F.min(away).alias("distance"))
    near = around(least).where(away == F.col("distance")).groupBy(*cell).agg(F.min("distance").alias("distance"), *[F.sum(p).alias(p) for p in parts])
    means = [F.try_divide(F.col(f"{m}_sum"), F.col(f"{m}_n")).alias(m) for m in WEATHER_MEASURES]
    return near.select("snapshot", F.col("_y").alias("y"), F.col("_x").alias("x"), "distance", "n_readings", *means)


def fill_weather(fires: DataFrame, weather: DataFrame, reach: int = REACH) -> DataFrame:
    """Every valid detection with the weather of the nearest cells looked up in its fetch; feed repeats stay."""
    fires = fires.where(valid_point()).select("source_row", "snapshot", *grid_cell("latitude", "longitude"))
    fires = fires.select("*", *_grid_index(*CELL))
    readings = clean_weather(weather, keep=["snapshot"]).select("snapshot", *_grid_index(*CELL), *WEATHER_MEASURES)
    near = nearest_readings(fires.select(*AT).distinct(), readings, reach)
    return fires.join(near.hint("merge"), AT, "left").select("source_row", "snapshot", *CELL, "distance", F.coalesce("n_readings", F.lit(0)).alias("n_readings"), *WEATHER_MEASURES)


def weather_as_of(fires: DataFrame, readings: DataFrame) -> DataFrame:
    """``fires`` with the newest ``reading`` in their cell not later than ``acquired``.

    ``readings`` hold the cell, ``reading_time`` and the measures; of equal times the greatest measures
    count.  Rows meet within one cell and hour, so no task holds all rows of a busy cell; what the
    hours before leave behind is one reading for each hour of the cell.
    """
    hour = lambda time: F.date_trunc("hour", time).alias("hour")
    reading = F.struct("reading_time", *WEATHER_MEASURES)
    given = readings.select(*CELL, F.col("reading_time").alias("time"), reading.alias("reading"))
    columns = fires.columns
    asked = fires.select(*CELL, F.col("acquired").alias("time"), F.struct(*columns).alias("fire"))
    both = asked.unionByName(given, allowMissingColumns=True).withColumn("hour", hour(F.col("time")))
    until_then = Window.partitionBy(*CELL, "hour").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("within", F.max("reading").over(until_then)).where(F.col("fire").isNotNull())
    hours = both.groupBy(*CELL, "hour").agg(F.max("reading").alias("last"))
    earlier = Window.partitionBy(*CELL).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*CELL, "hour", F.max("last").over(earlier).alias("carried"))
    key = [within[c].eqNullSafe(carried[c]) for c in (*CELL, "hour")]
    joined = within.join(carried, key[0] & key[1] & key[2], "left")
    newest = F.when(F.col("fire.acquired").isNotNull(), F.coalesce("within", "carried")).alias("reading")
    return joined.select("fire", newest).select("fire.*", "reading")


# --- jobs ----------------------------------------------------------------------------------------

def fill_fire_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather of the nearest cells of the same fetch for every clean detection."""
    configure(spark)
    return fill_weather(read_table(spark, folder, "fire_detections"), read_table(spark, folder, "weather_readings"))


def weather_at_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The newest weather reading in the cell of each detection at the time it was seen."""
    configure(spark)
    fires = merged_detections_of(read_table(spark, folder, "fire_detections"), [])
    fires = fires.select(*IDENTITY, acquired_at("acq_date", "acq_time").alias("acquired"), *grid_cell("latitude", "longitude"))
    readings = read_table(spark, folder, "weather_readings").where(~is_missing("latitude") & ~is_missing("longitude"))
    readings = readings.select(*grid_cell("latitude", "longitude"), F.col("ingestion_time").alias("reading_time"), *WEATHER_MEASURES)
    return weather_as_of(fires, readings).select(*IDENTITY, "acquired", "reading.reading_time", *[F.col(f"reading.{m}").alias(m) for m in WEATHER_MEASURES])

