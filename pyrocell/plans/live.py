"""Live detections and weather: cleaning, the cell join, per-fetch views and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pyrocell.functions.sql_text import portable_nan_checks
from pyrocell.functions.grid import grid_cell, is_missing
from pyrocell.functions.dates import snapshot_label
from pyrocell.functions.json_codec import json_object, with_weather_measures
from pyrocell.functions.urls import build_request_url
from pyrocell.operators.cleaning import (
    CELL, FIRE_CLEAN_COLUMNS, WEATHER_MEASURES, clean_fires, clean_weather, fire_rejects,
)
from pyrocell.operators.joins import left_join_cells
from pyrocell.session import configure, fresh_dir
from pyrocell.sinks.writes import write_parquet
from pyrocell.sources.snapshots import greatest_label
from pyrocell.sources.tables import read_table

FIRE_WEATHER_COLUMNS = FIRE_CLEAN_COLUMNS + WEATHER_MEASURES
LOOKUP_LIMIT = 200


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, folder, n) for n in names]


def latest_fetch(df: DataFrame, label_col: str = "snapshot") -> DataFrame:
    """Rows of the greatest label (no rows for an empty table); the label filter reaches the scan."""
    label = greatest_label(df, label_col)
    return df.where(F.lit(False)) if label is None else df.where(F.col(label_col) == F.lit(label))


# --- transforms -------------------------------------------------------------------------------

def fire_weather_of(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """Each clean detection with every distinct reading of its cell (or null weather)."""
    return left_join_cells(clean_fires(fires), clean_weather(weather), CELL).select(*FIRE_WEATHER_COLUMNS)


def fire_weather_by_snapshot_of(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """The cell join per fetch label: fires of label S meet only weather of label S."""
    keys = ["snapshot"] + CELL
    return left_join_cells(clean_fires(fires, keep=["snapshot"]), clean_weather(weather, keep=["snapshot"]),
                           keys).select("snapshot", *FIRE_WEATHER_COLUMNS)


def weather_coverage_of(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """Per fire label: clean fires, those whose cell has weather of the same label, and the share."""
    cells = clean_weather(weather, keep=["snapshot"]).select("snapshot", *CELL).distinct() \
        .withColumn("_matched", F.lit(1))
    per_label = (clean_fires(fires, keep=["snapshot"]).join(cells, ["snapshot"] + CELL, "left")
                 .groupBy("snapshot")
                 .agg(F.count(F.lit(1)).alias("clean_fires"),
                      F.count("_matched").alias("matched")))
    labels = fires.select("snapshot").distinct()
    return (labels.join(per_label, "snapshot", "left")
            .select("snapshot",
                    F.coalesce("clean_fires", F.lit(0)).alias("clean_fires"),
                    F.coalesce("matched", F.lit(0)).alias("matched"))
            .withColumn("share", F.when(F.col("clean_fires") > 0,
                                        F.col("matched") / F.col("clean_fires"))))


def snapshot_inventory_of(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """Every label of either table with its row counts and the fire fetch's ingestion time."""
    f = fires.groupBy("snapshot").agg(F.count(F.lit(1)).alias("fire_rows"),
                                      F.max("ingestion_time").alias("fire_ingestion_time"))
    w = weather.groupBy("snapshot").agg(F.count(F.lit(1)).alias("weather_rows"))
    return f.join(w, "snapshot", "full").select(
        "snapshot", F.coalesce("fire_rows", F.lit(0)).alias("fire_rows"),
        F.coalesce("weather_rows", F.lit(0)).alias("weather_rows"), "fire_ingestion_time")


def weather_cell_conflicts_of(weather: DataFrame) -> DataFrame:
    """Cells of one weather fetch holding more than one distinct reading."""
    return (clean_weather(weather, keep=["snapshot"])
            .groupBy("snapshot", *CELL)
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"))
            .where(F.col("n_readings") > 1))


def first_rows_per_fetch(fires: DataFrame, n: int = LOOKUP_LIMIT) -> DataFrame:
    """The first ``n`` rows of every fetch in feed order, with their 1-based position.

    ``row_number() <= n`` is planned as a group limit that keeps ``n`` rows per label in every map
    task before the shuffle, so a fetch of any size never lands whole in one task.
    """
    w = Window.partitionBy("snapshot").orderBy("source_row")
    return (fires.withColumn("position", F.row_number().over(w).cast("long"))
            .where(F.col("position") <= n))


def request_urls_of(fires: DataFrame, base: str, n: int = LOOKUP_LIMIT) -> DataFrame:
    """Lookup URLs for the rows each fetch sends to weather lookup that have a usable point."""
    rows = first_rows_per_fetch(fires.select("snapshot", "source_row", "latitude", "longitude"), n)
    return (rows.where(~is_missing("latitude") & ~is_missing("longitude"))
            .select("source_row", build_request_url(base, F.col("latitude"), F.col("longitude")).alias("url")))


FIRE_MESSAGE_MEMBERS = [("latitude", "latitude"), ("longitude", "longitude"), ("brightness", "bright_ti4"),
                        ("confidence", "confidence"), ("frp", "frp"), ("daynight", "daynight"),
                        ("acq_date", "acq_date"), ("ingestion_time", "ingestion_time")]
WEATHER_MESSAGE_MEMBERS = [("latitude", "latitude"), ("longitude", "longitude"),
                           ("temperature", "temperature"), ("humidity", "humidity"),
                           ("wind_speed", "wind_speed"), ("pressure", "pressure"),
                           ("ingestion_time", "ingestion_time")]


def fire_messages_of(fires: DataFrame) -> DataFrame:
    """One fire-topic JSON payload per detection row."""
    return fires.select("source_row", json_object(fires, FIRE_MESSAGE_MEMBERS).alias("payload"))


def weather_messages_of(weather: DataFrame, key: str = "snapshot") -> DataFrame:
    """One weather-topic JSON payload per reading, next to the ``key`` column."""
    return weather.select(key, json_object(weather, WEATHER_MESSAGE_MEMBERS).alias("payload"))


# --- jobs ----------------------------------------------------------------------------------------

def fires_clean(spark: SparkSession, folder: str) -> DataFrame:
    """All valid, distinct detections with their 0.01-degree cell."""
    (fires,) = _tables(spark, folder, "fire_detections")
    return clean_fires(fires)


def weather_clean(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct weather readings per 0.01-degree cell."""
    (weather,) = _tables(spark, folder, "weather_readings")
    return clean_weather(weather)


def fire_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: newest fire fetch joined to the newest weather fetch on the grid cell."""
    fires, weather = _tables(spark, folder, "fire_detections", "weather_readings")
    return fire_weather_of(latest_fetch(fires), latest_fetch(weather))


def fire_weather_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The cell join for every fetch label at once."""
    fires, weather = _tables(spark, folder, "fire_detections", "weather_readings")
    return fire_weather_by_snapshot_of(fires, weather)


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of clean detections per fetch that find weather in their cell."""
    fires, weather = _tables(spark, folder, "fire_detections", "weather_readings")
    return weather_coverage_of(fires, weather)


def snapshot_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per fetch label in both feeds, exposing fetches without weather."""
    fires, weather = _tables(spark, folder, "fire_detections", "weather_readings")
    return snapshot_inventory_of(fires, weather)


def weather_cell_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose weather fetch holds several readings (they multiply fires in the join)."""
    (weather,) = _tables(spark, folder, "weather_readings")
    return weather_cell_conflicts_of(weather)


def grid_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every detection's 0.01-degree cell."""
    (fires,) = _tables(spark, folder, "fire_detections")
    return fires.select("source_row", *grid_cell("latitude", "longitude"))


def validate_fire_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Detections that fail coordinate validation, with the reason; the quarantine is written and
    returned as read back."""
    (fires,) = _tables(spark, folder, "fire_detections")
    out = fresh_dir(spark, "fire_quarantine")
    write_parquet(fire_rejects(fires), out)
    return spark.read.parquet(out)


def first_fires_per_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """The first 200 detections of every fetch, the rows sent to weather lookup."""
    (fires,) = _tables(spark, folder, "fire_detections")
    return first_rows_per_fetch(fires.select("snapshot", "source_row")).select("snapshot", "source_row", "position")


REQUEST_BASE = "https://weather.invalid/data/2.5/weather"


def build_request_urls(spark: SparkSession, folder: str, base: str = REQUEST_BASE) -> DataFrame:
    """Weather lookup URLs (without the service key) for the rows sent to lookup."""
    (fires,) = _tables(spark, folder, "fire_detections")
    return request_urls_of(fires, base)


def format_snapshot_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct fetch time with its one-second UTC label."""
    (fires,) = _tables(spark, folder, "fire_detections")
    return fires.select("ingestion_time").distinct().select("ingestion_time", snapshot_label("ingestion_time").alias("label"))


def extract_weather_json(spark: SparkSession, folder: str) -> DataFrame:
    """The four measures of every successful lookup response."""
    (resp,) = _tables(spark, folder, "weather_responses")
    return with_weather_measures(resp.where(F.col("status") == 200).select("response_id", "body"), "body").drop("body")


def encode_fire_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every detection as a fire-topic JSON message."""
    (fires,) = _tables(spark, folder, "fire_detections")
    return fire_messages_of(fires)


def encode_weather_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather reading as a weather-topic JSON message."""
    (weather,) = _tables(spark, folder, "weather_readings")
    return weather_messages_of(weather)


# --- reference SQL (DuckDB) stating the same results over the same tables -------------------------
# Rounding goes through DECIMAL so ties round away from zero on the value as written.

_CELL_SQL = ("CASE WHEN NOT isnan(latitude) THEN CAST(round(TRY_CAST(latitude AS DECIMAL(18,8)), 2) AS DOUBLE) END AS lat_round, "
             "CASE WHEN NOT isnan(longitude) THEN CAST(round(TRY_CAST(longitude AS DECIMAL(18,8)), 2) AS DOUBLE) END AS lon_round")
_VALID_SQL = ("latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) "
              "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
_FIRE_FIELDS_SQL = "latitude, longitude, bright_ti4, confidence, frp, daynight, acq_date, acq_time, ingestion_time"

FIRES_CLEAN_SQL = f"SELECT DISTINCT {_CELL_SQL}, {_FIRE_FIELDS_SQL} FROM fire_detections WHERE {_VALID_SQL}"

WEATHER_CLEAN_SQL = (f"SELECT DISTINCT {_CELL_SQL}, temperature, humidity, wind_speed, pressure FROM weather_readings "
                     "WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)")

FIRE_WEATHER_SQL = f"""
WITH f AS (SELECT DISTINCT {_CELL_SQL}, {_FIRE_FIELDS_SQL} FROM fire_detections
           WHERE snapshot = (SELECT max(snapshot) FROM fire_detections) AND {_VALID_SQL}),
     w AS (SELECT DISTINCT {_CELL_SQL}, temperature, humidity, wind_speed, pressure FROM weather_readings
           WHERE snapshot = (SELECT max(snapshot) FROM weather_readings)
             AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))
SELECT f.*, w.temperature, w.humidity, w.wind_speed, w.pressure
FROM f LEFT JOIN w ON f.lat_round = w.lat_round AND f.lon_round = w.lon_round
"""

FIRE_WEATHER_BY_SNAPSHOT_SQL = f"""
WITH f AS (SELECT DISTINCT snapshot, {_CELL_SQL}, {_FIRE_FIELDS_SQL} FROM fire_detections WHERE {_VALID_SQL}),
     w AS (SELECT DISTINCT snapshot, {_CELL_SQL}, temperature, humidity, wind_speed, pressure FROM weather_readings
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))
SELECT f.*, w.temperature, w.humidity, w.wind_speed, w.pressure
FROM f LEFT JOIN w ON f.snapshot = w.snapshot AND f.lat_round = w.lat_round AND f.lon_round = w.lon_round
"""

SNAPSHOT_INVENTORY_SQL = """
WITH f AS (SELECT snapshot, count(*) AS fire_rows, max(ingestion_time) AS fire_ingestion_time
           FROM fire_detections GROUP BY snapshot),
     w AS (SELECT snapshot, count(*) AS weather_rows FROM weather_readings GROUP BY snapshot)
SELECT coalesce(f.snapshot, w.snapshot) AS snapshot, coalesce(fire_rows, 0) AS fire_rows,
       coalesce(weather_rows, 0) AS weather_rows, fire_ingestion_time
FROM f FULL OUTER JOIN w ON f.snapshot = w.snapshot
"""

GRID_KEY_SQL = """
SELECT source_row,
       CASE WHEN NOT isnan(latitude) THEN CAST(round(TRY_CAST(latitude AS DECIMAL(18,8)), 2) AS DOUBLE) END AS lat_round,
       CASE WHEN NOT isnan(longitude) THEN CAST(round(TRY_CAST(longitude AS DECIMAL(18,8)), 2) AS DOUBLE) END AS lon_round
FROM fire_detections
"""

VALIDATE_FIRE_FEED_SQL = """
SELECT source_row, snapshot,
       CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'missing_coordinates'
            ELSE 'bad_coordinates' END AS reason
FROM fire_detections
WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
   OR NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
"""

FIRST_FIRES_PER_FETCH_SQL = """
SELECT snapshot, source_row, position FROM (
  SELECT snapshot, source_row, row_number() OVER (PARTITION BY snapshot ORDER BY source_row) AS position
  FROM fire_detections) WHERE position <= 200
"""

WEATHER_CELL_CONFLICTS_SQL = f"""
WITH w AS (SELECT DISTINCT snapshot, {_CELL_SQL}, temperature, humidity, wind_speed, pressure FROM weather_readings
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))
SELECT snapshot, lat_round, lon_round, count(*) AS n_readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM w GROUP BY snapshot, lat_round, lon_round HAVING count(*) > 1
"""

WEATHER_COVERAGE_SQL = f"""
WITH f AS (SELECT DISTINCT snapshot, {_CELL_SQL}, {_FIRE_FIELDS_SQL} FROM fire_detections WHERE {_VALID_SQL}),
     w AS (SELECT DISTINCT snapshot, {_CELL_SQL} FROM weather_readings
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
     c AS (SELECT f.snapshot, count(*) AS clean_fires, count(w.snapshot) AS matched
           FROM f LEFT JOIN w ON f.snapshot = w.snapshot AND f.lat_round = w.lat_round AND f.lon_round = w.lon_round
           GROUP BY f.snapshot),
     l AS (SELECT DISTINCT snapshot FROM fire_detections)
SELECT l.snapshot, coalesce(clean_fires, 0) AS clean_fires, coalesce(matched, 0) AS matched,
       CASE WHEN coalesce(clean_fires, 0) > 0 THEN matched / clean_fires END AS share
FROM l LEFT JOIN c ON l.snapshot = c.snapshot
"""

EXTRACT_WEATHER_JSON_SQL = """
SELECT response_id,
       CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS temperature,
       CAST(CAST(json_extract(body, '$.main.humidity') AS DOUBLE) AS BIGINT) AS humidity,
       CAST(json_extract(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
       CAST(CAST(json_extract(body, '$.main.pressure') AS DOUBLE) AS BIGINT) AS pressure
FROM weather_responses WHERE status = 200
"""

for _name in [n for n in list(globals()) if n.endswith("_SQL") and not n.startswith("_")]:
    globals()[_name] = portable_nan_checks(globals()[_name])
