"""Validation and cleanup of detections, weather readings and archive rows, with quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pyrocell.functions.grid import grid_cell, is_missing, valid_point
from pyrocell.functions.labels import normalize_label
from pyrocell.functions.dates import julian_to_reference_date

FIRE_FIELDS = ["latitude", "longitude", "bright_ti4", "confidence", "frp", "daynight",
               "acq_date", "acq_time", "ingestion_time"]
FIRE_CLEAN_COLUMNS = ["lat_round", "lon_round"] + FIRE_FIELDS
WEATHER_MEASURES = ["temperature", "humidity", "wind_speed", "pressure"]
WEATHER_CLEAN_COLUMNS = ["lat_round", "lon_round"] + WEATHER_MEASURES
CELL = ["lat_round", "lon_round"]

ARCHIVE_COLUMNS = ["FOD_ID", "FIRE_YEAR", "DISCOVERY_DATE", "STAT_CAUSE_DESCR", "FIRE_SIZE",
                   "FIRE_SIZE_CLASS", "LATITUDE", "LONGITUDE", "STATE"]


def clean_fires(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid, distinct detections with their 0.01-degree cell.

    Rows with a missing or out-of-range point are dropped (bounds inclusive, checked before
    rounding).  Distinct runs on the projected columns, so feed repeats within a fetch collapse
    while the same detection in two fetches stays twice (its ingestion_time differs).
    ``keep`` adds leading columns (such as the snapshot label) to the projection.
    """
    keep = keep or []
    return (df.where(valid_point())
            .select(*keep, *grid_cell("latitude", "longitude"), *FIRE_FIELDS)
            .distinct())


def clean_weather(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct readings per cell; exact points and times dropped, no range check."""
    keep = keep or []
    return (df.where(~is_missing("latitude") & ~is_missing("longitude"))
            .select(*keep, *grid_cell("latitude", "longitude"), *WEATHER_MEASURES)
            .distinct())


def fire_reject_reason() -> Column:
    """Why a detection fails validation, or null when it passes."""
    missing = is_missing("latitude") | is_missing("longitude")
    return (F.when(missing, F.lit("missing_coordinates"))
            .when(~valid_point(), F.lit("bad_coordinates")))


def fire_rejects(df: DataFrame) -> DataFrame:
    """Detections that fail validation, with the reason; the complement of ``clean_fires``' input."""
    return (df.select("source_row", "snapshot", fire_reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def archive_reject_reason() -> Column:
    """The first archive rule a row breaks, or null when it passes all of them."""
    missing = (is_missing("LATITUDE") | is_missing("LONGITUDE") | is_missing("FIRE_SIZE")
               | F.col("FIRE_YEAR").isNull())
    return (F.when(missing, F.lit("missing_value"))
            .when(~valid_point("LATITUDE", "LONGITUDE"), F.lit("bad_coordinates"))
            .when(~(F.col("FIRE_SIZE") > 0), F.lit("non_positive_size")))


def archive_valid() -> Column:
    return (~is_missing("LATITUDE") & ~is_missing("LONGITUDE") & ~is_missing("FIRE_SIZE")
            & F.col("FIRE_YEAR").isNotNull() & valid_point("LATITUDE", "LONGITUDE")
            & (F.col("FIRE_SIZE") > 0))


def tidy_archive(df: DataFrame) -> DataFrame:
    """Cause label normalised and the archive's reference discovery date added."""
    return (df.withColumn("STAT_CAUSE_DESCR", normalize_label("STAT_CAUSE_DESCR"))
            .withColumn("DISCOVERY_DATE_CONVERTED", julian_to_reference_date("DISCOVERY_DATE")))
