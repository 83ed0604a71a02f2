"""The batch refresh: newest fetches to the served fire_weather and historical_fires tables.

Inputs are snapshot folders (newest complete label wins, chosen independently for fires and
weather) and the landed archive.  Each result is computed once: written as its export, counted
while writing, and the served table is loaded from the export.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from pyrocell.plans.archive import historical_fires_of
from pyrocell.operators.cleaning import fire_rejects
from pyrocell.plans.live import fire_weather_of
from pyrocell.session import configure
from pyrocell.sinks.writes import load_if_empty, read_served, replace_table
from pyrocell.sources.snapshots import latest_snapshot

STAGE_SCHEMA = T.StructType([T.StructField("stage", T.StringType()), T.StructField("n_rows", T.LongType())])


def _export(df: DataFrame, root: str) -> int:
    """Publish ``df`` as the newest version of the export at ``root`` and return the rows written,
    counted during the write (older versions are kept, never deleted)."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    replace_table(df.observe(obs, F.count(F.lit(1)).alias("n")), root)
    return int(obs.get["n"])


def batch_refresh(spark: SparkSession, fires_root: str, weather_root: str, archive_path: str,
                  served_root: str, export_root: str) -> DataFrame:
    """Refresh the served tables; returns ``(stage, n_rows)`` per stage.

    * ``fire_weather`` is replaced safely (the previous version stays readable if the write fails);
      the fetch's rows that fail validation are written beside its export as ``fire_quarantine``.
    * ``historical_fires`` is loaded only when missing or empty.
    * An empty newest fire fetch ends the run with only the raw counts, writing nothing.
    """
    configure(spark)
    _, fires_path = latest_snapshot(spark, fires_root)
    _, weather_path = latest_snapshot(spark, weather_root)
    fires = spark.read.parquet(fires_path)
    weather = spark.read.parquet(weather_path)
    archive = spark.read.parquet(archive_path)
    stages = [("fires_raw", fires.count()), ("weather_raw", weather.count()), ("historical_raw", archive.count())]
    if stages[0][1] == 0:
        return spark.createDataFrame(stages, STAGE_SCHEMA)
    exports = export_root.rstrip("/")
    served = served_root.rstrip("/")
    n_fw = _export(fire_weather_of(fires, weather), f"{exports}/fire_weather")
    _export(fire_rejects(fires), f"{exports}/fire_quarantine")
    replace_table(read_served(spark, f"{exports}/fire_weather"), f"{served}/fire_weather")
    n_hist = _export(historical_fires_of(archive), f"{exports}/historical_fires")
    load_if_empty(read_served(spark, f"{exports}/historical_fires"), f"{served}/historical_fires")
    stages += [("fire_weather", n_fw), ("historical_fires", n_hist)]
    return spark.createDataFrame(stages, STAGE_SCHEMA)
