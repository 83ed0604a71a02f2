"""Forecast of the areas that burn on the next day.

An area is a cell of 0.1 degree.  Its chance to burn on a day is learned from what was detected on
earlier days there and in the eight areas around it.  Examples are past days, each described only
by the days before it, so the forecast for a day never sees that day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from pyrocell.functions.grid import grid_cell
from pyrocell.plans.detections import merged_detections_of
from pyrocell.session import configure, fresh_dir
from pyrocell.sources.tables import read_table

AREA = ["lat_round", "lon_round"]
#: Days before a day that describe it, and past days taken as examples.
LOOK_BACK, EXAMPLE_DAYS = 7, 7
FEATURES = ["last_day", "last_three", "last_week", "days_burning", "around", "around_three", "log_power", "rest"]


def area_days(detections: DataFrame) -> DataFrame:
    """Detections and their power per area and day; text that is no date is left out."""
    day = F.when(F.col("acq_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("acq_date", "yyyy-MM-dd"))
    dated = detections.select(*grid_cell("latitude", "longitude", 1), day.alias("day"), "frp").where(F.col("day").isNotNull())
    # Adding zero turns -0.0 into 0.0, so that an area has one key.
    keys = [(F.col(c) + F.lit(0.0)).alias(c) for c in AREA]
    return dated.groupBy(*keys, "day").agg(F.count("*").alias("n"), F.sum(F.nanvl("frp", F.lit(None).cast("double"))).alias("power"))


def described_days(areas: DataFrame, first: str, last: str) -> DataFrame:
    """Each area known before a day from ``first`` to ``last`` with what the days before tell about it, and ``burned``."""
    tenths = lambda c: F.round(F.col(c) * 10).cast("long")
    cells = areas.select(tenths("lat_round").alias("y"), tenths("lon_round").alias("x"), "day", "n", "power")
    side = F.array(F.lit(-1), F.lit(0), F.lit(1))
    spread = cells.select("*", F.explode(side).alias("dy")).select("*", F.explode(side).alias("dx"), (F.col("dy") == 0).alias("row"))
    later = F.explode(F.sequence(F.lit(1), F.lit(LOOK_BACK))).alias("ago")
    told = spread.select((F.col("y") + F.col("dy")).alias("y"), (F.col("x") + F.col("dx")).alias("x"), "day", "n", "power",
                         (F.col("row") & (F.col("dx") == 0)).alias("own"), later)
    told = told.withColumn("day", F.date_add("day", F.col("ago"))).where(F.col("day").between(first, last))
    total = lambda condition: F.log1p(F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("double"))
    own = F.col("own")
    history = told.groupBy("y", "x", "day").agg(
        total(own & (F.col("ago") == 1)).alias("last_day"), total(own & (F.col("ago") <= 3)).alias("last_three"), total(own).alias("last_week"),
        F.count(F.when(own, 1)).cast("double").alias("days_burning"),
        total(~own & (F.col("ago") == 1)).alias("around"), total(~own & (F.col("ago") <= 3)).alias("around_three"),
        F.log1p(F.greatest(F.coalesce(F.sum(F.when(own, F.col("power"))), F.lit(0.0)), F.lit(0.0))).alias("log_power"),
        F.coalesce(F.min(F.when(own, F.col("ago"))), F.lit(LOOK_BACK + 1)).cast("double").alias("rest"))
    born = cells.groupBy("y", "x").agg(F.min("day").alias("born"))
    days = F.explode(F.sequence(F.greatest(F.date_add("born", 1), F.lit(first).cast("date")), F.lit(last).cast("date"))).alias("day")
    known = born.where(F.col("born") < F.lit(last).cast("date")).select("y", "x", days)
    burned = cells.select("y", "x", "day", F.lit(True).alias("burned"))
    none = {name: 0.0 for name in FEATURES} | {"rest": LOOK_BACK + 1.0, "burned": False}
    joined = known.join(history, ["y", "x", "day"], "left").join(burned, ["y", "x", "day"], "left").fillna(none)
    return joined.select((F.col("y") / 10).alias("lat_round"), (F.col("x") / 10).alias("lon_round"), "day", "burned", *FEATURES)


def fit_forecast(examples: DataFrame) -> PipelineModel | None:
    """Logistic regression on described past days; null if they all burned or none did."""
    labelled = examples.withColumn("label", F.col("burned").cast("double"))
    if labelled.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.01)]).fit(labelled)


def forecast(detections: DataFrame, model_path: str) -> DataFrame:
    """For the latest day among ``detections``, every area that burned before it with its ``probability`` to burn.

    The fitted model is saved at ``model_path``.  Without past days of both kinds the probability is
    the share of example days that burned, or a half without any.
    """
    areas = area_days(detections).checkpoint()
    latest, first = areas.agg(F.max("day"), F.date_add(F.max("day"), -EXAMPLE_DAYS)).first()
    if latest is None:
        return detections.sparkSession.createDataFrame([], "lat_round double, lon_round double, acq_date string, burned boolean, probability double")
    described = described_days(areas, str(first), str(latest)).checkpoint()
    examples, asked = described.where(F.col("day") < F.lit(latest)), described.where(F.col("day") == F.lit(latest))
    model = fit_forecast(examples)
    if model is None:
        share = examples.agg(F.avg(F.col("burned").cast("double"))).first()[0]
        scored = asked.withColumn("chance", F.lit(0.5 if share is None else share))
    else:
        model.write().save(model_path)
        scored = model.transform(asked).withColumn("chance", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select(*AREA, F.date_format("day", "yyyy-MM-dd").alias("acq_date"), "burned", F.col("chance").alias("probability"))


def next_day_fire_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Which areas burn on the newest day, forecast from the days before it."""
    configure(spark)
    path = fresh_dir(spark, "forecast_model")
    return forecast(merged_detections_of(read_table(spark, folder, "fire_detections"), ["frp"]), path)
