"""The forecast ranks areas that burn above others and never looks at the day it forecasts."""

import pytest
from pyspark.sql import functions as F

from pyrocell.plans import forecast
from pyrocell.plans.detections import merged_detections_of
from pyrocell.session import fresh_dir
from pyrocell.sources.tables import read_table


@pytest.fixture(scope="module")
def detections(spark, sf001):
    return merged_detections_of(read_table(spark, sf001, "fire_detections"), ["frp"]).cache()


def test_burned_areas_rank_higher(spark, detections):
    rows = forecast.forecast(detections, fresh_dir(spark, "t_model")).collect()
    day = detections.where(F.try_to_date("acq_date", "yyyy-MM-dd").isNotNull()).agg(F.max("acq_date")).first()[0]
    before = detections.where(F.col("acq_date") < day).select(F.round("latitude", 1) + 0.0, F.round("longitude", 1) + 0.0).distinct()
    assert {(r.lat_round, r.lon_round) for r in rows} == {tuple(r) for r in before.collect()} and len(rows) == before.count()
    assert {r.acq_date for r in rows} == {day} and all(0 <= r.probability <= 1 for r in rows)
    burned, quiet = ([r.probability for r in rows if r.burned == b] for b in (True, False))
    assert len(burned) >= 20 and len(quiet) >= 100
    higher = sum((b > q) + (b == q) / 2 for b in burned for q in quiet) / (len(burned) * len(quiet))
    assert higher >= 0.75

    # Another made-up latest day: every area burned on it that did not, and the other way round.
    moved = detections.where(F.col("acq_date") < day).unionByName(
        spark.createDataFrame([(r.lat_round, r.lon_round, day, 0, "N", 9.0) for r in rows if not r.burned], detections.schema))
    again = {(r.lat_round, r.lon_round): r for r in forecast.forecast(moved, fresh_dir(spark, "t_model")).collect()}
    assert all(again[r.lat_round, r.lon_round].burned != r.burned for r in rows)
    assert [again[r.lat_round, r.lon_round].probability for r in rows] == pytest.approx([r.probability for r in rows])


def test_too_few_days(spark, detections):
    day = detections.where("acq_date = '2024-07-02'")
    assert forecast.forecast(day, fresh_dir(spark, "t_model")).count() == 0
    assert forecast.forecast(detections.limit(0), fresh_dir(spark, "t_model")).count() == 0
