"""Properties: codec round trip, join multiplicity, key uniqueness, partitioning independence."""

import math
from datetime import datetime

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from pyrocell.functions.json_codec import decode_messages
from pyrocell.operators.cleaning import clean_fires, clean_weather
from pyrocell.plans import archive, detections, live
from pyrocell.plans.live import fire_messages_of, latest_fetch
from pyrocell.schemas import FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC
from tests.conftest import rows_of

FIRE_DDL = ("source_row bigint, latitude double, longitude double, bright_ti4 double, confidence string, "
            "frp double, daynight string, acq_date string, ingestion_time timestamp")

numbers = st.one_of(st.none(), st.floats(allow_infinity=False, width=64), st.integers(-10**6, 10**6).map(float))
texts = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(numbers, numbers, numbers, texts, numbers, texts, texts), min_size=1, max_size=20))
def test_fire_message_round_trip(spark, rows):
    ts = datetime(2024, 7, 1, 12, 30, 5, 123456)
    data = [(i, *r[:6], r[6], ts) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, FIRE_DDL)
    encoded = fire_messages_of(df).select("source_row", F.col("payload").cast("binary").alias("data"))
    back = {r["source_row"]: r["m"] for r in decode_messages(encoded, "data", FIRE_MESSAGE_FIELDS,
                                                                FIRE_MESSAGE_NUMERIC).collect()}
    for i, r in enumerate(rows):
        m = back[i]
        assert m["reject_reason"] is None
        for got, want in [(m["latitude"], r[0]), (m["longitude"], r[1]), (m["brightness"], r[2]), (m["frp"], r[4])]:
            assert (got is None and want is None) or (math.isnan(want) and math.isnan(got)) or got == want
        assert (m["confidence"], m["daynight"], m["acq_date"]) == (r[3], r[5], r[6])
        assert m["ingestion_time"] == "2024-07-01T12:30:05.123456+00:00"


def test_flagship_rows_per_fire(spark, sf001):
    fires = latest_fetch(spark.read.parquet(f"{sf001}/fire_detections.parquet"))
    weather = latest_fetch(spark.read.parquet(f"{sf001}/weather_readings.parquet"))
    per_cell = clean_weather(weather).groupBy("lat_round", "lon_round").agg(F.count(F.lit(1)).alias("k"))
    expected = (clean_fires(fires).join(per_cell, ["lat_round", "lon_round"], "left")
                .agg(F.sum(F.greatest(F.coalesce("k", F.lit(0)), F.lit(1)))).first()[0])
    assert live.fire_weather(spark, sf001).count() == expected


def test_historical_ids_unique(spark, sf001):
    df = archive.historical_fires(spark, sf001)
    assert df.count() == df.select("FOD_ID").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    fires = spark.read.parquet(f"{sf001}/fire_detections.parquet")
    archive_rows = spark.read.parquet(f"{sf001}/fire_archive.parquet")
    for n in (1, 7):
        assert rows_of(clean_fires(fires.repartition(n)).collect()) == rows_of(clean_fires(fires).collect())
        assert rows_of(archive.archive_clean_of(archive_rows.repartition(n)).collect()) == \
            rows_of(archive.archive_clean_of(archive_rows).collect())
        assert rows_of(detections.merged_detections_of(fires.repartition(n)).collect()) == \
            rows_of(detections.merged_detections_of(fires).collect())
