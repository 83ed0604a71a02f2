"""Multi-step jobs on made-up inputs: batch refresh, landing a fetch, publishing messages."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from pyrocell.plans.ingest import land_fetch, publish_fetch, read_topics
from pyrocell.plans.refresh import batch_refresh
from pyrocell.session import fresh_dir
from pyrocell.sinks.writes import read_served, write_snapshot
from pyrocell.sources.snapshots import list_snapshots

FIRE_DDL = ("source_row bigint, snapshot string, latitude double, longitude double, bright_ti4 double, "
            "confidence string, frp double, daynight string, acq_date string, acq_time bigint, ingestion_time timestamp")
WEATHER_DDL = ("snapshot string, latitude double, longitude double, temperature double, humidity bigint, "
               "wind_speed double, pressure bigint, ingestion_time timestamp")
ARCHIVE_DDL = ("FOD_ID bigint, FIRE_YEAR bigint, DISCOVERY_DATE double, STAT_CAUSE_DESCR string, FIRE_SIZE double, "
               "FIRE_SIZE_CLASS string, LATITUDE double, LONGITUDE double, STATE string")
T0 = datetime(2024, 7, 1)


def _fires(spark, label, n, lat0=10.0):
    # Detections made up for the test.
    return spark.createDataFrame([(i, label, lat0 + i / 1000, 20.0, 300.0, "n", 1.0, "D", "2024-07-01", 100, T0)
                                  for i in range(n)], FIRE_DDL)


def _setup(spark, root):
    write_snapshot(_fires(spark, "20240701_000000", 5), f"{root}/fires", "20240701_000000")
    write_snapshot(_fires(spark, "20240701_030000", 8), f"{root}/fires", "20240701_030000")
    weather = spark.createDataFrame([("20240701_030000", 10.001, 20.0, 25.0, 50, 3.0, 1000, T0)], WEATHER_DDL)
    write_snapshot(weather, f"{root}/weather", "20240701_030000")
    archive = spark.createDataFrame([(1, 2000, 2451544.5, "arson", 2.0, "B", 40.0, -120.0, "CA")], ARCHIVE_DDL)
    archive.write.parquet(f"{root}/archive")


def _stages(df):
    return {r["stage"]: r["n_rows"] for r in df.collect()}


def test_batch_refresh_serves_and_reruns_unchanged(spark):
    root = fresh_dir(spark, "t_refresh")
    _setup(spark, root)
    args = (f"{root}/fires", f"{root}/weather", f"{root}/archive", f"{root}/served", f"{root}/exports")
    first = _stages(batch_refresh(spark, *args))
    assert first == {"fires_raw": 8, "weather_raw": 1, "historical_raw": 1, "fire_weather": 8, "historical_fires": 1}
    served = sorted(read_served(spark, f"{root}/served/fire_weather").collect())
    assert _stages(batch_refresh(spark, *args)) == first
    assert sorted(read_served(spark, f"{root}/served/fire_weather").collect()) == served
    assert len(list_snapshots(spark, f"{root}/served/historical_fires")) == 1
    assert read_served(spark, f"{root}/exports/fire_weather").count() == 8


def test_empty_newest_fetch_writes_nothing(spark):
    root = fresh_dir(spark, "t_refresh_empty")
    _setup(spark, root)
    args = (f"{root}/fires", f"{root}/weather", f"{root}/archive", f"{root}/served", f"{root}/exports")
    batch_refresh(spark, *args)
    versions = list_snapshots(spark, f"{root}/served/fire_weather")
    write_snapshot(_fires(spark, "20240701_060000", 0), f"{root}/fires", "20240701_060000")
    assert _stages(batch_refresh(spark, *args)) == {"fires_raw": 0, "weather_raw": 1, "historical_raw": 1}
    assert list_snapshots(spark, f"{root}/served/fire_weather") == versions


def test_invalid_only_fetch_is_served_empty(spark):
    root = fresh_dir(spark, "t_refresh_invalid")
    _setup(spark, root)
    write_snapshot(_fires(spark, "20240701_060000", 3, lat0=95.0), f"{root}/fires", "20240701_060000")
    args = (f"{root}/fires", f"{root}/weather", f"{root}/archive", f"{root}/served", f"{root}/exports")
    assert _stages(batch_refresh(spark, *args))["fire_weather"] == 0
    assert read_served(spark, f"{root}/served/fire_weather").count() == 0


def _answers(spark, points):
    body = '{"main": {"temp": 20.5, "humidity": 40, "pressure": 1010}, "wind": {"speed": 2.0}}'
    return spark.createDataFrame([(lat, lon, body) for lat, lon in points], "_lat double, _lon double, body string")


def test_land_fetch_writes_both_snapshots_under_one_label(spark):
    root = fresh_dir(spark, "t_land")
    feed = _fires(spark, "x", 250)
    answers = _answers(spark, [(10.0 + i / 1000, 20.0) for i in range(0, 250, 2)])
    run_time = datetime(2024, 7, 11, 0, 0, 0, 123456, tzinfo=timezone.utc)
    label, fire_path, weather_path = land_fetch(feed, answers, f"{root}/fires", f"{root}/weather", run_time)
    assert label == "20240711_000000"
    fires, weather = spark.read.parquet(fire_path), spark.read.parquet(weather_path)
    assert fires.count() == 250 and weather.count() == 200
    assert {r[0] for r in fires.select("ingestion_time").distinct().collect()} == {datetime(2024, 7, 11, 0, 0, 0, 123456)}
    assert weather.where("temperature is null").count() == 100
    assert weather.columns == ["latitude", "longitude", "temperature", "humidity", "wind_speed", "pressure", "ingestion_time"]


def test_publish_fetch_caps_messages_and_skips_failed_lookups(spark):
    answers = _answers(spark, [(10.0 + i / 1000, 20.0) for i in range(0, 25, 2)])
    run_time = datetime(2024, 7, 11, tzinfo=timezone.utc)
    paths = publish_fetch(_fires(spark, "x", 25), answers, fresh_dir(spark, "t_pub"), run_time)
    msgs = read_topics(spark, paths).collect()
    fire = [m for m in msgs if m["topic"] == "fire"]
    weather = [m for m in msgs if m["topic"] == "weather"]
    assert len(fire) == 20 and len(weather) == 10
    payload = json.loads(fire[0]["payload"])
    assert payload["ingestion_time"] == "2024-07-11T00:00:00.000000+00:00" and "acq_time" not in payload
    small = read_topics(spark, publish_fetch(_fires(spark, "x", 3), answers, fresh_dir(spark, "t_pub"), run_time))
    assert small.where(F.col("topic") == "fire").count() == 3


def test_history_appends_once_per_fetch(spark):
    from pyrocell.operators.cleaning import clean_fires
    from pyrocell.plans.ingest import append_fetches, read_history
    fires = _fires(spark, "20240701_000000", 4).unionByName(_fires(spark, "20240701_030000", 3, lat0=11.0))
    root = fresh_dir(spark, "t_history")
    assert append_fetches(fires, root) == ["20240701_000000", "20240701_030000"]
    schema = clean_fires(fires, keep=["snapshot"]).schema
    assert read_history(spark, root, schema).count() == 7
    append_fetches(fires.where("snapshot = '20240701_030000'"), root)
    history = read_history(spark, root, schema)
    assert history.count() == 10 and history.columns[0] == "snapshot"
