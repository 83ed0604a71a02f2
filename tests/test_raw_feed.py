"""Raw fetches landed and published end to end."""

import json
from collections import Counter

import pytest

from pyrocell.operators.lookup import live_service
from pyrocell.plans import ingest, raw_feed
from pyrocell.session import fresh_dir
from pyrocell.sinks.writes import SnapshotExistsError
from tests.conftest import duck, rows_of

HEADER = "latitude,longitude,bright_ti4,scan,track,acq_date,acq_time,satellite,instrument,confidence,version,bright_ti5,frp,daynight"
ROW = "{},300.5,0.4,0.4,2024-07-01,1204,N,VIIRS,ñ,2.0,290,3.5,D"


def feed(spark):
    """A made-up feed: a fetch with a repeated and a bad line, and one without detections."""
    lines = [HEADER, ROW.format("38.5,-120.25"), ROW.format("38.5,-120.25"), ROW.format(",-120"), "38.5,oops"]
    rows = [("fires_20240701_000000_0.csv", i, line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows + [("fires_20240701_030000_0.csv", 1, HEADER)], "file string, line_no bigint, line string")


def failing_lookup(url):
    if "lat=38.5" in url:
        return 200, json.dumps({"main": {"temp": 20.5, "humidity": 40.0, "pressure": 1010}})
    raise TimeoutError(url)


def test_landing_with_a_failing_service_and_an_empty_fetch(spark):
    root = fresh_dir(spark, "t_land")
    labels = raw_feed.land_fetches(feed(spark), live_service(failing_lookup, "http://weather.invalid/data"), root)
    assert labels == ["20240701_000000_0", "20240701_030000_0"]
    weather = spark.read.parquet(f"{root}/weather/{labels[0]}").orderBy("line_no").collect()
    assert [(r.line_no, r.status, r.temperature, r.humidity, r.wind_speed, r.pressure) for r in weather] == [
        (2, 200, 20.5, 40, None, 1010), (3, 200, 20.5, 40, None, 1010), (4, None, None, None, None, None)]
    fires = spark.read.parquet(f"{root}/fires/{labels[0]}")
    assert fires.count() == 3 and fires.first().ingestion_time == weather[0].ingestion_time
    for kind, full in (("fires", fires), ("weather", spark.read.parquet(f"{root}/weather/{labels[0]}"))):
        empty = spark.read.parquet(f"{root}/{kind}/{labels[1]}")
        assert empty.count() == 0 and empty.schema == full.schema
    assert [r.line for r in spark.read.parquet(f"{root}/rejects").collect()] == ["38.5,oops"]
    with pytest.raises(SnapshotExistsError):
        raw_feed.land_fetches(feed(spark), live_service(failing_lookup, "http://weather.invalid/data"), root)


def test_publishing_writes_every_member(spark):
    root = fresh_dir(spark, "t_publish")
    paths = raw_feed.publish_fetches(feed(spark), live_service(failing_lookup, "http://weather.invalid/data"), root, ingest.REPLAY_RUN_TIME)
    sent = {topic: [json.loads(bytes(r.data)) for r in spark.read.parquet(path).collect()] for topic, path in paths.items()}
    assert len(sent["fire"]) == 3 and len(sent["weather"]) == 2
    assert sent["weather"][0] == {"latitude": 38.5, "longitude": -120.25, "temperature": 20.5, "humidity": 40, "wind_speed": None,
                                  "pressure": 1010, "ingestion_time": "2024-07-11T00:00:00.000000+00:00"}
    assert Counter(m["latitude"] for m in sent["fire"]) == {38.5: 2, None: 1} and sent["fire"][0]["confidence"] == "ñ"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recorded_fetches(spark, folder, request):
    folder = request.getfixturevalue(folder)
    scanned = ingest.scan_fire_csv(spark, folder)
    landed = raw_feed.land_feed(spark, folder).cache()
    assert rows_of(landed.select("file", "line_no", "latitude", "longitude").collect()) == rows_of(scanned.select("file", "line_no", "latitude", "longitude").collect())
    answers = duck(folder, """SELECT request_lat, request_lon, status, CASE WHEN status = 200 THEN (body->'main'->>'temp')::DOUBLE END,
        CASE WHEN status = 200 THEN (body->'main'->>'humidity')::DOUBLE::BIGINT END FROM feed_responses
        QUALIFY row_number() OVER (PARTITION BY request_lat, request_lon ORDER BY status = 200 DESC, fetched_at DESC, response_id DESC) = 1""")
    best = {row[:2]: row[2:] for row in answers}
    for r in landed.collect():
        assert (r.status, r.temperature, r.humidity) == best.get((r.latitude, r.longitude), (None, None, None))
    published = raw_feed.publish_feed(spark, folder)
    counts = {r.topic: r["count"] for r in published.groupBy("topic").count().collect()}
    assert counts == {"fire": scanned.count(), "weather": landed.where("status = 200").count()}
    fires = published.where("topic = 'fire'").select("latitude", "longitude", "brightness", "confidence", "frp", "daynight", "acq_date")
    assert rows_of(fires.collect()) == rows_of(scanned.select("latitude", "longitude", "bright_ti4", "confidence", "frp", "daynight", "acq_date").collect())
