"""Hand-built rows with known answers: cells, joins, archive survivors, dates, labels, codecs."""

import json
import math
from datetime import datetime

from pyspark.sql import functions as F

from pyrocell.functions.dates import (
    iso_utc_text, julian_to_calendar_date, julian_to_reference_date, parse_iso_timestamp, snapshot_label,
)
from pyrocell.functions.json_codec import decode_message, extract_weather_measures
from pyrocell.functions.labels import normalize_label
from pyrocell.functions.urls import shortest_decimal_text
from pyrocell.plans.archive import historical_fires_of
from pyrocell.plans.live import fire_messages_of, fire_weather_of
from pyrocell.schemas import FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC

T0 = datetime(2024, 2, 1)
NAN = float("nan")


def _fires(spark, rows):
    full = [(lat, lon, 300.0, "n", frp, "D", "2024-01-31", 100, T0) for lat, lon, frp in rows]
    return spark.createDataFrame(full, "latitude double, longitude double, bright_ti4 double, confidence string, "
                                       "frp double, daynight string, acq_date string, acq_time bigint, ingestion_time timestamp")


def _weather(spark, rows):
    full = [(lat, lon, t, 50, 3.0, 1000) for lat, lon, t in rows]
    return spark.createDataFrame(full, "latitude double, longitude double, temperature double, humidity bigint, "
                                       "wind_speed double, pressure bigint")


def test_cell_join_edge_rows(spark):
    fires = _fires(spark, [(10.004, 20.001, 1.0), (10.004, 20.001, 1.0), (10.006, 20.001, 2.0),
                           (1.005, -1.005, 3.0), (-0.001, 0.001, 4.0), (90.0, -180.0, 5.0),
                           (90.001, 0.0, 6.0), (None, 5.0, 7.0), (NAN, 5.0, 8.0)])
    weather = _weather(spark, [(10.001, 20.002, 30.0), (10.002, 20.003, 30.0), (10.003, 20.004, 31.0),
                               (1.01, -1.01, 25.0), (0.001, -0.001, 27.0), (95.0, 0.0, 0.0), (None, 1.0, 5.0)])
    out = fire_weather_of(fires, weather).collect()
    assert len(out) == 6
    by_frp = {}
    for r in out:
        by_frp.setdefault(r["frp"], []).append(r)
    assert sorted(r["temperature"] for r in by_frp[1.0]) == [30.0, 31.0]
    assert by_frp[2.0][0]["temperature"] is None
    assert (by_frp[3.0][0]["lat_round"], by_frp[3.0][0]["lon_round"]) == (1.01, -1.01)
    assert by_frp[3.0][0]["temperature"] == 25.0
    assert by_frp[4.0][0]["temperature"] == 27.0
    assert by_frp[5.0][0]["temperature"] is None
    assert sum(1 for r in out if r["temperature"] is None) == 2


def _archive(spark, rows):
    full = [(i, y, 2451544.5, " LIGHTNING ", s, "A", 40.0, -120.0, "CA") for i, y, s in rows]
    return spark.createDataFrame(full, "FOD_ID bigint, FIRE_YEAR bigint, DISCOVERY_DATE double, STAT_CAUSE_DESCR string, "
                                       "FIRE_SIZE double, FIRE_SIZE_CLASS string, LATITUDE double, LONGITUDE double, STATE string")


def test_archive_survivors(spark):
    a = _archive(spark, [(1, 2000, 0.1), (1, 2000, 9.0), (2, 2000, 0.0), (2, 2000, 2.0), (3, None, 1.0),
                         (4, 2000, NAN), (None, 2000, 1.0), (None, 2001, 1.0)])
    out = {(r["FOD_ID"], r["FIRE_YEAR"], r["FIRE_SIZE"]) for r in historical_fires_of(a).collect()}
    assert out == {(1, 2000, 0.1), (2, 2000, 2.0), (None, 2000, 1.0)}
    row = historical_fires_of(a).where("FOD_ID = 1").first()
    assert row["STAT_CAUSE_DESCR"] == "Lightning"
    assert str(row["DISCOVERY_DATE_CONVERTED"]) == "1999-12-31"


def test_julian_dates(spark):
    jds = [2451544.5, 2451545.49, 2451545.5, 2451604.5, 2400000.5, None, NAN, float("inf")]
    df = spark.createDataFrame([(j,) for j in jds], "jd double")
    got = [(None if r[0] is None else str(r[0]), None if r[1] is None else str(r[1]))
           for r in df.select(julian_to_calendar_date("jd"), julian_to_reference_date("jd")).collect()]
    assert got == [("2000-01-01", "1999-12-31"), ("2000-01-01", "1999-12-31"), ("2000-01-02", "2000-01-01"),
                   ("2000-03-01", "2000-02-29"), ("1858-11-17", "1858-11-16"), (None, None), (None, None),
                   (None, None)]


def test_labels(spark):
    raw = [" LIGHTNING ", "DEBRIS  burning", "Missing/Undefined", "\tARSON", "", None]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    got = [r[0] for r in df.select(normalize_label("s")).collect()]
    assert got == ["Lightning", "Debris  Burning", "Missing/undefined", "\tarson", "", None]


def test_message_decoding(spark):
    # Payloads made up for the test, covering the lenient numeric forms and broken JSON.
    payloads = ['{"frp": 3}', '{"frp": "1.5"}', '{"frp": NaN}', '{"frp": null}', '{}', '{"frp": "x"}',
                '{bad', '[1, 2]', '{"frp": "n/a", "extra": "é"}']
    df = spark.createDataFrame([(bytearray(p.encode()),) for p in payloads], "data binary")
    m = df.select(decode_message(F.col("data"), FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC).alias("m")).collect()
    frp = [r["m"]["frp"] for r in m]
    reasons = [r["m"]["reject_reason"] for r in m]
    assert frp[0] == 3.0 and frp[1] == 1.5 and math.isnan(frp[2]) and frp[3] is None and frp[4] is None
    assert reasons == [None, None, None, None, None, "bad_number", "invalid_json", "invalid_json", "bad_number"]
    bad_utf8 = spark.createDataFrame([(bytearray(b'{"frp": "\xff"}'),)], "data binary")
    r = bad_utf8.select(decode_message(F.col("data"), FIRE_MESSAGE_FIELDS, FIRE_MESSAGE_NUMERIC).alias("m")).first()
    assert r["m"]["reject_reason"] == "invalid_json"


def test_fire_message_encoding_round_trip(spark):
    ts = datetime(2024, 7, 1, 0, 0, 14, 865279)
    rows = [(1, 38.47, -120.2, 300.5, None, NAN, "D", "2024-07-01", ts), (2, 0.00012, 1e7, 1.0, 'q"é', 2.5, None, None, ts)]
    df = spark.createDataFrame(rows, "source_row bigint, latitude double, longitude double, bright_ti4 double, "
                                     "confidence string, frp double, daynight string, acq_date string, ingestion_time timestamp")
    out = {r["source_row"]: json.loads(r["payload"]) for r in fire_messages_of(df).collect()}
    assert set(out[1]) == {"latitude", "longitude", "brightness", "confidence", "frp", "daynight", "acq_date", "ingestion_time"}
    assert out[1]["confidence"] is None and math.isnan(out[1]["frp"])
    assert out[1]["ingestion_time"] == "2024-07-01T00:00:14.865279+00:00"
    assert out[2]["confidence"] == 'q"é' and out[2]["latitude"] == 0.00012 and out[2]["longitude"] == 1e7


def test_time_texts(spark):
    df = spark.createDataFrame([(datetime(2024, 7, 1, 0, 0, 14, 865279),)], "ts timestamp")
    r = df.select(snapshot_label("ts"), iso_utc_text("ts"),
                  parse_iso_timestamp(F.lit("2024-07-01T00:00:14+00:00")).alias("p")).first()
    assert r[0] == "20240701_000014"
    assert r[1] == "2024-07-01T00:00:14.865279+00:00"
    assert r["p"] == datetime(2024, 7, 1, 0, 0, 14)


def test_shortest_decimal_text(spark):
    vals = [38.47437, -120.2, 0.0, 0.00012, -0.0005, 12345678.5]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(shortest_decimal_text("v")).collect()]
    assert got == ["38.47437", "-120.2", "0.0", "0.00012", "-0.0005", "12345678.5"]
    assert all("E" not in g and float(g) == v for g, v in zip(got, vals))


def test_weather_body_integral_measures(spark):
    # Response bodies made up for the test.
    bodies = ['{"main": {"temp": 17.5, "humidity": 57.0, "pressure": 1013}, "wind": {"speed": 5.0}}',
              '{"main": {"temp": 1.0, "humidity": 9, "pressure": 1000}}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = df.select(*extract_weather_measures("body")).collect()
    assert tuple(rows[0]) == (17.5, 57, 5.0, 1013)
    assert tuple(rows[1]) == (1.0, 9, None, 1000)


def test_text_with_unicode_line_separators_round_trips(spark):
    # Values made up for the test: NEL, LINE SEPARATOR and a newline inside text fields.
    ts = datetime(2024, 7, 1)
    rows = [(1, 1.0, 2.0, 3.0, "a\u0085b", 1.0, "x y", "l1\nl2", ts)]
    df = spark.createDataFrame(rows, "source_row bigint, latitude double, longitude double, bright_ti4 double, "
                                     "confidence string, frp double, daynight string, acq_date string, ingestion_time timestamp")
    payload = json.loads(fire_messages_of(df).first()["payload"])
    assert (payload["confidence"], payload["daynight"], payload["acq_date"]) == ("a\u0085b", "x y", "l1\nl2")
