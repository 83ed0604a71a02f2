"""Nearest and earlier weather against plain searches through all readings."""

import math
import random
from datetime import datetime, timedelta

import pytest

from pyrocell.operators.cleaning import clean_weather
from pyrocell.plans import fire_weather_gaps as gaps
from pyrocell.plans.live import fire_weather_by_snapshot

MEASURES = ["temperature", "humidity", "wind_speed", "pressure"]


def test_nearest_weather_equals_search_through_all_cells(spark):
    rng = random.Random(6)
    point = lambda spread: (round(rng.uniform(0, spread), 4), round(rng.uniform(0, spread), 4))
    fires = [(i, rng.choice("AB"), *point(0.6)) for i in range(150)] + [(900, "C", 0.1, 0.1), (901, "A", None, 0.1), (902, "A", 95.0, 0.1)]
    value = lambda: rng.choice([None, float("nan"), 1.5, 2.5, 7.25])
    readings = [(rng.choice("AB"), *point(0.5), value(), rng.choice([None, 40, 50]), value(), 1000) for _ in range(14)]
    fires += [(910 + i, r[0], r[1] + i % 2 / 100, r[2]) for i, r in enumerate(readings)]  # in the same cell or the next
    readings += readings[:3] + [("A", None, 0.1, 1.0, 1, 1.0, 1)]
    fire_rows = spark.createDataFrame(fires, "source_row long, snapshot string, latitude double, longitude double")
    weather = spark.createDataFrame(readings, "snapshot string, latitude double, longitude double, temperature double, humidity long, wind_speed double, pressure long")

    cells = clean_weather(weather, keep=["snapshot"]).collect()
    hundredths = lambda a, b: (round(a * 100), round(b * 100))
    mean = lambda v: math.fsum(v) / len(v) if v else None
    got = {r.source_row: r for r in gaps.fill_weather(fire_rows, weather).collect()}
    assert sorted(got) == sorted(f[0] for f in fires if f[0] not in (901, 902))
    for r in got.values():
        y, x = hundredths(r.lat_round, r.lon_round)
        away = [(max(abs(y - v), abs(x - w)), c) for c in cells if c.snapshot == r.snapshot for v, w in [hundredths(c.lat_round, c.lon_round)]]
        least = min((d for d, _ in away if d <= 10), default=None)
        near = [c for d, c in away if d == least]
        assert (r.distance, r.n_readings) == (least, len(near))
        for m in MEASURES:
            assert r[m] == (pytest.approx(v) if (v := mean([c[m] for c in near if c[m] is not None and c[m] == c[m]])) is not None else None)
    assert {r.distance for r in got.values()} >= {None, 0, 1, 2, 5, 9}


def test_own_cell_first(spark, sf0001):
    own = fire_weather_by_snapshot(spark, sf0001).where("temperature IS NOT NULL OR humidity IS NOT NULL OR wind_speed IS NOT NULL OR pressure IS NOT NULL")
    filled = gaps.fill_fire_weather(spark, sf0001).where("distance = 0")
    cell = ["snapshot", "lat_round", "lon_round"]
    assert {tuple(r) for r in own.select(*cell).distinct().collect()} == {tuple(r) for r in filled.select(*cell).distinct().collect()}


def test_weather_as_of_equals_search_through_all_readings(spark):
    rng, start = random.Random(8), datetime(2024, 7, 1)
    moment = lambda: start + timedelta(minutes=10 * rng.randint(0, 400))
    cell = lambda: rng.choice([(1.0, 1.0), (1.0, 1.0), (2.0, 1.0), (3.0, 3.0)])
    fires = [(i, *cell(), None if i % 30 == 0 else moment()) for i in range(300)]
    readings = [(*cell()[:2], moment(), rng.choice([None, 1.0, float("nan")]), rng.choice([None, 5, 6]), 1.0, i % 3) for i in range(60)]
    readings = [r for r in readings if r[:2] != (3.0, 3.0)]
    got = gaps.weather_as_of(
        spark.createDataFrame(fires, "id int, lat_round double, lon_round double, acquired timestamp"),
        spark.createDataFrame(readings, "lat_round double, lon_round double, reading_time timestamp, temperature double, humidity long, wind_speed double, pressure long"))
    key = lambda r: tuple((v is not None, v != v, 0 if v != v or v is None else v) if not isinstance(v, datetime) else v for v in r)
    rows = {r.id: r.reading for r in got.collect()}
    assert len(rows) == len(fires)
    for i, lat, lon, acquired in fires:
        earlier = [r[2:] for r in readings if acquired and r[:2] == (lat, lon) and r[2] <= acquired]
        assert (key(rows[i]) if rows[i] else None) == (max(map(key, earlier)) if earlier else None)


def test_search_for_readings_gathers_no_cells_in_the_driver(spark):
    cells = spark.range(1000).selectExpr("'a' as snapshot", "id * 100 as y", "0L as x")
    readings = spark.range(1000).selectExpr("'a' as snapshot", "id * 100 - 7 as y", "5L as x", *[f"double(id) as {m}" for m in MEASURES])
    limit = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "20k")
    try:
        got = gaps.nearest_readings(cells, readings).collect()
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", limit)
    assert sorted((r.y, r.distance, r.n_readings, r.temperature) for r in got) == [(i * 100, 7, 1, i) for i in range(1000)]


def test_search_for_readings_moves_cells_once(spark):
    rng = random.Random(9)
    place = lambda: (rng.choice("AB"), rng.randint(-45, 45), rng.randint(-45, 45))
    asked, read = {place() for _ in range(400)}, [place() for _ in range(40)]
    cells = spark.createDataFrame(sorted(asked), "snapshot string, y long, x long").repartition(3)
    readings = spark.createDataFrame([(*p, float(i), None, float("nan"), 1.0) for i, p in enumerate(read)], "snapshot string, y long, x long, " + ", ".join(f"{m} double" for m in MEASURES))
    found = gaps.nearest_readings(cells, readings)
    expected = {}
    for s, y, x in asked:
        away = [(max(abs(y - v), abs(x - w)), i) for i, (t, v, w) in enumerate(read) if t == s]
        least = min(d for d, _ in away)
        near = [i for d, i in away if d == least]
        if least <= 10:
            expected[s, y, x] = (least, len(near), pytest.approx(sum(near) / len(near)), None, None, 1.0)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected and 0 < len(expected) < len(asked)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Repartition 3, true") == 1
