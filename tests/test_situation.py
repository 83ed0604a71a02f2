"""The situation report against plain loops over small made-up tables."""

import random

import pytest

from pyrocell.plans.fire_weather_gaps import fill_weather
from pyrocell.plans.situation import situation_of
from tests.test_operators import union_find

FIRES = "source_row long, snapshot string, latitude double, longitude double, acq_date string, acq_time long, satellite string, frp double, confidence string, ingestion_time timestamp"
WEATHER = "snapshot string, latitude double, longitude double, temperature double, humidity long, wind_speed double, pressure long"
ARCHIVE = ("FOD_ID long, FIRE_YEAR long, DISCOVERY_DATE double, CONT_DATE double, STAT_CAUSE_DESCR string, FIRE_SIZE double, FIRE_SIZE_CLASS string, "
           "LATITUDE double, LONGITUDE double, STATE string")


def _extreme(pick, values):
    return pick((v for v in values if v is not None), default=None)


def test_report_equals_plain_loops(spark):
    rng = random.Random(8)
    cell = lambda: (10 + rng.randrange(14) / 100, 20 + rng.randrange(14) / 100)
    fires = [(i, rng.choice(["a", "b"]), *cell(), f"2024-07-0{rng.choice([1, 2, 3, 3])}", i, "N", rng.choice([None, float("nan"), 1.0, 2.5]), "n", None) for i in range(90)]
    fires += [(900, "b", 10.0, 20.0, None, 1, "N", 5.0, "n", None), (901, "b", 10.0, 20.0, "someday", 1, "N", 5.0, "n", None), (902, "b", 95.0, 20.0, "2024-07-09", 1, "N", 5.0, "n", None)]
    weather = [(rng.choice("ab"), *cell(), rng.choice([None, 20.0, 30.0]), rng.choice([None, 40, 50]), rng.choice([3.0, 4.0]), 1000) for _ in range(3)]
    archive = [(i, 2000, 2451545.5, None, "Arson", 1.0, "B", 10 + rng.randrange(30) / 100, 20 + rng.randrange(30) / 100, "CA") for i in range(60)]
    fire_rows, weather_rows = spark.createDataFrame(fires, FIRES), spark.createDataFrame(weather, WEATHER)
    got = {(r.track_date, round(r.track_lat * 100), round(r.track_lon * 100)): r for r in situation_of(fire_rows, weather_rows, spark.createDataFrame(archive, ARCHIVE)).collect()}

    at = lambda a, b: (round(a * 100), round(b * 100))
    area = lambda a, b: (int(a * 10 + 0.5 + 1e-9), int(b * 10 + 0.5 + 1e-9))
    dated = [f for f in fires if f[0] < 900]
    nodes = sorted({(f[4], *at(f[2], f[3])) for f in dated})
    touch = lambda a, b: int(b[0][-1]) - int(a[0][-1]) in (0, 1) and abs(a[1] - b[1]) <= 1 and abs(a[2] - b[2]) <= 1
    track = union_find(nodes, [(a, b) for a in nodes for b in nodes if touch(a, b)])
    filled = fill_weather(fire_rows, weather_rows).where("snapshot = 'b'").collect()
    burning = {track[n] for n in nodes if n[0] == "2024-07-03"}
    assert set(got) == burning and len(burning) > 3
    for fire in burning:
        r = got[fire]
        cells = {n[1:] for n in nodes if n[0] == "2024-07-03" and track[n] == fire}
        now = [f for f in dated if f[4] == "2024-07-03" and at(f[2], f[3]) in cells]
        before = {at(f[2], f[3]) for f in dated if f[4] != "2024-07-03"}
        frp = [f[7] for f in now if f[7] is not None and f[7] == f[7]]
        air = [w for w in filled if at(w.lat_round, w.lon_round) in cells]
        near = {area(f[2], f[3]) for f in now}
        assert r.n_days == len({n[0] for n in nodes if track[n] == fire})
        assert (r.n_cells, r.n_new_cells, r.n_detections) == (len(cells), len(cells - before), len(now))
        assert r.total_frp == (pytest.approx(sum(frp)) if frp else None)
        assert r.max_temperature == _extreme(max, [w.temperature for w in air])
        assert r.min_humidity == _extreme(min, [w.humidity for w in air])
        assert r.max_wind_speed == _extreme(max, [w.wind_speed for w in air])
        assert r.n_past_fires == sum(area(a[7], a[8]) in near for a in archive)


def test_nothing_burns(spark):
    nothing = [spark.createDataFrame([], schema) for schema in (FIRES, WEATHER, ARCHIVE)]
    assert situation_of(*nothing).collect() == []
