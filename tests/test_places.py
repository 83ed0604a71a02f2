"""Regions and nearest fires against plain comparisons with every row."""

import math
import random

import pytest

from pyrocell.operators.identity import MERGED_COLUMNS
from pyrocell.plans import places
from pyrocell.plans.detections import merged_detections_of
from pyrocell.session import fresh_dir
from pyrocell.sources.tables import read_table
from tests.conftest import rows_of


def km(a, b):
    (y, x), (v, w) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((w - x) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_nearest_fire_equals_search_through_all(spark):
    rng = random.Random(5)
    near = lambda lat, lon: (max(-90.0, min(90.0, round(lat + rng.gauss(0, 0.4), 4))), (round(lon + rng.gauss(0, 0.4), 4) + 180) % 360 - 180)
    centres = [(38.0, -120.0), (0.0, 180.0), (89.9, 10.0), (-60.0, 20.0)]
    points = list({near(*rng.choice(centres)) for _ in range(200)}) + [(10.0, 10.0)]
    fires = [(i, f"S{i % 7}", *near(*rng.choice(centres[:3]))) for i in range(120)]
    fires += [(500, "X", *points[0]), (400, "Y", *points[0])]
    got = places.nearest_fires(spark.createDataFrame(points, "latitude double, longitude double"),
                               spark.createDataFrame(fires, "FOD_ID long, STATE string, LATITUDE double, LONGITUDE double")).collect()
    found = {(r.latitude, r.longitude): r for r in got}
    assert len(found) == len(got)
    for p in points:
        distance, fire, state = min((km(p, f[2:]), f[0], f[1]) for f in fires)
        if distance > 50:
            assert p not in found
        else:
            assert (found[p].FOD_ID, found[p].STATE) == (fire, state) and found[p].distance_km == pytest.approx(distance, abs=1e-6)
    assert 50 < len(found) < len(points)


def test_search_for_fires_gathers_no_points_in_the_driver(spark):
    points = spark.range(1000).selectExpr("double(id % 50) as latitude", "double(id div 50) as longitude")
    fires = spark.range(1000).selectExpr("id as FOD_ID", "'S' as STATE", "id % 50 + 0.2D as LATITUDE", "double(id div 50) as LONGITUDE")
    limit = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "20k")
    try:
        got = places.nearest_fires(points, fires).collect()
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", limit)
    assert sorted((r.FOD_ID, r.latitude, r.longitude) for r in got) == [(i, i % 50, i // 50) for i in range(1000)]


def test_regions_read_only_their_tiles(spark, sf001):
    history, path = merged_detections_of(read_table(spark, sf001, "fire_detections")).cache(), fresh_dir(spark, "t_history")
    places.store_history(history, path)
    edge = history.first()
    regions = places.REGIONS + [places.Region("point", edge.latitude, edge.longitude, edge.latitude, edge.longitude), places.Region("nowhere", -1, -1, -1, -1)]
    got = places.region_fires(spark, sf001, regions, path)
    inside = lambda r, y, x: r.south <= y <= r.north and (r.west <= x <= r.east if r.west <= r.east else x >= r.west or x <= r.east)
    want = [(r.name, *d) for d in history.select(*MERGED_COLUMNS).collect() for r in regions if inside(r, d.latitude, d.longitude)]
    assert rows_of(got.collect()) == rows_of(want) and {w[0] for w in want} >= {"complex", "point"}

    box = places.in_regions(spark.read.parquet(path), places.REGIONS[:1])
    plan = box._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tile_" in plan
    assert box.count() == sum(w[0] == "complex" for w in want)
