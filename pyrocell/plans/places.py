"""Where detections lie: inside requested regions, and in the state of the nearest archived fire.

The history of detections is stored in tiles of five degrees.  Inside a tile, rows follow a curve
that keeps neighbours together, so a large tile falls into files that each cover a small part of it.
A request names its tiles to the reader, which opens no others.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pyrocell.operators.identity import IDENTITY, MERGED_COLUMNS
from pyrocell.plans.archive import archive_clean_of
from pyrocell.plans.detections import merged_detections_of
from pyrocell.session import configure, fresh_dir, shared_root
from pyrocell.sources.tables import read_table

TILE_DEGREES = 5
#: Steps of the curve along each side of a tile, as a power of two.
CURVE_BITS = 8

EARTH_KM = 6371.0
#: Greatest distance at which an archived fire names the state, and the widths of the search on the way there.
REACH_KM, WIDTHS_KM = 50.0, (0.5, 1.5, 5.0, 16.0, 50.0)
CUBE = ["cpx", "cpy", "cpz"]


class Region(NamedTuple):
    """A box in degrees, bounds included; one whose west is greater than its east crosses the 180th meridian."""

    name: str
    south: float
    west: float
    north: float
    east: float


REGIONS = [Region("complex", 38, -121, 39, -120), Region("dateline", -50, 160, 70, -160)]


def _curve(lat: Column, lon: Column) -> Column:
    """Place along a Z-shaped curve through a tile: the bits of both offsets in turn."""
    steps = [F.floor(F.pmod(c, F.lit(float(TILE_DEGREES))) * (2**CURVE_BITS / TILE_DEGREES)).cast("int") for c in (lat, lon)]
    bits = [F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), 2 * bit + side) for bit in range(CURVE_BITS) for side, step in enumerate(steps)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _tile(degrees: Column) -> Column:
    return F.floor(degrees / TILE_DEGREES).cast("int")


def store_history(history: DataFrame, path: str) -> None:
    """Store detections for requests by region."""
    order = ["tile_y", "tile_x", "curve"]
    placed = history.withColumns({"tile_y": _tile(F.col("latitude")), "tile_x": _tile(F.col("longitude")), "curve": _curve(F.col("latitude"), F.col("longitude"))})
    placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("curve").write.partitionBy("tile_y", "tile_x").parquet(path)


def _within(region: Region, lat: Column, lon: Column, bound=lambda degrees: F.lit(float(degrees))) -> Column:
    west, east = lon >= bound(region.west), lon <= bound(region.east)
    return lat.between(bound(region.south), bound(region.north)) & (west | east if region.west > region.east else west & east)


def in_regions(history: DataFrame, regions: list[Region]) -> DataFrame:
    """The stored detections in each region, once for every region that holds them."""
    if not regions:
        return history.limit(0).select(F.lit("").alias("region"), *MERGED_COLUMNS)
    lat, lon = F.col("latitude"), F.col("longitude")
    tiles = reduce(or_, [_within(r, F.col("tile_y"), F.col("tile_x"), lambda d: F.lit(math.floor(d / TILE_DEGREES))) for r in regions])
    boxes = reduce(or_, [_within(r, lat, lon) for r in regions])
    names = F.array_compact(F.array(*[F.when(_within(r, lat, lon), F.lit(r.name)) for r in regions]))
    return history.where(tiles & boxes).select(F.explode(names).alias("region"), *MERGED_COLUMNS)


def _in_space(lat: str, lon: str) -> list[Column]:
    """A point on the globe in kilometres from its centre; it has no edges at which neighbours part."""
    y, x = F.radians(lat), F.radians(lon)
    return [(EARTH_KM * c).alias(name) for name, c in (("px", F.cos(y) * F.cos(x)), ("py", F.cos(y) * F.sin(x)), ("pz", F.sin(y)))]


def _distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    lat, lon, other_lat, other_lon = map(F.radians, (lat, lon, other_lat, other_lon))
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def nearest_fires(points: DataFrame, fires: DataFrame) -> DataFrame:
    """For each of the distinct ``points`` the nearest archived fire within ``REACH_KM``; of equally near ones the least ``FOD_ID``.

    The search widens step by step, so near distances settle the points among many fires and only the others
    go on.  For each distance space is cut into cubes twice as wide; a point asks the few that it reaches.
    """
    at = fires.groupBy("LATITUDE", "LONGITUDE").agg(F.min(F.struct("FOD_ID", "STATE")).alias("fire")).select("*", *_in_space("LATITUDE", "LONGITUDE")).checkpoint()
    todo, found = points.select("latitude", "longitude", *_in_space("latitude", "longitude")).checkpoint(), None
    for width in WIDTHS_KM:
        # A little wider than the distance it settles, for what rounding may add.
        reach = width * 1.0001
        cube = lambda place: F.floor(place / (2 * reach))
        probes = todo
        for c in ("px", "py", "pz"):
            probes = probes.select("*", F.explode(F.sequence(cube(F.col(c) - reach), cube(F.col(c) + reach))).alias(f"c{c}"))
        # Fires lie on the surface, and a cube that it crosses has its centre within half a diagonal of it.
        from_centre = F.sqrt(sum(F.pow((F.col(c) + 0.5) * 2 * reach, 2) for c in CUBE))
        probes = probes.where(F.abs(from_centre - EARTH_KM) <= 0.87 * 2 * reach).select("latitude", "longitude", *CUBE)
        placed = at.select(F.col("LATITUDE").alias("fire_lat"), F.col("LONGITUDE").alias("fire_lon"), "fire", *[cube(F.col(c)).alias(f"c{c}") for c in ("px", "py", "pz")])
        # Merged, as the planner takes the probes for no larger than the points and would gather them all in the driver.
        met = probes.join(placed.hint("merge"), CUBE)
        distance = _distance_km(F.col("latitude"), F.col("longitude"), F.col("fire_lat"), F.col("fire_lon"))
        near = met.select("latitude", "longitude", F.struct(distance.alias("distance_km"), "fire.*").alias("near")).where(F.col("near.distance_km") <= width)
        hits = near.groupBy("latitude", "longitude").agg(F.min("near").alias("near")).checkpoint()
        found = hits if found is None else found.unionByName(hits)
        todo = todo.join(hits, ["latitude", "longitude"], "left_anti")
    return found.select("latitude", "longitude", "near.*")


# --- jobs ----------------------------------------------------------------------------------------

def region_fires(spark: SparkSession, folder: str, regions: list[Region] = REGIONS, history: str | None = None) -> DataFrame:
    """Detections in the requested regions.  ``history`` names a history that ``store_history`` wrote before; without it one is stored first."""
    configure(spark)
    if history is None:
        history = fresh_dir(spark, "detection_history")
        store_history(merged_detections_of(read_table(spark, folder, "fire_detections")), history)
    return in_regions(spark.read.parquet(history), regions)


def detection_states(spark: SparkSession, folder: str) -> DataFrame:
    """The state of every detection, from the nearest archived fire within 50 km."""
    configure(spark)
    shared_root(spark)
    detections = merged_detections_of(read_table(spark, folder, "fire_detections"), [])
    fires = archive_clean_of(read_table(spark, folder, "fire_archive")).where(F.col("FOD_ID").isNotNull())
    near = nearest_fires(detections.select("latitude", "longitude").distinct(), fires)
    return detections.join(near, ["latitude", "longitude"], "left").select(*IDENTITY, "FOD_ID", "STATE", "distance_km")
