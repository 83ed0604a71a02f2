"""Fire events: each day's touching burning cells grouped into events, and events linked across
consecutive days into tracks.

Cells are whole hundredths of a degree.  A node id packs (day, latitude index, longitude index)
into one long whose order is (date, lat_round, lon_round), so the least id of a component is its
least cell.  Neighbour pairs come from equi-joins on shifted indexes (never all pairs within a
group), and components from the large-star/small-star rounds in ``operators.components``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pyrocell.functions.grid import grid_cell
from pyrocell.operators.components import connected_components
from pyrocell.plans.detections import merged_detections_of
from pyrocell.session import configure, shared_root
from pyrocell.sources.tables import read_table

_LAT_OFF, _LON_OFF = 9000, 18000          # indexes of -90.00 and -180.00
_LON_SPAN, _CELL_SPAN = 100_000, 10_000_000_000


def _node_id(day: Column, lat_i: Column, lon_i: Column) -> Column:
    return (day.cast("long") * F.lit(_CELL_SPAN) + (lat_i + _LAT_OFF).cast("long") * F.lit(_LON_SPAN)
            + (lon_i + _LON_OFF).cast("long"))


def cell_nodes(merged: DataFrame) -> DataFrame:
    """Distinct (acq_date, cell) of the current detections with a valid date, with node ids."""
    cells = (merged.where(F.col("acq_date").isNotNull())
             .select("acq_date", *grid_cell("latitude", "longitude")).distinct()
             .withColumn("_day", F.unix_date(F.try_to_date("acq_date", "yyyy-MM-dd")))
             .where(F.col("_day").isNotNull())
             .withColumn("_lat_i", F.round(F.col("lat_round") * 100).cast("long"))
             .withColumn("_lon_i", F.round(F.col("lon_round") * 100).cast("long")))
    return cells.withColumn("node", _node_id(F.col("_day"), F.col("_lat_i"), F.col("_lon_i")))


def _neighbour_edges(nodes: DataFrame, offsets: list[tuple[int, int, int]]) -> DataFrame:
    """Edges from each node to existing nodes at the given (day, lat, lon) offsets."""
    shifted = nodes.select(
        F.col("node").alias("src"),
        F.explode(F.array(*[F.struct(F.lit(d).alias("d"), F.lit(a).alias("a"), F.lit(o).alias("o"))
                            for d, a, o in offsets])).alias("_off"),
        "_day", "_lat_i", "_lon_i")
    targets = shifted.select(
        "src", _node_id(F.col("_day") + F.col("_off.d"), F.col("_lat_i") + F.col("_off.a"),
                        F.col("_lon_i") + F.col("_off.o")).alias("dst"))
    return targets.join(nodes.select(F.col("node").alias("dst")), "dst").select("src", "dst")


# Forward halves of the 8-neighbourhood (each undirected pair once) and the 9 cells of the next day.
SAME_DAY = [(0, 0, 1), (0, 1, -1), (0, 1, 0), (0, 1, 1)]
NEXT_DAY = [(1, a, o) for a in (-1, 0, 1) for o in (-1, 0, 1)]


def _decode(node: Column) -> tuple[Column, Column, Column]:
    day = F.floor(node / _CELL_SPAN)
    rest = node - day * _CELL_SPAN
    lat = (F.floor(rest / _LON_SPAN) - _LAT_OFF) / 100.0
    lon = (rest % _LON_SPAN - _LON_OFF) / 100.0
    return day, lat, lon


def event_clusters_of(merged: DataFrame) -> DataFrame:
    nodes = cell_nodes(merged).cache()
    comp = connected_components(nodes, _neighbour_edges(nodes, SAME_DAY))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_cells"))
    _, ev_lat, ev_lon = _decode(F.col("component"))
    return (nodes.join(comp, "node").join(sizes, "component")
            .select("acq_date", "lat_round", "lon_round", ev_lat.alias("event_lat"), ev_lon.alias("event_lon"),
                    "n_cells"))


def event_summary_of(merged: DataFrame) -> DataFrame:
    clusters = event_clusters_of(merged)
    det = merged.where(F.col("acq_date").isNotNull()).select("acq_date", *grid_cell("latitude", "longitude"), "frp")
    per_cell = det.groupBy("acq_date", "lat_round", "lon_round").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("frp").alias("_frp"))
    joined = clusters.join(per_cell, ["acq_date", "lat_round", "lon_round"], "left")
    return (joined.groupBy("acq_date", "event_lat", "event_lon")
            .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("_n").alias("n_detections"),
                 F.sum("_frp").alias("total_frp"), F.min("lat_round").alias("min_lat"),
                 F.max("lat_round").alias("max_lat"), F.min("lon_round").alias("min_lon"),
                 F.max("lon_round").alias("max_lon")))


def event_tracks_of(merged: DataFrame) -> DataFrame:
    nodes = cell_nodes(merged).cache()
    comp = connected_components(nodes, _neighbour_edges(nodes, SAME_DAY + NEXT_DAY))
    days = (nodes.join(comp, "node").groupBy("component")
            .agg(F.countDistinct("_day").alias("n_days")))
    tr_day, tr_lat, tr_lon = _decode(F.col("component"))
    return (nodes.join(comp, "node").join(days, "component")
            .select("acq_date", "lat_round", "lon_round",
                    F.date_format(F.date_from_unix_date(tr_day.cast("int")), "yyyy-MM-dd").alias("track_date"),
                    tr_lat.alias("track_lat"), tr_lon.alias("track_lon"), "n_days"))


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    shared_root(spark)
    return merged_detections_of(read_table(spark, folder, "fire_detections"), ["frp"])


def fire_event_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's burning cells with the id and size of the fire event they belong to."""
    return event_clusters_of(_merged(spark, folder))


def fire_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, power and extent of each daily fire event."""
    return event_summary_of(_merged(spark, folder))


def fire_event_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cells linked across consecutive days into multi-day fire tracks."""
    return event_tracks_of(_merged(spark, folder))
