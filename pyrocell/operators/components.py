"""Connected components of large sparse graphs with DataFrames.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) converge in O(log^2 n) rounds however long a chain of cells
is, unlike plain label propagation whose rounds grow with the diameter.  Every round is a grouped
min and a join; the edge set is checkpointed to the shared checkpoint folder each round so
lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the least of itself and its neighbours."""
    sym = _both_ways(edges)
    m = sym.groupBy("src").agg(F.min("dst").alias("_m"))
    return (sym.join(m, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("_m", "src").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the least of them."""
    sym = _both_ways(edges).where(F.col("dst") < F.col("src"))
    m = sym.groupBy("src").agg(F.min("dst").alias("_m"))
    linked = sym.join(m, "src")
    out = linked.select(F.col("dst").alias("src"), F.col("_m").alias("dst")).unionByName(
        linked.select("src", F.col("_m").alias("dst")))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return (row[0], row[1])


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``nodes`` (column ``node``, a long id), where the
    component is the least node id connected to it through ``edges`` (``src``, ``dst``)."""
    e = edges.select(F.col("src").cast("long"), F.col("dst").cast("long")).where(F.col("src") != F.col("dst"))
    e = e.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    previous = _fingerprint(e)
    while True:
        e = _small_star(_large_star(e)).checkpoint()
        current = _fingerprint(e)
        if current == previous:
            break
        previous = current
    labels = e.groupBy("src").agg(F.min("dst").alias("component"))
    return (nodes.select("node").distinct().join(labels, nodes["node"] == labels["src"], "left")
            .select("node", F.coalesce("component", "node").alias("component")))
