"""Nearest neighbours by inner product: a neighbour graph made by descent, searched greedily.

NN-descent rests on one idea: a neighbour of a neighbour is probably a neighbour.  Every vector
starts with the nearest of a few hundred others that lie on the same side of random planes.  In
each round the graph is joined with itself, so that all neighbours of a vector meet, and every
vector keeps the nearest it has met.  It ends when a round brings almost nothing new.  A search
starts at the query's own place in the graph and goes on to the neighbours of the nearest vectors
found so far, until none of those is left to be looked at.

Vectors are given one more number that makes all of them equally long; the largest inner product is
then the smallest angle, and long vectors do not become everybody's neighbour.  On the way they
travel as one byte a number.  The scores of the result are computed from the vectors as given.

Equal vectors share one place in the graph.  Vectors take no part if they are null, zero or empty,
hold null or non-finite numbers, or are not as long as most.  Rows equal in id and vector count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyrocell.llm.staging import stored

#: Neighbours kept of each vector, and how many that have it as theirs are visited besides.
NEIGHBOURS, VISITORS = 32, 16
#: Vectors compared with each other at the start, how often, and the share of new neighbours at which descent ends.
GROUP, GROUPINGS, SETTLED = 512, 4, 0.05
MOST_ROUNDS = 12
#: Nearest vectors that a search holds, and how many of them are scored exactly for each neighbour asked for.
BEAM, RESCORED = 160, 3

PLACE = "node bigint, code binary, edges array<struct<sim:float,near:bigint,old:boolean>>"
EDGE = pa.struct([("sim", pa.float32()), ("near", pa.int64()), ("old", pa.bool_())])


def matrix(codes: pa.BinaryArray) -> np.ndarray:
    """Codes of equal length as rows of whole numbers; their products stay exact."""
    ends = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset : codes.offset + len(codes) + 1]
    rows = np.frombuffer(codes.buffers()[2], np.int8)[ends[0] : ends[-1]].reshape(len(codes), -1)
    return rows.astype(np.float32 if rows.shape[1] < 1000 else np.float64)


def _found(node: np.ndarray, sizes: np.ndarray, sim: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    edges = pa.StructArray.from_arrays([pa.array(sim, pa.float32()), pa.array(near), pa.array(np.zeros(len(sim), bool))], fields=list(EDGE))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), edges)
    return pa.RecordBatch.from_arrays([pa.array(node), pa.nulls(len(node), pa.binary()), lists], names=["node", "code", "edges"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all members of each list; each gets those that are nearer than its floor, if either is fresh."""
    for batch in batches:
        lists = batch.column("members")
        members, ends = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        if not len(members):
            continue
        codes = matrix(members.field("code"))
        ids, floors, fresh = (members.field(c).to_numpy(zero_copy_only=False) for c in ("id", "floor", "fresh"))
        width = int(np.diff(ends).max())
        together = max(1, 2_000_000 // width**2)
        for first in range(0, len(lists), together):
            sizes = np.diff(ends[first : first + together + 1])
            part = slice(ends[first], ends[first] + sizes.sum())
            at = np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)

            def spread(values: np.ndarray, rest: float) -> np.ndarray:
                grid = np.full((len(sizes), width, *values.shape[1:]), rest, values.dtype)
                grid[at] = values[part]
                return grid

            code, who, new = spread(codes, 0), spread(ids, -1), spread(fresh, False)
            size = np.sqrt(np.maximum((code * code).sum(axis=2), 1))
            sim = code @ code.transpose(0, 2, 1) / (size[:, :, None] * size[:, None, :])
            sim[(who[:, :, None] == who[:, None, :]) | ~(new[:, :, None] | new[:, None, :])] = -9
            sim[np.broadcast_to((np.arange(width) >= sizes[:, None])[:, None, :], sim.shape)] = -9
            floor = spread(floors, 9)
            if width > 2 * NEIGHBOURS:
                floor = np.maximum(floor, np.nextafter(np.partition(sim, -NEIGHBOURS, axis=2)[:, :, -NEIGHBOURS], np.float32(-9)))
            nearer = sim > np.maximum(floor, -2)[:, :, None]
            counts = nearer.sum(axis=2)
            group, _, near = np.nonzero(nearer)
            yield _found(who[counts > 0], counts[counts > 0], sim[nearer], who[group, near])


def _look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each query with all members of a list; it gets those that are nearer than its floor."""
    for batch in batches:
        lists = batch.column("members")
        members = lists.flatten()
        if not len(members):
            continue
        row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        codes, ids = matrix(members.field("code")), members.field("id").to_numpy()
        sim = np.einsum("ij,ij->i", codes, matrix(batch.column("code"))[row]) / np.sqrt(np.maximum((codes * codes).sum(axis=1), 1))
        node = batch.column("node").to_numpy()
        nearer = np.flatnonzero((sim > batch.column("floor").to_numpy()[row]) & (ids != node[row]))
        yield _found(node, np.bincount(row[nearer], minlength=len(lists)), sim[nearer], ids[nearer])


def _nearest(rows: DataFrame, most: int) -> DataFrame:
    """One row a node with its ``most`` nearest edges; one that is known already stays old."""
    edges = F.sort_array(F.flatten(F.collect_list("edges")), asc=False)
    merged = rows.groupBy("node").agg(F.any_value("code", ignoreNulls=F.lit(True)).alias("code"), edges.alias("edges"))
    apart = lambda e: F.filter(e, lambda edge, i: (i == 0) | (edge["near"] != F.get(e, i - 1)["near"]))
    return merged.select("node", "code", F.slice(F.get(F.transform(F.array("edges"), apart), F.lit(0)), 1, most).alias("edges"))


def _floor(most: int) -> Column:
    return F.coalesce(F.get("edges", F.lit(most - 1))["sim"], F.lit(-9.0)).cast("float").alias("floor")


def _aged(rows: DataFrame) -> DataFrame:
    return rows.withColumn("edges", F.transform("edges", lambda e: F.struct(e["sim"], e["near"], F.lit(True).alias("old"))))


def neighbourhoods(graph: DataFrame, seed: int) -> DataFrame:
    """For every node, the codes of its neighbours and of some nodes that have it as theirs (``members``)."""
    edges = graph.select("node", F.inline("edges"))
    both = edges.select("node", F.col("near").alias("id"), (~F.col("old")).alias("fresh"), F.lit(0).alias("back")).unionByName(
        edges.select(F.col("near").alias("node"), F.col("node").alias("id"), (~F.col("old")).alias("fresh"), F.lit(1).alias("back")))
    pairs = both.groupBy("node", "id").agg(F.max("fresh").alias("fresh"), F.min("back").alias("back"))
    order = Window.partitionBy("node").orderBy("back", F.col("fresh").desc(), F.xxhash64("node", "id", F.lit(seed)))
    chosen = pairs.withColumn("n", F.row_number().over(order)).where(F.col("n") <= NEIGHBOURS + VISITORS)
    known = graph.select(F.col("node").alias("id"), "code", _floor(NEIGHBOURS))
    return chosen.join(known, "id").groupBy("node").agg(F.collect_list(F.struct("id", "code", "floor", "fresh")).alias("members"))


def _codes(longest: float, query: bool) -> Column:
    """A vector, with the number that makes it as long as the longest one (0 for queries), in one byte a number."""

    @F.pandas_udf("binary")
    def code(vectors):
        v = np.array(vectors.tolist(), np.float64) / longest
        rest = np.zeros(len(v)) if query else np.sqrt(np.maximum(0, 1 - (v * v).sum(axis=1)))
        v = np.column_stack([v, rest])
        return vectors.__class__([row.tobytes() for row in np.rint(v * (127 / np.abs(v).max(axis=1, keepdims=True))).astype(np.int8)])

    return code("vector")


def _sides(planes: int, size: int) -> Column:
    """The side of random planes on which a code lies, for each grouping."""
    across = np.random.default_rng(7).standard_normal((GROUPINGS, size, planes))

    @F.pandas_udf("array<long>")
    def sides(codes):
        v = matrix(pa.array(codes, pa.binary()))
        return codes.__class__(list((((v @ across) > 0) @ (1 << np.arange(planes))).T))

    return sides("code")


def first_neighbours(places: DataFrame, n: int, size: int) -> DataFrame:
    """A first graph: every vector's nearest among about ``GROUP`` others on its side, for several groupings."""
    sides = places.select("node", "code", F.posexplode(_sides(max(0, math.ceil(math.log2(max(n, 1) / GROUP))), size)).alias("grouping", "side"))
    shares = sides.groupBy("grouping", "side").agg(F.ceil(F.count("*") / GROUP).alias("shares"))
    share = F.pmod(F.xxhash64("node", "grouping"), "shares")
    member = F.struct(F.col("node").alias("id"), "code", F.lit(-9.0).cast("float").alias("floor"), F.lit(True).alias("fresh"))
    groups = sides.join(shares, ["grouping", "side"]).groupBy("grouping", "side", share.alias("share")).agg(F.collect_list(member).alias("members"))
    met = groups.select("members").mapInArrow(_meet, PLACE)
    return stored(_nearest(met.unionByName(places.select("node", "code", F.array().cast("array<struct<sim:float,near:bigint,old:boolean>>").alias("edges"))), NEIGHBOURS), "graph")


def descend(graph: DataFrame) -> DataFrame:
    """Let neighbours of neighbours meet until few new ones are found."""
    for seed in range(MOST_ROUNDS):
        met = neighbourhoods(graph, seed).select("members").mapInArrow(_meet, PLACE)
        graph = stored(_nearest(_aged(graph).unionByName(met), NEIGHBOURS), "graph")
        new, edges = graph.agg(F.sum(F.size(F.filter("edges", lambda e: ~e["old"]))), F.sum(F.size("edges"))).first()
        if (new or 0) <= SETTLED * (edges or 0):
            break
    return graph


def search(graph: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``BEAM`` nearest nodes of ``queries`` (``node``, ``code``) that a greedy walk through the graph finds."""
    lists = stored(neighbourhoods(graph, 0).select(F.col("node").alias("near"), "members"), "neighbourhoods")
    own = F.array(F.struct(F.lit(math.inf).cast("float").alias("sim"), F.col("node").alias("near"), F.lit(False).alias("old")))
    found = queries.select("node", "code", own.alias("edges"))
    while True:
        ahead = found.select("node", "code", _floor(BEAM), F.inline(F.filter("edges", lambda e: ~e["old"])))
        seen = ahead.select("node", "code", "floor", "near").join(lists, "near").drop("near").mapInArrow(_look, PLACE)
        found = stored(_nearest(_aged(found).unionByName(seen), BEAM), "search")
        if found.where(F.exists("edges", lambda e: ~e["old"])).isEmpty():
            return found


def nearest(rows: DataFrame, is_query: Column, want: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``want`` nearest rows of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``is_query`` picks the queries among the rows; a row is no neighbour of its own id.  Equal scores
    are ordered by id.  The result is approximate: some of the true nearest may be missing.
    """
    number = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.transform(embedding, lambda x: x.cast("double"))
    sound = rows.where(is_query.isNotNull()).select(F.col(vec_id).alias("id"), vector.alias("vector"), is_query.alias("asks"))
    sound = sound.where(F.col("id").isNotNull() & ~F.exists("vector", number) & F.exists("vector", lambda x: x != 0))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    sizes = sound.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.sqrt(F.max(square)).alias("longest"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    size, longest = (usual["size"], usual["longest"]) if usual else (1, 1.0)
    sound = sound.where(F.size("vector") == size)

    # The copies of a vector that can be among the nearest are those with the smallest ids.
    copies = sound.select("id", "vector").distinct().withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= want + 1)
    places = copies.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"))
    places = stored(places.withColumn("code", _codes(longest, False)), "places")
    asked = stored(sound.where("asks").select("id", "vector").distinct().join(places.select("vector", "node"), "vector"), "queries")

    graph = descend(first_neighbours(places.select("node", "code"), places.count(), size + 1))
    starts = asked.select("node", "vector").distinct()
    found = search(graph, starts.select("node", _codes(longest, True).alias("code")))

    close = found.select("node", F.explode(F.slice("edges", 1, RESCORED * want + 1)["near"]).alias("near"))
    score = F.aggregate(F.zip_with("vector", "other", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    scored = close.join(starts, "node").join(places.select(F.col("node").alias("near"), F.col("vector").alias("other"), "ids"), "near")
    scored = scored.select("node", score.alias("score"), F.explode("ids").alias("vec_id"))
    by_score = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    best = scored.withColumn("rank", F.row_number().over(by_score("node"))).where(F.col("rank") <= want + 1).drop("rank")
    pairs = asked.select(F.col("id").alias("query_id"), "node").join(best, "node").where(F.col("query_id") != F.col("vec_id"))
    ranked = pairs.withColumn("rank", F.row_number().over(by_score("query_id"))).where(F.col("rank") <= want)
    return ranked.select("query_id", "rank", "vec_id", "score")
