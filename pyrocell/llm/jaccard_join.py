"""Near-duplicate documents by an exact Jaccard join in the metric space of shingle sets.

Jaccard distance is a metric, so pivots can divide the documents: each one belongs to the region
of its nearest pivot, and the triangle inequality tells which boundary documents must also be
copied to other regions for no close pair to be parted.  Regions are joined the same way, again
and again, until all their members are known to belong together or have been pivots themselves.

Texts without a common shingle all lie at distance 1 from each other, and no pivot can divide
them.  So the first regions are those of documents that share one of their rarest shingles.  Most
documents have no near duplicate; a sample of the shingles, chosen by hash and the same for all
documents of about one size, sets these aside first.  All else is worked out on whole sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pyrocell.llm.shingles import shingle_hashes
from pyrocell.llm.staging import discard, small_batches, stored
from pyrocell.operators.components import connected_components
from pyrocell.session import fresh_dir

#: Documents link at this percentage of common shingles.
LINK_PERCENT = 80

#: Sets up to this size are sampled whole.  Greater ones keep every 4th shingle, every 8th and so
#: on as the size doubles, so that 32 to 64 are expected.
WHOLE = 128

#: Percentage of its sample that a document surely shares with a linked one.  For whole sets that
#: is exact.  For the others it fails for less than one linked pair in 10^9.
SHARED_WHOLE, SHARED_SAMPLED = LINK_PERCENT, 25

#: Linked sets have in common at least this share of the smaller one.  So of that one no more than
#: the rest comes before the rarest shingle that they share.
EARLY = 1 - 2 * LINK_PERCENT / (100 + LINK_PERCENT) + 1e-9

#: Pivots a region gets in the first round, and the factor from round to round.
PIVOTS, MORE_PIVOTS = 4, 8

#: Up to so many documents are looked up in the corpus by a broadcast of their ids (8 MB).
BROADCAST_IDS = 1_000_000


def level_of(size: int) -> int:
    """0 for sets that are sampled whole, then one more each time the size doubles."""
    return max(0, (size - 1).bit_length() - WHOLE.bit_length() + 1)


def sampled(shingles: np.ndarray, level: int) -> np.ndarray:
    """The shingles below the level's bound, marked with the level by their highest set bit."""
    mark = np.uint64(1 << (63 - level))
    return shingles | mark if level == 0 else shingles[shingles < mark] | mark


def samples_of(shingles: np.ndarray) -> list[np.ndarray]:
    """Samples at the set's own level and at that of the greatest set it can link with."""
    if not len(shingles):
        return []
    levels = {level_of(len(shingles)), level_of(len(shingles) * 100 // LINK_PERCENT)}
    return [np.unique(sampled(shingles, level)).view(np.int64) for level in sorted(levels)]


@pandas_udf(StructType([StructField("n_shingles", LongType()), StructField("node", LongType()), StructField("samples", ArrayType(ArrayType(LongType())))]))
def sketch(texts: pd.Series) -> pd.DataFrame:
    """Size, hash and samples of each text's shingle set."""
    rows = []
    for text in texts:
        shingles = shingle_hashes(text)
        node = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)
        rows.append((len(shingles), node, samples_of(shingles)))
    return pd.DataFrame(rows, columns=["n_shingles", "node", "samples"])


@pandas_udf(StructType([StructField("node", LongType()), StructField("shingles", ArrayType(LongType()))]))
def whole_set(texts: pd.Series) -> pd.DataFrame:
    sets = [shingle_hashes(text) for text in texts]
    nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
    return pd.DataFrame({"node": nodes, "shingles": [s.view(np.int64) for s in sets]})


def rare_shared(sets: DataFrame, must_share: int) -> DataFrame:
    """``node`` and ``rare`` shingles of the sets (``node``, ``at``, ``shingles``) that may link.

    Put the shingles of all sets in one order, from rare to common.  Two sets that share at least
    ``must_share`` percent then share one of the first, beyond the number in which they may differ.
    ``rare`` holds those, each as ``region`` with the share of the set that comes ``before`` it.
    Shingles that no other set has come first, so a set with many of these is left out.
    """
    tokens = sets.select("node", "at", F.size("shingles").alias("n"), F.explode("shingles").alias("token"))
    counts = tokens.groupBy("token").count().where("count > 1")
    shared = tokens.join(counts, "token").groupBy("node", "at", "n").agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("shared"))
    first = F.size("shared") - F.ceil(F.col("n") * must_share / 100) + 1
    rare = F.slice("shared", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))
    before = lambda i: (F.col("n") - F.size("shared") + i) / F.col("n")
    rare = F.transform(rare, lambda r, i: F.struct(r["token"].alias("region"), before(i).alias("before")))
    return shared.select("node", rare.alias("rare")).where(F.size("rare") > 0)


def may_link(sketched: DataFrame) -> DataFrame:
    """The nodes whose samples leave room for a link."""
    sets = sketched.select("node", F.posexplode("samples").alias("at", "shingles"))
    whole = F.get("shingles", F.lit(0)) < 0  # the mark of level 0 is the sign bit
    small, great = rare_shared(sets.where(whole), SHARED_WHOLE), rare_shared(sets.where(~whole), SHARED_SAMPLED)
    return small.select("node").unionByName(great.select("node")).distinct()


def unlike(regions: DataFrame, within: str | None = None) -> DataFrame:
    """The regions in which two members could link; of those with the same members one is kept."""
    regions = stored(regions, "near-overlapping", within)
    early = F.col("before") <= EARLY
    members = regions.groupBy("region").agg(
        F.count("*").alias("n"), F.max(early).alias("early"), F.bit_xor(F.xxhash64("node", early)).alias("x"), F.bit_xor(F.xxhash64(early, "node")).alias("y")
    )
    kept = members.where("n > 1 and early").groupBy("n", "x", "y").agg(F.min("region").alias("region"))
    return stored(regions.join(kept.select("region"), "region"), "near-regions", within)


def first_regions(sets: DataFrame) -> DataFrame:
    """``region``, ``node`` and ``before``: the sets that share one of their rarest shingles."""
    return unlike(rare_shared(sets.withColumn("at", F.lit(0)), LINK_PERCENT).select("node", F.inline("rare")))


def whole_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of the given nodes, read from one document of each."""
    ids = nodes.select("doc_id").distinct()
    ids = F.broadcast(ids) if nodes.count() <= BROADCAST_IDS else ids
    found = docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi").select(whole_set("text").alias("s")).select("s.*")
    return found.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a``, ``b``, and the sizes ``common`` and ``all`` of their sets' intersection and union."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"), (F.size("of_a") + F.size("of_b")).alias("sum"))
    return both.select("a", "b", "common", (F.col("sum") - F.col("common")).alias("all"))


def divided(near: DataFrame) -> DataFrame:
    """The regions inside a region, from ``region``, ``node``, ``before``, ``pivot`` and ``distance``.

    Let r be the linking distance and D a document's distance from its nearest pivot.  Linked
    documents differ by at most r in their distance from any pivot.  So a document is copied to
    every pivot within D + 2r, and linked documents meet at the nearest pivot of either.  Where D
    is great, all pivots are about as far; such documents form an outer region, which also takes
    those up to r nearer.

    Where that would more than double a region's rows, pivots cannot divide it; it stays whole.
    """
    r = 1 - LINK_PERCENT / 100
    far, slack = 3 * r, 1e-9
    seen = near.groupBy("region", "node", "before").agg(F.min("distance").alias("nearest"), F.collect_list(F.struct("pivot", "distance")).alias("pivots"))
    within = F.filter("pivots", lambda p: (p["distance"] <= F.col("nearest") + 2 * r + slack) & (F.col("nearest") < far))
    outer = F.when(F.col("nearest") >= far - r - slack, F.array(F.lit(None).cast("long"))).otherwise(F.array().cast("array<long>"))
    parts = seen.select("region", "node", "before", F.concat(F.transform(within, lambda p: p["pivot"]), outer).alias("parts"))
    whole = parts.groupBy("region").agg((F.sum(F.size("parts")) > 2 * F.count("*")).alias("whole"))
    parts = parts.join(whole, "region").select("region", "node", "before", F.explode(F.when(F.col("whole"), F.array(F.lit(None).cast("long"))).otherwise(F.col("parts"))).alias("part"))
    return parts.select(F.xxhash64("region", F.coalesce("part", F.lit(0)), F.col("part").isNull()).alias("region"), "node", "before")


def united(components: DataFrame, links: DataFrame, within: str) -> DataFrame:
    """``components`` after new links ``a``, ``b``: only components that these connect are searched."""
    side = lambda name: components.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    between = links.join(side("a"), "a").join(side("b"), "b").where("of_a != of_b")
    between = stored(between.select(F.col("of_a").alias("src"), F.col("of_b").alias("dst")).distinct(), "near-links", within)
    if between.isEmpty():
        return stored(components, "near-components", within)
    ends = between.select(F.explode(F.array("src", "dst")).alias("node"))
    joined = connected_components(ends, between).select(F.col("node").alias("component"), F.col("component").alias("least"))
    joined = components.join(joined, "component", "left").select("node", F.coalesce("least", "component").alias("component"))
    return stored(joined, "near-components", within)


def linked_nodes(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all nodes in ``regions``, by joining these recursively.

    The pivots of a region are the sets with the least before its shingle.  Among edited copies that
    is the one the others stem from, to which they are nearer than to each other.  Members of small
    components come before those of great ones, and those of the greatest are not compared with
    each other: once all others are compared, the region is done.

    Of two linked sets one comes early, that is, has little before the shingle; only such sets are
    pivots.  When none is left outside the greatest component, its early members are the pivots for
    the others, and the region stays whole.
    """
    spark, pivots, earlier = regions.sparkSession, PIVOTS, None
    components = stored(regions.select("node", F.col("node").alias("component")).distinct(), "near-nodes")
    while True:
        step = fresh_dir(spark, "near-round")
        # A region whose members are all connected has no more to tell.
        labelled = regions.join(components, "node")
        sizes = labelled.groupBy("region", "component").agg(F.count("*").alias("connected"), F.min("before").alias("least"))
        greatest = F.max(F.struct("connected", "least", "component"))["component"].alias("greatest")
        opened = sizes.groupBy("region").agg(F.count("*").alias("parts"), greatest).where("parts > 1").select("region", "greatest")
        labelled = labelled.join(sizes.drop("least"), ["region", "component"]).join(opened, "region")
        regions = stored(labelled.select("region", "node", "before", "connected", (F.col("component") == F.col("greatest")).alias("main")), "near-open-regions", step)
        if regions.isEmpty():
            return components
        early = F.col("before") <= EARLY
        turns = regions.groupBy("region").agg((~F.max(early & ~F.col("main"))).alias("last"))
        regions = regions.join(turns, "region")
        able = regions.where(early & (F.col("main") == F.col("last")))
        ranked = able.withColumn("rank", F.row_number().over(Window.partitionBy("region").orderBy("connected", "before", "node")))
        chosen = ranked.where(F.col("rank") <= pivots).select("region", F.col("node").alias("pivot"))
        placed = regions.join(chosen, "region").where("node != pivot and not (last and main)")
        placed = placed.select("region", "node", "before", "pivot", "last", F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))
        known = stored(similarities(placed.select("a", "b").distinct(), sets), "near-distances", step)
        components = united(components, known.where(100 * F.col("common") >= LINK_PERCENT * F.col("all")), step)
        used = chosen.select("region", F.col("pivot").alias("node"))
        rest = placed.where("not last").join(used, ["region", "node"], "left_anti")
        inner = divided(rest.join(known, ["a", "b"]).withColumn("distance", 1 - F.col("common") / F.col("all")))
        regions = unlike(inner.unionByName(regions.where("last").join(used, ["region", "node"], "left_anti").select(*inner.columns)), step)
        if earlier:
            discard(spark, earlier)
        earlier, pivots = step, pivots * MORE_PIVOTS


def grouped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``component`` (null without shingles) and
    ``component_id`` of every row."""
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketched = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("s"))
    sketched = stored(sketched.select("doc_id", "text_hash", "s.*"), "near-sketches")
    full = sketched.where("n_shingles > 0")
    distinct = full.groupBy("node").agg(F.any_value("samples").alias("samples"))
    least = stored(full.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "near-ids")
    sets = stored(whole_sets(docs, stored(least.join(may_link(distinct), "node", "left_semi"), "near-candidates")), "near-sets")
    components = linked_nodes(first_regions(sets), sets)
    named = least.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_node = named.join(ids, "component").select("node", "component", "component_id")
    joined = sketched.drop("samples").join(by_node, "node", "left")
    return joined.withColumn("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link if 100 times the shingles they share are at least ``LINK_PERCENT`` times
    all they have.  ``component_id`` is the least ``doc_id`` that links reach, the document's own
    included.  Equal sets are joined once, however many documents have them.  A text without
    words, or null, has no shingles and links with nothing.  Repeated rows each get a row; null
    ids count only where a component has no other.
    """
    return grouped(docs).select("doc_id", "n_shingles", "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group, that of the least id, with all its columns.

    Texts without words belong to no group and stay.  Of rows with the same id and text one stays.
    """
    groups = grouped(docs)
    first = groups.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    kept = first.select("first.*").unionByName(groups.where("component is null").select("doc_id", "text_hash")).distinct()
    kept = kept.select(F.col("doc_id").alias("kept_id"), "text_hash")
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return rows.join(kept, same).groupBy("kept_id", "text_hash").agg(F.any_value("row").alias("row")).select("row.*")
