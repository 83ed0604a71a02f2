"""Mix sources to target weights along a training curriculum.

Each source has a weight and a share of the training tokens.  Its demand changes over the run:
the rate at training time ``u`` (0 to 1) is ``target * (1 + slope * (2u - 1))``.  The integral of
that rate is the source's cumulative demand; turned around, it gives the time at which the n-th
token of the source is due.  A document's place in its source's shuffled order thus becomes its
training position, and sorting by position makes the mix.

Everything is built from column expressions.  Only one small row a source is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyrocell.llm.staging import stored

WORD = r"[^\x20\x09-\x0D]+"

#: Sources up to this number are broadcast; beyond it they are joined by a shuffle.
BROADCAST_SOURCES = 50_000

#: Slices of a source's order in which sizes are added up before the exact cut.
SLICES = 4096


def cycled(values: list[float], rank: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), F.pmod(rank - 1, F.lit(len(values))).cast("int"))


def capped_targets(sizes: DataFrame, weights: list[float], share: float, max_repeats: float, slopes: list[float]) -> DataFrame:
    """Token targets by weight; what a source cannot take is dealt to the others by weight.

    With caps over weights in ascending order, the sources that reach their cap come first.
    """
    ranked = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = F.try_divide(
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
    )
    return (
        sizes.withColumn("rank", F.row_number().over(ranked))
        .withColumns({"weight": cycled(weights, F.col("rank")), "slope": cycled(slopes, F.col("rank")), "cap": max_repeats * F.col("source_size")})
        .withColumn("level", level)
        .withColumn("full", F.col("cap") < F.col("weight") * F.col("level"))
        .withColumn("common", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select("source", "source_size", "slope", F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * F.col("common"))).alias("target"))
    )


def due(share_of_target: Column, slope: Column) -> Column:
    """The training time at which a source has met this share of its demand.

    Solves ``slope * u^2 + (1 - slope) * u = share``.
    """
    q = F.least(F.greatest(share_of_target, F.lit(0.0)), F.lit(1.0))
    root = F.sqrt((1 - slope) * (1 - slope) + 4 * slope * q)
    return 2 * q / (1 - slope + root)


def with_order(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, with its ``source``, its ``size`` in words and its ``place`` in the
    source's shuffled order, from 0 to below 1.  Equal rows share a place."""
    text = F.coalesce(F.col("text"), F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", text, F.lit("mix")), 12) / F.lit(float(1 << 52))
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    return docs.select(F.struct("*").alias("row"), "source", size.alias("size"), place.alias("place"))


def with_source(rows: DataFrame, per_source: DataFrame, n_sources: int) -> DataFrame:
    """Join one row a source, null included, by broadcast while the sources are few."""
    per_source = per_source.withColumnRenamed("source", "its_source")
    per_source = F.broadcast(per_source) if n_sources <= BROADCAST_SOURCES else per_source
    return rows.join(per_source, F.col("source").eqNullSafe(F.col("its_source")), "left").drop("its_source")


def plan_mix(sized: DataFrame, weights: list[float], share: float, max_repeats: float, slopes: list[float]) -> tuple[DataFrame, int]:
    """One row a source: its target and what the mix takes of it; and the number of sources.

    ``sized`` has ``source``, ``size`` and ``place``.  Every document is taken ``rounds`` times.
    What is still missing is taken from the start of the order, in slices, up to ``cut``; the
    document at ``extra`` then comes nearest to the rest.
    """
    slice_of = F.floor(F.col("place") * SLICES)
    slices = sized.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("size"))
    targets = capped_targets(slices.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats, slopes)
    targets = targets.withColumn("rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = stored(targets.withColumn("missing", F.col("target") - F.col("rounds") * F.col("source_size")), "mix-targets")
    n_sources = targets.count()

    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    ends = with_source(slices.withColumn("end", F.sum("size").over(running)), targets.select("source", "missing"), n_sources)
    fits = F.col("end") <= F.col("missing")
    cuts = ends.groupBy("source").agg(
        ((F.coalesce(F.max(F.when(fits, F.col("slice"))), F.lit(-1)) + 1) / SLICES).alias("cut"),
        (F.first("missing") - F.coalesce(F.max(F.when(fits, F.col("end"))), F.lit(0))).alias("rest"),
    )
    cuts = stored(cuts, "mix-cuts")

    late = with_source(sized, cuts, n_sources).where((F.col("place") >= F.col("cut")) & (F.col("size") < 2 * F.col("rest")))
    extra = late.groupBy("source").agg(F.min_by("place", F.struct(F.abs(F.col("size") - F.col("rest")), "place")).alias("extra"))
    plan = with_source(with_source(targets.drop("missing"), cuts.drop("rest"), n_sources), extra, n_sources)
    return stored(plan, "mix-plan"), n_sources


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0, max_repeats: float = 2.0, slopes: list[float] = (-0.5, 0.0, 0.5)) -> DataFrame:
    """How often and when the mix takes each document.

    Sources in code point order, null last, get ``weights`` and ``slopes`` in turn, from the start
    again when these run out.  The mix has ``share`` times all words; a source gives at most
    ``max_repeats`` times its own.  Returns each input row as ``row``, with ``size``,
    ``source_size``, ``target``, ``times`` (how often it is taken) and ``positions`` (when).
    Empty and null texts have no size and are taken as often as their place says.
    """
    ordered = with_order(docs)
    plan, n_sources = plan_mix(stored(ordered.drop("row"), "mix-sizes"), list(weights), share, max_repeats, list(slopes))
    once_more = (F.col("place") < F.col("cut")) | F.coalesce(F.col("place") == F.col("extra"), F.lit(False))
    taken = with_source(ordered, plan, n_sources).withColumn("times", (F.col("rounds") + once_more.cast("int")).cast("int"))
    when = F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("times") - 1, F.lit(0))),
        lambda k: due(F.coalesce(F.try_divide((k + F.col("place")) * F.col("source_size"), F.col("target")), F.lit(0.0)), F.col("slope")),
    )
    positions = F.when(F.col("times") > 0, when).otherwise(F.array().cast("array<double>"))
    return taken.select("row", "size", "source_size", "target", "times", positions.alias("positions"))


def mixed_documents(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mix itself: a row for every time a document is taken, sorted by training position."""
    taken = mix_sources(docs, weights, **options)
    return taken.select("row", F.explode("positions").alias("position")).orderBy("position", "row.doc_id").select("row.*")
