"""Fingerprints of weighted terms by consistent weighted sampling.

The terms of a text are its pairs of neighbouring words (the last word also stands alone),
weighted by how often they occur.  Each of the ``SAMPLES`` samples is drawn over all of them, apart
from the other samples.  Two texts agree on a sample with the probability of their generalised
Jaccard similarity: the sum of the smaller weights over the sum of the greater ones.

A sample is the copy of a term at which an event comes first, when events come to every copy at the
same rate and at times that follow from its hash.  The events of all samples are drawn as one
Poisson process for each copy, and each event is dealt to a sample at random; that is the same as a
process for each sample.  Only the first events matter, so long texts need few for each copy.  All
of it is column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyrocell.llm.staging import long_array, range_index

SAMPLES = 64

#: A packed event: its sample, the unit of time in which it comes, and its place in the unit.  The
#: last bits of the place are the name it is known by.
UNIT_BITS, PLACE_BITS, NAME_BITS = 12, 45, 24

#: Events a sample gets on average at first, and where one of the samples got none.  The second
#: fails for one text in 10^26.
FEW, MANY = 8, 64

#: A hash below the n-th of these stands for fewer than n events (Poisson distribution of mean 1).
EVENT_CUTS = [int(sum(math.exp(-1) / math.factorial(i) for i in range(n)) * 2**64) - 2**63 for n in range(1, 18)]

#: Documents that one task puts in order, and the most such groups.
GROUP_ROWS = 1000
MAX_GROUPS = 20_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def weighted_terms(text: Column) -> Column:
    """An array of ``term`` (a hash) and ``weight`` (its count)."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    pairs = let(words, lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))

    def counted(terms: Column) -> Column:
        positions = F.when(F.size(terms) > 0, F.sequence(F.lit(1), F.size(terms))).otherwise(F.array().cast("array<int>"))
        last = F.filter(positions, lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i - 1)))
        return let(last, lambda ends: F.transform(ends, lambda end, i: F.struct(
            F.get(terms, end - 1).alias("term"), (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).alias("weight"))))

    return let(F.sort_array(pairs), counted)


def copies(terms: Column) -> Column:
    """A hash for every copy of every term; the n-th copy has the same one in all texts."""
    more = F.transform(F.filter(terms, lambda t: t["weight"] > 1), lambda t: F.transform(F.sequence(F.lit(2), t["weight"]), lambda n: F.xxhash64(t["term"], n)))
    return F.concat(F.transform(terms, lambda t: t["term"]), F.flatten(more))


def events(of: Column, unit: Column) -> Column:
    """The packed events that come to the copies in a unit of time, one for each on average.

    A copy has an event for each of ``EVENT_CUTS`` that its hash reaches.
    """
    keep = F.lit(~(((1 << UNIT_BITS) - 1) << PLACE_BITS) & (1 << 63) - 1)
    event = lambda x, cut: F.xxhash64(x, cut).bitwiseAND(keep) + F.shiftleft(unit.cast("bigint"), PLACE_BITS)

    def drawn(bits: Column) -> Column:
        reach = lambda cut: F.filter(bits, lambda x: x >= cut)
        one, two, *more = map(F.lit, EVENT_CUTS)
        # Few copies have more than two events; only these go through the other cuts.
        further = F.transform(reach(more[0]), lambda x: F.transform(F.filter(F.array(*more), lambda cut: x >= cut), lambda cut: event(x, cut)))
        return F.concat(F.transform(reach(one), lambda x: event(x, one)), F.transform(reach(two), lambda x: event(x, two)), F.flatten(further))

    return let(F.transform(of, lambda copy: F.xxhash64(copy, unit)), drawn)


def first_events(of: Column, mean: int) -> Column:
    """The first event of each sample, in the time in which a sample gets ``mean`` events."""
    units = F.lit(float(mean * SAMPLES)) / F.size(of)
    end = (units * F.lit(float(1 << PLACE_BITS))).cast("bigint")
    time = lambda x: x.bitwiseAND(F.lit((1 << UNIT_BITS + PLACE_BITS) - 1))
    sample = lambda x: F.shiftright(x, UNIT_BITS + PLACE_BITS)
    early = lambda unit: let(end, lambda end: F.filter(events(of, unit), lambda x: time(x) < end))
    all_ = F.flatten(F.transform(F.sequence(F.lit(0), F.ceil(units).cast("int") - 1), early))
    return let(F.sort_array(all_), lambda s: F.filter(s, lambda x, i: ~sample(x).eqNullSafe(sample(F.get(s, i - 1)))))


def signature(text: Column) -> Column:
    """Number and name of each sample, ``array<int>``; empty for a text without words."""
    enough = lambda of: let(first_events(of, FEW), lambda s: F.when(F.size(s) == SAMPLES, s).otherwise(first_events(of, MANY)))
    first = let(let(weighted_terms(text), copies), lambda of: F.when(F.size(of) > 0, enough(of)).otherwise(F.array().cast("array<bigint>")))
    return F.transform(first, lambda x: (F.shiftleft(F.shiftright(x, UNIT_BITS + PLACE_BITS), NAME_BITS) + x.bitwiseAND(F.lit((1 << NAME_BITS) - 1))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """The share of samples in which two signatures agree; 1 for two empty ones."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.greatest(F.size(a), F.size(b))), F.lit(1.0))


def text_form(sig: Column) -> Column:
    """A signature as hexadecimal text, 8 digits a sample."""
    return F.array_join(F.transform(sig, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def with_next(docs: DataFrame) -> DataFrame:
    """Adds ``next_text`` and ``next_signature`` of the document that follows in descending order
    of ``doc_id``; after the last comes the first.

    Rows that share an id are in the order of their text's hash; null ids come last.  Ranges of
    ids are put in order separately.  The first documents of a range are also sent to the range
    before it, where they follow the last.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = docs.count()
    n_groups = min(MAX_GROUPS, -(-rows // GROUP_ROWS))
    shares = [i / n_groups for i in range(1, n_groups)]
    cuts = sorted(set(docs.select(F.percentile_approx(key, shares, 100 * n_groups)).first()[0] or [])) if shares else []
    group = range_index(key, cuts)
    heads = docs.groupBy(group.alias("group")).agg(F.max(key).alias("head")).orderBy("group").collect()  # one row a group
    head, before = [0] * (len(cuts) + 1), [0] * (len(cuts) + 1)
    for this, above in zip(heads, heads[1:] + heads[:1]):
        head[this.group], before[this.group] = this.head, above.group
    also = F.when(key == F.get(long_array(head), group), F.get(long_array(before), group).cast("int"))
    places = F.array(F.struct(group.alias("group"), F.lit(False).alias("guest")), F.struct(also.alias("group"), F.lit(True).alias("guest")))
    placed = docs.select("*", key.alias("key"), F.explode(places).alias("at")).where("at.group is not null")
    order = Window.partitionBy("at.group").orderBy("at.guest", F.desc("key"), F.xxhash64("text"))
    followed = placed.withColumns({"next_text": F.lead("text").over(order), "next_signature": F.lead("signature").over(order)})
    return followed.where(~F.col("at.guest")).drop("at", "key")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, whose last half is replaced by the
    start of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the next document).
    Null counts as empty; equal texts have equal fingerprints; repeated rows each get a row.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.withColumn("signature", signature(F.col("text")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    both = with_next(signed).withColumn("edited", edited)
    both = both.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       "signature", "next_signature", signature(F.col("edited")).alias("edited_signature"))
    return both.select(
        "doc_id", "n_chars", "edited_sha256",
        text_form(F.col("signature")).alias("fingerprint"),
        text_form(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
