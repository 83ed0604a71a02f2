"""Removal of long byte strings that stand more than once in the corpus.

Every string of ``LENGTH`` bytes has an anchor: the 64 bytes in it with the least hash.  Equal
strings have equal anchors at the same place, so only strings around equal anchors need comparing.
Strings that start next to each other mostly share their anchor; together they make one stretch.
A stretch that occurs twice as a whole repeats in all its strings.  Where only the anchor recurs,
the stretches around it are sorted like a suffix array that is built a column at a time: each
round puts one more byte in front of every stretch, which gives the next order and the common
prefixes from the last.  A string repeats if it shares ``LENGTH`` bytes with a neighbour.

Stretches reach a task through Spark's shuffle files, and are sorted in blocks of bounded size.
Where an anchor has too many different surroundings for that, its stretches are first told apart by
longer context (see ``told_apart``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from pyrocell.llm.staging import flagged, small_batches, stored

LENGTH = 400

#: Bytes of an anchor, a power of 2.
ANCHOR = 64

#: Stretches that are sorted at a time.
BLOCK = 20_000

#: Different stretches that are compared as one group; larger groups are divided.
GROUP = 1000

STRETCH = "doc_id long, text_hash long, low long, high long, at long, anchor long, whole long"


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on, joined from those of half the length."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    step = 1
    while step < ANCHOR:
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        step *= 2
    return hashes ^ hashes >> np.uint64(32)


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least value among each ``width`` neighbours, from running minima within blocks."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    to_here = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_here[:count], to_here[width - 1 : width - 1 + count])


def stretches(raw: bytes) -> list[tuple[int, int, int, int, int]]:
    """First and last start of the strings that share an anchor, its place, its hash, and a hash
    of the whole stretch."""
    if len(raw) < LENGTH:
        return []
    hashes = anchor_hashes(np.frombuffer(raw, np.uint8))
    place = np.uint64((1 << 31) - 1)
    # Of equal hashes the first place counts.
    least = least_in_window(hashes & ~place | np.arange(len(hashes), dtype=np.uint64), LENGTH - ANCHOR + 1) & place
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    last = np.concatenate([first[1:], [len(least)]]) - 1
    at = least[first].astype(np.int64)
    signed = hashes[at].view(np.int64)
    return [
        (low, high, a, anchor, xxhash.xxh3_64_intdigest(raw[low : high + LENGTH], a - low) - (1 << 63))
        for low, high, a, anchor in zip(first.tolist(), last.tolist(), at.tolist(), signed.tolist(), strict=True)
    ]


def all_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(d, h, *s) for d, h, t in zip(batch.doc_id, batch.text_hash, batch.text, strict=True) for s in stretches((t or "").encode())]
        yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "low", "high", "at", "anchor", "whole"])


def repeated_starts(parts: list[bytes], before: list[int]) -> np.ndarray:
    """For stretches aligned on their anchors (``before``: bytes in front of it), whether the string
    that starts at each byte also stands at the same place in another stretch.

    Column by column from the right, ``order`` has the stretches sorted by what follows, and
    ``common`` the bytes that each shares there with the one before it.
    """
    n, left = len(parts), max(before)
    width = left + max(len(p) - b for p, b in zip(parts, before, strict=True))
    table = np.full((width, n), -1, np.int16)  # -1: no byte of the stretch
    for i, (part, b) in enumerate(zip(parts, before, strict=True)):
        table[left - b : left - b + len(part), i] = np.frombuffer(part, np.uint8)
    order, common = np.arange(n), np.zeros(n + 1, np.int32)
    repeated = np.zeros((width, n), bool)
    for column in range(width - 1, -1, -1):
        symbols = table[column, order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        # Between two that now follow each other, the least of all prefixes from one to the other.
        ranges = np.column_stack([moved[:-1] + 1, moved[1:] + 1]).ravel()
        kept = np.minimum.reduceat(common, ranges)[::2] if n > 1 else np.zeros(0, np.int32)
        common = np.zeros(n + 1, np.int32)
        common[1:n] = np.where((symbols[1:] == symbols[:-1]) & (symbols[1:] >= 0), kept + 1, 0)
        order = order[moved]
        again = common >= LENGTH
        repeated[column, order] = again[:-1] | again[1:]
    return repeated


def repeated_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``whole``, ``start`` and ``end`` of the strings that repeat, from rows sorted by group."""

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("whole")  # one that is in several groups must not meet itself
        repeated, out = repeated_starts(rows.part.tolist(), rows.before.tolist()), []
        left = int(rows.before.max())
        for i, (whole, before) in enumerate(zip(rows.whole.tolist(), rows.before.tolist(), strict=True)):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated[:, i], [False]]).astype(np.int8)))
            out += [(whole, start - left + before, end - 1 - left + before) for start, end in edges.reshape(-1, 2).tolist()]
        return pd.DataFrame(out, columns=["whole", "start", "end"])

    waiting = None
    for batch in batches:
        waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        if len(waiting) >= BLOCK:
            last = waiting.group.iloc[-1]  # its rows may go on in the next batch
            ready = waiting[waiting.group != last]
            waiting = waiting[waiting.group == last]
            if len(ready):
                yield found(ready)
    if waiting is not None and len(waiting):
        yield found(waiting)


@pandas_udf(BinaryType())
def bytes_between(text: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
    return pd.Series([t.encode()[a:b] for t, a, b in zip(text, low, high, strict=True)], dtype=object)


@pandas_udf(StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept", BinaryType())]))
def without_spans(text: pd.Series, starts: pd.Series) -> pd.DataFrame:
    """What is left of a text without the strings that start in the given ranges."""
    rows = []
    for t, ranges in zip(text, starts, strict=True):
        raw, kept, end, n_spans = (t or "").encode(), [], 0, 0
        for first, last in sorted((r["first"], r["last"]) for r in ranges) if ranges is not None else ():
            if first > end or not n_spans:
                kept.append(raw[end:first])
                n_spans += 1
            end = max(end, last + LENGTH)
        kept = b"".join([*kept, raw[end:]])
        rows.append((len(raw), len(raw) - len(kept), n_spans, kept))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def halves(groups: DataFrame) -> DataFrame:
    """The stretches of each group, dealt anew for either half of the places ``low`` to ``high`` that
    the anchor can have in a string.

    All strings of a half hold the same bytes around the anchor, which name the new ``group``.
    ``first`` to ``last`` are the places in the half that the stretch has strings for, and ``same``
    is a hash of all these strings.
    """
    middle = F.expr("int((low + high) div 2)")
    half = F.explode(F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high")))
    least = F.col("before") + LENGTH - F.length("part")
    rows = groups.select("whole", "before", "part", half.alias("half")).select("whole", "before", "part", "half.*").where((F.col("low") <= F.col("before")) & (F.col("high") >= least))
    rows = rows.withColumns({"first": F.least("high", "before"), "last": F.greatest("low", least)})

    def around(a: str, b: str) -> Column:
        """A hash of the bytes from ``a`` before the anchor to the end of the string with ``b`` before it."""
        text = F.substring("part", (F.col("before") - F.col(a) + 1).cast("int"), (F.col(a) + LENGTH - F.col(b)).cast("int"))
        return F.xxhash64(a, b, text)

    return rows.withColumns({"group": around("low", "high"), "same": around("first", "last")})


def told_apart(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of at most ``GROUP`` stretches in which all strings that repeat in ``parts`` meet, and
    ``whole``, ``start`` and ``end`` of strings already found to repeat.

    Equal strings have the anchor at the same place, so they stay together however often the places
    are halved.  Stretches with the same strings in a half repeat there; one goes on for all.  With
    a single place left that holds for every group, so the halving ends.
    """
    groups = parts.select("whole", "before", "part", F.lit(0).alias("low"), F.lit(LENGTH - ANCHOR).alias("high"))
    small, alike = [], []
    while not small or not groups.isEmpty():
        rows = halves(groups)
        kinds = rows.groupBy("group", "same").agg(F.count("*").alias("n"), F.min("whole").alias("kept"))
        sizes = kinds.groupBy("group").agg(F.count("*").alias("kinds"))
        rows = stored(rows.join(kinds, ["group", "same"]).join(sizes, "group").where("n > 1 or kinds > 1"), "stretch-groups")
        alike.append(rows.where("n > 1").select("whole", (F.col("before") - F.col("first")).alias("start"), (F.col("before") - F.col("last")).alias("end")))
        rows = rows.where("whole = kept and kinds > 1")
        small.append(rows.where(F.col("kinds") <= GROUP).select("group", "whole", "before", "part"))
        groups = rows.where(F.col("kinds") > GROUP)
    return reduce(DataFrame.unionByName, small), reduce(DataFrame.unionByName, alike)


def parts_of(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``group``, ``whole``, the bytes ``before`` the anchor and all bytes (``part``) of the stretches in ``places``."""
    texts = flagged(docs, ["doc_id", "text_hash"], places).where("wanted").select(F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash"), "text")
    parts = places.join(texts, F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("text_hash") == F.col("its_hash")))
    return parts.select(F.col("anchor").alias("group"), "whole", (F.col("at") - F.col("low")).alias("before"), bytes_between("text", "low", F.col("high") + LENGTH).alias("part"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``starts``: ranges in which strings start that stand elsewhere too."""
    found = stored(docs.mapInPandas(all_stretches, STRETCH), "stretches")
    place = F.struct("doc_id", "text_hash", "low", "high", "at")
    wholes = stored(found.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(place).alias("place")), "distinct-stretches")
    anchors = wholes.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    anchors = stored(anchors, "open-anchors")
    open_ = flagged(wholes, ["anchor"], anchors).where("wanted").join(anchors.select("anchor", "kinds"), "anchor")
    open_ = stored(open_.select("anchor", "kinds", "whole", "place.*"), "open-stretches")
    small, alike = parts_of(docs, open_.where(F.col("kinds") <= GROUP)), None
    if not anchors.where(F.col("kinds") > GROUP).isEmpty():
        more, alike = told_apart(parts_of(docs, open_.where(F.col("kinds") > GROUP)))
        small = small.unionByName(more)
    partly = small.repartition("group").sortWithinPartitions("group", "whole").mapInPandas(repeated_parts, "whole long, start long, end long")
    partly = (partly if alike is None else partly.unionByName(alike)).distinct()
    all_of = wholes.where("n > 1").select("whole", F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("end"))
    marks = stored(partly.join(all_of.select("whole"), "whole", "left_anti").unionByName(all_of), "repeated-stretches")
    ranges = flagged(found, ["whole"], marks).where("wanted").join(marks, "whole").select("doc_id", "text_hash", F.struct(
        (F.col("low") + F.col("start")).alias("first"), F.coalesce(F.col("low") + F.col("end"), "high").alias("last")).alias("range"))
    return ranges.groupBy("doc_id", "text_hash").agg(F.collect_set("range").alias("starts"))


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """Remove every byte of a ``LENGTH``-byte string that also starts anywhere else in the corpus.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (runs removed) and the bytes
    ``kept``, which may begin or end inside a character.  Strings never reach over the end of a text; all are judged on the input, so
    every copy goes, the first included.  Repeated rows repeat each other.  A null text is empty.
    """
    small_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    starts = stored(repeated_ranges(texts), "repeated-ranges")
    texts = flagged(texts, ["doc_id", "text_hash"], starts)
    starts = starts.select(F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash"), "starts")
    both = texts.where("wanted").join(starts, F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("text_hash") == F.col("its_hash")), "left")
    whole = texts.where("not wanted").withColumn("starts", F.lit(None).cast(starts.schema["starts"].dataType))
    both = both.select("doc_id", "text", "starts").unionByName(whole.select("doc_id", "text", "starts"))
    return both.select("doc_id", without_spans("text", "starts").alias("left")).select("doc_id", "left.*")


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """``without_repeated_spans`` with ``kept_sha256`` in place of the bytes."""
    return without_repeated_spans(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
