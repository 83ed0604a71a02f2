"""Removal of lines that repeat an earlier line of the corpus, word for word or nearly so.

Near lines are found by a segment-partition join.  Cut a line into one segment more than the edits
allowed: whatever the edits, one segment survives in the other line.  The first and the last stay
at their ends of the line.  If neither survives, both have an edit, so what is between them can have
moved by fewer characters than there are edits.  Lines of about one length are cut alike, so that
a key serves all of them.  Lines that meet are compared by edit distance, computed a column at a
time in the bits of one number.

Where many lines share a segment, such as copies of one line with other words, few of them are near.
These meet only if they also have all characters of some class in common: an edit touches two
characters at most, so that of enough classes one is free of edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from os.path import commonprefix

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, LongType

from pyrocell.llm.staging import small_batches, stored

#: Edits allowed between near lines, and the characters a line needs for that.
MAX_EDITS, MIN_NEAR = 2, 40

#: Shorter lines, such as short answers or headings, may stand in many texts.
MIN_CHARS = 20

#: Up to so many lines are looked up in the corpus by a broadcast of their hashes (8 MB).
BROADCAST_LINES = 1_000_000

#: Characters of two lines that are compared before the rest.
HEAD = 24

#: Up to so many lines under one key are compared with each other at once.
CROWD = 32

#: Classes of characters, of which two near lines have one in common, and ways to form them.
CLASSES, DEALS = 2 * MAX_EDITS + 1, 3

#: Letters from common to rare, so that each class gets some common ones.
LETTERS = " etaoinshrdlcumwfgypbvkjxqz"

MARGIN = " \t\r"

#: Spark hashes with this seed.
SEED = 42


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of the ``edits + 1`` nearly equal segments of a line."""
    short, longer = divmod(length, edits + 1)
    out, start = [], 0
    for i in range(edits + 1):
        size = short + (i > edits - longer)
        out.append((start, size))
        start += size
    return out


def cuts(length: int, edits: int) -> set[int]:
    """The lengths by which a line is cut to meet those that are up to ``edits`` shorter.

    A length is rounded down to its four highest bits.
    """
    return {n >> max(0, n.bit_length() - 4) << max(0, n.bit_length() - 4) for n in range(max(0, length - edits), length + 1)}


def moved_segment_keys(line: str, edits: int, moved: int) -> Iterator[int]:
    """The keys of a line's segments, with those between the first and the last up to ``moved`` off."""
    for cut in cuts(len(line), edits):
        for i, (start, size) in enumerate(segments(cut, edits)):
            if i == edits:
                start = len(line) - size
            off = moved if 0 < i < edits else 0
            for at in range(max(0, start - off), min(len(line) - size, start + off) + 1):
                yield xxhash.xxh64_intdigest(line[at : at + size], cut * 64 + i) - (1 << 63)


def segment_keys(line: str, edits: int = MAX_EDITS) -> Iterator[int]:
    """The keys under which a line can be found."""
    return moved_segment_keys(line, edits, 0)


def probe_keys(line: str, edits: int = MAX_EDITS) -> Iterator[int]:
    """The keys of the segments of lines of equal or less length that could be near."""
    return moved_segment_keys(line, edits, edits - 1)


def within_edits(a: str, b: str, edits: int = MAX_EDITS) -> bool:
    """Whether at most ``edits`` insertions, deletions and replacements turn one line into the other.

    Bit ``i`` of ``up`` and ``down`` says that a column of the distance table rises or falls by 1
    at row ``i``.  The comparison stops in the column from which the last row can no longer come
    back into the band of small distances.

    What the lines begin with in common needs no edits.  Of near lines, the next ``HEAD``
    characters are within twice the edits, as what they stand for may end a few characters off.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same_start = len(commonprefix((a, b)))
    a, b = a[same_start:], b[same_start:]
    if min(len(a), len(b)) > HEAD and not within_edits(a[:HEAD], b[:HEAD], 2 * edits):
        return False
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << max(len(a) - 1, 0)
    up, down, distance = full, 0, len(a)
    for column, c in enumerate(b):
        same = where.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(level | up), level & up
        distance += bool(right_up & top) - bool(right_down & top)
        if distance - (len(b) - column - 1) > edits:
            return False
        right_up, right_down = right_up << 1 | 1, right_down << 1
        up, down = (right_down | ~(level | right_up)) & full, right_up & level & full
    return (distance if a else len(b)) <= edits


def line_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each line of a batch of texts under the keys by which it can be found, and as ``moved`` under
    those to look up besides; a line that repeats there is entered once."""
    for batch in batches:
        lines = {line.strip(MARGIN) for text in batch["text"] if text for line in text.split("\n")}
        lines = [line for line in lines if len(line) >= MIN_NEAR]
        own = [set(segment_keys(line)) for line in lines]
        moved = [set(probe_keys(line)) - keys for line, keys in zip(lines, own, strict=True)]
        counts = [len(keys) for keys in own + moved]
        digests = np.array([xxhash.xxh64_intdigest(line, SEED) for line in lines], np.uint64).view(np.int64)
        yield pd.DataFrame({
            "key": np.fromiter(chain.from_iterable(own + moved), np.int64, sum(counts)),
            "line": np.repeat(np.tile(digests, 2), counts),
            "size": np.repeat(np.tile(np.array([len(line) for line in lines], np.int32), 2), counts),
            "moved": np.repeat(np.arange(len(counts)) >= len(lines), counts),
        })


@pandas_udf(BooleanType())
def near(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([within_edits(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)


def class_hashes(line: str) -> list[int]:
    """For each deal of the characters into classes, a hash of what the line has of each class, in order.

    Characters of one class are in different ones in the next deal.
    """
    codes = np.frombuffer(line.translate(RANKS).encode("utf-32-le", "surrogatepass"), np.uint32)
    deals = [(codes + deal * (codes // CLASSES)) % CLASSES for deal in range(DEALS)]
    return [xxhash.xxh64_intdigest(codes[dealt == c].tobytes()) - (1 << 63) for dealt in deals for c in range(CLASSES)]


#: The letters change places with the first code points.
RANKS = {ord(c): i for i, c in enumerate(LETTERS)} | {i: ord(c) for i, c in enumerate(LETTERS)}


@pandas_udf(ArrayType(LongType()))
def classes_of(lines: pd.Series) -> pd.Series:
    return pd.Series([class_hashes(line) for line in lines], dtype=object)


def meeting_keys(entered: DataFrame) -> DataFrame:
    """``entered`` without keys under which no two lines can meet.

    ``crowd`` is the number of lines under the key that are not ``moved``.
    """
    same = Window.partitionBy("key")
    counted = entered.select("*", F.count_if(~F.col("moved")).over(same).alias("crowd"), F.min("line").over(same).alias("least"), F.max("line").over(same).alias("most"))
    return counted.where("crowd > 0 and least < most").drop("least", "most")


def meeting(entered: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of lines of about one size under the same ``key``, at least one of them not ``moved``."""
    others = entered.where("not moved").select("key", F.col("line").alias("other"), F.col("size").alias("other_size"))
    alike = F.abs(F.col("size") - F.col("other_size")) <= MAX_EDITS
    once = (F.col("line") < F.col("other")) | (F.col("moved") & (F.col("line") != F.col("other")))
    return entered.join(others, "key").where(alike & once).select(F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b"))


def meeting_in_crowds(crowded: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs under ``crowded`` keys that also have a class of characters in common.

    Where more than ``CROWD`` lines still come together, another deal of the classes divides them.
    """
    signed = texts.join(crowded.select("line").distinct(), "line", "left_semi").select("line", classes_of("line_text").alias("classes"))
    groups, small = crowded.join(signed, "line"), []
    for deal in range(DEALS):
        classes = F.posexplode(F.slice("classes", deal * CLASSES + 1, CLASSES)).alias("class", "part")
        parts = groups.select("key", "line", "size", "moved", "classes", classes)
        parts = parts.select(F.xxhash64("key", "class", "part").alias("key"), "line", "size", "moved", "classes")
        parts = stored(meeting_keys(parts), "line-classes")
        small.append(parts.where(F.col("crowd") <= CROWD))
        groups = parts.where(F.col("crowd") > CROWD)
        if groups.isEmpty():
            break
    return reduce(DataFrame.unionByName, map(meeting, [*small, groups]))


def near_lines(docs: DataFrame) -> DataFrame:
    """Pairs ``line``, ``other`` of different lines within ``MAX_EDITS``, by their hashes, both ways."""
    # A line that many texts share is found once under each of its keys.
    entered = docs.select("text").mapInPandas(line_keys, "key long, line long, size int, moved boolean").repartition("key").distinct()
    entered = stored(meeting_keys(entered), "line-keys")
    crowded = entered.where(F.col("crowd") > CROWD)
    pairs = stored(meeting(entered.where(F.col("crowd") <= CROWD)).distinct(), "line-pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("line")).unionByName(crowded.select("line"))
    met = stored(met.distinct(), "lines-met")
    met = F.broadcast(met) if met.count() <= BROADCAST_LINES else met
    texts = lines_of(docs).select("line", "line_text").join(met, "line").groupBy("line").agg(F.any_value("line_text").alias("line_text"))
    texts = stored(texts, "line-texts")
    if not crowded.isEmpty():
        pairs = pairs.unionByName(meeting_in_crowds(crowded.drop("crowd"), texts)).distinct()
    side = lambda name: texts.select(F.col("line").alias(name), F.col("line_text").alias(f"text_{name}"))
    found = stored(pairs.join(side("a"), "a").join(side("b"), "b").where(near("text_a", "text_b")).select("a", "b"), "near-lines")
    return found.select(F.col("a").alias("line"), F.col("b").alias("other")).unionByName(found.select(F.col("b").alias("line"), F.col("a").alias("other")))


def lines_of(docs: DataFrame) -> DataFrame:
    """Every line of at least ``MIN_CHARS`` with its ``place``: document, text hash, position."""
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("position", "raw"))
    text = F.btrim("raw", F.lit(MARGIN))
    place = F.struct("doc_id", "text_hash", "position")
    return split.where(F.char_length(text) >= MIN_CHARS).select(F.xxhash64(text).alias("line"), text.alias("line_text"), place.alias("place"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the ``positions`` of lines that repeat an earlier one."""
    places = lines_of(docs).select("line", "place")
    first = stored(places.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n")), "first-lines")
    others = near_lines(docs).join(first.select(F.col("line").alias("other"), F.col("first").alias("other_first")), "other")
    others = others.groupBy("line").agg(F.min("other_first").alias("other_first"))
    again = first.join(others, "line", "left").where("n > 1 or other_first is not null").select("line", F.least("first", F.coalesce("other_first", "first")).alias("earliest"))
    late = places.join(again, "line").where(F.col("place") > F.col("earliest"))
    return late.groupBy("place.doc_id", "place.text_hash").agg(F.collect_set("place.position").alias("positions"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, its ``kept_text``, and its ``n_lines`` and ``n_removed``.

    Documents are in the order of their ids, null first.  A line goes if an equal line comes
    earlier, in the same document or another, or, from ``MIN_NEAR`` characters on, one within
    ``MAX_EDITS``; white space at its ends does not count.  Lines below ``MIN_CHARS`` stay.  Rows
    with the same id and text are treated as one document.  A null text stays null.
    """
    small_batches(docs.sparkSession)
    late = repeated_lines(docs.select("doc_id", "text"))
    late = late.select(F.col("doc_id").alias("late_id"), "text_hash", "positions")
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("late_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    lines = F.split("row.text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("positions", i)), "\n")
    return rows.join(late, same, "left").select(
        "row",
        F.when(F.col("positions").isNull(), F.col("row.text")).otherwise(kept).alias("kept_text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).alias("n_removed"),
    )
