"""Runs of repeating words: stretches in which one phrase follows itself three times or more.

Found by a dictionary of basic factors.  Every stretch of 1, 2, 4, 8 ... words gets a name; the name
of a stretch of 2m words is the pair of names of its halves.  Within twice its length, the
occurrences of a stretch lie a fixed step apart, and that step is the period there.  So wherever
neighbouring positions have their next occurrence at the same step, a run is found, and it reaches
from the first of them to the end of the last occurrence.  Stretches that occur once in their text
are dropped on the way, as no longer one that holds them can occur twice; little remains after the
first few lengths.

A null text or one without words has no runs.  Texts are handled one by one: repeated rows give
repeated results, and one very long text needs memory in proportion to its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

#: A run has at least so many words, and at least so many times its period.
MIN_WORDS, MIN_REPEATS = 24, 3
#: The shortest stretch whose steps are read: its length and one period of at most that fit into any run.
SHORTEST = 8
#: Words that are searched at once; a longer text is searched alone.
TOGETHER = 1_000_000


def _steps(names: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far on each name comes next, 0 for never, and dense names, -1 for those that occur once."""
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    step = np.zeros(len(names), np.int64)
    step[order[:-1]] = np.where(same, places[order[1:]] - places[order[:-1]], 0)
    dense = np.empty(len(names), np.int64)
    dense[order] = np.concatenate([[0], np.cumsum(~same)])
    again = np.zeros(len(names), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    dense[~again] = -1
    return step, dense


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs in numbered words, of which those of one text lie together: start, length, period.

    Rows are distinct and ordered by start, then period.
    """
    found = [np.empty((0, 3), np.int64)]
    places = np.arange(len(words))
    names = words * (text[-1] + 1) + text if len(words) else words
    length = 1
    while len(places):
        step, names = _steps(names, places)
        if length >= SHORTEST:
            near = np.flatnonzero((step > 0) & (step <= length))
            if len(near):
                breaks = np.flatnonzero((np.diff(places[near]) != 1) | (np.diff(step[near]) != 0)) + 1
                first, last = near[np.concatenate([[0], breaks])], near[np.concatenate([breaks, [len(near)]]) - 1]
                period = step[first]
                found.append(np.stack([places[first], places[last] - places[first] + length + period, period], axis=1))
        named = np.full(len(words), -1)
        named[places] = names
        places = places[names >= 0]
        places = places[places + length < len(words)]
        places = places[(named[places + length] >= 0) & (text[places + length] == text[places])]
        names = named[places] * len(words) + named[places + length]
        length *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * runs[:, 2])]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _collapse(texts: list[list[bytes]]) -> Iterator[tuple]:
    """For each text given as words: their number, its runs, and the text with every run cut to one period."""
    sizes = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(sizes)
    flat = [word for words in texts for word in words]
    numbers = pd.factorize(np.array(flat, dtype=object))[0].astype(np.int64) if flat else np.empty(0, np.int64)
    runs = find_runs(numbers, np.repeat(np.arange(len(texts)), sizes))
    edges = np.zeros(len(flat) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    bounds = np.searchsorted(runs[:, 0], np.concatenate([[0], ends]))
    for i, words in enumerate(texts):
        start = ends[i] - sizes[i]
        own = runs[bounds[i] : bounds[i + 1]]
        if len(own):
            words = [word for word, keep in zip(words, kept[start : ends[i]]) if keep]
        yield sizes[i], own[:, 0] - start, own[:, 1], own[:, 2], b" ".join(words).decode()


NUMBERS = T.ArrayType(T.LongType())
FOUND = T.StructType().add("n_words", T.LongType()).add("start", NUMBERS).add("length", NUMBERS).add("period", NUMBERS).add("collapsed", T.StringType())


@pandas_udf(FOUND)
def _runs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, held, size = [], [], 0
        for text in batch:
            held.append((text or "").encode().split())  # of bytes: blanks and the characters 09 to 0D
            size += len(held[-1])
            if size >= TOGETHER:
                rows.extend(_collapse(held))
                held, size = [], 0
        rows.extend(_collapse(held))
        yield pd.DataFrame(rows, columns=["n_words", "start", "length", "period", "collapsed"])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as the struct ``row``, with ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists each run's ``start`` (the number of its first word, from 0), ``length`` and
    smallest ``period`` in words, by start and then period; no neighbouring word would continue
    it.  ``collapsed`` holds the words, joined by one blank, without those that only repeat: a
    run keeps its first period.
    """
    found = docs.select(F.struct("*").alias("row"), _runs(F.col(text)).alias("found"))
    return found.select("row", "found.n_words", F.arrays_zip("found.start", "found.length", "found.period").alias("runs"), "found.collapsed")


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often, exactly compared; the first of equal ones, null without runs."""
    best = F.get(runs, F.lit(0))
    return F.aggregate(runs, best, lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.col("best")
    return found.withColumn("best", strongest(F.col("runs"))).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    )
