"""Document quality rules learned as an ordered decision list.

Fixed rules reject texts that are too short or repeat themselves.  The others are learned from
labelled documents by sequential covering: grow a conjunction of thresholds that covers bad
documents, prune it on rows held back, keep it if it is precise enough, drop what it covers, and
start again.  The list comes out as one Spark conditional expression that a person can read.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_exclamations"]

#: What the learned rules may test: a count over another (at least 1).
FEATURES = {
    "symbols per word": ("n_symbols", "n_words"),
    "exclamation marks per word": ("n_exclamations", "n_words"),
    "capitals per character": ("n_capitals", "word_chars"),
    "characters per word": ("word_chars", "n_words"),
    "share of repeated words": ("n_repeat_words", "n_words"),
    "share of distinct words": ("n_distinct_words", "n_words"),
    "share of repeated lines": ("n_dup_lines", "n_lines"),
}


def repeated_words(ids: np.ndarray) -> int:
    """How many words lie in a 3-word window that occurs at least twice."""
    if len(ids) < 4:
        return 0
    size = int(ids.max()) + 1
    windows = (ids[:-2] * size + ids[1:-1]) * size + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def text_stats(text: str | None) -> tuple[int, ...]:
    """The counts named in ``STATS``; all 0 for a null or empty text."""
    if not text:
        return (0,) * len(STATS)
    raw = text.encode()
    words = raw.split()  # of bytes: cuts at blanks and 09 to 0D only
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids),
        len(lines),
        len(numbers),
        len(raw) - len(raw.translate(None, CAPITALS)),
        text.count("!"),
    )


@pandas_udf(StructType([StructField(name, LongType()) for name in STATS]))
def stats_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_stats(t) for t in texts], columns=STATS)


class Condition(NamedTuple):
    """``feature >= threshold``, or ``<`` where ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: pd.DataFrame) -> np.ndarray:
        values = features[self.feature].to_numpy()
        return values >= self.threshold if self.above else values < self.threshold

    def column(self, stats: Column) -> Column:
        top, bottom = FEATURES[self.feature]
        value = stats[top] / F.greatest(stats[bottom], F.lit(1))
        return value >= self.threshold if self.above else value < self.threshold


Rule = list[Condition]


def features_of(stats: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({name: stats[a] / np.maximum(stats[b], 1) for name, (a, b) in FEATURES.items()})


def covers(rule: Rule, features: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(features) for c in rule]) if rule else np.ones(len(features), bool)


def grow(features: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the condition with the greatest information gain until only bad rows are covered."""
    rule: Rule = []
    inside = np.ones(len(bad), bool)
    while bad[inside].any() and not bad[inside].all() and len(rule) < 2 * len(FEATURES):
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best, gain = None, 1e-9
        for name in FEATURES:
            values = features[name].to_numpy()
            seen = np.unique(values[inside])
            cuts = (seen[1:] + seen[:-1]) / 2
            for cut in cuts[np.linspace(0, len(cuts) - 1, min(64, len(cuts))).astype(int)]:
                for above in (True, False):
                    now = inside & (values >= cut if above else values < cut)
                    p1, n1 = (bad & now).sum(), (~bad & now).sum()
                    if p1 and (g := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(name, above, float(cut)), g
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(features)
    return rule


def prune(rule: Rule, features: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Cut the rule after the condition that serves best on rows it was not grown on."""

    def worth(k: int) -> float:
        inside = covers(rule[:k], features)
        return (2 * bad[inside].sum() - inside.sum()) / max(inside.sum(), 1)

    return rule[: max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))] if rule else rule


def learn_rules(labelled: pd.DataFrame, min_precision: float = 0.95, min_covered: int = 3) -> list[Rule]:
    """Rules that reject documents, from rows holding ``STATS`` and ``bad``.

    A rule counts only if it covers ``min_covered`` bad rows and at least ``min_precision`` of
    what it covers is bad, so that good documents stay.  Too few labels give an empty list.
    """
    features, bad = features_of(labelled), labelled["bad"].to_numpy(bool)
    held_back = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    while bad[left].any():
        growing, pruning = left & ~held_back, left & held_back
        rule = prune(grow(features[growing], bad[growing]), features[pruning], bad[pruning])
        inside = left & covers(rule, features)
        if not rule or bad[inside].sum() < max(min_covered, min_precision * inside.sum()):
            break
        rules.append(rule)
        left &= ~inside
    return rules


def verdict(rules: list[Rule], stats: Column) -> Column:
    """The decision list as a conditional expression: false where a rule rejects."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        condition = rule[0].column(stats)
        for c in rule[1:]:
            condition &= c.column(stats)
        out = out.when(condition, F.lit(False))
    return out.otherwise(F.lit(True))


def base_failed(stats: Column) -> Column:
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[Rule]:
    """Learn from at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``quality`` (0: bad).  Rows without either are ignored; a
    document labelled twice counts as bad if any label says so.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    chosen = (
        known.groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_labelled rows
    sample = rows.select("doc_id", "bad", stats_of("text").alias("stats")).select("doc_id", "bad", "stats.*").toPandas()
    failed = (sample.n_words < MIN_WORDS) | (100 * sample.n_repeat_words > MAX_REPEATED_PERCENT * sample.n_words)
    return learn_rules(sample[~failed].sort_values(["doc_id", "n_words", "word_chars"]).reset_index(drop=True))


def score_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row for each document: ``doc_id``, the counts, ``base_failed`` and ``kept``.

    A null or empty text has no words and is rejected.  Repeated rows are judged alike.
    """
    scored = docs.select("doc_id", stats_of("text").alias("stats"))
    stats, failed = F.col("stats"), base_failed(F.col("stats"))
    return scored.select("doc_id", "stats.*", failed.alias("base_failed"), (~failed & verdict(rules, stats)).alias("kept"))


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass, with all their columns."""
    scored = docs.select(F.struct("*").alias("row"), stats_of("text").alias("stats"))
    return scored.where(~base_failed(F.col("stats")) & verdict(rules, F.col("stats"))).select("row.*")
