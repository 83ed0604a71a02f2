"""Runs of repeating words against a search through all periods."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from pyrocell.llm import word_runs


def all_runs(words):
    n, runs = len(words), {}
    for q in range(1, n // 3 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                if i > start and i - start + q >= max(24, 3 * q):
                    runs.setdefault((start, i - start + q), q)  # the smallest period comes first
                start = i + 1
    return sorted((s, length, q) for (s, length), q in runs.items())


def collapsed(words):
    repeated = {i for s, length, q in all_runs(words) for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def random_words(rng):
    words = []
    while len(words) < 150:
        phrase = [rng.choice("ab") for _ in range(rng.randint(1, 12))]
        words += (phrase * rng.randint(1, 9))[: rng.randint(1, 60)]
    return words


def test_runs_equal_search_through_all_periods():
    rng = random.Random(3)
    texts = [random_words(rng) for _ in range(300)]
    numbers = np.array([ord(w) - 97 for words in texts for w in words])
    text = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    expected, start = [], 0
    for words in texts:
        expected += [(start + s, length, q) for s, length, q in all_runs(words)]
        start += len(words)
    assert len(expected) > 500
    assert list(map(tuple, word_runs.find_runs(numbers, text).tolist())) == expected


def test_odd_documents(spark, documents, texts, no_documents):
    extra = [(20, "go " * 30 + "\n\x0bnow"), (20, "go " * 30 + "\n\x0bnow"), (21, " ".join(map(str, range(12))) + " " + " ".join("abcdefgh" * 4))]
    docs = documents.select("doc_id", "text", "row", "key").unionByName(spark.createDataFrame([(*d, "r", "k") for d in extra], "doc_id long, text string, row string, key string"))
    got = Counter((r.row.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in word_runs.collapse_runs(docs).collect())
    want = Counter()
    for i, text in texts + extra:
        words = [w.decode() for w in (text or "").encode().split()]
        want[i, len(words), tuple(all_runs(words)), collapsed(words)] += 1
    assert got == want
    assert word_runs.run_digests(no_documents).collect() == []


def test_strongest_run(spark):
    text = "a " * 30 + "x y z " + "b c " * 30 + "q " + "d " * 30  # periods 1, 2 and 1, the first and last equally strong
    row = word_runs.run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 30, 1, 30000)
    row = word_runs.run_digests(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)
    assert row.runs_sha256 == row.collapsed_sha256


def test_batch_that_ends_with_a_very_long_text(spark):
    n = word_runs.TOGETHER
    row = word_runs.run_digests(spark.createDataFrame([(1, "go " * n)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_runs, row.start, row.length, row.period) == (n, 1, 0, n, 1)
