"""Nearest neighbours against all inner products."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pyrocell.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, node string, n int"


def true_nearest(rows, want):
    """The nearest of every even id, among distinct sound rows."""
    sound = {(i, tuple(v)) for i, v in rows if v and len(v) == 8 and any(v) and all(x is not None and np.isfinite(x) for x in v)}
    for i, v in sound:
        if i % 2 == 0:
            scores = sorted((-sum(float(np.float32(x)) * float(np.float32(y)) for x, y in zip(v, w)), j) for j, w in sound if j != i)
            yield from ((i, rank, j, -s) for rank, (s, j) in enumerate(scores[:want], 1))


def found(spark, rows, want):
    table = spark.createDataFrame([(i, v, "n", 1) for i, v in rows], SCHEMA)
    return [tuple(r) for r in nearest.nearest(table, F.col("vec_id") % 2 == 0, want).collect()]


def test_few_vectors_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((150, 8)) * rng.uniform(0.1, 5, (150, 1))).astype(np.float32).tolist()
    rows = list(enumerate(vectors))
    rows += [(200 + i, vectors[3]) for i in range(60)] + rows[:5]  # one vector is common, some rows repeat
    rows += [(300, None), (302, []), (304, [0.0] * 8), (306, [1.0, None] * 4), (308, [float("nan")] * 8), (310, [float("inf")] * 8), (312, [1.0, 2.0])]
    got, want = sorted(found(spark, rows, 5)), sorted(true_nearest(rows, 5))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want])


def test_most_neighbours_are_found(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((3000, 16)) + 2 * rng.standard_normal((9, 16))[rng.integers(0, 9, 3000)]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    near = defaultdict(set)
    for r in nearest.nearest(table, F.col("vec_id") % 20 == 0).collect():
        near[r.query_id].add(r.vec_id)
    hits = 0
    for i in range(0, 3000, 20):
        scores = vectors.astype(float) @ vectors[i]
        scores[i] = -np.inf
        hits += len(near[i] & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.95 * 150 * 20


def test_one_or_no_vector(spark):
    assert found(spark, [], 5) == []
    assert found(spark, [(0, [1.0] * 8)], 5) == []
