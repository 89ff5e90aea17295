"""K-means with distance bounds against exact brute force, and how much it leaves out."""

from __future__ import annotations

import random

import pytest

from basketry.operators.bounded_clustering import kmeans_with_bounds
from basketry.operators.clustering import Run

from . import brute


def _vectors(seed: int) -> list[set[int]]:
    """Made-up vectors around four groups of features, with empty and repeated ones."""
    rng = random.Random(seed)
    vectors = [{f for f in range(24) if rng.random() < (0.8 if f // 6 == i % 4 else 0.1)} for i in range(150)]
    return vectors + [set(), set(), vectors[0], vectors[1]]


@pytest.mark.parametrize("seed,k,max_iter", [(1, 4, 100), (2, 7, 100), (3, 1, 100), (4, 5, 2)])
def test_same_as_brute_force(spark, seed, k, max_iter):
    vectors = _vectors(seed)
    rows = [(p, f) for p, v in enumerate(vectors) for f in v]
    inc = spark.createDataFrame(rows + rows[:5], "pos long, feature int")
    want, passes, converged, history, _, _ = brute.kmeans(vectors, k, seed, max_iter)
    got = kmeans_with_bounds(inc, len(vectors), Run(0, k, seed, max_iter))
    assert [r["cluster"] for r in got.assignments.orderBy("pos").collect()] == want
    assert [(p, moved) for p, moved, _ in got.history] == [(p, moved) for p, moved, _ in history]
    assert got.converged == converged
    if converged:
        assert got.history[-1][2] < len(vectors)


def test_all_vectors_empty(spark):
    inc = spark.createDataFrame([], "pos long, feature int")
    got = kmeans_with_bounds(inc, 3, Run(0, 2, 1))
    assert [r["cluster"] for r in got.assignments.orderBy("pos").collect()] == [0, 0, 0]
