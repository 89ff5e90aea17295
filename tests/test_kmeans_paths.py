"""K-means of few entities, and of many over few features, against exact brute force."""

from __future__ import annotations

import math
import random

import pytest

from basketry.operators import clustering as K

from . import brute

RUNS = [K.Run(7, 4, 1), K.Run(8, 6, 2, 3), K.Run(9, 1, 3)]


def _vectors() -> list[set[int]]:
    """Made-up vectors around four groups of features, with empty and repeated ones."""
    rng = random.Random(5)
    vectors = [{f for f in range(20) if rng.random() < (0.7 if f // 5 == i % 4 else 0.2)} for i in range(120)]
    return vectors + [set(), set(), vectors[0], vectors[1]]


@pytest.mark.parametrize("few", [True, False])
def test_same_as_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(K, "few_entities", lambda n: few)
    vectors = _vectors()
    rows = [(p, f) for p, v in enumerate(vectors) for f in v]
    got = K.kmeans(spark.createDataFrame(rows + rows[:5], "pos long, feature int"), len(vectors), RUNS)
    found = got.assignments.orderBy("pos").collect()
    centres = got.centroids.collect()
    for i, (run, summary) in enumerate(zip(RUNS, got.summaries)):
        assign, passes, converged, history, means, final = brute.kmeans(vectors, run.k, run.seed, run.max_iter)
        own = [r for r in found if r["run"] == i]
        assert [r["cluster"] for r in own] == assign
        assert all(math.isclose(r["dist2"], d, rel_tol=1e-12, abs_tol=1e-12) for r, d in zip(own, final))
        assert (summary.passes, summary.converged, summary.clusters) == (passes, converged, len(set(assign)))
        assert math.isclose(summary.cost, sum(final), rel_tol=1e-12)
        assert [h[:2] for h in summary.history] == [h[:2] for h in history]
        assert all(math.isclose(a[2], b[2], rel_tol=1e-12) for a, b in zip(summary.history, history))
        assert {(r["cluster"], r["feature"]): (r["with"], r["size"]) for r in centres if r["run"] == i} == {
            (c, f): (n, means[c][0]) for c in set(assign) for f, n in means[c][1].items()}


def test_passes_do_not_read_the_features(spark):
    """However many features there are, a pass over few entities works on their overlaps."""
    inc = spark.createDataFrame([(p, f) for f in range(50) for p in range(6) if (f + p) % 3], "pos long, feature int")
    engine = K._Engine(inc, 6, [K.Run(0, 2, 1)])
    engine.inc = None
    assert engine.assign(engine.seeds(), [0]).count() == 6


def test_many_vectors_without_features(spark, monkeypatch):
    monkeypatch.setattr(K, "few_entities", lambda n: False)
    got = K.kmeans(spark.createDataFrame([], "pos long, feature int"), 3, [K.Run(0, 2, 1)])
    assert [(r["cluster"], r["dist2"]) for r in got.assignments.collect()] == [(0, 0.0)] * 3


def test_few_entities_are_clustered_without_a_copy_of_their_features(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("the incidence is copied")
    monkeypatch.setattr(K, "materialize_partitioned", refuse)
    rows = [(p, f) for f in range(50) for p in range(6) if (f + p) % 3]
    engine = K._Engine(spark.createDataFrame(rows + rows[:5], "pos long, feature int"), 7, [K.Run(0, 2, 1)])
    held = {p: {f for q, f in rows if q == p} for p in range(7)}
    assert {(r["pos"], r["other"]): r["s"] for r in engine.shared.collect()} == {
        (a, b): len(held[a] & held[b]) for a in held for b in held if held[a] & held[b]}
    assert {r["pos"]: r["m"] for r in engine.ent.collect()} == {p: len(f) for p, f in held.items()}
