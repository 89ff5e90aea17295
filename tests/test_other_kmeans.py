"""K-means in the other directions: taxa over territories, embedding sign bits, feed territories."""

from __future__ import annotations

import os

import duckdb
import pytest

from basketry.plans import occurrence_jobs as O
from basketry.plans import territory_jobs as T
from basketry.plans.oracles import OCCURRENCE_BASKETS_SQL

from . import brute
from .compare import duck


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _taxon_vectors(tables):
    rows = sorted(duck(tables).execute(OCCURRENCE_BASKETS_SQL).fetchall())
    return [r[0] for r in rows], [set(r[1]) for r in rows]


def _cost(vectors, assign, k):
    total = 0.0
    for c in range(k):
        mem = [vectors[j] for j in range(len(vectors)) if assign[j] == c]
        if not mem:
            continue
        cnt = {}
        for v in mem:
            for f in v:
                cnt[f] = cnt.get(f, 0) + 1
        n = len(mem)
        for v in mem:
            feats = set(cnt) | v
            total += sum(((1.0 if f in v else 0.0) - cnt.get(f, 0) / n) ** 2 for f in feats)
    return total


def test_taxon_kmeans(spark, tables):
    ids, vectors = _taxon_vectors(tables)
    assign = brute.kmeans(vectors, 8, 123, 30)[0]
    got = {r["taxon_id"]: r["cluster"] for r in O.taxon_kmeans_job(spark, tables).collect()}
    assert got == dict(zip(ids, assign))


def test_taxon_kmeans_free_meets_cost_bar(spark, tables):
    ids, vectors = _taxon_vectors(tables)
    best = min(_cost(vectors, brute.kmeans(vectors, 8, s, 100)[0], 8) for s in range(1, 6))
    got = {r["taxon_id"]: r["cluster"] for r in O.taxon_kmeans_free_job(spark, tables).collect()}
    assert set(got) == set(ids) and set(got.values()) <= set(range(8))
    assert _cost(vectors, [got[i] for i in ids], 8) <= 1.10 * best + 1e-9


def test_sign_bit_kmeans(spark, tables):
    rows = duckdb.sql(f"SELECT vec_id, embedding FROM read_parquet('{tables}/embeddings.parquet') "
                      "ORDER BY vec_id").fetchall()
    vectors = [{i + 1 for i, x in enumerate(e or []) if x is not None and x > 0} for _, e in rows]
    assign = brute.kmeans(vectors, 4, 123, 20)[0]
    got = {r["vec_id"]: r["cluster"] for r in T.sign_bit_kmeans_job(spark, tables).collect()}
    assert got == {vid: a for (vid, _), a in zip(rows, assign)}


def test_occurrence_kmeans_classes(spark, tables):
    codes = [c for _, c, _ in brute.territories(tables)]
    ids, vectors = _taxon_vectors(tables)
    by_code = {c: set() for c in codes}
    for tid, items in zip(ids, vectors):
        for c in items:
            by_code[c].add(tid)
    assign = brute.kmeans([by_code[c] for c in codes], 10, 123, 100)[0]
    want = {}
    for j, c in enumerate(assign):
        want.setdefault(c, []).append(codes[j])
    got = sorted(r["members"] for r in O.occurrence_kmeans_classes_job(spark, tables).collect())
    assert got == sorted(sorted(v) for v in want.values())
