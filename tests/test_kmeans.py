"""Seeded k-means and its reports against exact Lloyd iterations in fractions."""

from __future__ import annotations

import math
import os
import random

import pytest

from basketry.operators import clustering as K
from basketry.plans import territory_jobs as T

from . import brute


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def exact_run(tables):
    codes, vectors = brute.territory_vectors(tables)
    return codes, vectors, brute.kmeans(vectors, 10, 123, 100)


def _classes(assign, codes):
    out = {}
    for j, c in enumerate(assign):
        out.setdefault(c, []).append(codes[j])
    return sorted(sorted(v) for v in out.values())


def test_classes_cost_history(spark, tables, exact_run):
    codes, vectors, (assign, passes, converged, history, centres, final) = exact_run
    got = sorted(r["members"] for r in T.kmeans_classes_job(spark, tables).collect())
    assert got == _classes(assign, codes)
    cost = T.kmeans_cost_job(spark, tables).first()
    assert (cost["passes"], cost["converged"]) == (passes, converged)
    assert math.isclose(cost["cost"], sum(final), rel_tol=1e-12)
    hist = [(r["pass"], r["moved"], r["cost"]) for r in
            T.kmeans_pass_history_job(spark, tables).orderBy("pass").collect()]
    assert [(p, m) for p, m, _ in hist] == [(p, m) for p, m, _ in history]
    assert all(math.isclose(a[2], b[2], rel_tol=1e-12) for a, b in zip(hist, history))
    assert all(b[2] <= a[2] + 1e-9 for a, b in zip(hist, hist[1:]))


def test_assignments_and_centroids(spark, tables, exact_run):
    codes, vectors, (assign, _, _, _, centres, final) = exact_run
    got = {r["code"]: (r["cluster"], r["dist2"]) for r in T.kmeans_assignments_job(spark, tables).collect()}
    for j, c in enumerate(codes):
        assert got[c][0] == assign[j]
        assert math.isclose(got[c][1], final[j], rel_tol=1e-12, abs_tol=1e-12)
    cents = T.kmeans_centroids_job(spark, tables).collect()
    for r in cents:
        n, cnt = centres[r["cluster"]]
        assert (r["with"], r["size"]) == (cnt[r["feature"]], n)
    assert len(cents) == sum(len(centres[c][1]) for c in set(assign))


def test_first_assignment_and_update(spark, tables):
    codes, vectors = brute.territory_vectors(tables)
    assign, _, _, _, centres, _ = brute.kmeans(vectors, 3, 123, 1)
    seeds = random.Random(123).sample(range(len(codes)), 3)
    got = {r["seed_code"]: r["members"] for r in T.first_assignment_job(spark, tables).collect()}
    want = {codes[seeds[c]]: m for c, m in
            ((c, sorted(codes[j] for j in range(len(codes)) if assign[j] == c)) for c in range(3)) if m}
    assert got == want
    upd = T.update_centroids_job(spark, tables).collect()
    for r in upd:
        n, cnt = centres[r["cluster"]]
        assert (r["with"], r["size"], r["coord"]) == (cnt[r["feature"]], n, cnt[r["feature"]] / n)


def test_nearest_centroid_and_seeds(spark, tables):
    codes, vectors = brute.territory_vectors(tables)
    seeds = random.Random(7).sample(range(len(codes)), 4)
    got = {r["code"]: (r["cluster"], r["dist2"]) for r in T.nearest_centroid_job(spark, tables).collect()}
    for j, c in enumerate(codes):
        ds = [len(vectors[j] ^ vectors[s]) for s in seeds]
        best = min(range(4), key=lambda i: (ds[i], i))
        assert got[c] == (best, ds[best])
    drawn = T.seed_centroids_job(spark, tables).orderBy("cluster").collect()
    assert [r["pos"] for r in drawn] == random.Random(124).sample(range(len(codes)), 3)


def test_runs_table(spark, tables):
    codes, vectors = brute.territory_vectors(tables)
    import pyarrow.parquet as pq
    runs = pq.read_table(f"{tables}/cluster_runs.parquet").to_pylist()
    import tempfile
    report = tempfile.mkdtemp(prefix="run-") + "/invalid"
    got = {}
    for r in T.kmeans_runs_job(spark, tables, report_dir=report).collect():
        got.setdefault(r["run_id"], []).append(r["members"])
    reported = {r["run_id"] for r in spark.read.parquet(report).collect()}
    assert reported == {r["run_id"] for r in runs if not 1 <= r["k"] <= len(codes)}
    for run in runs:
        k = run["k"]
        if not 1 <= k <= len(codes):
            assert run["run_id"] not in got
            continue
        assign = brute.kmeans(vectors, k, run["seed"], run["max_iter"] or 100)[0]
        assert sorted(got[run["run_id"]]) == _classes(assign, codes)


def test_silhouette_and_profiles(spark, tables, exact_run):
    codes, vectors, (assign, _, _, _, centres, _) = exact_run
    got = {r["code"]: r["silhouette"] for r in T.cluster_silhouette_job(spark, tables).collect()}
    e = len(codes)
    for i in range(e):
        own = [j for j in range(e) if assign[j] == assign[i] and j != i]
        if not own:
            assert got[codes[i]] == 0.0
            continue
        d = lambda j: math.sqrt(len(vectors[i] ^ vectors[j]))
        a = sum(d(j) for j in own) / len(own)
        b = min(sum(d(j) for j in range(e) if assign[j] == c) / sum(1 for j in range(e) if assign[j] == c)
                for c in set(assign) if c != assign[i])
        want = 0.0 if a == b == 0 else (b - a) / max(a, b)
        assert math.isclose(got[codes[i]], want, rel_tol=1e-9, abs_tol=1e-12)
    prof = T.cluster_profiles_job(spark, tables).collect()
    for r in prof:
        n, cnt = centres[r["cluster"]]
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1] / n, kv[0]))
        assert (r["feature"], r["share"]) == (ranked[r["rank"] - 1][0], ranked[r["rank"] - 1][1] / n)


def test_invalid_k_is_rejected():
    with pytest.raises(ValueError):
        K.draw_seeds(5, 0, 1)
    with pytest.raises(ValueError):
        K.draw_seeds(5, 6, 1)
    assert K.invalid_reason(K.Run(1, 200, 3), 84) is not None


def test_cluster_country_mix(spark, tables, exact_run):
    import pyarrow.parquet as pq
    codes, _, (assign, *_rest) = exact_run
    kinds = {r["code"]: (r["country"], r["kind"]) for r in
             pq.read_table(f"{tables}/territories.parquet").to_pylist()}
    want = {}
    for j, c in enumerate(codes):
        key = (assign[j],) + kinds[c]
        want[key] = want.get(key, 0) + 1
    got = {(r["cluster"], r["country"], r["kind"]): r["territories"]
           for r in T.cluster_country_mix_job(spark, tables).collect()}
    assert got == want
