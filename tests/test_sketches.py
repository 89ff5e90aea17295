"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.sql import functions as F

from basketry.operators.sketches import band_keys
from basketry.plans import occurrence_jobs as O
from basketry.plans import territory_jobs as T
from basketry.plans.oracles import REGION_JACCARD_ALL_PAIRS_SQL

from .compare import duck


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_minhash_pairs_within_bounds(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    exact = {tuple(sorted((a, b))): j or 0.0 for a, b, _, _, j in
             duck(tables).execute(REGION_JACCARD_ALL_PAIRS_SQL).fetchall()}
    got = {(r["code_a"], r["code_b"]): r["jaccard_est"]
           for r in T.minhash_similar_regions_job(spark, tables).collect()}
    assert all(a < b for a, b in got)
    for pair, j in exact.items():
        if j >= 0.6:
            assert pair in got
        if j < 0.4:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.1


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_distinct_taxa_estimates(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    exact = dict(duck(tables).execute("""
        SELECT lower(trim(region_code)), count(DISTINCT taxon_id) FROM occurrences
        WHERE status = 'present' AND taxon_id IS NOT NULL
          AND lower(trim(region_code)) IN (SELECT code FROM territories) GROUP BY 1""").fetchall())
    got = {r["region"]: r["taxa_est"] for r in O.approx_distinct_taxa_per_region_job(spark, tables).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n


def test_basket_size_quantiles(spark, data_root):
    from basketry.plans import checklist_jobs as C
    tables = os.path.join(data_root, "sf0.001")
    sizes = sorted(r[0] for r in duck(tables).execute(
        "SELECT len(list_distinct(string_split(value, ',')[2:])) FROM basket_lines").fetchall())
    n = len(sizes)
    for r in C.approx_basket_size_quantiles_job(spark, tables).collect():
        ranks = [i + 1 for i, s in enumerate(sizes) if s == r["size_est"]]
        assert any(abs(k / n - r["q"]) <= 0.01 for k in ranks)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_lsh_finds_nearly_all_similar_sets(spark, data_root, scale):
    from basketry.plans.oracles import OCCURRENCE_BASKETS_SQL
    classes = {}
    for taxon, items, _ in duck(os.path.join(data_root, scale)).execute(OCCURRENCE_BASKETS_SQL).fetchall():
        classes.setdefault(frozenset(items), []).append(taxon)
    expected = {(min(t), len(t), min(t), len(t)): 1.0 for t in classes.values() if len(t) > 1}
    for (a, s), (b, t) in itertools.combinations(classes.items(), 2):
        if len(a & b) >= 0.8 * len(a | b):
            first, second = sorted([(min(s), len(s)), (min(t), len(t))])
            expected[first + second] = len(a & b) / len(a | b)
    rows = O.similar_taxa_lsh_job(spark, os.path.join(data_root, scale)).collect()
    found = {tuple(r)[:4]: r["jaccard"] for r in rows}
    assert len(found) == len(rows) and found.items() <= expected.items()
    assert len(found) >= 0.99 * len(expected)


def test_bands_tell_similar_sets_from_others(spark):
    """Made-up pairs of sets: nearly all at 0.8 share a key, and hardly any at 0.33."""
    sets = []
    for i in range(300):
        words = [f"{i}-{n}" for n in range(12)]
        sets += [(i, 0, words[:9]), (i, 1, words[1:10]), (i, 2, words[:3] + words[6:9] + [f"x{i}-{n}" for n in range(9)])]
    keys = band_keys(spark.createDataFrame(sets, "pair int, side int, items array<string>"), 46, 8)
    shared = {}
    for row in keys.groupBy("pair", "key").agg(F.collect_set("side").alias("sides")).collect():
        shared.setdefault(row["pair"], []).append(set(row["sides"]))
    assert sum(any({0, 1} <= s for s in sides) for sides in shared.values()) >= 297
    assert sum(any({0, 2} <= s for s in sides) for sides in shared.values()) <= 10
    # Keys of different pairs never meet.
    assert keys.select("key").distinct().count() == keys.select("pair", "key").distinct().count()
