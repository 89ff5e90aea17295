"""Mining jobs against level-wise brute force over the same checklist lines."""

from __future__ import annotations

import math
import os

import pytest

from basketry.operators import mining
from basketry.plans import mining_jobs as M

from . import brute


def _baskets(tables):
    return [set(brute.parse(v)[1]) for _, _, v in brute.basket_lines(tables)]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def mined(request, data_root):
    tables = os.path.join(data_root, request.param)
    baskets = _baskets(tables)
    sets = brute.frequent(baskets, 0.1)
    return tables, baskets, sets


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)


def test_frequent_itemsets(spark, mined):
    tables, _, sets = mined
    got = {tuple(r["items"]): r["freq"] for r in M.frequent_itemsets_job(spark, tables).collect()}
    assert got == {tuple(sorted(k)): v for k, v in sets.items()}
    assert all(list(k) == sorted(k) for k in got)


def test_rules_and_measures(spark, mined):
    tables, baskets, sets = mined
    want = {(tuple(r["antecedent"]), r["consequent"][0]): r
            for r in brute.rules(sets, 0.3, len(baskets))}
    got = {(tuple(r["antecedent"]), r["consequent"][0]): r
           for r in M.rule_interest_job(spark, tables).collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        assert r["confidence"] == want[key]["confidence"]
        assert r["freq"] == want[key]["freq"]
        assert r["items"] == [key[1]]
        assert _close(r["interest"], want[key]["interest"]) and r["interest"] >= 0
    lift = {(tuple(r["antecedent"]), r["consequent"][0]): r
            for r in M.rules_with_lift_job(spark, tables).collect()}
    for key, r in lift.items():
        assert _close(r["lift"], want[key]["lift"]) and _close(r["support"], want[key]["support"])


def test_closed_and_maximal(spark, mined):
    tables, _, sets = mined
    closed = {tuple(r["items"]) for r in M.closed_itemsets_job(spark, tables).collect()}
    maximal = {tuple(r["items"]) for r in M.maximal_itemsets_job(spark, tables).collect()}
    want_closed = {tuple(sorted(x)) for x, f in sets.items()
                   if not any(x < y and fy == f for y, fy in sets.items())}
    want_max = {tuple(sorted(x)) for x in sets if not any(x < y for y in sets)}
    assert closed == want_closed
    assert maximal == want_max


def test_top_reports_order_and_text(spark, mined):
    tables, baskets, sets = mined
    rs = brute.rules(sets, 0.3, len(baskets))
    order = sorted(rs, key=lambda r: (-len(r["antecedent"]), -r["interest"], r["antecedent"],
                                      r["consequent"]))[:15]
    got = M.top_interest_report_job(spark, tables).orderBy("rank").collect()
    assert [(r["antecedent"], r["consequent"]) for r in got] == \
        [(r["antecedent"], r["consequent"]) for r in order]
    for g, w in zip(got, order):
        line = ",".join([str(w["antecedent"]), str(w["consequent"]), repr(w["confidence"]),
                         str(w["consequent"]), str(w["freq"]), repr(g["interest"])])
        assert g["line"] == line
    sets_order = sorted(sets.items(), key=lambda kv: (-len(kv[0]), -kv[1], sorted(kv[0])))[:15]
    got_sets = M.top_itemsets_report_job(spark, tables).orderBy("rank").collect()
    assert [(r["items"], r["freq"]) for r in got_sets] == [(sorted(k), v) for k, v in sets_order]
    assert [r["line"] for r in got_sets] == [f"{sorted(k)},{v}" for k, v in sets_order]


def test_top_per_group(spark, mined):
    tables, baskets, sets = mined
    got = M.top_itemsets_per_size_job(spark, tables).collect()
    for r in got:
        same = sorted(((-v, sorted(k)) for k, v in sets.items() if len(k) == r["size"]))
        assert (-r["freq"], r["items"]) == same[r["rank"] - 1]
    rs = brute.rules(sets, 0.3, len(baskets))
    per = M.top_rules_per_consequent_job(spark, tables).collect()
    for r in per:
        same = sorted((-x["confidence"], len(x["antecedent"]), x["antecedent"])
                      for x in rs if x["consequent"][0] == r["consequent"])
        assert r["rank"] <= 5
        assert (-r["confidence"], len(r["antecedent"]), r["antecedent"]) == same[r["rank"] - 1]


def test_recommendations(spark, mined):
    tables, baskets, sets = mined
    rs = brute.rules(sets, 0.3, len(baskets))
    lines = brute.basket_lines(tables)
    want = {}
    for f, ln, v in lines:
        held = set(brute.parse(v)[1])
        pred = sorted({r["consequent"][0] for r in rs
                       if set(r["antecedent"]) <= held and r["consequent"][0] not in held})
        if pred:
            want[(f, ln)] = pred
    got = {(r["file_name"], r["line_no"]): r["predicted"]
           for r in M.rule_recommendations_job(spark, tables).collect()}
    assert got == want


def test_country_rules(spark, mined):
    tables, _, _ = mined
    country = {c: k for _, c, k in brute.territories(tables)}
    baskets = [{country[i] for i in brute.parse(v)[1] if i in country}
               for _, _, v in brute.basket_lines(tables)]
    sets = brute.frequent(baskets, 0.1)
    want = {(tuple(r["antecedent"]), r["consequent"][0]): r["confidence"]
            for r in brute.rules(sets, 0.3, len(baskets))}
    got = {(tuple(r["antecedent"]), r["consequent"][0]): r["confidence"]
           for r in M.country_level_rules_job(spark, tables).collect()}
    assert got == want


def test_sampled_itemsets_bounds(spark, mined):
    tables, baskets, sets = mined
    n = len(baskets)
    got = {tuple(r["items"]): r["support_est"] for r in M.sampled_frequent_itemsets_job(spark, tables).collect()}
    low = brute.frequent(baskets, 0.09)
    for k, v in sets.items():
        assert tuple(sorted(k)) in got
    for items, est in got.items():
        true = low.get(frozenset(items), 0) / n
        assert true >= 0.09 and abs(est - true) <= 0.01


def test_many_blocks_of_baskets(spark, monkeypatch):
    """Sets that are frequent overall are found and counted in full, also where some blocks lack them."""
    monkeypatch.setattr(mining, "BLOCK_BASKETS", 40)
    monkeypatch.setattr(mining, "BLOCK_LEAST", 2)
    baskets = [[c for j, c in enumerate("abcdefg") if (i * (j + 3) + i // 7) % (j + 2) == 0] for i in range(500)]
    rows = spark.createDataFrame([(b + b[:1] + [None],) for b in baskets] + [(None,)], "items array<string>")
    mined = mining.mine_itemsets(rows, 0.06)
    got = {tuple(r["items"]): r["freq"] for r in mined.itemsets.collect()}
    assert mined.n_baskets == 500
    assert got == {tuple(sorted(k)): v for k, v in brute.frequent([set(b) for b in baskets], 0.06).items()}
