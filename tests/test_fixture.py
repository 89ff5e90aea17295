"""A small invented checklist with hand-worked mining and clustering answers."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from basketry.operators import clustering as K
from basketry.operators.mining import mine_itemsets
from basketry.operators.vectors import incidence, pair_overlaps, squared_distances
from basketry.sources.checklists import parse_lines

# Invented checklist lines: plant names with territory codes.
LINES = [
    "alder,aa,bb,cc", "birch,bb,aa", "cedar,aa,bb,cc,dd", "dogwood var. minor,cc,aa",
    "elm,dd,ee", "fir,aa,bb,zz", "gum,ee,dd,aa", "hazel", "ivy,bb,cc,aa",
    "juniper,cc,bb", "kapok,bb,aa", "larch,dd",
]
DOMAIN = ["dd", "aa", "ff", "cc", "ee", "bb"]


@pytest.fixture(scope="module")
def baskets(spark):
    rows = [("f", i + 1, v) for i, v in enumerate(LINES)]
    return parse_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, value string"))


@pytest.fixture(scope="module")
def dom(spark):
    return spark.createDataFrame(list(enumerate(DOMAIN)), "pos bigint, code string")


def test_itemsets_and_rules(baskets):
    mined = mine_itemsets(baskets, 0.25)
    sets = {tuple(r["items"]): r["freq"] for r in mined.itemsets.collect()}
    assert sets == {("aa", "bb", "cc"): 3, ("aa", "bb"): 6, ("aa", "cc"): 4, ("bb", "cc"): 4,
                    ("aa",): 8, ("bb",): 7, ("cc",): 5, ("dd",): 4}
    rules = {(tuple(r["antecedent"]), r["consequent"][0]): (r["confidence"], r["interest"])
             for r in mined.rules(0.6).collect()}
    assert rules[(("aa", "cc"), "bb")] == (0.75, 0.16666666666666663)
    assert rules[(("bb",), "aa")] == (0.8571428571428571, 0.19047619047619047)
    assert len(rules) == 6
    low = {(tuple(r["antecedent"]), r["consequent"][0]): r["interest"]
           for r in mine_itemsets(baskets, 0.16).rules(0.5).collect()}
    assert low[(("dd",), "aa")] == 0.16666666666666663


def test_threshold_is_ceiling(spark):
    rows = [(["x"] if i < 7 else ["y"],) for i in range(100)]
    df = spark.createDataFrame(rows, "items array<string>")
    sets = {tuple(r["items"]) for r in mine_itemsets(df, 0.07).itemsets.collect()}
    assert ("x",) not in sets and ("y",) in sets


def test_distances(baskets, dom):
    inc = incidence(baskets, dom)
    d = {(r["code_a"], r["code_b"]): r["dist2"]
         for r in squared_distances(pair_overlaps(inc, dom, 6)).collect()}
    assert d[("dd", "aa")] == 8 and d[("aa", "bb")] == 3 and d[("ff", "ee")] == 2
    assert d[("dd", "ee")] == 2 and d[("cc", "bb")] == 4 and len(d) == 15


@pytest.mark.parametrize("k,seed,extra,first,final,passes", [
    (2, 1, [], [["aa", "bb", "cc"], ["dd", "ee", "ff"]], [["aa", "bb", "cc"], ["dd", "ee", "ff"]], 2),
    (3, 1, [], [["aa", "bb", "cc"], ["ee", "ff"], ["dd"]], [["aa", "bb", "cc"], ["ee", "ff"], ["dd"]], 2),
    (2, 6, [], [["aa", "bb", "cc", "ee", "ff"], ["dd"]], [["aa", "bb", "cc"], ["dd", "ee", "ff"]], 4),
])
def test_lloyd_cases(baskets, dom, k, seed, extra, first, final, passes):
    inc = incidence(baskets, dom).select("pos", "feature")
    one = K.kmeans(inc, 6, [K.Run(0, k, seed, 1)])
    res = K.kmeans(inc, 6, [K.Run(0, k, seed, 100)])
    def classes(r):
        got = {}
        for row in r.assignments.collect():
            got.setdefault(row["cluster"], []).append(DOMAIN[row["pos"]])
        return [sorted(got[c]) for c in sorted(got)]
    assert classes(one) == first
    assert classes(res) == final
    assert res.summaries[0].passes == passes and res.summaries[0].converged


def test_reversed_seeds_and_empty_cluster(spark, baskets, dom):
    inc = incidence(baskets, dom).select("pos", "feature")
    seeds = spark.createDataFrame([(0, 0), (1, 4)], "cluster int, pos bigint")  # dd, ee
    first = {r["pos"]: r["cluster"] for r in K.nearest_centres(inc, 6, seeds).collect()}
    assert sorted(DOMAIN[p] for p, c in first.items() if c == 0) == ["aa", "bb", "cc", "dd"]
    # A seventh, empty vector gg: seeds ff and gg are both zero vectors, so gg's
    # cluster starts empty and keeps its centre until members move to it.
    dom7 = dom.unionByName(spark.createDataFrame([(6, "gg")], "pos bigint, code string"))
    inc7 = incidence(baskets, dom7).select("pos", "feature")
    eng = K._Engine(inc7, 7, [K.Run(0, 2, 0, 100)])
    eng.seeds = lambda: spark.createDataFrame([(0, 0, 2), (0, 1, 6)], "run int, cluster int, pos bigint")
    res = eng.run()
    got = {}
    for row in res.assignments.collect():
        got.setdefault(row["cluster"], []).append(["dd", "aa", "ff", "cc", "ee", "bb", "gg"][row["pos"]])
    assert [sorted(got[c]) for c in sorted(got)] == [["aa", "bb", "cc"], ["dd", "ee", "ff", "gg"]]
    assert res.summaries[0].passes == 5
    assert res.summaries[0].history[0][2] >= res.summaries[0].history[-1][2]


def test_frequency_order_and_row_text(spark, baskets):
    from basketry.functions.text import render_rows
    mined = mine_itemsets(baskets, 0.25)
    top = mined.itemsets.orderBy(F.size("items").desc(), F.col("freq").desc()).limit(1)
    row = top.select(mined.frequency_order(F.col("items")).alias("items"), "freq").first()
    assert (row["items"], row["freq"]) == (["cc", "bb", "aa"], 3)
    # Invented rows covering every rendered type, nulls included.
    df = spark.createDataFrame(
        [(1, "x", 0.75, True, ["a", None], [1, 2]), (None, None, 1e-05, False, [], None)],
        "i bigint, s string, d double, b boolean, l array<string>, n array<int>")
    lines = [r[0] for r in df.select(render_rows(df)).collect()]
    assert lines == ["1,x,0.75,True,['a', None],[1, 2]", "None,None,1e-05,False,[],None"]
