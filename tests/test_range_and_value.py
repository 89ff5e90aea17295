"""Rule significance, value of item sets, visits, territory groups and coverage against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from basketry.operators.linkage import groups_by_level, spanning_tree
from basketry.operators.significance import log10_chance, with_false_discovery_rate
from basketry.operators.utility import valuable_sets
from basketry.plans import mining_jobs as M
from basketry.plans import range_jobs as R


def test_chance_is_the_hypergeometric_tail():
    draw = random.Random(1)
    for _ in range(300):
        total = draw.randrange(1, 300)
        marked, drawn = draw.randrange(total + 1), draw.randrange(total + 1)
        hits = draw.randrange(max(0, marked + drawn - total), min(marked, drawn) + 1)
        ways = sum(math.comb(marked, i) * math.comb(total - marked, drawn - i) for i in range(hits, min(marked, drawn) + 1))
        exact = math.log10(Fraction(ways, math.comb(total, drawn)))
        assert log10_chance(total, marked, drawn, hits) == pytest.approx(exact, abs=1e-8)
    assert -1e9 < log10_chance(10**9, 10**8, 10**8, 9 * 10**7) < -10**7


def test_step_up_correction(spark, monkeypatch):
    monkeypatch.setattr("basketry.operators.significance._CHUNK", 7)
    draw = random.Random(2)
    p = sorted(-draw.random() * draw.choice([1, 5]) for _ in range(40))
    expected = [min(0, *(p[j] + math.log10(40 / (j + 1)) for j in range(i, 40))) for i in range(40)]
    found = with_false_discovery_rate(spark.createDataFrame([(i, x) for i, x in enumerate(p)], "id int, log10_p double"), ["id"])
    assert [r.log10_q for r in found.orderBy("id").collect()] == pytest.approx(expected)


def test_significant_rules_have_exact_chances(spark, tiny):
    rows = M.rule_significance_job(spark, tiny).collect()
    mined = M.mine_checklists(spark, tiny, 0.05)
    counts = {tuple(r["items"]): r["freq"] for r in mined.itemsets.collect()}
    assert rows and all(r.log10_p <= r.log10_q <= -2 for r in rows)
    for r in rows:
        a, b = tuple(r.antecedent), tuple(r.consequent)
        expected = log10_chance(mined.n_baskets, counts[b], counts[a], counts[tuple(sorted(a + b))])
        assert r.log10_p == pytest.approx(expected)


def test_valuable_sets(spark):
    draw = random.Random(3)
    rows = [(draw.randrange(60), draw.choice("abcdefg"), float(draw.choice([1, 1, 2, 40]))) for _ in range(250)]
    held: dict[int, Counter] = {}
    for basket, item, value in rows:
        held.setdefault(basket, Counter())[item] += value
    total, expected = sum(r[2] for r in rows), {}
    for size in range(1, 8):
        for items in combinations("abcdefg", size):
            values = [sum(b[i] for i in items) for b in held.values() if all(i in b for i in items)]
            if values and sum(values) >= 0.1 * total:
                expected[items] = (len(values), sum(values))
    found = valuable_sets(spark.createDataFrame(rows, "basket long, item string, value double"), 0.1).collect()
    assert {tuple(r["items"]): (r.baskets, pytest.approx(r.value)) for r in found} == expected and len(found) == len(expected)
    # Some set qualifies though a part of it doesn't: pruning by the sets' own value would lose it.
    assert any(set(combinations(s, len(s) - 1)) - set(expected) for s in expected if len(s) > 1)
    assert valuable_sets(spark.createDataFrame([], "basket long, item string, value double"), 0.1).count() == 0


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_visits(spark, request, tables):
    folder = request.getfixturevalue(tables)
    baskets = duckdb.sql(f"""
        WITH known AS (FROM read_parquet('{folder}/events.parquet') WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
        gaps AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 6 HOURS, true)::INT AS new FROM known WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
        visits AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM gaps)
        SELECT list(DISTINCT event_type) FROM visits GROUP BY user_id, visit""").fetchall()
    sets, n, expected = [set(b[0]) for b in baskets], len(baskets), {}
    kinds = sorted(set().union(*sets))
    count = {c: sum(set(c) <= s for s in sets) for k in range(1, len(kinds) + 1) for c in combinations(kinds, k)}
    for items, freq in count.items():
        if len(items) > 1 and freq >= math.ceil(0.01 * n):
            for b in items:
                a = tuple(x for x in items if x != b)
                if freq / count[a] >= 0.3:
                    expected[a, b] = (pytest.approx(freq / count[a]), count[b,])
    found = M.session_event_rules_job(spark, folder).collect()
    assert {(tuple(r.antecedent), r.consequent[0]): (r.confidence, r.freq) for r in found} == expected


def test_groups_at_every_level(spark):
    draw = random.Random(4)
    points = list("abcdefghij")
    apart = {p: draw.randrange(6) for p in combinations(points, 2)}
    pairs = spark.createDataFrame([(*p, d) for p, d in apart.items()], "a string, b string, distance int")
    expected = {}
    for level in range(6):
        groups = {p: {p} for p in points}
        for (a, b), d in apart.items():
            if d <= level and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for p in groups[b]:
                    groups[p] = groups[a]
        for g in groups.values():
            if len(g) > 1:
                expected.setdefault(tuple(sorted(g)), level)
    assert {tuple(m): d for m, d in groups_by_level(spanning_tree(pairs, points))} == expected


def test_territory_tree_ends_in_one_group(spark, tiny):
    rows = R.territory_tree_job(spark, tiny).collect()
    assert max(r["size"] for r in rows) == spark.read.parquet(f"{tiny}/territories.parquet").count()
    sets = [(set(r.members), r.dist2) for r in rows]
    assert all(not a & b or (a < b and d < e) or (b < a and e < d) for (a, d), (b, e) in combinations(sets, 2))


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_coverage_steps(spark, request, tables):
    folder = request.getfixturevalue(tables)
    order = [r.code for r in spark.read.parquet(f"{folder}/territories.parquet").orderBy("pos").collect()]
    names = {c: set() for c in order}
    for r in spark.read.parquet(f"{folder}/basket_lines.parquet").collect():
        name, *items = r.value.split(",")
        for code in names.keys() & set(items):
            names[code].add(name)
    covered, expected = set(), []
    while any(s - covered for s in names.values()):
        code = max(order, key=lambda c: (len(names[c] - covered), -order.index(c)))
        added = len(names[code] - covered)
        covered |= names[code]
        expected.append((len(expected) + 1, code, added, len(covered)))
    assert [tuple(r)[:4] for r in R.complementary_territories_job(spark, folder).orderBy("rank").collect()] == expected
