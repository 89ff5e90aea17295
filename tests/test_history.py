"""Associations over time, arrival orders and matching of checklists, against plain Python."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict

from basketry.plans import history_jobs as H
from basketry.plans import occurrence_jobs as O
from basketry.plans import territory_jobs as T
from basketry.sinks import read_published
from basketry.sources.occurrences import kept_records

from .compare import duck


def test_rules_of_one_item_per_year(spark, odd):
    got = {(tuple(r["antecedent"]), r["consequent"][0], r["year"]): (r["confidence"], r["holds"])
           for r in H.rule_stability_job(spark, odd, 0.005, 0.05).collect()}
    held = defaultdict(set)
    for r in kept_records(spark, odd).collect():
        held[r["loaded_at"].year, r["taxon_id"]].add(r["region"])
    years = {y for y, _ in held}
    alone, both, total = Counter(), Counter(), Counter(y for y, _ in held)
    for (year, _), items in held.items():
        alone.update((year, a) for a in items)
        both.update((year, a, b) for a in items for b in items if a != b)
    holds = {(a, b, y) for (y, a, b), n in both.items()
             if n >= math.ceil(0.005 * total[y]) and n / alone[y, a] >= 0.05}
    want = {((a,), b, y): (both[y, a, b] / alone[y, a] if alone[y, a] else None, (a, b, y) in holds)
            for a, b in {h[:2] for h in holds} for y in years}
    assert want and {k: v for k, v in got.items() if len(k[0]) == 1} == want
    assert len(got) % len(years) == 0


def _follows(history, pattern):
    sets = iter(history)
    return all(any(set(p) <= set(s) for s in sets) for p in pattern)


def test_arrival_orders(spark, odd):
    histories = [r["sequence"] for r in H.arrival_histories(spark, odd).collect()]
    found = H.spread_sequences_job(spark, odd, min_support=0.02).collect()
    got = {tuple(map(tuple, r["pattern"])): r["freq"] for r in found}
    assert got and len(got) == len(found)
    least = math.ceil(0.02 * len(histories))
    for pattern, freq in got.items():
        assert freq == sum(_follows(h, pattern) for h in histories) >= least
    items = sorted({x for h in histories for s in h for x in s})
    seen = Counter(p for h in histories for p in {((a,), (b,)) for i, s in enumerate(h) for a in s
                                                  for later in h[i + 1:] for b in later})
    assert {p for p, n in seen.items() if n >= least} == {p for p in got if list(map(len, p)) == [1, 1]}
    assert {x for x in items if sum(_follows(h, [[x]]) for h in histories) >= least} == {
        p[0][0] for p in got if list(map(len, p)) == [1]}


def test_checklists_and_feed_are_matched(spark, odd):
    base = tempfile.mkdtemp(prefix="run-")
    got = O.checklist_feed_reconciliation_job(spark, odd, base).collect()
    con = duck(odd)
    plain = lambda text: " ".join((text or "").split()).lower()
    accepted, names = {}, defaultdict(set)
    for key, name, other in con.execute("SELECT taxon_id, name, accepted_id FROM taxa").fetchall():
        accepted[key] = key if other is None else other
        names[plain(name)].add(accepted[key])
    codes = {r[0] for r in con.execute("SELECT code FROM territories").fetchall()}
    listed, aside = set(), set()
    for (line,) in con.execute("SELECT value FROM basket_lines").fetchall():
        name, *items = line.split(",")
        if len(names[plain(name)]) == 1:
            listed |= {(*names[plain(name)], x.strip().lower()) for x in items if x.strip().lower() in codes}
        else:
            aside.add((plain(name), "several" if names[plain(name)] else "none"))
    feed = {(accepted.get(r["taxon_id"], r["taxon_id"]), r["region"]) for r in kept_records(spark, odd).collect()}
    assert sorted(map(tuple, got)) == sorted((*k, k in listed, k in feed) for k in listed | feed)
    assert sorted(map(tuple, read_published(spark, base, "names_set_aside").collect())) == sorted(aside)


def test_consensus_counts_shared_classes(spark, tiny):
    got = {(r["code_a"], r["code_b"]): r["together"]
           for r in T.cluster_consensus_job(spark, tiny, k=5, seeds=(3, 4)).collect()}
    want = Counter()
    for seed in (3, 4):
        for r in T.kmeans_classes_job(spark, tiny, k=5, seed=seed).collect():
            want.update((a, b) for a in r["members"] for b in r["members"] if a < b)
    assert len(got) == 84 * 83 // 2 and {k: n for k, n in got.items() if n} == want


def test_profiles_describe_the_clusters(spark, tiny):
    cluster = {r["taxon_id"]: r["cluster"] for r in O.taxon_kmeans_job(spark, tiny).collect()}
    size = Counter(cluster.values())
    shared = Counter((cluster[t], x) for t, x in {(r["taxon_id"], r["region"])
                                                  for r in kept_records(spark, tiny).collect()})
    want, rank = [], Counter()
    for (c, region), n in sorted(shared.items(), key=lambda kv: (kv[0][0], -kv[1], kv[0][1])):
        rank[c] += 1
        want.append((c, rank[c], region, n / size[c], size[c]))
    assert sorted(map(tuple, O.taxon_cluster_profiles_job(spark, tiny).collect())) == want
