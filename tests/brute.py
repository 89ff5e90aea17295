"""Slow, obviously-correct Python versions of mining and k-means, for comparison."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq


def basket_lines(tables_dir: str) -> list[tuple[str, int, str]]:
    t = pq.read_table(f"{tables_dir}/basket_lines.parquet").to_pylist()
    return [(r["file_name"], r["line_no"], r["value"]) for r in t]


def parse(value: str) -> tuple[str, list[str]]:
    parts = value.split(",")
    return parts[0], parts[1:]


def territories(tables_dir: str) -> list[tuple[int, str, str]]:
    t = pq.read_table(f"{tables_dir}/territories.parquet").to_pylist()
    return sorted((r["pos"], r["code"], r["country"]) for r in t)


def frequent(baskets: list[set], s: float) -> dict[frozenset, int]:
    """Level-wise search with exact counts; threshold ceil(s * N) in doubles."""
    n = len(baskets)
    thr = math.ceil(s * n)
    counts: dict[frozenset, int] = {}
    for b in baskets:
        for x in b:
            counts[frozenset([x])] = counts.get(frozenset([x]), 0) + 1
    level = {k: v for k, v in counts.items() if v >= thr}
    out = dict(level)
    k = 1
    while level:
        k += 1
        items = sorted({x for key in level for x in key})
        cands = set()
        for key in level:
            for x in items:
                if x not in key:
                    c = key | {x}
                    if all(frozenset(sub) in level for sub in combinations(c, k - 1)):
                        cands.add(c)
        cnt = {c: 0 for c in cands}
        for b in baskets:
            for c in cands:
                if c <= b:
                    cnt[c] += 1
        level = {c: v for c, v in cnt.items() if v >= thr}
        out.update(level)
    return out


def rules(sets: dict[frozenset, int], c: float, n: int) -> list[dict]:
    out = []
    for x, fx in sets.items():
        if len(x) < 2:
            continue
        for b in x:
            a = x - {b}
            conf = fx / sets[a]
            if conf >= c:
                fb = sets[frozenset([b])]
                out.append({"antecedent": sorted(a), "consequent": [b], "confidence": conf,
                            "freq": fb, "interest": abs(conf - fb / n),
                            "support": fx / n, "lift": conf / (fb / n)})
    return out


def kmeans(vectors: list[set], k: int, seed: int, max_iter: int = 100):
    """Exact Lloyd k-means; returns (assignment, passes, converged, history, centres)."""
    e = len(vectors)
    seeds = random.Random(seed).sample(range(e), k)
    centres = [(1, {f: 1 for f in vectors[p]}) for p in seeds]

    def dist(x, c):
        n, cnt = c
        q = sum(v * v for v in cnt.values())
        dot = sum(cnt.get(f, 0) for f in x)
        return Fraction(n * n * len(x) - 2 * n * dot + q, n * n)

    assign, passes, history, converged = None, 0, [], False
    while True:
        passes += 1
        new, cost = [], Fraction(0)
        for x in vectors:
            ds = [dist(x, c) for c in centres]
            b = min(range(k), key=lambda i: (ds[i], i))
            new.append(b)
            cost += ds[b]
        moved = e if assign is None else sum(a != b for a, b in zip(assign, new))
        history.append((passes, moved, float(cost)))
        assign = new
        for i in range(k):
            mem = [j for j in range(e) if assign[j] == i]
            if mem:
                cnt: dict = {}
                for j in mem:
                    for f in vectors[j]:
                        cnt[f] = cnt.get(f, 0) + 1
                centres[i] = (len(mem), cnt)
        if passes > 1 and moved == 0:
            converged = True
            break
        if passes >= max_iter:
            break
    final = [float(dist(vectors[j], centres[assign[j]])) for j in range(e)]
    return assign, passes, converged, history, centres, final


def territory_vectors(tables_dir: str) -> tuple[list[str], list[set]]:
    codes = [c for _, c, _ in territories(tables_dir)]
    known = set(codes)
    vec = {c: set() for c in codes}
    for _, _, v in basket_lines(tables_dir):
        name, items = parse(v)
        for it in items:
            if it in known:
                vec[it].add(name)
    return codes, [vec[c] for c in codes]
