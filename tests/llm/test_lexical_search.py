"""Ranked search against scoring every document, on made-up texts with ties, repeats and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from basketry.llm import lexical_search
from basketry.llm.lexical_search import best_documents


def _terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(_terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, total = len(held), sum(sum(c.values()) for _, c in held)
    out = []
    for item, text in items:
        ranked = []
        for doc, counts in held:
            m = 25 + 75 * sum(counts.values()) * n_docs // total
            score = 0
            for term in _terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for _, c in held) + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0:
                ranked.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, r[3], -r[0]) for rank, r in enumerate(sorted(ranked)[:k], 1)]
    return sorted(map(repr, out))


@pytest.mark.parametrize("shard, block, query_bytes", [(8192, 48, 10_000_000), (40, 3, 300)])
def test_ranks_equal_those_of_scoring_everything(spark, monkeypatch, shard, block, query_bytes):
    for name, value in (("SHARD", shard), ("BLOCK", block), ("QUERY_BYTES", query_bytes)):
        monkeypatch.setattr(lexical_search, name, value)
    draw = random.Random(shard)
    words = [f"w{int(draw.paretovariate(0.7)) % 150}" for _ in range(400)] + ["É", "Ab", "x-y", "9"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 60])))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [docs[3], docs[3], (None, docs[7][1]), (5000, None), (5001, ""), (5002, " .-\n"),
                                                            (5003, "w1 " * 30_000)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 4, 30])))) for i in range(25)]
    items += [(50, docs[7][1]), (51, None), (52, "nowhere"), (53, "w1 w1 W1"), (54, "")]
    docs_table = spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id long, text string, n int, lead string")
    items_table = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, query int")
    found = best_documents(docs_table, items_table, 10).collect()
    assert sorted(repr(tuple(r)) for r in found) == _expected(docs, items, 10)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b"), (2, "b")], "doc_id long, text string")
    assert best_documents(nothing, items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in best_documents(docs, items).collect()] == [1]
