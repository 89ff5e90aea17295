"""The n-gram join against all pairs, on made-up texts with copies, edits and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketry.llm import ngram_join
from basketry.llm.ngram_join import PrefixTree, similar_documents


def _edited(draw: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = draw.choice("new words that were put in".split())
    return words


def _texts(draw: random.Random) -> list[tuple]:
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "one"), (None, "one"), (7, "É é É é É"), (8, "é é é é é")]
    for group in range(6):
        base = [f"w{draw.randrange(40)}" for _ in range(draw.choice([8, 40, 90]))]
        for copy in range(25):
            rows.append((100 * group + copy + 10, " ".join(_edited(draw, base, draw.randrange(4)))))
    return rows + rows[-3:] + [(9999, " ".join(f"x{i}" for i in range(20_000)))]


def _expected(rows: list[tuple], length: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                label = [label[j] if x == label[i] else x for x in label]
    ids = [(r[0] is None, r[0]) for r in rows]
    return sorted((repr(r[0]), len(s), repr(min((ids[k] for k in range(len(rows)) if label[k] == label[i]), key=lambda x: (x[0], x[1] or 0))[1]))
                  for i, (r, s) in enumerate(zip(rows, sets)))


@pytest.mark.parametrize("length, percent, group", [(4, 85, 4_000_000), (5, 80, 300), (2, 100, 4_000_000), (1, 30, 200)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, length, percent, group):
    monkeypatch.setattr(ngram_join, "GROUP", group)  # small: groups are dealt out in blocks
    rows = _texts(random.Random(length))
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, text string, row string, n int, digest int")
    found = similar_documents(docs, length, percent).collect()
    assert sorted((repr(r.doc_id), r.n_shingles, repr(r.component_id)) for r in found) == _expected(rows, length, percent)


def test_ngrams_whose_holders_come_in_many_batches(spark):
    rows = _texts(random.Random(9))
    key, before = "spark.sql.execution.arrow.maxRecordsPerBatch", spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set(key, "7")
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    spark.conf.set(key, before)
    assert sorted((repr(r.doc_id), r.n_shingles, repr(r.component_id)) for r in found) == _expected(rows, 4, 85)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefix_tree_links_what_all_pairs_link():
    draw = random.Random(5)
    for percent in (50, 85, 100):
        sets = sorted({tuple(sorted(draw.sample(range(14), draw.randrange(1, 14)))) for _ in range(150)})
        tree = PrefixTree(np.array([len(s) for s in sets]), [np.array(s, np.uint64) for s in sets])
        a, b = tree.links(percent)
        label = np.arange(len(sets))
        label[a] = b
        expected = np.arange(len(sets))
        for i, x in enumerate(sets):
            for j in range(i):
                if 100 * len(set(x) & set(sets[j])) >= percent * len(set(x) | set(sets[j])):
                    expected[expected == expected[i]] = expected[j]
        groups = {(label[i] == label[j]) == (expected[i] == expected[j]) for i in range(len(sets)) for j in range(i)}
        assert groups == {True}
