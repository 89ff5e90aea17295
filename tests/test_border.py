"""Item sets kept current by their border equal those mined anew after every change."""

from __future__ import annotations

import random

import pytest

from basketry.operators import border
from basketry.operators.mining import mine_itemsets

SCHEMA = "id int, items array<string>"


def _frequent(spark, baskets: dict[int, list], support: float) -> dict:
    return {tuple(r["items"]): r["freq"] for r in mine_itemsets(spark.createDataFrame(list(baskets.items()), SCHEMA), support).itemsets.collect()}


@pytest.mark.parametrize("support", [0.15, 0.4])
def test_counts_follow_changes(spark, support):
    draw = random.Random(7)
    baskets = {i: draw.sample("abcde", draw.randrange(5)) for i in range(60)}
    counted = border.count_with_border(spark.createDataFrame(list(baskets.items()), SCHEMA), support)
    for letters in ("abcde", "aabbcfg", "fg"):
        changed = draw.sample(range(80), 30)
        gone = [(i, baskets.pop(i)) for i in changed if i in baskets]
        new = [(i, sorted(set(draw.choices(letters, k=3)))) for i in changed[:20]]
        baskets.update(new)
        everything = spark.createDataFrame(list(baskets.items()), SCHEMA)
        counted = border.update_with_border(counted, spark.createDataFrame(gone, SCHEMA), spark.createDataFrame(new, SCHEMA),
                                            everything, support)
        least = border.min_count(support, len(baskets))
        assert {tuple(r["items"]): r.freq for r in counted.collect() if r.freq >= least} == _frequent(spark, baskets, support)
        for r in counted.collect():  # what isn't frequent lies on the border, with its true count
            assert r.freq == sum(set(r["items"]) <= set(b) for b in baskets.values())


def test_baskets_are_not_read_while_the_border_stays(spark, monkeypatch):
    baskets = [(i, ["a", "b"] if i % 2 else ["c"]) for i in range(40)]
    table = spark.createDataFrame(baskets, SCHEMA)
    counted = border.count_with_border(table, 0.2)
    calls = []
    count = border.count_sets
    monkeypatch.setattr(border, "count_sets", lambda sets, rows: calls.append("weight" in rows.columns) or count(sets, rows))
    border.update_with_border(counted, table.limit(1), table.limit(1), table, 0.2)
    assert calls == [True]  # only the changes
