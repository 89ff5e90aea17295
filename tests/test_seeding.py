"""Starting centres by oversampling: true nearest distances, and one centre in every far group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketry.operators.packed_clustering import pack_vectors
from basketry.operators.seeding import _nearest, oversampled_seeds, packed_seeds


def _tables(spark, sets: list[set]):
    inc = spark.createDataFrame([(i, f) for i, s in enumerate(sets) for f in s], "pos bigint, feature string")
    return inc, spark.createDataFrame([(i, len(s)) for i, s in enumerate(sets)], "pos bigint, size bigint")


def test_nearest_centres(spark):
    draw = random.Random(1)
    sets = [set(draw.sample("abcdefgh", draw.randrange(6))) for _ in range(60)]
    inc, sizes = _tables(spark, sets)
    centres = [3, 17, 40]
    found = {r.pos: r.near.dist2 for r in _nearest(inc, sizes, sizes.where(F.col("pos").isin(centres))).collect()}
    assert found == {i: min(len(s ^ sets[c]) for c in centres) for i, s in enumerate(sets)}


def test_every_far_group_gets_a_centre(spark):
    # One group holds nearly all entities, so that centres drawn evenly would miss the others.
    sets = [{f"{g}{i}" for i in range(30)} - {f"{g}{n % 30}"} for g, many in (("a", 300), ("b", 6), ("c", 6), ("d", 6)) for n in range(many)]
    inc, sizes = _tables(spark, sets)
    seeds = oversampled_seeds(inc, sizes, 4, seed=5)
    assert seeds == oversampled_seeds(inc, sizes, 4, seed=5)
    assert {min(sets[p])[0] for p in seeds} == set("abcd")


def test_fewer_distinct_entities_than_centres(spark):
    inc, sizes = _tables(spark, [{"a"}] * 5 + [set()])
    assert len(set(oversampled_seeds(inc, sizes, 4, seed=1))) == 4


def test_packed_vectors_give_the_same_centres(spark):
    draw = random.Random(2)
    sets = [set(draw.sample("abcdefgh", draw.randrange(6))) for _ in range(60)]
    for some in (sets, [{"a"}] * 5 + [set()]):
        inc, sizes = _tables(spark, some)
        features = sorted(set().union(*some))
        packed = pack_vectors(inc, len(some), features, 3)
        assert packed_seeds(packed, features, len(some), 4, seed=3) == oversampled_seeds(inc, sizes, 4, seed=3)
