"""Spread-out starting centres for k-means, by oversampling (k-means||).

A few passes each draw several entities at once, the likelier the farther they lie from all
centres so far.  The candidates, weighted by the entities nearest to them, are then thinned
out to k.  A run from such centres needs fewer restarts than one from centres drawn evenly.
"""

from __future__ import annotations

import random
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .packed_clustering import features_at, nearest_vectors


def _nearest(inc: DataFrame, sizes: DataFrame, centres: DataFrame) -> DataFrame:
    """``pos, near``: the squared distance to the nearest of ``centres`` (pos, size), and which it is.

    A centre that shares no feature lies at the sum of both sizes, so of those the smallest
    centre is nearest, and only pairs that share a feature are ever joined.
    """
    centre = centres.select(F.col("pos").alias("centre"), F.col("size").alias("centre_size"))
    listed = inc.join(F.broadcast(centre), F.col("pos") == F.col("centre")).select("centre", "centre_size", "feature")
    shared = inc.join(F.broadcast(listed), "feature").groupBy("pos", "centre", "centre_size").agg(F.count(F.lit(1)).alias("both"))
    close = shared.groupBy("pos").agg(F.min(F.struct((F.col("centre_size") - 2 * F.col("both")).alias("more"), "centre")).alias("close"))
    small = centres.orderBy("size", "pos").first()
    apart = F.struct(F.lit(small["size"]).cast("bigint").alias("more"), F.lit(small["pos"]).cast(sizes.schema["pos"].dataType).alias("centre"))
    return (sizes.join(close, "pos", "left").withColumn("best", F.least("close", apart))
            .select("pos", F.struct((F.col("size") + F.col("best.more")).alias("dist2"), F.col("best.centre").alias("centre")).alias("near")))


def _thin_out(vectors: dict[int, frozenset], weights: dict[int, int], k: int, draw: random.Random) -> list[int]:
    """k of the candidates, each drawn in proportion to its weight and distance from those before."""
    points = sorted(vectors)
    apart = {p: 1.0 for p in points}
    chosen: list[int] = []
    while len(chosen) < k:
        odds = [apart[p] * weights.get(p, 0) for p in points]
        if not any(odds):  # all candidates left repeat a chosen one
            odds = [float(p not in chosen) for p in points]
        new = draw.choices(points, odds)[0]
        away = {p: float(len(vectors[p] ^ vectors[new])) for p in points}
        apart = {p: min(apart[p], away[p]) if chosen else away[p] for p in points}
        chosen.append(new)
    return chosen


def _chance(seed: int, number: int) -> Column:
    """A number between 0 and 1 for every entity in draw ``number``."""
    return (F.xxhash64(F.lit(seed), F.lit(number), "pos").bitwiseAND(2**53 - 1) + 0.5) / 2.0**53


def oversampled_seeds(inc: DataFrame, sizes: DataFrame, k: int, seed: int, rounds: int = 4, factor: int = 2) -> list[int]:
    """Positions of k starting centres among the entities ``sizes`` (pos, size; size 0 included)
    with the features ``inc`` (pos, feature).

    Each round draws about ``factor * k`` candidates; they alone are gathered here.  If fewer
    than k entities are apart from each other, the rest are drawn evenly.
    """
    chance = partial(_chance, seed)
    sizes = materialize(sizes.select("pos", "size"))
    candidates = materialize(sizes.orderBy(chance(0), "pos").limit(1))
    near = materialize(_nearest(inc, sizes, candidates))
    for number in range(1, rounds + 1):
        cost = near.agg(F.sum("near.dist2")).first()[0]
        if not cost:
            break
        drawn = near.where(chance(number) < factor * k * F.col("near.dist2") / cost).select("pos")
        drawn = materialize(sizes.join(drawn, "pos", "left_semi"))
        if not drawn.limit(1).count():
            continue
        candidates = candidates.unionAll(drawn)
        closer = _nearest(inc, sizes, drawn).withColumnRenamed("near", "new")
        near = materialize(near.join(closer, "pos").select("pos", F.least("near", "new").alias("near")))
    short = k - candidates.count()
    if short > 0:
        rest = sizes.join(F.broadcast(candidates), "pos", "left_anti").orderBy(chance(-1), "pos").limit(short)
        candidates = candidates.unionAll(rest)
    candidates = materialize(candidates)
    features = inc.join(F.broadcast(candidates.select("pos")), "pos", "left_semi").groupBy("pos").agg(F.collect_set("feature").alias("has"))
    vectors = {r.pos: frozenset(r.has or ()) for r in candidates.select("pos").join(features, "pos", "left").collect()}
    weights = {r.centre: r["count"] for r in near.groupBy(F.col("near.centre").alias("centre")).count().collect()}
    return _thin_out(vectors, weights, k, random.Random(seed))


def packed_seeds(vectors: DataFrame, features: list, n_entities: int, k: int, seed: int, rounds: int = 4, factor: int = 2) -> list[int]:
    """The centres that :func:`oversampled_seeds` draws, for ``vectors`` packed as bits over few ``features``.

    A round scans the vectors instead of joining them by feature, so it costs no shuffle.
    """
    chance, every = partial(_chance, seed), vectors.sparkSession.range(n_entities).select(F.col("id").alias("pos"))
    drawn = [r.pos for r in every.orderBy(chance(0), "pos").limit(1).collect()]
    chosen = features_at(vectors, features, drawn)
    near = materialize(nearest_vectors(vectors, features, chosen))
    for number in range(1, rounds + 1):
        cost = near.agg(F.sum("near.dist2")).first()[0]
        if not cost:
            break
        drawn = [r.pos for r in near.where(chance(number) < factor * k * F.col("near.dist2") / cost).select("pos").collect()]
        if drawn:
            chosen |= features_at(vectors, features, drawn)
            near = materialize(nearest_vectors(vectors, features, chosen))
    if len(chosen) < k:
        rest = every.where(~F.col("pos").isin(list(chosen))).orderBy(chance(-1), "pos").limit(k - len(chosen))
        chosen |= features_at(vectors, features, [r.pos for r in rest.collect()])
    weights = {r.centre: r["count"] for r in near.groupBy(F.col("near.centre").alias("centre")).count().collect()}
    return _thin_out(chosen, weights, k, random.Random(seed))
