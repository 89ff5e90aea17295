"""Exact seeded k-means of many entities that scores only those that may change cluster.

Every entity keeps an upper bound on the distance to its own centre and a lower bound on
the distance to any other.  When the centres move, the triangle inequality widens both by
how far they moved; an entity whose bounds still do not meet stays where it is, without
being compared with any centre.  Late passes, in which centres hardly move, then read the
vectors of a few entities instead of all.  The result is that of ``clustering.kmeans``:
entities that are compared are compared exactly.

Centres are kept as member counts per feature, updated from the entities that moved.  The
incidence stays where it is; a pass shuffles the entities' state and the changes of those
counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..session import BROADCAST_ROW_LIMIT, fixed_plans, materialize, materialize_partitioned
from .clustering import Run, draw_seeds, invalid_reason, nearest_candidate

_ROWS_PER_PARTITION = 500_000
# Bounds closer than this count as meeting; far above the rounding of doubles.
_MARGIN = 1e-9


@dataclass
class BoundedResult:
    """``assignments`` (pos, cluster) and, for every pass, ``(pass, moved, compared)``."""

    assignments: DataFrame
    history: list[tuple[int, int, int]] = field(default_factory=list)
    converged: bool = False


def _pick(values: list[float], cluster: str) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col(cluster) + 1)


def _distance(n: int, q: int, new_n: int, new_q: int, both: int) -> float:
    """How far a centre moved, from its members and the sums of squares and products of counts."""
    return math.sqrt(Fraction(q, n * n) + Fraction(new_q, new_n * new_n) - Fraction(2 * both, n * new_n))


def _seed_counts(inc: DataFrame, run: Run, n_entities: int) -> DataFrame:
    """``feature, m0.., s0..``: member counts (none yet) and centres, which are the seeds."""
    drawn = [int(p) for p in run.start or draw_seeds(n_entities, run.k, run.seed)]
    seeds = inc.where(F.col("pos").isin(drawn))
    return seeds.groupBy("feature").agg(
        *[F.lit(0).cast("bigint").alias(f"m{c}") for c in range(run.k)],
        *[F.count(F.when(F.col("pos") == p, 1)).alias(f"s{c}") for c, p in enumerate(drawn)])


def _small(rows: DataFrame, most: int) -> DataFrame:
    """``rows``, hinted for a broadcast if even ``most`` rows, their upper limit, allow one."""
    return F.broadcast(rows) if most <= BROADCAST_ROW_LIMIT else rows


def _compare(inc: DataFrame, state: DataFrame, state_rows: int, centres: DataFrame,
             size: list[int], q: list[int]) -> DataFrame:
    """The next state: entities marked ``open`` go to their nearest centre, the rest stay.

    ``size`` and ``q`` are each centre's members and the sum of its squared counts.
    """
    k = len(size)
    sums = [f"s{c}" for c in range(k)]
    opened = inc.join(_small(state.where("open").select("pos"), state_rows), "pos", "left_semi")
    # The state joins the dot products by union and grouping.  Spark estimates a join's size as
    # the product of its sides, and over many passes that estimate alone would fill the memory.
    rows = state.unionByName(opened.join(centres, "feature").select("pos", *sums), allowMissingColumns=True)
    kept = [F.max(c).alias(c) for c in ("m", "open", "cluster", "upper", "lower")]
    dot = F.array(*[F.coalesce(F.sum(c), F.lit(0)) for c in sums]).alias("dot")
    scored = rows.groupBy("pos").agg(*kept, dot)
    # Figures that change with every pass are held in an array: as plain numbers they would
    # become part of the generated code, which Spark would compile anew for every pass.
    stats = F.array(*[F.struct(F.lit(c).alias("cluster"), F.lit(size[c]).cast("bigint").alias("n"),
                               F.lit(q[c]).cast("bigint").alias("q")) for c in range(k)])

    def candidate(x: Column) -> Column:
        square = x["n"] * x["n"]
        num = square * F.col("m") - 2 * x["n"] * F.element_at("dot", x["cluster"] + 1) + x["q"]
        return F.struct(x["cluster"].alias("cluster"), num.alias("num"), square.alias("den"),
                        (num.cast("double") / square.cast("double")).alias("d"))

    scored = scored.withColumn("cands", F.when(F.col("open"), F.transform(stats, candidate)))
    scored = scored.withColumn("best", nearest_candidate("cands"))
    others = F.array_min(F.transform(F.filter("cands", lambda x: x["cluster"] != F.col("best.cluster")),
                                     lambda x: x["d"]))
    return scored.select(
        "pos", "m", "open", F.col("cluster").alias("prev"),
        F.when(F.col("open"), F.col("best.cluster")).otherwise(F.col("cluster")).alias("cluster"),
        F.when(F.col("open"), F.sqrt("best.d")).otherwise(F.col("upper")).alias("upper"),
        F.when(F.col("open"), F.sqrt(F.coalesce(others, F.lit(math.inf)))).otherwise(F.col("lower")).alias("lower"))


def _moved_counts(inc: DataFrame, state: DataFrame, state_rows: int, counts: DataFrame,
                  members: list[int]) -> DataFrame:
    """``counts`` after the entities that changed cluster, with the earlier centres as ``o0..``.

    A cluster without members keeps its centre.
    """
    k = len(members)
    moved = state.where("prev IS DISTINCT FROM cluster").select("pos", "prev", "cluster")
    change = inc.join(_small(moved, state_rows), "pos").groupBy("feature").agg(
        *[F.sum(F.when(F.col("cluster") == c, 1).when(F.col("prev") == c, -1).otherwise(0)).alias(f"m{c}")
          for c in range(k)])
    both = counts.unionByName(change, allowMissingColumns=True).groupBy("feature").agg(
        *[F.sum(f"m{c}").alias(f"m{c}") for c in range(k)],
        *[F.coalesce(F.max(f"s{c}"), F.lit(0)).cast("bigint").alias(f"o{c}") for c in range(k)])
    return both.select("*", *[F.col(f"m{c}" if members[c] else f"o{c}").alias(f"s{c}") for c in range(k)])


def kmeans_with_bounds(inc: DataFrame, n_entities: int, run: Run) -> BoundedResult:
    """Cluster entities ``0..n_entities-1`` with the 0/1 vectors ``inc`` (pos, feature).

    Centres start, move and stop as in ``clustering.kmeans``, ties included.  An entity
    without features is a zero vector; repeated rows of ``inc`` count once.
    """
    reason = invalid_reason(run, n_entities)
    if reason:
        raise ValueError(reason)
    spark, k = inc.sparkSession, run.k
    slim = materialize(inc.select(F.col("pos").cast("bigint").alias("pos"), "feature").distinct())
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(most, max(spark.sparkContext.defaultParallelism,
                                 math.ceil(slim.count() / _ROWS_PER_PARTITION))))
    inc = materialize_partitioned(slim, parts, "pos")
    result = BoundedResult(None)
    with fixed_plans(spark):
        unknown = F.lit(None).cast("double")
        state = (spark.range(n_entities).withColumnRenamed("id", "pos")
                 .join(inc.groupBy("pos").agg(F.count(F.lit(1)).alias("m")), "pos", "left")
                 .select("pos", F.coalesce("m", F.lit(0)).alias("m"), F.lit(True).alias("open"),
                         F.lit(None).cast("int").alias("cluster"), unknown.alias("upper"), unknown.alias("lower")))
        counts = materialize(_seed_counts(inc, run, n_entities))
        n_features, *q = counts.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(f"s{c}"), F.lit(0)) for c in range(k)]).first()
        size = [1] * k
        for number in range(1, run.max_iter + 1):
            centres = _small(counts.select("feature", *[f"s{c}" for c in range(k)]), n_features)
            seen = Observation(f"bounded_pass_{number}")
            state = materialize(_compare(inc, state, n_entities, centres, size, q).observe(
                seen, F.count_if(F.expr("prev IS DISTINCT FROM cluster")).alias("moved"),
                F.count_if("open").alias("compared"),
                *[F.count_if(F.col("cluster") == c).alias(f"n{c}") for c in range(k)]))
            found = seen.get
            result.history.append((number, found["moved"], found["compared"]))
            if not found["moved"]:
                result.converged = number > 1
                break
            if number == run.max_iter:
                break
            members = [found[f"n{c}"] for c in range(k)]
            new_size = [n or old for n, old in zip(members, size)]
            seen = Observation(f"bounded_centres_{number}")
            counts = materialize(_moved_counts(inc, state, n_entities, counts, members).observe(
                seen, F.count(F.lit(1)).alias("features"),
                *[F.sum(F.col(f"s{c}") * F.col(f"s{c}")).alias(f"q{c}") for c in range(k)],
                *[F.sum(F.col(f"s{c}") * F.col(f"o{c}")).alias(f"both{c}") for c in range(k)]))
            counts = counts.drop(*[f"o{c}" for c in range(k)])
            found = seen.get
            new_q = [found[f"q{c}"] or 0 for c in range(k)]
            step = [_distance(size[c], q[c], new_size[c], new_q[c], found[f"both{c}"] or 0) for c in range(k)]
            n_features, size, q = found["features"], new_size, new_q
            others = [max((s for i, s in enumerate(step) if i != c), default=0.0) for c in range(k)]
            upper, lower = F.col("upper") + _pick(step, "cluster"), F.col("lower") - _pick(others, "cluster")
            state = state.select("pos", "m", "cluster", upper.alias("upper"), lower.alias("lower"),
                                 (upper * (1 + _MARGIN) + _MARGIN >= lower).alias("open"))
    result.assignments = state.select("pos", "cluster")
    return result
