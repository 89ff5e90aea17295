"""Seeded, exact Lloyd k-means over sparse 0/1 vectors, as Spark jobs.

Entities are identified by a dense position ``pos`` (0..E-1), the order in which
seeds are drawn; their vectors are the long incidence table ``(pos, feature)``.

Exactness.  A centre is the mean of a set of member vectors, kept as integer
counts: ``n`` members, ``s_f`` of which hold feature ``f``.  For an entity with
``m`` features whose features add up to ``dot = sum s_f`` in that centre,

    dist2 = (n^2 * m - 2 * n * dot + q) / n^2,    q = sum over f of s_f^2,

an exact rational.  The nearest centre is chosen by comparing these fractions by
cross-multiplication in DECIMAL(38,0), so ties go to the lowest cluster whatever
the partitioning, and doubles appear only in the reported distances.

State per pass.  A centre is *defined* by its members: the seeds at first, then
the entities assigned to it.  A cluster that loses all its members keeps its
previous definition (a *ghost*), so the whole state is the assignment table
plus a small ghost table, both checkpointed in the shared checkpoint folder.

Several runs (different k or seeds) advance in lockstep: every table carries a
``run`` column, a run that stops is set aside with its final state, and the
number of Spark jobs per pass does not grow with the number of runs.

Plan shape.  With few entities (territories), all a pass needs are the features that
each two of them share: ``dot`` is the sum of an entity's overlaps with the members of a
centre, and ``q`` that of the members' own dot products.  The overlaps are counted once,
and passes don't read the incidence again, however many features there are.  With many
entities and few features (taxa), vectors are packed as bits and each pass is one scan
(``packed_clustering.py``).  With many of both, the incidence is partitioned by entity, or
by feature if the assignment table is small enough to broadcast.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import BROADCAST_ROW_LIMIT, materialize, materialize_partitioned
from .cooccurrence import shared_counts
from .packed_clustering import Centres, assigned, pack_vectors, pass_over

DEFAULT_MAX_ITER = 100
_ROWS_PER_PARTITION = 100_000
# With more features than this, vectors are not packed.
_PACKED_FEATURES = 4096

_DEFS_SCHEMA = T.StructType([
    T.StructField("run", T.IntegerType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("pos", T.LongType()),
])


@dataclass(frozen=True)
class Run:
    """One k-means parameter set; ``start`` names the initial centres instead of drawing them."""

    run_id: int
    k: int
    seed: int
    max_iter: int = DEFAULT_MAX_ITER
    start: tuple[int, ...] | None = None


def draw_seeds(n_entities: int, k: int, seed: int) -> list[int]:
    """Positions of the k initial centres, as Python's ``random.Random(seed).sample`` draws them.

    Drawing positions from ``range(E)`` is the same draw as sampling the entity
    list itself.  Requires ``1 <= k <= E``.
    """
    if not 1 <= k <= n_entities:
        raise ValueError(f"k must be between 1 and {n_entities}, got {k}")
    return random.Random(seed).sample(range(n_entities), k)


def invalid_reason(run: Run, n_entities: int) -> str | None:
    """Why a run cannot be carried out, or None when it can."""
    if run.k < 1:
        return "k below 1"
    if run.k > n_entities:
        return f"k above the number of entities ({n_entities})"
    if run.max_iter is not None and run.max_iter < 1:
        return "max_iter below 1"
    return None


@dataclass
class RunSummary:
    run_id: int
    k: int
    seed: int
    max_iter: int
    passes: int = 0
    converged: bool = False
    cost: float = 0.0
    clusters: int = 0
    history: list[tuple[int, int, float]] = field(default_factory=list)  # (pass, moved, cost)


@dataclass
class KMeansResult:
    """Final state of one or more runs.

    ``assignments``: ``run, pos, cluster, dist2`` (distance to the final centre).
    ``centroids``: ``run, cluster, feature, with, size, coord`` for non-empty clusters.
    ``summaries``: per run, in input order.
    """

    assignments: DataFrame
    centroids: DataFrame
    summaries: list[RunSummary]

    def run_index(self, run_id: int) -> int:
        for i, s in enumerate(self.summaries):
            if s.run_id == run_id:
                return i
        raise KeyError(run_id)


def nearest_candidate(col: str) -> F.Column:
    """The candidate with the least ``num/den``, ties to the lowest cluster, exactly.

    Distances whose doubles differ by more than a relative 1e-12 are ordered by
    the doubles, which are within a few ulps of the exact values; closer pairs
    are ordered exactly by cross-multiplying numerators and denominators in
    DECIMAL(38,0).  Candidates come in cluster order, so keeping the accumulator on
    equality keeps the lowest cluster.
    """
    exact = ("IF(CAST(x.num AS DECIMAL(38,0)) * CAST(acc.den AS DECIMAL(38,0)) < "
             "CAST(acc.num AS DECIMAL(38,0)) * CAST(x.den AS DECIMAL(38,0)), x, acc)")
    return F.expr(
        f"aggregate({col}, {col}[0], (acc, x) -> "
        "IF(abs(x.d - acc.d) > 1e-12 * greatest(abs(acc.d), 1.0), "
        f"IF(x.d < acc.d, x, acc), {exact}))")


def few_entities(n_entities: int) -> bool:
    """Whether a table of all pairs of entities is small enough to broadcast."""
    return n_entities ** 2 <= BROADCAST_ROW_LIMIT


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for a table of ``rows`` rows: about 100k rows each, at least
    the cluster's parallelism, at most the session's shuffle partitions."""
    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    floor = spark.sparkContext.defaultParallelism
    return max(1, min(cap, max(floor, math.ceil(rows / _ROWS_PER_PARTITION))))


class _Engine:
    def __init__(self, inc: DataFrame, n_entities: int, runs: list[Run]):
        self.spark: SparkSession = inc.sparkSession
        self.E = n_entities
        self.runs = runs
        self.R = len(runs)
        self.small_entities = n_entities * max(self.R, 1) <= BROADCAST_ROW_LIMIT
        key = "feature" if self.small_entities else "pos"
        slim = inc.select(F.col("pos").cast("bigint").alias("pos"), "feature").distinct()
        self.parts = self._partitions(n_entities * max(self.R, 1))
        if few_entities(n_entities):
            # Passes need no more than the overlaps; the incidence is read again only for the centres.
            self.inc = slim
            self.shared = materialize(shared_counts(inc, "feature", "pos", n_entities).coalesce(1))
            sizes = self.shared.where("pos = other").select("pos", F.col("s").alias("m"))
        else:
            self.inc = materialize_partitioned(slim, self._partitions(inc.count()), key)
            self.shared = None
            sizes = self.inc.groupBy("pos").agg(F.count(F.lit(1)).alias("m"))
        ent = self.spark.range(n_entities).withColumnRenamed("id", "pos")
        self.ent = materialize(ent.join(sizes, "pos", "left").select(
            "pos", F.coalesce("m", F.lit(0)).cast("bigint").alias("m")))
        if not self.small_entities:
            n_feat = self.inc.select("feature").distinct().count()
            self.broadcast_counts = sum(r.k for r in runs) * n_feat <= BROADCAST_ROW_LIMIT
        else:
            self.broadcast_counts = False

    def _partitions(self, rows: int) -> int:
        return partitions_for(self.spark, rows)

    # -- centre statistics ------------------------------------------------------
    def counts(self, defs: DataFrame) -> DataFrame:
        """``run, cluster, feature, s``: members of each centre holding each feature."""
        d = F.broadcast(defs) if self.small_entities else defs
        return (self.inc.join(d, "pos")
                .groupBy("run", "cluster", "feature").agg(F.count(F.lit(1)).alias("s")))

    # -- one assignment step ---------------------------------------------------
    def scored(self, defs: DataFrame, active: list[int], prev: DataFrame | None) -> DataFrame:
        """Distances of every entity to every centre of the ``active`` runs.

        Returns ``run, pos, prev, cands`` where ``cands`` holds, in cluster order,
        ``struct(cluster, num, den, d)`` with ``d = num / den`` the squared distance.

        The per-cluster dot products are k conditional sums in a single
        aggregation keyed by ``(run, pos)``.  Entities with no features and the
        previous assignment enter that aggregation through a union, so neither
        needs a join; the centre statistics are one broadcast row per run.
        """
        defs = defs.where(F.col("run").isin(active))
        if self.shared is None:
            counts = self.counts(defs)
            if self.broadcast_counts:
                counts = F.broadcast(counts)
            dots = self.inc.join(counts, "feature").select("run", "pos", "cluster", "s")
            squares = counts.select("run", "cluster", (F.col("s") * F.col("s")).alias("s2"))
        else:
            members = F.broadcast(defs)
            dots = self.shared.join(members.withColumnRenamed("pos", "other"), "other").select("run", "pos", "cluster", "s")
            squares = dots.join(members, ["run", "cluster", "pos"]).select("run", "cluster", F.col("s").alias("s2"))
        k_max = max(self.runs[r].k for r in active)
        # n (members) and q (sum of squared counts) of every centre: one aggregation
        # keyed by run over the definition rows and what adds up to q together.
        one = F.lit(1).cast("bigint")
        parts = (defs.select("run", "cluster", one.alias("n1"), F.lit(None).cast("bigint").alias("s2"))
                 .unionByName(squares.select("run", "cluster", F.lit(None).cast("bigint").alias("n1"), "s2")))
        totals = parts.groupBy("run").agg(
            *[F.sum(F.when(F.col("cluster") == c, F.col("n1"))).alias(f"_n{c}") for c in range(k_max)],
            *[F.sum(F.when(F.col("cluster") == c, F.col("s2"))).alias(f"_q{c}") for c in range(k_max)])
        ks = F.array(*[F.lit(self.runs[r].k if r in active else 0) for r in range(self.R)])
        st = F.slice(F.array(*[F.struct(F.lit(c).cast("int").alias("cluster"),
                                        F.col(f"_n{c}").alias("n"),
                                        F.coalesce(F.col(f"_q{c}"), F.lit(0)).cast("bigint").alias("q"))
                               for c in range(k_max)]),
                     1, F.element_at(ks, F.col("run") + 1))
        per_run = F.broadcast(totals.select("run", st.alias("st")))

        none_i, none_l = F.lit(None).cast("int"), F.lit(None).cast("bigint")
        dot_rows = dots.select(
            "run", "pos", "cluster", "s", none_l.alias("m"), none_i.alias("prev"))
        runs = F.explode(F.array(*[F.lit(r).cast("int") for r in active]))
        ent_rows = self.ent.select(runs.alias("run"), "pos", none_i.alias("cluster"),
                                   none_l.alias("s"), "m", none_i.alias("prev"))
        rows = dot_rows.unionByName(ent_rows)
        if prev is not None:
            rows = rows.unionByName(prev.where(F.col("run").isin(active)).select(
                "run", "pos", none_i.alias("cluster"), none_l.alias("s"), none_l.alias("m"),
                F.col("cluster").alias("prev")))
        sums = [F.sum(F.when(F.col("cluster") == c, F.col("s"))).alias(f"_d{c}") for c in range(k_max)]
        agg = rows.groupBy("run", "pos").agg(F.max("m").alias("m"), F.max("prev").alias("prev"), *sums)
        # Keep the scoring stage parallel: adaptive execution would merge this small
        # shuffle into a single task, but a repartition by number is left as asked.
        agg = agg.repartition(self.parts, "run", "pos")
        dots = F.array(*[F.coalesce(F.col(f"_d{c}"), F.lit(0)).cast("bigint") for c in range(k_max)])
        joined = agg.join(per_run, "run").select("run", "pos", "prev", "m", dots.alias("dots"), "st")

        def cand(x):
            nn = x["n"] * x["n"]
            num = nn * F.col("m") - 2 * x["n"] * F.element_at("dots", x["cluster"] + 1) + x["q"]
            return F.struct(x["cluster"].alias("cluster"), num.alias("num"), nn.alias("den"),
                            (num.cast("double") / nn.cast("double")).alias("d"))

        return joined.select("run", "pos", "prev", F.transform("st", cand).alias("cands"))

    def assign(self, defs: DataFrame, active: list[int], prev: DataFrame | None = None) -> DataFrame:
        """Nearest centre of every entity for the ``active`` runs.

        Columns: ``run, pos, cluster, num, den, d, prev``.
        """
        best = self.scored(defs, active, prev).select("run", "pos", "prev",
                                                      nearest_candidate("cands").alias("b"))
        return best.select("run", "pos", F.col("b.cluster").alias("cluster"),
                           F.col("b.num").alias("num"), F.col("b.den").alias("den"),
                           F.col("b.d").alias("d"), "prev")

    # -- the loop ----------------------------------------------------------------
    def seeds(self) -> DataFrame:
        rows = []
        for r, run in enumerate(self.runs):
            for c, p in enumerate(run.start or draw_seeds(self.E, run.k, run.seed)):
                rows.append((r, c, int(p)))
        return self.spark.createDataFrame(rows, _DEFS_SCHEMA)

    def run(self) -> KMeansResult:
        summaries = [RunSummary(r.run_id, r.k, r.seed, r.max_iter) for r in self.runs]
        defs = self.seeds()
        assign = None
        active = list(range(self.R))
        # Runs that stopped keep their final assignment and centre definitions
        # here, so the tables of later passes hold active runs only and keep a
        # fixed number of partitions.
        done_assign: list[DataFrame] = []
        done_defs: list[DataFrame] = []
        p = 0
        while active:
            p += 1
            fresh = self.assign(defs, active, assign)
            # Members, moved entities and cost per run and cluster are observed while
            # the checkpoint is written, so a pass needs no second query.
            moved = F.when(F.col("prev").isNull() | (F.col("prev") != F.col("cluster")), 1).otherwise(0)
            metrics = []
            for r in active:
                in_run = F.col("run") == r
                metrics.append(F.sum(F.when(in_run, moved)).alias(f"moved_{r}"))
                metrics.append(F.sum(F.when(in_run, F.col("d"))).alias(f"cost_{r}"))
                metrics += [F.count(F.when(in_run & (F.col("cluster") == c), 1)).alias(f"n_{r}_{c}")
                            for c in range(self.runs[r].k)]
            observed = Observation(f"kmeans_pass_{p}")
            assign = materialize(fresh.observe(observed, *metrics))
            values = observed.get
            members = {(r, c): values[f"n_{r}_{c}"] for r in active for c in range(self.runs[r].k)
                       if values[f"n_{r}_{c}"]}
            moved_by_run = {r: int(values[f"moved_{r}"] or 0) for r in active}
            cost_by_run = {r: float(values[f"cost_{r}"] or 0.0) for r in active}
            # Clusters left empty keep their previous definition (members or ghost).
            empty = [(r, c) for r in active for c in range(self.runs[r].k)
                     if (r, c) not in members]
            if empty:
                keys = F.broadcast(self.spark.createDataFrame(empty, "run int, cluster int"))
                ghosts = materialize(defs.join(keys, ["run", "cluster"], "left_semi")
                                     .coalesce(self.parts))
            else:
                ghosts = self.spark.createDataFrame([], _DEFS_SCHEMA)
            defs = assign.select("run", "cluster", "pos").unionByName(ghosts)

            still, stopped = [], []
            for r in active:
                s = summaries[r]
                s.passes = p
                s.history.append((p, moved_by_run[r], cost_by_run[r]))
                if p > 1 and moved_by_run[r] == 0:
                    s.converged = True
                    stopped.append(r)
                elif p < self.runs[r].max_iter:
                    still.append(r)
                else:
                    stopped.append(r)
            if stopped:
                done_assign.append(assign.where(F.col("run").isin(stopped)))
                done_defs.append(defs.where(F.col("run").isin(stopped)))
            if still and stopped:
                assign = assign.where(F.col("run").isin(still))
                defs = defs.where(F.col("run").isin(still))
            active = still

        final_assign, final_defs = done_assign[0], done_defs[0]
        for a, d in zip(done_assign[1:], done_defs[1:]):
            final_assign, final_defs = final_assign.unionByName(a), final_defs.unionByName(d)
        return self.finish(final_assign, final_defs, summaries)

    def finish(self, assign: DataFrame, defs: DataFrame, summaries: list[RunSummary]) -> KMeansResult:
        """Distances to the final centres (the means of the final members) and the centres."""
        defs = materialize(defs)
        every = list(range(self.R))
        own = self.scored(defs, every, assign.select("run", "pos", "cluster")).select(
            "run", "pos", F.col("prev").alias("cluster"),
            F.element_at("cands", F.col("prev") + 1)["d"].alias("dist2"))
        assignments = materialize(own)
        totals = assignments.groupBy("run").agg(
            F.sum("dist2").alias("cost"), F.countDistinct("cluster").alias("clusters")).collect()
        for row in totals:
            summaries[row["run"]].cost = float(row["cost"])
            summaries[row["run"]].clusters = int(row["clusters"])
        counts = self.counts(defs)
        n = defs.groupBy("run", "cluster").agg(F.count(F.lit(1)).alias("n"))
        live = assign.select("run", "cluster").distinct()
        centroids = (counts.join(live, ["run", "cluster"], "left_semi").join(F.broadcast(n), ["run", "cluster"])
                     .select("run", "cluster", "feature", F.col("s").alias("with"),
                             F.col("n").alias("size"),
                             (F.col("s").cast("double") / F.col("n").cast("double")).alias("coord")))
        return KMeansResult(assignments, centroids, summaries)


def _few_features(inc: DataFrame, n_entities: int, k: int) -> list | None:
    """The features of ``inc`` if vectors over them can be packed, else None."""
    found = [r[0] for r in inc.where("feature IS NOT NULL").select("feature").distinct().limit(_PACKED_FEATURES + 1).collect()]
    fits = (len(found) <= _PACKED_FEATURES and k * len(found) <= BROADCAST_ROW_LIMIT
            and (len(found) + 1) * n_entities ** 2 < 2 ** 61)
    return sorted(found) if fits else None


def packed_vectors(inc: DataFrame, n_entities: int, k: int) -> tuple[DataFrame, list] | None:
    """The vectors as bits and the features, for runs with ``k`` clusters in all, or None if that doesn't suit them."""
    features = None if few_entities(n_entities) else _few_features(inc, n_entities, k)
    if features is None:
        return None
    return pack_vectors(inc, n_entities, features, partitions_for(inc.sparkSession, n_entities)), features


def _kmeans_packed(inc: DataFrame, n_entities: int, runs: list[Run], vectors: DataFrame, features: list) -> KMeansResult:
    """:func:`kmeans` by scans of packed vectors; all runs still active share a scan."""
    spark, width = inc.sparkSession, len(features)
    drawn = [list(run.start or draw_seeds(n_entities, run.k, run.seed)) for run in runs]
    held: dict[int, set] = {int(p): set() for seeds in drawn for p in seeds}
    for row in inc.where(F.col("pos").isin(list(held))).select("pos", "feature").distinct().collect():
        held[row["pos"]].add(row["feature"])
    now = {r: Centres(np.ones(len(seeds), np.int64), np.array([[f in held[int(p)] for f in features] for p in seeds], np.int64))
           for r, seeds in enumerate(drawn)}
    summaries = [RunSummary(r.run_id, r.k, r.seed, r.max_iter) for r in runs]
    before: dict[int, Centres] = {}
    used, final = {}, {}
    sizes = {}
    while now:
        for r, (found, moved) in pass_over(vectors, width, now, before).items():
            old, summary = now[r], summaries[r]
            summary.passes += 1
            # What the members add up to gives the sum of their distances to the old centre.
            cost = found.s.sum(axis=1) - 2 * (found.s * (old.s / old.n[:, None])).sum(axis=1) + found.n * (old.q / old.n.astype(float) ** 2)
            summary.history.append((summary.passes, moved, float(cost.sum())))
            # A cluster without members keeps its centre.
            empty = found.n == 0
            new = Centres(np.where(empty, old.n, found.n), np.where(empty[:, None], old.s, found.s))
            summary.converged = summary.passes > 1 and moved == 0
            if summary.converged or summary.passes >= runs[r].max_iter:
                used[r], final[r], sizes[r] = old, new, found.n
                summary.clusters = int((~empty).sum())
                summary.cost = float((new.s.sum(axis=1) - new.q / new.n)[~empty].sum())
                del now[r]
                before.pop(r, None)
            else:
                before[r], now[r] = old, new
    rows = [(r, c, features[f], int(final[r].s[c, f]), int(final[r].n[c]), float(final[r].s[c, f] / final[r].n[c]))
            for r in final for c, f in zip(*map(np.ndarray.tolist, np.nonzero(final[r].s))) if sizes[r][c]]
    schema = T.StructType([T.StructField("run", T.IntegerType()), T.StructField("cluster", T.IntegerType()),
                           T.StructField("feature", inc.schema["feature"].dataType), T.StructField("with", T.LongType()),
                           T.StructField("size", T.LongType()), T.StructField("coord", T.DoubleType())])
    return KMeansResult(assigned(vectors, width, used, final), spark.createDataFrame(rows, schema), summaries)


def kmeans(inc: DataFrame, n_entities: int, runs: list[Run], packed: tuple[DataFrame, list] | None = None) -> KMeansResult:
    """Run seeded Lloyd k-means for every run in ``runs`` over ``inc`` (``pos, feature``).

    Each pass assigns every entity to its nearest centre (ties to the lowest
    cluster, i.e. the earliest draw) and then moves each centre to the exact mean
    of its members; an empty cluster keeps its centre.  A run stops after a pass
    that changes no assignment, or after ``max_iter`` passes.  Runs must be valid
    (see ``invalid_reason``).  What :func:`packed_vectors` gave for ``inc`` may be passed on.
    """
    for r in runs:
        reason = invalid_reason(r, n_entities)
        if reason:
            raise ValueError(f"run {r.run_id}: {reason}")
    packed = packed or packed_vectors(inc, n_entities, sum(r.k for r in runs))
    if packed:
        return _kmeans_packed(inc, n_entities, runs, *packed)
    return _Engine(inc, n_entities, runs).run()


def nearest_centres(inc: DataFrame, n_entities: int, centre_defs: DataFrame) -> DataFrame:
    """Assign every entity once to the nearest of the given centres.

    ``centre_defs`` lists ``cluster, pos``: the members whose mean is each centre
    (a seed is a centre of one member).  Returns ``pos, cluster, dist2`` with dist2
    a double, exact when every centre has one member.
    """
    max_cluster = centre_defs.agg(F.max("cluster")).first()[0]
    k = 0 if max_cluster is None else int(max_cluster) + 1
    eng = _Engine(inc, n_entities, [Run(0, k, 0, 1)])
    defs = centre_defs.select(F.lit(0).cast("int").alias("run"),
                              F.col("cluster").cast("int").alias("cluster"),
                              F.col("pos").cast("bigint").alias("pos"))
    out = eng.assign(defs, [0])
    return out.select("pos", "cluster", F.col("d").alias("dist2"))
