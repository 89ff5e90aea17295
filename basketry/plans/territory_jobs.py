"""Territory vectors and clustering jobs over the checklist baskets.

Each territory code is a 0/1 vector over the distinct basket names: a coordinate
is 1 when some line of that name lists the code exactly.  Distances are squared
Euclidean distances of those vectors, i.e. sizes of symmetric differences.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering as K
from ..operators.numbering import dense_index
from ..operators.ranking import top_n_per_group
from ..operators.sketches import bin_minhash, sketch_similarity
from ..operators.vectors import (both_directions, entity_sizes, incidence, membership,
                                 domain_pairs, pair_overlaps, squared_distances)
from ..session import fresh_output, materialize, output_root, table_path
from ..sinks import build_once, table_version
from ..sources.checklists import read_baskets
from ..sources.tables import read_table
from ..sources.territories import small_domain

_LOG = logging.getLogger(__name__)

SEED = 123
K_FINAL = 10
MAX_ITER = 100


def territory_vectors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """The incidence ``code, pos, feature``, the domain and its size.

    The incidence is published once for each state of the tables, and all jobs over
    territory vectors read it from there.
    """
    dom, n = small_domain(spark, tables_dir)
    version = table_version(spark, *[table_path(tables_dir, t) for t in ("basket_lines", "territories")])
    inc = build_once(spark, f"{output_root(spark).rstrip('/')}/territory_vectors", version,
                     lambda: incidence(read_baskets(spark, tables_dir), dom))
    return inc, dom, n


def entity_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every territory's vector as a long table of its ones, with the vector's size."""
    inc, _, _ = territory_vectors(spark, tables_dir)
    sizes = inc.groupBy("code").agg(F.count(F.lit(1)).alias("size"))
    return inc.join(F.broadcast(sizes), "code").select("code", "feature", "size")


def entity_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of basket names per territory, zero vectors included."""
    inc, dom, _ = territory_vectors(spark, tables_dir)
    return entity_sizes(inc, dom).withColumn("zero", F.col("size") == 0)


def overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    inc, dom, n = territory_vectors(spark, tables_dir)
    return pair_overlaps(inc, dom, n)


def squared_distance_all_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared distance and overlap for every pair of territories (pos_a < pos_b)."""
    return squared_distances(overlaps(spark, tables_dir)).select(
        "code_a", "code_b", "overlap", "dist2")


def region_jaccard_all_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Jaccard similarity of the name sets of every pair of territories."""
    pairs = overlaps(spark, tables_dir)
    either = F.col("size_a") + F.col("size_b") - F.col("overlap")
    return pairs.select(
        "code_a", "code_b", F.col("overlap").alias("shared"), either.cast("bigint").alias("either"),
        F.when(either > 0, F.col("overlap").cast("double") / either.cast("double")).alias("jaccard"))


def nearest_territory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each territory the other territory at least squared distance (ties: lowest pos)."""
    pairs = squared_distances(overlaps(spark, tables_dir))
    both = both_directions(pairs, ["dist2"])
    best = both.groupBy("pos", "code").agg(
        F.min(F.struct("dist2", "other_pos", "other")).alias("b"))
    return best.select("code", F.col("b.other").alias("nearest"), F.col("b.dist2").alias("dist2"))


def membership_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every membership probe from the territory vectors built once."""
    inc, dom, _ = territory_vectors(spark, tables_dir)
    probes = read_table(spark, tables_dir, "probes").where(F.col("kind") == "member")
    asked = probes.select("probe_id", "taxon_name", "code_a",
                          F.col("taxon_name").alias("feature"), F.col("code_a").alias("code"))
    return membership(asked, inc, dom).select("probe_id", "taxon_name", "code_a", "present")


def distance_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every distance probe from the all-pairs distance table of the domain.

    Probes are looked up in the (small, domain-sized) pair table, so a probe on a
    territory with very many names costs no more than any other.
    """
    inc, dom, n = territory_vectors(spark, tables_dir)
    pairs = squared_distances(pair_overlaps(inc, dom, n))
    both = both_directions(pairs, ["dist2"]).select(
        F.col("code").alias("_a"), F.col("other").alias("_b"), "dist2")
    probes = read_table(spark, tables_dir, "probes").where(F.col("kind") == "distance")
    known = dom.select(F.col("code").alias("_k"))
    out = (probes.join(F.broadcast(both), (F.col("code_a") == F.col("_a"))
                       & (F.col("code_b") == F.col("_b")), "left")
           .join(known.alias("ka"), F.col("code_a") == F.col("ka._k"), "left")
           .join(known.alias("kb"), F.col("code_b") == F.col("kb._k"), "left"))
    valid = F.col("ka._k").isNotNull() & F.col("kb._k").isNotNull()
    dist = (F.when(~valid, F.lit(None).cast("bigint"))
            .when(F.col("code_a") == F.col("code_b"), F.lit(0).cast("bigint"))
            .otherwise(F.col("dist2")))
    return out.select("probe_id", "code_a", "code_b", dist.alias("dist2"))


def minhash_similar_regions_job(spark: SparkSession, tables_dir: str,
                                threshold: float = 0.5, bins: int = 1024) -> DataFrame:
    """Pairs of territories with estimated Jaccard similarity at least ``threshold``.

    Each territory's name set is summarised by a one-permutation MinHash sketch of
    ``bins`` minima; pairs are compared on sketches only, never on full sets.
    """
    inc, dom, n = territory_vectors(spark, tables_dir)
    sketches = bin_minhash(inc.select(F.col("code").alias("entity"), "feature"), bins)
    est = sketch_similarity(sketches, dom.select(F.col("code").alias("entity")))
    return est.where(F.col("jaccard_est") >= threshold).select(
        F.col("a").alias("code_a"), F.col("b").alias("code_b"), "jaccard_est")


# --------------------------------------------------------------------- clustering


def _codes(dom: DataFrame) -> DataFrame:
    return dom.select("pos", "code")


def seed_centroids_job(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 124) -> DataFrame:
    """The k territories drawn as initial centres, in draw order."""
    dom, n = small_domain(spark, tables_dir)
    positions = K.draw_seeds(n, k, seed)
    drawn = spark.createDataFrame([(i, int(p)) for i, p in enumerate(positions)],
                                  "cluster int, pos bigint")
    return drawn.join(_codes(dom), "pos").select("cluster", "pos", "code")


def nearest_centroid_job(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Every territory assigned once to the nearest of k drawn seed territories."""
    inc, dom, n = territory_vectors(spark, tables_dir)
    seeds = spark.createDataFrame(
        [(i, int(p)) for i, p in enumerate(K.draw_seeds(n, k, seed))], "cluster int, pos bigint")
    out = K.nearest_centres(inc.select("pos", "feature"), n, seeds)
    return out.join(_codes(dom), "pos").select(
        "code", "cluster", F.col("dist2").cast("bigint").alias("dist2"))


def first_assignment_job(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 123) -> DataFrame:
    """Each seed territory with the territories nearest to it, sorted by code."""
    inc, dom, n = territory_vectors(spark, tables_dir)
    positions = K.draw_seeds(n, k, seed)
    seeds = spark.createDataFrame([(i, int(p)) for i, p in enumerate(positions)],
                                  "cluster int, pos bigint")
    out = K.nearest_centres(inc.select("pos", "feature"), n, seeds)
    classes = out.join(_codes(dom), "pos").groupBy("cluster").agg(
        F.array_sort(F.collect_list("code")).alias("members"))
    seed_codes = seeds.join(_codes(dom), "pos").select("cluster", F.col("code").alias("seed_code"))
    return classes.join(seed_codes, "cluster").select("seed_code", "members")


def territory_kmeans(spark: SparkSession, tables_dir: str, runs: list[K.Run]):
    """Run k-means over the territory vectors; returns the result and the domain."""
    inc, dom, n = territory_vectors(spark, tables_dir)
    return K.kmeans(inc.select("pos", "feature"), n, runs), dom, n


def _final_run(spark: SparkSession, tables_dir: str, max_iter: int = MAX_ITER):
    return territory_kmeans(spark, tables_dir, [K.Run(0, K_FINAL, SEED, max_iter)])


def update_centroids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres after one assignment to k=3 seeds (seed 123), as long non-zero coordinates."""
    res, _, _ = territory_kmeans(spark, tables_dir, [K.Run(0, 3, 123, 1)])
    return res.centroids.select("cluster", "feature", "with", "size", "coord")


def kmeans_assignments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final cluster of every territory and its squared distance to its centre."""
    res, dom, _ = _final_run(spark, tables_dir)
    return res.assignments.join(_codes(dom), "pos").select("code", "cluster", "dist2")


def kmeans_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes, convergence, cost and non-empty clusters of the seeded run."""
    res, _, _ = _final_run(spark, tables_dir)
    s = res.summaries[0]
    return spark.createDataFrame(
        [(s.k, s.seed, s.passes, s.converged, s.cost, s.clusters)],
        "k int, seed bigint, passes int, converged boolean, cost double, clusters int")


def kmeans_pass_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities moved and cost at every pass of the seeded run."""
    res, _, _ = _final_run(spark, tables_dir)
    return spark.createDataFrame(res.summaries[0].history, "pass int, moved bigint, cost double")


def kmeans_centroids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final centres as a long table of non-zero coordinates."""
    res, _, _ = _final_run(spark, tables_dir)
    return res.centroids.select("cluster", "feature", "with", "size", "coord")


def classes(assignments: DataFrame, dom: DataFrame, by: list[str]) -> DataFrame:
    """Group final assignments into sorted member lists: ``*by, members, size``."""
    return (assignments.join(_codes(dom), "pos")
            .groupBy(*by, "cluster")
            .agg(F.array_sort(F.collect_list("code")).alias("members"),
                 F.count(F.lit(1)).alias("size")))


def kmeans_classes_job(spark: SparkSession, tables_dir: str, k: int = K_FINAL, seed: int = SEED,
                       max_iter: int = MAX_ITER) -> DataFrame:
    """Final classes of k-means with ``k`` clusters drawn by ``seed``: sorted members and size."""
    res, dom, _ = territory_kmeans(spark, tables_dir, [K.Run(0, k, seed, max_iter)])
    return classes(res.assignments, dom, []).select("members", "size")


def cluster_runs(spark: SparkSession, tables_dir: str) -> list[K.Run]:
    """The k-means parameter sets of the run table (a small dimension table)."""
    rows = read_table(spark, tables_dir, "cluster_runs").orderBy("run_id").collect()
    return [K.Run(int(r["run_id"]), int(r["k"]), int(r["seed"]),
                  K.DEFAULT_MAX_ITER if r["max_iter"] is None else int(r["max_iter"]))
            for r in rows]


def kmeans_runs_job(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Run every parameter set of the run table together; classes per valid run.

    Invalid runs (k outside 1..E, or a pass limit below 1) give no rows; each is
    reported with its run id and reason in a table written to ``report_dir`` (a
    fresh output folder by default) and in the log.
    """
    runs = cluster_runs(spark, tables_dir)
    dom, n = small_domain(spark, tables_dir)
    valid = [r for r in runs if K.invalid_reason(r, n) is None]
    bad = invalid_runs(runs, n)
    spark.createDataFrame(bad, "run_id bigint, reason string").write.mode("overwrite").parquet(
        report_dir or fresh_output(spark, "kmeans_runs_invalid"))
    for run_id, reason in bad:
        _LOG.warning("k-means run %s skipped: %s", run_id, reason)
    if not valid:
        return spark.createDataFrame([], "run_id bigint, members array<string>, size bigint")
    res, dom, _ = territory_kmeans(spark, tables_dir, valid)
    ids = spark.createDataFrame([(i, r.run_id) for i, r in enumerate(valid)], "run int, run_id bigint")
    return classes(res.assignments, dom, ["run"]).join(F.broadcast(ids), "run").select(
        "run_id", "members", "size")


def invalid_runs(runs: list[K.Run], n_entities: int) -> list[tuple[int, str]]:
    """``(run_id, reason)`` of the runs that cannot be carried out."""
    return [(r.run_id, K.invalid_reason(r, n_entities)) for r in runs
            if K.invalid_reason(r, n_entities) is not None]


def kmeans_elbow_job(spark: SparkSession, tables_dir: str, k_min: int = 2, k_max: int = 12) -> DataFrame:
    """Final cost, passes and non-empty clusters for each k in ``k_min..k_max`` (seed 123)."""
    runs = [K.Run(k, k, SEED, MAX_ITER) for k in range(k_min, k_max + 1)]
    res, _, _ = territory_kmeans(spark, tables_dir, runs)
    return spark.createDataFrame([(s.k, s.cost, s.passes, s.clusters) for s in res.summaries],
                                 "k int, cost double, passes int, clusters int")


def cluster_profiles_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` names most widely shared within each final cluster."""
    res, _, _ = _final_run(spark, tables_dir)
    ranked = top_n_per_group(res.centroids, ["cluster"], n,
                             [F.col("coord").desc(), F.col("feature").asc()])
    return ranked.select("cluster", "rank", "feature", F.col("coord").alias("share"))


def cluster_silhouette_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of every territory in the final clustering (Euclidean distances)."""
    inc, dom, n = territory_vectors(spark, tables_dir)
    res = K.kmeans(inc.select("pos", "feature"), n, [K.Run(0, K_FINAL, SEED, MAX_ITER)])
    own = F.broadcast(res.assignments.select("pos", "cluster"))
    pairs = both_directions(squared_distances(pair_overlaps(inc, dom, n)), ["dist2"])
    other = own.select(F.col("pos").alias("other_pos"), F.col("cluster").alias("other_cluster"))
    mean = (pairs.join(own, "pos").join(other, "other_pos")
            .groupBy("pos", "code", "cluster", "other_cluster")
            .agg(F.avg(F.sqrt(F.col("dist2").cast("double"))).alias("mean_dist")))
    per = mean.groupBy("pos", "code", "cluster").agg(
        F.max(F.when(F.col("other_cluster") == F.col("cluster"), F.col("mean_dist"))).alias("a"),
        F.min(F.when(F.col("other_cluster") != F.col("cluster"), F.col("mean_dist"))).alias("b"))
    sizes = own.groupBy("cluster").agg(F.count(F.lit(1)).alias("csize"))
    withsize = own.join(_codes(dom), "pos").join(sizes, "cluster").join(
        per.select("pos", "a", "b"), "pos", "left")
    a, b = F.col("a"), F.col("b")
    sil = (F.when(F.col("csize") <= 1, F.lit(0.0))
           .when((a == 0) & (b == 0), F.lit(0.0))
           .otherwise((b - a) / F.greatest(a, b)))
    return withsize.select("code", "cluster", sil.alias("silhouette"))


def cluster_consensus_job(spark: SparkSession, tables_dir: str, k: int = K_FINAL,
                          seeds: tuple[int, ...] = tuple(range(1, 21)), max_iter: int = MAX_ITER) -> DataFrame:
    """How often each two territories end in one class when the clustering is seeded anew."""
    res, dom, n = territory_kmeans(spark, tables_dir, [K.Run(s, k, s, max_iter) for s in seeds])
    # One row per territory with its cluster in every run, in the order of the runs.
    own = materialize(res.assignments.groupBy("pos").agg(
        F.array_sort(F.collect_list(F.struct("run", "cluster"))).alias("classes")))
    pairs = (domain_pairs(dom, n).join(own.select(F.col("pos").alias("pos_a"), F.col("classes").alias("a")), "pos_a")
             .join(own.select(F.col("pos").alias("pos_b"), F.col("classes").alias("b")), "pos_b"))
    together = F.size(F.array_intersect("a", "b")).cast("bigint")
    return pairs.select(F.least("code_a", "code_b").alias("code_a"), F.greatest("code_a", "code_b").alias("code_b"),
                        together.alias("together"), (together / F.lit(float(len(seeds)))).alias("share"))


def sign_bit_vectors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Embedding sign bits as incidence ``pos, feature`` with ``pos`` the vec_id rank."""
    emb = read_table(spark, tables_dir, "embeddings")
    ranked = materialize(dense_index(emb.select("vec_id", "embedding"), ["vec_id"], id_col="pos"))
    n = ranked.count()
    bits = ranked.select("pos", F.posexplode("embedding").alias("i", "x")).where(F.col("x") > 0)
    inc = bits.select("pos", (F.col("i") + 1).cast("int").alias("feature"))
    return inc, ranked.select("pos", "vec_id"), n


def sign_bit_kmeans_job(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 123,
                        max_iter: int = 20) -> DataFrame:
    """Seeded k-means of embedding sign-bit vectors: the cluster of every vector."""
    inc, ids, n = sign_bit_vectors(spark, tables_dir)
    res = K.kmeans(inc, n, [K.Run(0, k, seed, max_iter)])
    return res.assignments.join(ids, "pos").select("vec_id", "cluster")



def cluster_country_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each final territory cluster (k=10, seed 123) splits over countries and kinds.

    One row per cluster, country and kind: the number of member territories and
    their share of the cluster, to see whether clusters follow political or
    geographic lines.
    """
    res, _, _ = _final_run(spark, tables_dir)
    terr = F.broadcast(read_table(spark, tables_dir, "territories").select("pos", "country", "kind"))
    members = res.assignments.select("pos", "cluster").join(terr, "pos")
    mix = members.groupBy("cluster", "country", "kind").agg(F.count(F.lit(1)).alias("territories"))
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    return mix.join(F.broadcast(sizes), "cluster").select(
        "cluster", "country", "kind", "territories",
        (F.col("territories").cast("double") / F.col("_size").cast("double")).alias("share"))
