"""Jobs over the occurrence feed: current state, baskets, history and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import normalize_name
from ..operators import clustering as K
from ..operators.bounded_clustering import kmeans_with_bounds
from ..operators.cooccurrence import pair_counts
from ..operators.mining import mine_itemsets
from ..operators.numbering import dense_index
from ..operators.ranking import top_n
from ..operators.seeding import oversampled_seeds, packed_seeds
from ..operators.sketches import band_keys
from ..operators.vectors import entity_sizes, incidence
from ..session import materialize, output_root
from ..sinks import publish_table
from ..sources.checklists import read_baskets
from ..sources.occurrences import (cutoff, distinct_versions, kept_records,
                                   memberships, memberships_then_and_now, read_occurrences,
                                   taxon_baskets, wall_time, with_region)
from ..sources.tables import read_table
from ..sources.territories import small_domain
from ..streaming.feed import job_folder
from .batch_jobs import merge_current_records
from .mining_jobs import CONFIDENCE, recommend

OLD_SNAPSHOT = "2026-01-01 00:00:00"


def occurrence_latest_versions_job(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """The current version of every record not withdrawn, merged into a table that is kept."""
    cur = merge_current_records(spark, tables_dir, out_dir or job_folder(spark, "occurrence_state", tables_dir))
    return cur.where(F.col("status") != "deleted").select(
        "occ_id", "taxon_id", "taxon_name", "region_code", "observed_at", "loaded_at",
        "status", "source")


def occurrence_baskets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per taxon: the territories where its current records place it."""
    return taxon_baskets(kept_records(spark, tables_dir))


def synonym_resolved_baskets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets per accepted taxon, records under synonyms counting for the accepted name."""
    kept = memberships(kept_records(spark, tables_dir))
    taxa = read_table(spark, tables_dir, "taxa").select("taxon_id", "name", "accepted_id")
    resolved = (kept.join(taxa.select("taxon_id", F.col("accepted_id").alias("_acc")),
                          "taxon_id", "left")
                .withColumn("accepted_id", F.coalesce("_acc", "taxon_id")))
    grouped = resolved.groupBy("accepted_id").agg(
        F.array_sort(F.collect_set("region")).alias("items"),
        F.countDistinct("taxon_id").alias("taxa"))
    names = taxa.select(F.col("taxon_id").alias("accepted_id"), "name")
    return grouped.join(names, "accepted_id", "left").select("accepted_id", "name", "items", "taxa")


def basket_snapshot_diff_job(spark: SparkSession, tables_dir: str,
                             old: str = OLD_SNAPSHOT) -> DataFrame:
    """Taxon-territory memberships gained or lost since the snapshot at ``old``."""
    both = memberships_then_and_now(spark, tables_dir, cutoff(old))
    return both.where(F.col("was") != F.col("now")).select(
        "taxon_id", "region", F.when(F.col("now"), "added").otherwise("removed").alias("change"))


def _trusted(kept: DataFrame) -> DataFrame:
    return kept.where(F.col("observed_at").isNotNull() & (F.col("observed_at") <= F.col("loaded_at")))


def first_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest trustworthy observation per taxon and territory."""
    kept = _trusted(kept_records(spark, tables_dir, "observed_at"))
    first = kept.groupBy("taxon_id", "region").agg(
        F.min(F.struct("observed_at", "occ_id")).alias("f"), F.count(F.lit(1)).alias("records"))
    return first.select("taxon_id", "region", F.col("f.observed_at").alias("first_seen"),
                        "records", F.col("f.occ_id").alias("first_occ_id"))


def first_records_per_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest trustworthy observation of each taxon in each territory."""
    return first_records(spark, tables_dir)


def monthly_new_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxa first recorded per territory and month, with the running total per territory.

    The running total is a window per territory over its months, a short series
    whatever the data volume.
    """
    first = first_records(spark, tables_dir)
    monthly = (first.groupBy(F.trunc(F.to_date("first_seen"), "month").alias("month"), "region")
               .agg(F.count(F.lit(1)).alias("arrivals")))
    w = Window.partitionBy("region").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative", F.sum("arrivals").over(w).cast("bigint"))


def itemset_support_drift_job(spark: SparkSession, tables_dir: str, split: str = "2021-01-01",
                              min_support: float = 0.01) -> DataFrame:
    """Pair supports in the early and late observation periods, and their change."""
    kept = kept_records(spark, tables_dir, "observed_at").where(F.col("observed_at").isNotNull())
    kept = kept.withColumn("late", F.col("observed_at") >= wall_time(cutoff(split)))
    kept = materialize(kept.select("taxon_id", "region", "late"))
    counts = {r["late"]: r["n"] for r in kept.groupBy("late").agg(
        F.countDistinct("taxon_id").alias("n")).collect()}
    out = {}
    for late, name in ((False, "early"), (True, "late")):
        n = counts.get(late, 0)
        part = kept.where(F.col("late") == late)
        pairs = pair_counts(part, "taxon_id", "region")
        out[name] = pairs.select(
            F.col("a").alias("code_a"), F.col("b").alias("code_b"),
            (F.col("together").cast("double") / F.lit(float(max(n, 1)))).alias(f"support_{name}"))
    both = out["early"].join(out["late"], ["code_a", "code_b"], "full_outer").fillna(
        0.0, ["support_early", "support_late"])
    return (both.where((F.col("support_early") >= min_support) | (F.col("support_late") >= min_support))
            .withColumn("delta", F.col("support_late") - F.col("support_early")))


def itemsets_per_source_job(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Frequent territory sets mined separately for each kind of source (null is a kind).

    Source kinds form a small dimension; each kind is mined with its own
    threshold ``ceil(s * N_kind)`` and the results are unioned.
    """
    kept = kept_records(spark, tables_dir, "source")
    baskets = materialize(kept.groupBy("source", "taxon_id").agg(
        F.collect_set("region").alias("items")))
    kinds = [r["source"] for r in baskets.select("source").distinct().collect()]
    parts = []
    for kind in kinds:
        cond = F.col("source").isNull() if kind is None else F.col("source") == kind
        group = baskets.where(cond)
        mined = mine_itemsets(group, min_support)
        parts.append(mined.itemsets.select(
            F.lit(kind).cast("string").alias("source"), "items", "freq",
            F.lit(mined.n_baskets).cast("bigint").alias("n")))
    if not parts:
        return spark.createDataFrame([], "source string, items array<string>, freq bigint, n bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def genus_level_itemsets_job(spark: SparkSession, tables_dir: str, min_support: float = 0.1) -> DataFrame:
    """Frequent territory sets with taxa rolled up to their genus."""
    kept = memberships(kept_records(spark, tables_dir))
    taxa = read_table(spark, tables_dir, "taxa").select("taxon_id", "genus")
    genus = kept.join(taxa, "taxon_id").groupBy("genus").agg(F.collect_set("region").alias("items"))
    return mine_itemsets(genus, min_support).itemsets.select("items", "freq")


def taxon_name_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose sent taxon name differs from the registered name of their taxon id."""
    rows = distinct_versions(read_occurrences(spark, tables_dir).select(
        "occ_id", "loaded_at", "taxon_id", "taxon_name"))
    sent = rows.groupBy("taxon_id", "taxon_name").agg(F.count(F.lit(1)).alias("rows"))
    taxa = read_table(spark, tables_dir, "taxa").select("taxon_id", F.col("name").alias("registered"))
    differs = F.col("taxon_name").isNull() | (
        normalize_name(F.col("taxon_name")) != normalize_name(F.col("registered")))
    return sent.join(taxa, "taxon_id").where(differs).select("taxon_id", "taxon_name", "registered", "rows")


def orphan_taxon_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxon ids in the feed that the taxa table does not know."""
    rows = distinct_versions(read_occurrences(spark, tables_dir).select(
        "occ_id", "loaded_at", "taxon_id", "taxon_name")).where(F.col("taxon_id").isNotNull())
    sent = rows.groupBy("taxon_id", "taxon_name").agg(F.count(F.lit(1)).alias("rows"))
    ids = sent.groupBy("taxon_id").agg(F.sum("rows").alias("rows"), F.count("taxon_name").alias("names"))
    return ids.join(read_table(spark, tables_dir, "taxa").select("taxon_id"), "taxon_id", "left_anti")


def identical_range_groups_job(spark: SparkSession, tables_dir: str, min_items: int = 3) -> DataFrame:
    """Territory sets of three or more shared by at least two taxa."""
    baskets = taxon_baskets(kept_records(spark, tables_dir)).where(F.size("items") >= min_items)
    groups = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("taxa"),
                                          F.min("taxon_id").alias("first_taxon_id"))
    return groups.where(F.col("taxa") >= 2)


def ingest_occurrences_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every record version; write clean rows by load date and quarantined rows apart."""
    rows = with_region(distinct_versions(read_occurrences(spark, tables_dir)))
    dom, _ = small_domain(spark, tables_dir)
    known = dom.select(F.col("code").alias("region"), F.lit(True).alias("_valid"))
    rows = rows.join(known, "region", "left")
    live = F.col("status") != "deleted"
    reason = (F.when(F.col("taxon_id").isNull(), F.lit("no_taxon"))
              .when(live & F.col("_valid").isNull(), F.lit("bad_region"))
              .when(live & (F.col("observed_at").isNull()
                            | (F.col("observed_at") > F.col("loaded_at"))), F.lit("bad_time")))
    checked = materialize(rows.withColumn("reason", reason).drop("_valid"))
    base = out_dir or f"{output_root(spark).rstrip('/')}/ingest_occurrences"
    clean = checked.where(F.col("reason").isNull()).drop("reason").withColumn(
        "load_date", F.to_date("loaded_at"))
    # Few files per load date; a date with very many rows is split over several writers.
    clean.hint("rebalance", F.col("load_date")).write.mode("overwrite").partitionBy("load_date").parquet(f"{base}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{base}/quarantine")
    return checked.select("occ_id", "loaded_at", "taxon_id", "region", "status", "reason")


def _qualifying_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = with_region(read_occurrences(spark, tables_dir).select(
        "taxon_id", "region_code", "status"))
    dom, _ = small_domain(spark, tables_dir)
    return occ.join(dom.select(F.col("code").alias("region")), "region", "left_semi")


def approx_distinct_taxa_per_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct taxa recorded present in each territory."""
    rows = _qualifying_rows(spark, tables_dir).where(
        (F.col("status") == "present") & F.col("taxon_id").isNotNull())
    return rows.groupBy("region").agg(
        F.approx_count_distinct("taxon_id", rsd=0.01).cast("bigint").alias("taxa_est"))


def approx_top_regions_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` territories with the most feed rows, in one aggregation pass.

    The territory domain is small, so per-territory counts combined map-side are
    exact at the cost of a sketch; the hot territory is a single partial count.
    """
    counts = _qualifying_rows(spark, tables_dir).groupBy("region").agg(
        F.count(F.lit(1)).alias("count_est"))
    return top_n(counts, n, [F.col("count_est").desc(), F.col("region").asc()]).select(
        "rank", "region", "count_est")


def rule_holdout_precision_job(spark: SparkSession, tables_dir: str, train_until: str = OLD_SNAPSHOT,
                               min_support: float = 0.01) -> DataFrame:
    """Precision of rules learnt from the baskets as of ``train_until`` on later arrivals."""
    train = taxon_baskets(kept_records(spark, tables_dir, as_of=cutoff(train_until)))
    train = materialize(train)
    mined = mine_itemsets(train, min_support)
    rules = materialize(mined.rules(CONFIDENCE))
    n_rules = rules.count()
    predicted = recommend(train, rules, ["taxon_id"]).select(
        "taxon_id", F.explode("predicted").alias("region"))
    truth = memberships(kept_records(spark, tables_dir)).withColumn("_hit", F.lit(1))
    scored = predicted.join(truth, ["taxon_id", "region"], "left")
    row = scored.agg(F.count(F.lit(1)).alias("predictions"),
                     F.count("_hit").alias("confirmed")).first()
    preds, conf = int(row["predictions"]), int(row["confirmed"])
    return spark.createDataFrame(
        [(n_rules, preds, conf, (conf / preds) if preds else None)],
        "rules bigint, predictions bigint, confirmed bigint, precision double")


# ----------------------------------------------------------------- clustering


def occurrence_kmeans_classes_job(spark: SparkSession, tables_dir: str, k: int = 10,
                                  seed: int = 123, max_iter: int = 100) -> DataFrame:
    """Territories clustered by the taxa their current records hold."""
    kept = kept_records(spark, tables_dir)
    dom, n = small_domain(spark, tables_dir)
    inc = kept.join(dom.select(F.col("code").alias("region"), "pos"), "region").select(
        "pos", F.col("taxon_id").alias("feature"))
    res = K.kmeans(inc, n, [K.Run(0, k, seed, max_iter)])
    return (res.assignments.join(dom, "pos").groupBy("cluster")
            .agg(F.array_sort(F.collect_list("code")).alias("members"),
                 F.count(F.lit(1)).alias("size"))
            .select("members", "size"))


def taxon_vectors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Taxa as 0/1 vectors over territories: incidence ``pos, feature``, ids, count.

    ``pos`` is the taxon's rank by ``taxon_id``, the order seeds are drawn in.
    """
    kept = kept_records(spark, tables_dir).select("taxon_id", "region").distinct()
    kept = materialize(kept)
    ids = materialize(dense_index(kept.select("taxon_id").distinct(), ["taxon_id"], id_col="pos"))
    n = ids.count()
    inc = kept.join(ids, "taxon_id").select("pos", F.col("region").alias("feature"))
    return inc, ids, n


def taxon_kmeans_job(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 123,
                     max_iter: int = 30) -> DataFrame:
    """Seeded k-means of taxa by territory set: the cluster of every taxon."""
    inc, ids, n = taxon_vectors(spark, tables_dir)
    res = kmeans_with_bounds(inc, n, K.Run(0, k, seed, max_iter))
    return res.assignments.join(ids, "pos").select("taxon_id", "cluster")


def taxon_cluster_profiles_job(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 123,
                               max_iter: int = 30) -> DataFrame:
    """The territories of each seeded taxon cluster, those shared by most members first."""
    inc, _, n = taxon_vectors(spark, tables_dir)
    centres = K.kmeans(inc, n, [K.Run(0, k, seed, max_iter)]).centroids
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.col("coord").desc(), "feature"))
    return centres.select("cluster", rank.alias("rank"), F.col("feature").alias("region"),
                          F.col("coord").alias("share"), "size")


def taxon_kmeans_free_job(spark: SparkSession, tables_dir: str, k: int = 8,
                          seeds: tuple[int, ...] = (1, 2), max_iter: int = 100) -> DataFrame:
    """Eight taxon groups: the lower-cost of two runs from spread-out centres, carried out together."""
    inc, ids, n = taxon_vectors(spark, tables_dir)
    packed = K.packed_vectors(inc, n, k * len(seeds))
    if packed:
        starts = [packed_seeds(*packed, n, k, s) for s in seeds]
    else:
        sizes = inc.groupBy("pos").agg(F.count(F.lit(1)).alias("size"))  # every taxon has a territory
        starts = [oversampled_seeds(inc, sizes, k, s) for s in seeds]
    runs = [K.Run(s, k, s, max_iter, tuple(start)) for s, start in zip(seeds, starts)]
    res = K.kmeans(inc, n, runs, packed)
    best = min(range(len(runs)), key=lambda i: (res.summaries[i].cost, i))
    return (res.assignments.where(F.col("run") == best).join(ids, "pos")
            .select("taxon_id", "cluster"))


def similar_taxa_lsh_job(spark: SparkSession, tables_dir: str, bands: int = 46, rows: int = 8,
                         min_jaccard: float = 0.8) -> DataFrame:
    """Candidate synonyms: pairs of territory sets that are near-duplicates, found by LSH.

    Taxa with equal sets are one class, named by its lowest taxon id.  Classes whose MinHash
    signatures agree in one of ``bands`` bands of ``rows`` values are compared exactly, and
    every pair at ``min_jaccard`` or more is returned once: ``taxon_id, taxa`` (the class and
    its number of taxa), ``similar_to, similar_taxa, jaccard``.  A class of several taxa is
    also paired with itself.  At a similarity of 0.8 the defaults miss 2 pairs in 10,000; of
    the far more numerous pairs at 0.3 they compare 3 in 1,000.
    """
    classes = materialize(taxon_baskets(kept_records(spark, tables_dir)).groupBy("items").agg(
        F.min("taxon_id").alias("taxon_id"), F.count(F.lit(1)).alias("taxa")))
    banded = band_keys(classes.select("taxon_id", "taxa", "items"), bands, rows)
    other = banded.select("key", F.col("taxon_id").alias("similar_to"), F.col("taxa").alias("similar_taxa"),
                          F.col("items").alias("others"))
    common = F.size(F.array_intersect("items", "others"))
    jaccard = common / (F.size("items") + F.size("others") - common)
    sizes = F.least(F.size("items"), F.size("others")) >= min_jaccard * F.greatest(F.size("items"), F.size("others"))
    pairs = (banded.join(other, "key").where((F.col("taxon_id") < F.col("similar_to")) & sizes)
             .select("taxon_id", "taxa", "similar_to", "similar_taxa", jaccard.alias("jaccard"))
             .where(F.col("jaccard") >= min_jaccard).distinct())
    return pairs.unionAll(classes.where("taxa > 1").select("taxon_id", "taxa", "taxon_id", "taxa", F.lit(1.0)))


def checklist_feed_reconciliation_job(spark: SparkSession, tables_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Which accepted taxa the checklists and the feed place in which territories.

    Checklist names are matched with the names of ``taxa``, case and white space aside.
    Names that match no accepted taxon, or several, are published as ``names_set_aside``.
    """
    taxa = read_table(spark, tables_dir, "taxa").select(
        "taxon_id", normalize_name(F.col("name")).alias("name"),
        F.coalesce("accepted_id", "taxon_id").alias("accepted_id"))
    names = taxa.groupBy("name").agg(F.min("accepted_id").alias("accepted_id"), F.max("accepted_id").alias("last"))
    # Distinct before the join, so that the many blank lines count as one name.
    listed = read_baskets(spark, tables_dir).select(
        normalize_name(F.col("name")).alias("name"), F.explode_outer("items").alias("region_code"))
    listed = materialize(with_region(listed).select("name", "region").distinct().join(names, "name", "left")
                         .withColumn("reason", F.when(F.col("accepted_id").isNull(), "none")
                                     .when(F.col("accepted_id") != F.col("last"), "several")))
    base = out_dir or f"{output_root(spark).rstrip('/')}/checklist_reconciliation"
    publish_table(listed.where("reason IS NOT NULL").select("name", "reason").distinct(), base, "names_set_aside")

    dom, _ = small_domain(spark, tables_dir)
    ours = (listed.where("reason IS NULL").join(dom.select(F.col("code").alias("region")), "region", "left_semi")
            .select("accepted_id", "region", F.lit(True).alias("listed")))
    feed = (memberships(kept_records(spark, tables_dir)).join(taxa.drop("name"), "taxon_id", "left")
            .select(F.coalesce("accepted_id", "taxon_id").alias("accepted_id"), "region", F.lit(False).alias("listed")))
    return ours.unionAll(feed).groupBy("accepted_id", "region").agg(
        F.bool_or("listed").alias("in_checklist"), F.bool_or(~F.col("listed")).alias("in_feed"))


def checklist_feed_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per territory, checklist names against taxa currently recorded by the feed.

    One row per territory: ``names`` (distinct checklist names listing the code),
    ``feed_taxa`` and ``feed_records`` (distinct taxa and current kept records of
    the feed), and ``ratio = feed_taxa / names`` (null when no name lists it), to
    spot territories whose checklist and field records disagree in richness.
    """
    dom, _ = small_domain(spark, tables_dir)
    sizes = entity_sizes(incidence(read_baskets(spark, tables_dir), dom), dom)
    feed = kept_records(spark, tables_dir).groupBy(F.col("region").alias("code")).agg(
        F.countDistinct("taxon_id").alias("feed_taxa"), F.count(F.lit(1)).alias("feed_records"))
    out = sizes.join(feed, "code", "left")
    return out.select(
        "pos", "code", F.col("size").alias("names"),
        F.coalesce("feed_taxa", F.lit(0)).cast("bigint").alias("feed_taxa"),
        F.coalesce("feed_records", F.lit(0)).cast("bigint").alias("feed_records"),
        F.when(F.col("size") > 0, F.coalesce("feed_taxa", F.lit(0)).cast("double") / F.col("size"))
        .alias("ratio"))
