"""Where taxa grow and territories lie: completeness of records, outliers, similarity by distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.linkage import groups_by_level, spanning_tree
from ..operators.vectors import squared_distances
from ..session import broadcast_if_small, materialize
from ..sinks import publish_table
from ..sources.occurrences import cutoff, kept_records, memberships_then_and_now
from ..sources.territories import read_territories, small_domain
from ..streaming.feed import job_folder
from .territory_jobs import overlaps, territory_vectors

EARTH_KM = 6371.0
# Unit in which shares of taxa are summed: whole numbers add up alike in any order.
_SHARE = 10**9


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance over a sphere between two points given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    across, along = F.sin((b - a) / 2), F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(across * across + F.cos(a) * F.cos(b) * along * along, F.lit(1.0))))


def _places(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    return read_territories(spark, tables_dir).select(
        F.col("code").alias(f"code_{side}"), F.col("lat").alias(f"lat_{side}"), F.col("lon").alias(f"lon_{side}"))


def similarity_by_distance_job(spark: SparkSession, tables_dir: str, band_km: int = 500) -> DataFrame:
    """Mean Jaccard similarity of the name sets of two territories, by how far apart they lie."""
    pairs = overlaps(spark, tables_dir).where("size_a + size_b > 0")
    for side in "ab":
        pairs = pairs.join(broadcast_if_small(_places(spark, tables_dir, side)), f"code_{side}")
    band = (F.floor(great_circle_km("lat_a", "lon_a", "lat_b", "lon_b") / band_km) * band_km).cast("int")
    shared = F.col("overlap") / (F.col("size_a") + F.col("size_b") - F.col("overlap"))
    return pairs.groupBy(band.alias("band_km")).agg(F.count(F.lit(1)).alias("pairs"), F.avg(shared).alias("mean_jaccard"))


def range_outliers_job(spark: SparkSession, tables_dir: str, apart_km: float = 2000.0) -> DataFrame:
    """Current records more than ``apart_km`` from every other territory of their taxon's range.

    Taxa with the same range are looked at once, and a range is no larger than the domain.
    """
    kept = materialize(kept_records(spark, tables_dir).select("occ_id", "taxon_id", "region"))
    ranges = materialize(kept.groupBy("taxon_id").agg(F.array_sort(F.collect_set("region")).alias("range")))
    pairs = ranges.select("range").distinct().select("range", F.explode("range").alias("code_a"))
    pairs = pairs.select("range", "code_a", F.explode("range").alias("code_b")).where("code_a <> code_b")
    for side in "ab":
        pairs = pairs.join(broadcast_if_small(_places(spark, tables_dir, side)), f"code_{side}")
    km = great_circle_km("lat_a", "lon_a", "lat_b", "lon_b")
    nearest = pairs.groupBy("range", "code_a").agg(F.min(F.struct(km.alias("km"), "code_b")).alias("near")).where(
        F.col("near.km") > apart_km)
    far = ranges.join(nearest, "range").select("taxon_id", F.col("code_a").alias("region"), "near")
    return kept.join(broadcast_if_small(materialize(far)), ["taxon_id", "region"]).select(
        "occ_id", "taxon_id", "region", F.col("near.code_b").alias("nearest"), "near.km")


def survey_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxa recorded in each territory, and how many there may be (bias-corrected Chao1 estimate)."""
    counts = kept_records(spark, tables_dir).groupBy("region", "taxon_id").agg(F.count(F.lit(1)).alias("n"))
    seen = counts.groupBy(F.col("region").alias("code")).agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("taxa"),
        F.count_if(F.col("n") == 1).alias("singletons"), F.count_if(F.col("n") == 2).alias("doubletons"))
    dom, _ = small_domain(spark, tables_dir)
    rows = dom.select("code").join(seen, "code", "left").fillna(0)
    unseen = F.col("singletons") * (F.col("singletons") - 1) / (2 * (F.col("doubletons") + 1))
    return rows.withColumn("taxa_est", F.col("taxa") + unseen).withColumn(
        "completeness", F.when(F.col("taxa") > 0, F.col("taxa") / F.col("taxa_est")))


def complementary_territories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territories in the order in which each adds the most names not yet covered.

    Names listed in the same territories count together, so a step reads one row per
    distinct list; what is kept here is one row per territory.
    """
    found, dom, _ = territory_vectors(spark, tables_dir)
    lists = found.groupBy("feature").agg(F.array_sort(F.collect_set("pos")).alias("held"))
    lists = materialize(lists.groupBy("held").agg(F.count(F.lit(1)).alias("names")))
    total = lists.agg(F.sum("names")).first()[0] or 0
    codes = {r.pos: r.code for r in dom.collect()}
    steps, chosen, covered = [], [], 0
    while covered < total:
        left = lists.where(~F.arrays_overlap("held", F.array(*map(F.lit, chosen)).cast("array<bigint>"))) if chosen else lists
        best = left.select("names", F.explode("held").alias("pos")).groupBy("pos").agg(F.sum("names").alias("added"))
        pos, added = best.orderBy(F.desc("added"), "pos").first()
        chosen.append(pos)
        covered += added
        steps.append((len(steps) + 1, codes[pos], added, covered, covered / total))
    return spark.createDataFrame(steps, "rank int, code string, added bigint, covered bigint, share double")


def territory_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All groups of territories that form as the allowed distance of their name sets grows."""
    pairs = squared_distances(overlaps(spark, tables_dir)).select(
        F.col("code_a").alias("a"), F.col("code_b").alias("b"), F.col("dist2").alias("distance"))
    dom, _ = small_domain(spark, tables_dir)
    tree = spanning_tree(materialize(pairs), [r.code for r in dom.select("code").collect()])
    rows = [(members, len(members), level) for members, level in groups_by_level(tree)]
    return spark.createDataFrame(rows, "members array<string>, size bigint, dist2 bigint")


def likely_additions(ranges: DataFrame, codes: DataFrame, n: int) -> DataFrame:
    """For every distinct ``range`` (sorted, without repeats) of ``ranges``, up to ``n`` codes outside it.

    ``likely`` has those whose taxa overlap most with the range: each territory of the range
    adds the share of its taxa that the other one holds too.  ``common`` has those that lie in
    most ranges.  Ties, and places left over, go to the more common code, then by code.
    A range is no larger than ``codes`` (code), of which one row each is kept here.
    """
    patterns = materialize(ranges.groupBy("range").agg(F.count(F.lit(1)).alias("taxa")))
    both = materialize(
        patterns.select("range", "taxa", F.explode("range").alias("held"))
        .select("taxa", "held", F.explode("range").alias("code"))
        .groupBy("held", "code").agg(F.sum("taxa").alias("shared")))
    sizes = both.where("held = code").select("held", F.col("shared").alias("size"))
    counted = codes.select("code").distinct().join(sizes.withColumnRenamed("held", "code"), "code", "left")
    common = [r.code for r in counted.orderBy(F.desc_nulls_last("size"), "code").collect()]
    places = ranges.sparkSession.createDataFrame(list(enumerate(common)), "place int, code string")
    shares = both.where("held <> code").join(sizes, "held").join(places, "code").select(
        "held", "place", "code", F.floor(F.lit(_SHARE) * F.col("shared") / F.col("size")).alias("share"))
    scores = (patterns.select("range", F.explode("range").alias("held")).join(broadcast_if_small(shares), "held")
              .where(~F.array_contains("range", F.col("code")))
              .groupBy("range", "place", "code").agg(F.sum("share").alias("score")))
    best = scores.groupBy("range").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "place", "code")))["code"].alias("scored"))
    rest = F.array_except(F.array(*map(F.lit, common)).cast("array<string>"), "range")
    scored = F.coalesce("scored", F.array().cast("array<string>"))
    return patterns.select("range").join(best, "range", "left").select(
        "range", F.slice(F.concat(scored, F.array_except(rest, scored)), 1, n).alias("likely"),
        F.slice(rest, 1, n).alias("common"))


def taxon_range_prediction_job(spark: SparkSession, tables_dir: str, learn_until: str = "2026-01-01 00:00:00",
                               n: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``n`` territories where each taxon is likeliest still to be found, learnt from the
    records loaded before ``learn_until``.

    How many of them were confirmed by today, and how many of the ``n`` most common
    territories, is published as table ``hits`` in the job's folder.
    """
    places = memberships_then_and_now(spark, tables_dir, cutoff(learn_until))
    taxa = materialize(places.groupBy("taxon_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("was"), F.col("region")))).alias("range"),
        F.collect_set(F.when(F.col("now"), F.col("region"))).alias("today")).where(F.size("range") > 0))
    dom, _ = small_domain(spark, tables_dir)
    found = materialize(taxa.join(likely_additions(taxa, dom, n), "range"))
    hits = [F.coalesce(F.sum(F.size(F.array_intersect(c, "today"))), F.lit(0)).alias(c) for c in ("likely", "common")]
    publish_table(found.agg(F.count(F.lit(1)).alias("taxa"), *hits),
                  out_dir or job_folder(spark, "range_prediction", tables_dir), "hits")
    return found.select("taxon_id", F.posexplode("likely").alias("rank", "region")).withColumn(
        "rank", F.col("rank") + 1)
