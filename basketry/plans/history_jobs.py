"""What the occurrence feed tells over time: lasting associations and the order of arrivals."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.mining import mine_itemsets
from ..session import broadcast_if_small, materialize
from ..sources.occurrences import kept_records


def count_sets(patterns: DataFrame, sets: DataFrame) -> DataFrame:
    """``items, year, n``: in how many baskets of each year every set of ``sets`` is contained.

    ``patterns`` (year, held, baskets) has equal baskets counted once.  A set is looked up
    only in the patterns that hold its rarest item.
    """
    held = patterns.select("*", F.explode("held").alias("item"))
    common = held.groupBy("item").agg(F.sum("baskets").alias("count"))
    rarest = (sets.select("items", F.explode("items").alias("item")).join(broadcast_if_small(common), "item")
              .groupBy("items").agg(F.min_by("item", F.struct("count", "item")).alias("item")))
    return (held.join(broadcast_if_small(rarest), "item").where(F.size(F.array_except("items", "held")) == 0)
            .groupBy("items", "year").agg(F.sum("baskets").alias("n")))


def rule_stability_job(spark: SparkSession, tables_dir: str, min_support: float = 0.005,
                       min_confidence: float = 0.2) -> DataFrame:
    """Territory rules of each load year, with their confidence in every other year.

    A rule that holds in some year has one row per year with any basket.  ``confidence`` is
    null in a year in which no basket has the antecedent.
    """
    kept = kept_records(spark, tables_dir)
    baskets = materialize(kept.groupBy(F.year("loaded_at").alias("year"), "taxon_id").agg(
        F.array_sort(F.collect_set("region")).alias("held")))
    years = sorted(r["year"] for r in baskets.select("year").distinct().collect())
    if not years:
        return spark.createDataFrame([], "antecedent array<string>, consequent array<string>, year int, "
                                         "confidence double, holds boolean")
    holding = materialize(reduce(DataFrame.unionAll, [
        mine_itemsets(baskets.where(F.col("year") == y), min_support, "held").rules(min_confidence)
        .select("antecedent", "consequent", F.lit(y).alias("year"), F.lit(True).alias("held_then")) for y in years]))
    rules = holding.select("antecedent", "consequent").distinct().withColumn(
        "union", F.array_sort(F.concat("antecedent", "consequent")))
    sets = rules.select(F.explode(F.array("antecedent", "union")).alias("items")).distinct()
    patterns = materialize(baskets.groupBy("year", "held").agg(F.count(F.lit(1)).alias("baskets")))
    counts = materialize(count_sets(patterns, sets))
    of = lambda name: counts.select(F.col("items").alias(name), "year", F.col("n").alias(f"{name}_n"))
    return (rules.select("*", F.explode(F.array(*map(F.lit, years))).alias("year"))
            .join(of("antecedent"), ["antecedent", "year"], "left").join(of("union"), ["union", "year"], "left")
            .join(holding, ["antecedent", "consequent", "year"], "left")
            .select("antecedent", "consequent", "year",
                    (F.coalesce("union_n", F.lit(0)).cast("double") / F.col("antecedent_n")).alias("confidence"),
                    F.coalesce("held_then", F.lit(False)).alias("holds")))


def arrival_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sequence``: per taxon, the sets of territories first recorded in the same year, in order."""
    seen = kept_records(spark, tables_dir, "observed_at").where("observed_at <= loaded_at")
    first = seen.groupBy("taxon_id", "region").agg(F.year(F.min("observed_at")).alias("year"))
    sets = first.groupBy("taxon_id", "year").agg(F.collect_set("region").alias("regions"))
    return sets.groupBy("taxon_id").agg(F.array_sort(F.collect_list(F.struct("year", "regions"))).alias("years")) \
        .select(F.col("years.regions").alias("sequence"))


def spread_sequences_job(spark: SparkSession, tables_dir: str, min_support: float = 0.005) -> DataFrame:
    """The orders in which taxa often reach territories: sequential patterns and their histories' count."""
    histories = materialize(arrival_histories(spark, tables_dir))
    if histories.isEmpty():
        return spark.createDataFrame([], "pattern array<array<string>>, freq bigint")
    found = PrefixSpan(minSupport=min_support, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(histories)
    return found.select(F.transform("sequence", lambda s: F.array_sort(s)).alias("pattern"), "freq")
