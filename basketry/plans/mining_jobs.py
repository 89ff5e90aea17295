"""Mining jobs over checklist baskets: item sets, rules, measures and ranked reports.

Baskets are checklist lines: the items after the name, each counted once per
line; N counts every line, empty ones included.  Rankings break every tie on the
sorted item arrays so that reports are deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import float_text, join_line, list_text
from ..operators.mining import Mined, mine_itemsets
from ..operators.ranking import top_n, top_n_per_group
from ..operators.significance import with_chance, with_false_discovery_rate
from ..operators.utility import valuable_sets
from ..session import broadcast_if_small, fresh_output, materialize, output_root
from ..sinks import publish_table
from ..sources.checklists import mining_items, read_baskets
from ..sources.tables import read_table
from ..sources.territories import read_territories
from .checklist_jobs import write_lines

SUPPORT = 0.1
CONFIDENCE = 0.3


def mine_checklists(spark: SparkSession, tables_dir: str, min_support: float = SUPPORT) -> Mined:
    """Frequent item sets of the checklist baskets."""
    return mine_itemsets(read_baskets(spark, tables_dir), min_support)


def frequent_itemsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item set in at least a tenth of the baskets, with its basket count."""
    return mine_checklists(spark, tables_dir).itemsets.select("items", "freq")


def association_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules ``A => [b]`` with support 0.1 and confidence 0.3 or more."""
    rules = mine_checklists(spark, tables_dir).rules(CONFIDENCE)
    return rules.select("antecedent", "consequent", "confidence")


def _interest_columns(rules: DataFrame) -> DataFrame:
    return rules.select("antecedent", "consequent", "confidence",
                        F.col("consequent").alias("items"),
                        F.col("consequent_freq").alias("freq"), "interest")


def rule_interest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule scored by ``|confidence - base rate of the consequent|``."""
    return _interest_columns(mine_checklists(spark, tables_dir).rules(CONFIDENCE))


def rules_with_lift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule with its support and lift."""
    rules = mine_checklists(spark, tables_dir).rules(CONFIDENCE)
    return rules.select("antecedent", "consequent", "confidence", "support", "lift")


def closed_itemsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent item sets that no frequent superset matches in count."""
    return mine_checklists(spark, tables_dir).closed().select("items", "freq", "size")


def maximal_itemsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent item sets with no frequent proper superset."""
    return mine_checklists(spark, tables_dir).maximal().select("items", "freq", "size")


def top_itemsets_per_size_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each item-set size, the ``n`` most frequent item sets."""
    sets = mine_checklists(spark, tables_dir).itemsets
    ranked = top_n_per_group(sets, ["size"], n, [F.col("freq").desc(), F.col("items").asc()])
    return ranked.select("size", "rank", "items", "freq")


def top_rules_per_consequent_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For each implied item, its ``n`` most confident rules."""
    rules = mine_checklists(spark, tables_dir).rules(CONFIDENCE).withColumn(
        "b", F.col("consequent")[0])
    ranked = top_n_per_group(rules, ["b"], n, [F.col("confidence").desc(),
                                               F.size("antecedent").asc(),
                                               F.col("antecedent").asc()])
    return ranked.select(F.col("b").alias("consequent"), "rank", "antecedent", "confidence")


def _rule_order(measure: str) -> list[Column]:
    return [F.size("antecedent").desc(), F.col(measure).desc(),
            F.col("antecedent").asc(), F.col("consequent").asc()]


def top_itemsets_report_job(spark: SparkSession, tables_dir: str, n: int = 15,
                            out_dir: str | None = None, item_order: str = "value") -> DataFrame:
    """The ``n`` largest, most frequent item sets as rendered lines, also written as text.

    Items are listed in code-point order, or rarest first with
    ``item_order="frequency"``; ranking always uses the sorted arrays.
    """
    mined = mine_checklists(spark, tables_dir)
    best = top_n(mined.itemsets, n, [F.col("size").desc(), F.col("freq").desc(), F.col("items").asc()])
    if item_order == "frequency":
        best = best.withColumn("items", mined.frequency_order(F.col("items")))
    elif item_order != "value":
        raise ValueError("item_order must be 'value' or 'frequency'")
    report = best.select("rank", "items", "freq",
                         join_line(list_text("items"), F.col("freq").cast("string")).alias("line"))
    write_lines(report, "rank", out_dir or fresh_output(spark, "top_itemsets_report"))
    return report


def top_rules_report_job(spark: SparkSession, tables_dir: str, n: int = 15,
                         out_dir: str | None = None) -> DataFrame:
    """The ``n`` rules with the longest antecedents and highest confidence, as lines."""
    rules = mine_checklists(spark, tables_dir).rules(CONFIDENCE)
    best = top_n(rules, n, _rule_order("confidence"))
    report = best.select("rank", "antecedent", "consequent", "confidence",
                         join_line(list_text("antecedent"), list_text("consequent"),
                                   float_text("confidence")).alias("line"))
    write_lines(report, "rank", out_dir or fresh_output(spark, "top_rules_report"))
    return report


def top_interest_report_job(spark: SparkSession, tables_dir: str, n: int = 15,
                            out_dir: str | None = None) -> DataFrame:
    """The ``n`` rules with the longest antecedents and highest interest, as lines."""
    rules = _interest_columns(mine_checklists(spark, tables_dir).rules(CONFIDENCE))
    best = top_n(rules, n, _rule_order("interest"))
    line = join_line(list_text("antecedent"), list_text("consequent"),
                     float_text("confidence"), list_text("items"),
                     F.col("freq").cast("string"), float_text("interest"))
    report = best.select("rank", "antecedent", "consequent", "confidence", "items", "freq",
                         "interest", line.alias("line"))
    write_lines(report, "rank", out_dir or fresh_output(spark, "top_interest_report"))
    return report


def top_rules_by_lift_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` rules whose consequent is most over-represented given the antecedent."""
    rules = mine_checklists(spark, tables_dir).rules(CONFIDENCE)
    order = [F.col("lift").desc(), F.col("confidence").desc(),
             F.col("antecedent").asc(), F.col("consequent").asc()]
    return top_n(rules, n, order).select("rank", "antecedent", "consequent", "confidence", "lift")


def recommend(baskets: DataFrame, rules: DataFrame, key: list[str]) -> DataFrame:
    """Items predicted for each basket by rules whose antecedent it holds and consequent it lacks.

    Only items that rules name matter, so the rules are applied once to each distinct list of
    such items.  A rule can only fire on a list holding its antecedent's first item, so the
    lists' items are equi-joined to the rules on that item, and the full containment test runs
    on those candidates only.  Rules and lists are broadcast after a size check.
    """
    slim = rules.select(F.col("antecedent"), F.col("consequent")[0].alias("b"),
                        F.col("antecedent")[0].alias("first"))
    slim = materialize(slim)
    named = slim.select(F.explode(F.array_append("antecedent", F.col("b"))).alias("item")).agg(F.collect_set("item")).first()[0]
    held = baskets.select(*key, F.array_sort(F.array_intersect("items", F.lit(named).cast("array<string>"))).alias("_held"))
    held = held.where(F.size("_held") > 0)
    cand = held.select("_held").distinct().select("_held", F.explode("_held").alias("first")).join(broadcast_if_small(slim), "first")
    fired = cand.where((F.size(F.array_except("antecedent", "_held")) == 0)
                       & ~F.array_contains("_held", F.col("b")))
    lists = broadcast_if_small(materialize(fired.groupBy("_held").agg(F.collect_set("b").alias("more"))))
    return held.join(lists, "_held").groupBy(*key).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("more")))).alias("predicted"))


def rule_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each checklist line, the items the mined rules predict it also has."""
    baskets = read_baskets(spark, tables_dir)
    rules = mine_itemsets(baskets, SUPPORT).rules(CONFIDENCE)
    return recommend(baskets, rules, ["file_name", "line_no"]).select(
        "file_name", "line_no", "predicted")


def mining_results_write_job(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Mine once and publish the item-set and rule tables with the thresholds used."""
    mined = mine_checklists(spark, tables_dir)
    itemsets = mined.itemsets.select(
        "items", "freq", "size", F.lit(mined.n_baskets).cast("bigint").alias("n"),
        F.lit(mined.min_support).alias("min_support"))
    rules = _interest_columns(mined.rules(CONFIDENCE)).withColumn(
        "min_confidence", F.lit(CONFIDENCE))
    base = out_dir or f"{output_root(spark).rstrip('/')}/mining_results"
    publish_table(itemsets, base, "itemsets")
    publish_table(rules, base, "rules")
    return itemsets


def country_level_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules between countries, with each basket's territories rolled up to countries."""
    countries = broadcast_if_small(read_territories(spark, tables_dir).select("code", "country"))
    # Lines are numbered in a step of their own: beside explode, every item would get a number.
    lines = read_baskets(spark, tables_dir).select(F.monotonically_increasing_id().alias("line"), "items")
    listed = lines.select("line", F.explode_outer("items").alias("code"))
    # A line without any known territory stays as an empty basket.
    baskets = listed.join(countries, "code", "left").groupBy("line").agg(F.collect_set("country").alias("items"))
    rules = mine_itemsets(baskets, SUPPORT).rules(CONFIDENCE)
    return rules.select("antecedent", "consequent", "confidence",
                        F.col("consequent_freq").alias("freq"), "interest")


def returned_part_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per returned part: the distinct names of the nations whose customers returned it."""
    li = read_table(spark, tables_dir, "lineitem").where(F.col("l_returnflag") == "R")
    orders = read_table(spark, tables_dir, "orders")
    cust = read_table(spark, tables_dir, "customer")
    nation = broadcast_if_small(read_table(spark, tables_dir, "nation"))
    joined = (li.join(orders, li["l_orderkey"] == orders["o_orderkey"])
              .join(cust, F.col("o_custkey") == F.col("c_custkey"))
              .join(nation, F.col("c_nationkey") == F.col("n_nationkey")))
    return joined.groupBy("l_partkey").agg(F.collect_set("n_name").alias("items"))


def nation_return_interest_job(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """Which customer nations return the same parts: top rules by interest."""
    rules = mine_itemsets(returned_part_baskets(spark, tables_dir), 0.03).rules(CONFIDENCE)
    best = top_n(rules, n, _rule_order("interest"))
    return best.select("rank", "antecedent", "consequent", "confidence",
                       F.col("consequent_freq").alias("freq"), "interest")


def sample_fraction(n_baskets: int, tolerance: float, failure: float,
                    itemset_bound: float = 1e6) -> float:
    """Bernoulli sampling rate whose support estimates are within ``tolerance`` of the truth.

    Hoeffding's bound with a union bound over ``itemset_bound`` item sets gives the
    sample size ``ln(2M / failure) / (2 * tolerance^2)``; it is doubled as a margin
    for the variance of a Bernoulli sample's size.
    """
    needed = 2.0 * math.log(2.0 * itemset_bound / failure) / (2.0 * tolerance ** 2)
    return min(1.0, needed / max(n_baskets, 1))


def sampled_frequent_itemsets_job(spark: SparkSession, tables_dir: str,
                                  min_support: float = SUPPORT, error: float = 0.01,
                                  seed: int = 17) -> DataFrame:
    """Frequent item sets with supports estimated from a sample of the baskets.

    Supports are estimated within ``error / 2`` (with probability 0.99), and sets are
    kept down to ``min_support - error / 2``: every truly frequent set is returned,
    none below ``min_support - error``.  When the data is small enough that the
    bound needs every basket, the sample is the whole table and the result exact.
    """
    baskets = read_baskets(spark, tables_dir).select("items")
    n = baskets.count()
    rate = sample_fraction(n, error / 2.0, 0.01)
    sample = baskets if rate >= 1.0 else baskets.sample(False, rate, seed)
    m = sample.count()
    lowered = max(min_support - error / 2.0, 1.0 / max(m, 1))
    mined = mine_itemsets(sample, lowered, n_baskets=m)
    return mined.itemsets.select(
        "items", (F.col("freq").cast("double") / F.lit(float(max(m, 1)))).alias("support_est"))


def rule_significance_job(spark: SparkSession, tables_dir: str, min_support: float = 0.05,
                          max_log10_q: float = -2.0) -> DataFrame:
    """Rules that are no chance finds: exact p-values of all rules, corrected for their number."""
    mined = mine_checklists(spark, tables_dir, min_support)
    tested = with_chance(mined.rules(0.0), mined.n_baskets).select("antecedent", "consequent", "confidence", "log10_p")
    corrected = with_false_discovery_rate(tested, ["antecedent", "consequent"])
    return corrected.where(F.col("log10_q") <= max_log10_q)


def session_event_rules_job(spark: SparkSession, tables_dir: str, gap_hours: int = 6) -> DataFrame:
    """Rules between the types of event in one visit; a visit ends when a longer gap follows."""
    events = read_table(spark, tables_dir, "events").dropna(subset=["user_id", "ts", "event_type"])
    # A session window ends before its gap has passed in full; an event right then still belongs to it.
    visit = F.session_window("ts", f"{gap_hours * 3_600_000_000 + 1} microseconds")
    visits = events.groupBy("user_id", visit).agg(F.collect_set("event_type").alias("items"))
    rules = mine_itemsets(materialize(visits.select("items")), 0.01).rules(CONFIDENCE)
    return rules.select("antecedent", "consequent", "confidence", F.col("consequent_freq").alias("freq"), "interest")


def high_revenue_brand_sets_job(spark: SparkSession, tables_dir: str, least_share: float = 0.0025) -> DataFrame:
    """Sets of brands by the revenue they bring in when ordered together."""
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    sold = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey", revenue.alias("value"))
    sold = sold.where((F.col("value") > 0) & (F.col("value") < float("inf")))
    brands = read_table(spark, tables_dir, "part").where("p_brand IS NOT NULL")
    rows = sold.join(brands, F.col("l_partkey") == F.col("p_partkey")).select(
        F.col("l_orderkey").alias("basket"), F.col("p_brand").alias("item"), "value")
    return valuable_sets(rows.where("basket IS NOT NULL"), least_share).select(
        F.col("items").alias("brands"), F.col("baskets").alias("orders"), F.col("value").alias("revenue"), "share")
