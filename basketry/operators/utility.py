"""Item sets by the value they bring in, however few baskets hold them.

A larger set can bring in more than its parts, so sets can't be pruned by their own value as
frequent ones are by their count.  What can't grow is a bound: the set's value plus that of
all later items in its baskets.  Sets grow item by item, and only below that bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, materialize

# Sums of doubles depend on their order in the last digits; a bound must not.
_SLACK = 1 - 1e-9


def valuable_sets(rows: DataFrame, least_share: float) -> DataFrame:
    """``items, baskets, value, share`` of every set with at least ``least_share`` of all value.

    ``rows`` has basket, item and a value above 0; rows that repeat all count.  A set's value
    is that of its own items in the baskets that hold all of them.
    """
    held = materialize(rows.groupBy("basket", "item").agg(F.sum("value").alias("value")))
    total = held.agg(F.sum("value")).first()[0] or 0.0
    least = least_share * total
    worth = held.groupBy("basket").agg(F.sum("value").alias("worth"))
    able = (held.join(worth, "basket").groupBy("item").agg(F.sum("worth").alias("worth"))
            .where(F.col("worth") >= least * _SLACK).select("item"))
    entry = F.struct("item", "value")
    sets = (held.join(broadcast_if_small(materialize(able)), "item", "left_semi").groupBy("basket")
            .agg(F.array_sort(F.collect_list(entry)).alias("rest"))
            .select(F.array().cast("array<string>").alias("items"), F.lit(0.0).alias("value"), "rest"))
    found = None
    while True:
        grown = sets.select("items", "value", "rest", F.posexplode("rest").alias("at", "next"))
        grown = materialize(grown.select(
            F.array_append("items", F.col("next.item")).alias("items"), (F.col("value") + F.col("next.value")).alias("value"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest")))
        later = F.aggregate("rest", F.lit(0.0), lambda total, x: total + x["value"])
        sums = materialize(grown.groupBy("items").agg(
            F.count(F.lit(1)).alias("baskets"), F.sum("value").alias("value"), F.sum(F.col("value") + later).alias("bound")))
        good = sums.where(F.col("value") >= least).select("items", "baskets", "value", (F.col("value") / total).alias("share"))
        found = good if found is None else found.unionAll(good)
        able = sums.where(F.col("bound") >= least * _SLACK).select("items")
        sets = grown.where(F.size("rest") > 0).join(broadcast_if_small(able), "items", "left_semi")
        if not sets.limit(1).count():
            return found
