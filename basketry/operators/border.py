"""Frequent item sets kept current as baskets change, by way of their border.

Beside the frequent sets, those just beyond them are counted too: infrequent sets of which
every part is frequent.  When baskets change, the counts of all these sets follow from the
changed baskets alone.  Only when a border set becomes frequent can there be frequent sets
that were not counted yet, and only then are all baskets read, for the new border.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, materialize
from .mining import min_count, mine_itemsets


def _lists(baskets: DataFrame) -> DataFrame:
    """``held, weight``: distinct item lists and how many baskets have each (or gain and lose it)."""
    weight = F.col("weight") if "weight" in baskets.columns else F.lit(1)
    held = F.array_sort(F.array_distinct(F.array_compact("items")))
    return baskets.select(held.alias("held"), weight.alias("w")).groupBy("held").agg(F.sum("w").alias("weight")).where("weight <> 0")


def count_sets(sets: DataFrame, baskets: DataFrame) -> DataFrame:
    """``items, freq`` of the given non-empty ``sets`` (items) that occur in ``baskets`` (items, weight).

    A set is looked for in the lists that hold its last item; the others are checked in place.
    """
    lists = _lists(baskets).select("held", "weight", F.explode("held").alias("last"))
    wanted = broadcast_if_small(materialize(sets.select("items", F.element_at("items", -1).alias("last"))))
    return (lists.join(wanted, "last").where(F.size(F.array_except("items", "held")) == 0)
            .groupBy("items").agg(F.sum("weight").cast("bigint").alias("freq")))


def next_sets(frequent: DataFrame) -> DataFrame:
    """Sets of two or more items of which every part is among the ``frequent`` ones."""
    size = F.size("items")
    ends = frequent.select(F.slice("items", 1, size - 1).alias("start"), F.element_at("items", -1).alias("last"))
    grown = (ends.join(ends.withColumnRenamed("last", "more"), "start").where("more > last")
             .select(F.array_append(F.array_append("start", F.col("last")), F.col("more")).alias("items")))
    parts = grown.select("items", F.explode("items").alias("left")).select(
        "items", F.array_remove("items", F.col("left")).alias("part"))
    whole = parts.join(frequent.select(F.col("items").alias("part")), "part").groupBy("items").count()
    return whole.where(F.col("count") == size).select("items")


def _settle(counted: DataFrame, baskets: DataFrame, least: int) -> DataFrame:
    """``counted`` with all frequent sets and their border, and nothing else."""
    while True:
        beyond = materialize(next_sets(counted.where(F.col("freq") >= least)))
        new = materialize(beyond.join(counted, "items", "left_anti"))
        if not new.limit(1).count():
            single = counted.where(F.size("items") == 1)
            return materialize(single.unionByName(counted.join(beyond, "items", "left_semi")))
        found = new.join(count_sets(new, baskets), "items", "left").select("items", F.coalesce("freq", F.lit(0)).alias("freq"))
        counted = materialize(counted.unionByName(found))


def count_with_border(baskets: DataFrame, min_support: float) -> DataFrame:
    """``items, freq`` of the frequent sets of ``baskets`` (items) and of their border."""
    mined = mine_itemsets(baskets, min_support)
    singles = _lists(baskets).select("weight", F.explode("held").alias("item")).groupBy("item").agg(F.sum("weight").alias("freq"))
    counted = singles.select(F.array("item").alias("items"), F.col("freq").cast("bigint").alias("freq")).unionByName(
        mined.itemsets.where("size > 1").select("items", "freq"))
    return _settle(materialize(counted), baskets, mined.threshold)


def update_with_border(counted: DataFrame, gone: DataFrame, new: DataFrame, baskets: DataFrame,
                       min_support: float) -> DataFrame:
    """``counted`` of :func:`count_with_border` after the baskets ``gone`` were taken out and ``new``
    ones put in; ``baskets`` are all that there are now, and read only if the border moves."""
    changes = new.select("items", F.lit(1).alias("weight")).unionByName(gone.select("items", F.lit(-1).alias("weight")))
    changes = materialize(changes)
    # Items met for the first time were in no basket before.
    seen = changes.select(F.explode(F.array_compact("items")).alias("item")).distinct().select(F.array("item").alias("items"))
    known = counted.unionByName(seen.join(counted, "items", "left_anti").withColumn("freq", F.lit(0).cast("bigint")))
    moved = count_sets(known.select("items"), changes).withColumnRenamed("freq", "change")
    after = known.join(moved, "items", "left").select("items", (F.col("freq") + F.coalesce("change", F.lit(0))).alias("freq"))
    return _settle(materialize(after), baskets, min_count(min_support, baskets.count()))
