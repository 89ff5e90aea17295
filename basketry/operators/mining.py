"""Frequent item sets, association rules and rule measures.

Frequent item sets are mined within blocks of baskets, each asking for its share of the
support.  A set that is frequent overall is so in at least one block; those that some block
left out are counted once more in all of them.  An item set is frequent when its basket count is at least ``ceil(s * N)`` computed
in doubles, N counting every basket including empty ones.

Rules are derived from the item sets with DataFrame joins rather than MLlib's
rule generator, so every measure is an explicit ratio of counts: for each
frequent set ``X`` and each ``b`` in it, ``A = X - {b}`` is joined to its own count.
Item arrays are kept sorted, so array equality is set equality in every join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import broadcast_if_small, materialize
from ..sources.checklists import mining_items
from .basket_blocks import basket_blocks, count_in_blocks, frequent_by_block

# A block has about so many baskets, and a set must be in at least so many of them to be frequent
# there: in smaller shares, chance would make many sets frequent that are not so overall.
BLOCK_BASKETS = 1 << 18
BLOCK_LEAST = 1000

ITEMSET_SCHEMA = T.StructType([
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("freq", T.LongType()),
])


def min_count(min_support: float, n_baskets: int) -> int:
    """Smallest basket count that makes an item set frequent: ``ceil(s * N)`` in doubles."""
    return int(math.ceil(float(min_support) * float(n_baskets)))


@dataclass
class Mined:
    """Frequent item sets of one basket collection, with what is needed to derive rules."""

    itemsets: DataFrame   # items ARRAY<STRING> sorted ascending, freq BIGINT, size INT
    n_baskets: int
    min_support: float

    @property
    def threshold(self) -> int:
        return min_count(self.min_support, self.n_baskets)

    def at(self, min_support: float) -> Mined:
        """The item sets that are frequent at a higher support as well."""
        if min_support < self.min_support:
            raise ValueError(f"mined at a support of {self.min_support}, which is above {min_support}")
        often = F.col("freq") >= min_count(min_support, self.n_baskets)
        return Mined(self.itemsets.where(often), self.n_baskets, float(min_support))

    def item_counts(self) -> DataFrame:
        """Counts of the frequent single items: ``item, item_freq``."""
        return self.itemsets.where(F.col("size") == 1).select(
            F.col("items")[0].alias("item"), F.col("freq").alias("item_freq"))

    def splits(self) -> DataFrame:
        """Every way to take one item ``b`` out of a frequent set of two or more items.

        Columns: ``antecedent`` (sorted), ``b``, ``union_freq`` (count of the whole set),
        ``ante_freq`` (count of the antecedent).  Downward closure guarantees the
        antecedent is frequent, so the inner join loses nothing.
        """
        multi = self.itemsets.where(F.col("size") >= 2).select(
            F.col("items").alias("union"), F.col("freq").alias("union_freq"))
        parts = multi.select("union", "union_freq", F.explode("union").alias("b"))
        parts = parts.withColumn("antecedent", F.array_remove("union", F.col("b")))
        ante = self.itemsets.select(F.col("items").alias("antecedent"),
                                    F.col("freq").alias("ante_freq"))
        return parts.join(ante, "antecedent").select(
            "antecedent", "b", "union", "union_freq", "ante_freq")

    def rules(self, min_confidence: float) -> DataFrame:
        """Rules ``A => [b]`` with confidence at least ``min_confidence`` (inclusive).

        Columns: ``antecedent, consequent, confidence, union_freq, ante_freq,
        consequent_freq, support, lift, interest``.
        """
        n = float(self.n_baskets)
        singles = self.item_counts()
        singles = broadcast_if_small(singles)
        conf = F.col("union_freq").cast("double") / F.col("ante_freq").cast("double")
        rules = (self.splits()
                 .withColumn("confidence", conf)
                 .where(F.col("confidence") >= F.lit(float(min_confidence)))
                 .join(singles, F.col("b") == F.col("item"))
                 .select(
                     "antecedent",
                     F.array("b").alias("consequent"),
                     "confidence",
                     "union_freq",
                     "ante_freq",
                     F.col("item_freq").alias("consequent_freq")))
        base_rate = F.col("consequent_freq").cast("double") / F.lit(n)
        return (rules
                .withColumn("support", F.col("union_freq").cast("double") / F.lit(n))
                .withColumn("lift", F.col("confidence") / base_rate)
                .withColumn("interest", F.abs(F.col("confidence") - base_rate)))

    def frequency_order(self, items: F.Column) -> F.Column:
        """Reorder an item array rarest first: by basket count, then by value.

        This is the layout in which FP-growth naturally lists its item sets; the
        counts come from the frequent single items, a table whose size the
        support threshold bounds (at most the average basket size divided by s).
        """
        counts = {r["item"]: r["item_freq"] for r in self.item_counts().collect()}
        if not counts:
            return items
        lookup = F.create_map(*[x for kv in counts.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
        key = lambda x: F.coalesce(F.element_at(lookup, x), F.lit(0))
        return F.array_sort(items, lambda a, b: F.when(key(a) < key(b), -1)
                            .when(key(a) > key(b), 1)
                            .when(a < b, -1).when(a > b, 1).otherwise(0))

    def closed(self) -> DataFrame:
        """Frequent sets that no frequent proper superset matches in count.

        It is enough to look one item up: if a larger superset had the same count,
        so would the one-item extension on the way to it.
        """
        matched = (self.splits().where(F.col("union_freq") == F.col("ante_freq"))
                   .select(F.col("antecedent").alias("items")).distinct())
        return self.itemsets.join(matched, "items", "left_anti")

    def maximal(self) -> DataFrame:
        """Frequent sets with no frequent proper superset (the border)."""
        covered = self.splits().select(F.col("antecedent").alias("items")).distinct()
        return self.itemsets.join(covered, "items", "left_anti")


def mine_itemsets(baskets: DataFrame, min_support: float, items_col: str = "items",
                  n_baskets: int | None = None) -> Mined:
    """Mine frequent item sets of the ``items_col`` arrays of ``baskets``.

    Repeated and null items are dropped per basket first (a basket holds an item
    or not).  Rows whose array is null are not baskets.  The result is checkpointed
    because rules, closed and maximal sets all reuse it.
    """
    if not 0.0 < float(min_support) <= 1.0:
        raise ValueError("min_support must be in (0, 1]")
    spark = baskets.sparkSession
    tx = (baskets.where(F.col(items_col).isNotNull())
          .select(mining_items(F.col(items_col)).alias("items")))
    # A null added to every basket counts the baskets themselves.
    counts = materialize(tx.select(F.explode(F.array_append("items", F.lit(None))).alias("item")).groupBy("item").count())
    total = sum(r["count"] for r in counts.where("item IS NULL").collect())
    n = total if n_baskets is None else n_baskets
    least = min_count(min_support, n)
    # There are at most the average basket size divided by the support of them.
    items = sorted(r["item"] for r in counts.where(F.col("item").isNotNull() & (F.col("count") >= least)).collect())
    if not items:
        empty = spark.createDataFrame([], ITEMSET_SCHEMA)
        return Mined(empty.withColumn("size", F.size("items")), n, float(min_support))
    itemsets = _mine_blocks(tx, items, least, total)
    return Mined(materialize(itemsets.withColumn("size", F.size("items"))), n, float(min_support))


def _mine_blocks(tx: DataFrame, items: list[str], least: int, total: int) -> DataFrame:
    """``items, freq`` of the sets of the frequent ``items`` that at least ``least`` of the ``total`` baskets hold."""
    n_blocks = max(1, min(total // BLOCK_BASKETS, least // BLOCK_LEAST))
    blocks = basket_blocks(tx, items, n_blocks)
    if n_blocks == 1:
        return frequent_by_block(blocks, items, least, total).select("items", "freq")
    blocks = materialize(blocks)
    found = materialize(frequent_by_block(blocks, items, least, total).groupBy("items").agg(
        F.sum("freq").alias("freq"), F.count(F.lit(1)).alias("blocks"), F.sum(F.col("least") - 1).alias("below")))
    # A block that left a set out has fewer baskets with it than it asks for.
    below = sum(-(-least * r["n"] // total) - 1 for r in blocks.select("n").collect())
    everywhere = F.col("blocks") == n_blocks
    unsure = found.where(~everywhere & (F.col("freq") + below - F.col("below") >= least))
    counted = count_in_blocks(blocks, items, unsure.select("items")).groupBy("items").agg(F.sum("freq").alias("freq"))
    return found.where(everywhere).select("items", "freq").unionByName(counted).where(F.col("freq") >= least)


def item_frequencies(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """Basket count of every distinct item, without a threshold: ``item, baskets``.

    Each basket's items are de-duplicated before exploding, and the aggregation is
    combined map-side, so a very common item does not concentrate rows in a task.
    """
    return (baskets.select(F.explode(mining_items(F.col(items_col))).alias("item"))
            .groupBy("item").agg(F.count(F.lit(1)).alias("baskets")))
