"""Entities as sparse 0/1 vectors over features, kept as a long table of the ones.

Transposing baskets makes every domain item an *entity* whose *features* are the
names of the baskets listing it.  One array or map per entity would not fit in a
row when there are very many features, so the primary form is the long incidence
table ``(code, pos, feature)``; zero vectors and pairs sharing nothing have no
rows and are restored from the domain with outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cooccurrence import pair_counts


def incidence(baskets: DataFrame, dom: DataFrame, feature_col: str = "name",
              items_col: str = "items") -> DataFrame:
    """``code, pos, feature`` for every domain code listed in a basket of that feature.

    Items must equal a domain code exactly.  Repeats within a basket and baskets
    sharing a name collapse to one row.  ``dom`` (``pos, code``) should carry a
    broadcast hint when its size allows.
    """
    listed = baskets.select(
        F.col(feature_col).alias("feature"),
        F.explode(F.array_distinct(F.col(items_col))).alias("code"))
    return listed.join(dom, "code").select("code", "pos", "feature").distinct()


def entity_sizes(inc: DataFrame, dom: DataFrame) -> DataFrame:
    """``pos, code, size`` for every domain entity; entities in no basket get 0."""
    counts = inc.groupBy("pos").agg(F.count(F.lit(1)).alias("size"))
    return dom.join(counts, "pos", "left").select(
        "pos", "code", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))


def domain_pairs(dom: DataFrame, n_entities: int) -> DataFrame:
    """Every pair of domain entities with ``pos_a < pos_b``: ``pos_a, code_a, pos_b, code_b``.

    Each entity lists the positions after its own with ``sequence`` and an
    equi-join looks the partner up, so no cross join is planned.
    """
    last = n_entities - 1
    later = F.when(F.col("pos") < last, F.sequence(F.col("pos") + 1, F.lit(last)).cast("array<bigint>")) \
        .otherwise(F.array().cast("array<bigint>"))
    left = dom.select(F.col("pos").alias("pos_a"), F.col("code").alias("code_a"),
                      F.explode(later).alias("pos_b"))
    right = dom.select(F.col("pos").alias("pos_b"), F.col("code").alias("code_b"))
    return left.join(right, "pos_b").select("pos_a", "code_a", "pos_b", "code_b")


def pair_overlaps(inc: DataFrame, dom: DataFrame, n_entities: int) -> DataFrame:
    """All domain pairs (``pos_a < pos_b``) with their sizes and number of shared features.

    Columns: ``pos_a, code_a, pos_b, code_b, size_a, size_b, overlap``.
    """
    sizes = entity_sizes(inc, dom)
    together = pair_counts(inc, "feature", "pos")
    pairs = domain_pairs(dom, n_entities)
    size_a = F.broadcast(sizes.select(F.col("pos").alias("pos_a"), F.col("size").alias("size_a")))
    size_b = F.broadcast(sizes.select(F.col("pos").alias("pos_b"), F.col("size").alias("size_b")))
    shared = together.select(F.col("a").alias("pos_a"), F.col("b").alias("pos_b"),
                             F.col("together").alias("overlap"))
    return (pairs.join(size_a, "pos_a").join(size_b, "pos_b")
            .join(shared, ["pos_a", "pos_b"], "left")
            .select("pos_a", "code_a", "pos_b", "code_b", "size_a", "size_b",
                    F.coalesce("overlap", F.lit(0)).cast("bigint").alias("overlap")))


def squared_distances(overlaps: DataFrame) -> DataFrame:
    """Add ``dist2 = size_a + size_b - 2 * overlap``: the size of the symmetric difference."""
    return overlaps.withColumn(
        "dist2", (F.col("size_a") + F.col("size_b") - 2 * F.col("overlap")).cast("bigint"))


def both_directions(pairs: DataFrame, cols: list[str]) -> DataFrame:
    """Turn ``a < b`` pair rows into rows for both orders: ``pos, code, other_pos, other``."""
    fwd = pairs.select(F.col("pos_a").alias("pos"), F.col("code_a").alias("code"),
                       F.col("pos_b").alias("other_pos"), F.col("code_b").alias("other"), *cols)
    rev = pairs.select(F.col("pos_b").alias("pos"), F.col("code_b").alias("code"),
                       F.col("pos_a").alias("other_pos"), F.col("code_a").alias("other"), *cols)
    return fwd.unionByName(rev)


def membership(probes: DataFrame, inc: DataFrame, dom: DataFrame) -> DataFrame:
    """Answer ``(feature, code)`` probes: is ``feature`` among the features of ``code``?

    ``present`` is null when either side is null or the code is outside the domain,
    else true or false.  Other probe columns are kept.
    """
    known = dom.select(F.col("code").alias("_code"), F.lit(True).alias("_in_domain"))
    hits = inc.select(F.col("code").alias("_hit_code"), F.col("feature").alias("_hit_feature"),
                      F.lit(True).alias("_hit"))
    joined = (probes.join(known, probes["code"] == known["_code"], "left")
              .join(hits, (F.col("code") == F.col("_hit_code"))
                    & (F.col("feature") == F.col("_hit_feature")), "left"))
    present = (F.when(F.col("feature").isNull() | F.col("code").isNull()
                      | F.col("_in_domain").isNull(), F.lit(None).cast("boolean"))
               .otherwise(F.coalesce(F.col("_hit"), F.lit(False))))
    return joined.withColumn("present", present).drop(
        "_code", "_in_domain", "_hit_code", "_hit_feature", "_hit")
