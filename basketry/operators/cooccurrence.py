"""Pair co-occurrence counts without emitting pairs per input row.

Counting how many groups hold both members of a pair naively explodes every group
into all of its pairs.  Here each group is first reduced to its sorted member
list (its *pattern*) and identical patterns are counted, combining map-side, so
a pattern shared by a large share of the groups becomes one weighted row.  Only
the distinct patterns are expanded into pairs.

The members of a group are drawn from a small, checked domain (territory codes,
countries), which bounds the size of every pattern.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_pairs(members: Column) -> Column:
    """All pairs ``(a, b)`` with ``a`` before ``b`` in a sorted array without repeats."""
    last = F.size(members) - 2
    return F.flatten(F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.transform(
            F.slice(members, i + 2, F.size(members)),
            lambda y: F.struct(F.element_at(members, i + 1).alias("a"), y.alias("b")))))


def member_patterns(groups: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Distinct sorted member lists with the number of groups holding exactly that list."""
    per_group = groups.groupBy(group_col).agg(
        F.array_sort(F.collect_set(member_col)).alias("members"))
    return per_group.groupBy("members").agg(F.count(F.lit(1)).alias("groups"))


def pair_counts(groups: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """``a, b, together``: groups holding both ``a`` and ``b`` (``a < b``), for pairs seen together."""
    patterns = member_patterns(groups, group_col, member_col).where(F.size("members") >= 2)
    pairs = patterns.select(F.explode(ordered_pairs(F.col("members"))).alias("p"), "groups")
    return pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(
        F.sum("groups").cast("bigint").alias("together"))


def shared_counts(groups: DataFrame, group_col: str, member_col: str, n_members: int) -> DataFrame:
    """``pos, other, s``: groups holding both members, in both orders and with themselves.

    Members are numbers below ``n_members``, few enough for a table of all their pairs.  Each
    task adds up its groups in such a table, so no pair is written per group or pattern.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((n_members, n_members), np.int64)
        for batch in batches:
            for start in range(0, len(batch), 4096):
                held = batch.column(0).slice(start, 4096)
                # Sums of so few ones are exact.
                has = np.zeros((len(held), n_members), np.float32)
                has[pc.list_parent_indices(held).to_numpy(), held.flatten().to_numpy()] = 1
                both += (has.T @ has).astype(np.int64)
        pos, other = np.nonzero(both)
        yield pa.RecordBatch.from_pydict({"pos": pos, "other": other, "s": both[pos, other]})

    held = groups.groupBy(group_col).agg(F.collect_set(F.col(member_col).cast("bigint")).alias("held")).select("held")
    return (held.mapInArrow(count, "pos bigint, other bigint, s bigint")
            .groupBy("pos", "other").agg(F.sum("s").alias("s")))
