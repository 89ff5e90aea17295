"""Top-n reports: a global top-n and a top-n per group, both with a 1-based rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank_col`` 1..n.

    ``orderBy`` directly followed by ``limit`` plans as ``TakeOrderedAndProject``:
    each partition keeps its own n best and only those reach the final merge.  The
    rank is numbered over those n rows alone.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: list[str], n: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group by ``order``, with ``rank_col`` 1..n.

    A ``row_number() <= n`` filter lets Spark insert a window group limit before the
    shuffle, so each map task sends at most n rows per group: a group holding much
    of the data does not send it all to one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= n)
