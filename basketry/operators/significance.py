"""How likely an association rule is to be chance, corrected for the number of rules tested."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .numbering import dense_index

_TERMS = 4096
_CHUNK = 100_000


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def log10_chance(total: int, marked: int, drawn: int, hits: int) -> float:
    """log10 of the chance that ``drawn`` of ``total`` things, ``marked`` of them marked, hold at
    least ``hits`` marked ones.  Sums the tail that falls off from ``hits``, so it takes few
    terms at any size and stays finite where the chance itself underflows."""
    if hits <= max(0, marked + drawn - total):
        return 0.0
    upper = hits * total > marked * drawn
    start = hits if upper else hits - 1
    first = _log_choose(marked, start) + _log_choose(total - marked, drawn - start) - _log_choose(total, drawn)
    tail, last, at = 1.0, 1.0, start
    while last > tail * 1e-18:
        i = at + np.arange(_TERMS, dtype=float) if upper else at - np.arange(_TERMS, dtype=float)
        other = total - marked - drawn
        if upper:  # the next term over this one
            ratio = (marked - i) * (drawn - i) / ((i + 1) * (other + i + 1))
        else:
            ratio = i * (other + i) / ((marked - i + 1) * (drawn - i + 1))
        ended = np.flatnonzero(ratio <= 0)
        terms = last * np.cumprod(ratio[:ended[0]] if len(ended) else ratio)
        tail += float(terms.sum())
        if len(ended):
            break
        last, at = float(terms[-1]), at + _TERMS if upper else at - _TERMS
    if upper:
        return (first + math.log(tail)) / math.log(10)
    return math.log1p(-min(math.exp(first + math.log(tail)), 1 - 2**-53)) / math.log(10)


def with_chance(rules: DataFrame, n_baskets: int) -> DataFrame:
    """``rules`` (consequent_freq, ante_freq, union_freq) with ``log10_p``."""
    def chance(marked: pd.Series, drawn: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([log10_chance(n_baskets, *map(int, x)) for x in zip(marked, drawn, hits)], dtype=float)
    chance.__annotations__ = {"marked": pd.Series, "drawn": pd.Series, "hits": pd.Series, "return": pd.Series}
    return rules.withColumn("log10_p", F.pandas_udf(chance, "double")("consequent_freq", "ante_freq", "union_freq"))


def with_false_discovery_rate(tests: DataFrame, key: list[str]) -> DataFrame:
    """``tests`` (log10_p and a unique ``key``) with ``log10_q``: the least share of false finds
    among all tests up to some limit that lets this one pass (step-up correction)."""
    ranked = dense_index(tests, ["log10_p", *key], "place")
    number = ranked.count()
    own = F.col("log10_p") + math.log10(max(number, 1)) - F.log10(F.col("place") + 1)
    ranked = ranked.withColumn("own", own).withColumn("chunk", F.floor(F.col("place") / _CHUNK))
    # A running minimum from the end, in chunks: their own minima are few.
    after = Window.orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    later = ranked.groupBy("chunk").agg(F.min("own").alias("least")).select("chunk", F.min("least").over(after).alias("later"))
    onwards = Window.partitionBy("chunk").orderBy(F.desc("place"))
    least = F.least(F.min("own").over(onwards), F.col("later"), F.lit(0.0))
    return ranked.join(F.broadcast(later), "chunk").withColumn("log10_q", least).drop("own", "chunk", "later", "place")
