"""The territory domain: the ordered list of entities that clustering works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

# The domain is a dimension table; it must stay below this many rows to be broadcast.
DOMAIN_BROADCAST_LIMIT = 1_000_000


def read_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All territory rows: ``pos, code, name, country, kind, lat, lon``."""
    return read_table(spark, tables_dir, "territories")


def domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, code`` of every territory; ``pos`` is the seed-drawing order."""
    return read_territories(spark, tables_dir).select("pos", "code")


def small_domain(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """The domain with a broadcast hint, after checking its size, and its row count."""
    dom = domain(spark, tables_dir)
    n = dom.count()
    if n > DOMAIN_BROADCAST_LIMIT:
        return dom, n
    return F.broadcast(dom), n


def code_at(spark: SparkSession, tables_dir: str, pos: int) -> str:
    """The territory code at domain position ``pos`` (a job parameter, one row)."""
    row = domain(spark, tables_dir).where(F.col("pos") == pos).select("code").first()
    if row is None:
        raise ValueError(f"no territory at position {pos}")
    return row["code"]
