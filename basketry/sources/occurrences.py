"""The occurrence change feed: versions of occurrence records, latest load wins.

A record ``occ_id`` may be delivered several times: exact repeats (same
``loaded_at``) are one version; a later ``loaded_at`` replaces the record and may
move it to another territory or withdraw it (``status = 'deleted'``).  The
*current* record of an ``occ_id`` is its version with the greatest ``loaded_at``.

Current records are found with one aggregation keyed by ``occ_id`` that keeps the
greatest ``(loaded_at, ...)`` struct.  The aggregation is combined map-side, so
a record re-sent very many times does not send all its copies to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import normalize_region
from ..sources.territories import small_domain
from .tables import read_table

VERSION_COLS = ["taxon_id", "taxon_name", "region_code", "observed_at", "status", "source"]


def read_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed with its declared schema."""
    return read_table(spark, tables_dir, "occurrences")


def distinct_versions(occ: DataFrame) -> DataFrame:
    """One row per record version ``(occ_id, loaded_at)``; such rows are identical."""
    return occ.dropDuplicates(["occ_id", "loaded_at"])


def current_records(occ: DataFrame, as_of: dt.datetime | None = None,
                    cols: list[str] | None = None) -> DataFrame:
    """The current version of every record, using rows loaded before ``as_of`` if given.

    Returns ``occ_id, loaded_at`` and ``cols`` (default: all version columns).
    """
    keep = cols or VERSION_COLS
    if as_of is not None:
        occ = occ.where(F.col("loaded_at") < wall_time(as_of))
    latest = occ.groupBy("occ_id").agg(F.max(F.struct("loaded_at", *keep)).alias("v"))
    return latest.select("occ_id", "v.loaded_at", *[f"v.{c}" for c in keep])


def with_region(df: DataFrame) -> DataFrame:
    """Add ``region``: the sent territory code trimmed and lower-cased."""
    return df.withColumn("region", normalize_region(F.col("region_code")))


def kept_records(spark: SparkSession, tables_dir: str, *cols: str,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """Current records that place a known taxon in a known territory.

    Keeps current versions with status ``present``, a taxon id, and a normalised
    region equal to a territory code.  Columns: ``occ_id, loaded_at, taxon_id, region``
    and ``cols``; only these are read and shuffled.
    """
    cur = current_records(read_occurrences(spark, tables_dir), as_of,
                          ["taxon_id", "region_code", "status", *cols])
    return _placed(spark, tables_dir, cur).select("occ_id", "loaded_at", "taxon_id", "region", *cols)


def _placed(spark: SparkSession, tables_dir: str, versions: DataFrame) -> DataFrame:
    """The record versions that place a known taxon in a known territory."""
    dom, _ = small_domain(spark, tables_dir)
    live = with_region(versions).where((F.col("status") == "present") & F.col("taxon_id").isNotNull())
    return live.join(dom.select(F.col("code").alias("region")), "region", "left_semi")


def memberships_then_and_now(spark: SparkSession, tables_dir: str, then: dt.datetime) -> DataFrame:
    """``taxon_id, region, was, now``: whether records placed the taxon there as of ``then``
    and whether they do today.  One pass over the feed finds both versions of a record."""
    version = F.struct("loaded_at", "taxon_id", "region_code", "status")
    both = read_occurrences(spark, tables_dir).groupBy("occ_id").agg(
        F.max(F.when(F.col("loaded_at") < wall_time(then), version)).alias("old"), F.max(version).alias("new"))
    sides = F.array(F.struct(F.lit(True).alias("past"), F.col("old").alias("v")),
                    F.struct(F.lit(False).alias("past"), F.col("new").alias("v")))
    versions = both.select(F.explode(sides).alias("side")).select("side.past", "side.v.*")
    return _placed(spark, tables_dir, versions).groupBy("taxon_id", "region").agg(
        F.bool_or("past").alias("was"), F.bool_or(~F.col("past")).alias("now"))


def taxon_baskets(kept: DataFrame, key: str = "taxon_id") -> DataFrame:
    """One basket per ``key``: ``items`` (distinct regions, sorted) and ``records``.

    A basket's items come from the territory domain, which bounds every set.
    """
    return kept.groupBy(key).agg(
        F.array_sort(F.collect_set("region")).alias("items"),
        F.count(F.lit(1)).alias("records"))


def memberships(kept: DataFrame) -> DataFrame:
    """Distinct ``(taxon_id, region)`` pairs of kept records."""
    return kept.select("taxon_id", "region").distinct()


def wall_time(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal: wall-clock time with no zone, like the feed's columns.

    Built from text so that neither the Python nor the session time zone shifts it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def cutoff(text: str) -> dt.datetime:
    """A cut-off timestamp from ``YYYY-MM-DD[ HH:MM:SS]`` text (wall time, no zone)."""
    return dt.datetime.fromisoformat(text)
