"""Applying the occurrence feed night by night: upserted baskets and refreshed item sets.

A *batch* is every feed row loaded on one calendar date; batches apply in date
order.  The state is the current version of every record, merged batch after
batch by "latest ``loaded_at`` wins", which makes re-applying a batch a no-op.
Commits upsert the basket table: baskets of the taxa that a commit touches replace their
old rows, and taxa left with no items lose their row.  A progress file records the rows
applied of every date, so a restarted job resumes at the first unapplied batch, and a date
that has gained rows since is applied again.

Record versions and baskets are tables with a period each: a row holds from the commit
``since`` until the commit ``until``.  All batches that are waiting are worked into them at
once, so records are shuffled and written once and not again with every commit.  A commit
then renames the progress file into place, which names the tables and how far they are
applied; a stop in between leaves the previous commit current.

``dates_per_commit`` groups consecutive batches into one commit: because the
merge is associative, the tables after a commit equal those after applying its
batches one by one; larger commits trade publication frequency for fewer jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.border import count_with_border, update_with_border
from ..operators.mining import min_count
from ..sinks import publish_table, read_published, read_text_file, write_text_file
from ..sources.occurrences import VERSION_COLS, current_records, read_occurrences, with_region
from ..sources.territories import small_domain
from ..streaming.feed import job_folder

STATE_COLS = ["taxon_id", "region_code", "status"]
VERSIONS_SCHEMA = "occ_id bigint, loaded_at timestamp_ntz, taxon_id bigint, region_code string, status string"
# The commit that ends what still holds.
NEVER = 2**31 - 1
BASKETS_SCHEMA = "taxon_id bigint, items array<string>, records bigint, updated_at timestamp_ntz"


def _commits(dates: list[dt.date], dates_per_commit: int) -> list[list[dt.date]]:
    return [dates[i:i + dates_per_commit] for i in range(0, len(dates), dates_per_commit)]


def unapplied_dates(feed: DataFrame, applied: dict[str, int]) -> dict[str, int]:
    """Rows of each date of ``feed`` (load_date) that has another number of rows than was ``applied``."""
    rows = {r["load_date"].isoformat(): r["count"] for r in feed.groupBy("load_date").count().collect()}
    return {d: n for d, n in sorted(rows.items()) if n != applied.get(d)}


def merge_current_records(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """The current version of every record, withdrawn ones included, kept as a table under ``base``.

    Only dates that are new or have gained rows are read from the feed and merged into the
    table, later loads replacing earlier ones.  A stop leaves the previous version current.
    """
    text = read_text_file(spark, f"{base}/_progress")
    found = json.loads(text) if text else {"applied": {}, "state": None}
    feed = read_occurrences(spark, tables_dir).withColumn("load_date", F.to_date("loaded_at"))
    new = unapplied_dates(feed, found["applied"])
    if new or not found["state"]:
        if found["state"]:
            batch = feed.where(F.col("load_date").isin([dt.date.fromisoformat(d) for d in new]))
            rows = batch.select("occ_id", "loaded_at", *VERSION_COLS).unionByName(spark.read.parquet(found["state"]))
        else:
            rows = feed
        found = {"applied": found["applied"] | new, "state": f"{base}/state/v={uuid.uuid4().hex}"}
        current_records(rows).write.parquet(found["state"])
        write_text_file(spark, f"{base}/_progress", json.dumps(found))
    return spark.read.parquet(found["state"])


class NightlyBaskets:
    """Per-taxon basket table maintained from nightly batches of the feed."""

    def __init__(self, spark: SparkSession, tables_dir: str, base: str,
                 dates_per_commit: int = 31, on_commit=None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.base = base.rstrip("/")
        self.dates_per_commit = dates_per_commit
        self.on_commit = on_commit
        dom, _ = small_domain(spark, tables_dir)
        self.codes = dom.select(F.col("code").alias("region"))

    def _current(self) -> dict | None:
        """Rows ``applied`` of every date, the folder of the tables, and the last commit of them."""
        found = json.loads(read_text_file(self.spark, f"{self.base}/_progress") or "{}")
        return found if "tables" in found else None

    def _table(self, name: str, current: dict, schema: str) -> DataFrame:
        """The rows of a table that hold as of the ``current`` commit."""
        rows = self.spark.read.schema(f"{schema}, since int, until int").parquet(f"{current['tables']}/{name}")
        return rows.where((F.col("since") <= current["commit"]) & (F.col("until") > current["commit"])).drop("since", "until")

    def _versions(self, feed: DataFrame, commits: list[list[dt.date]], current: dict | None) -> DataFrame:
        """Record versions of the ``commits`` (numbered from 1) and those current before them (0), each with its period."""
        dates = self.spark.createDataFrame([(d, i) for i, some in enumerate(commits, 1) for d in some], "load_date date, since int")
        rows = feed.join(F.broadcast(dates), "load_date").select("occ_id", "loaded_at", *STATE_COLS, "since")
        if current:
            rows = rows.unionByName(self._table("versions", current, VERSIONS_SCHEMA).withColumn("since", F.lit(0)))
        newest = rows.groupBy("occ_id", "since").agg(F.max(F.struct("loaded_at", *STATE_COLS)).alias("v"))
        # A later version ends an earlier one, and one that comes too late never holds.
        later = Window.partitionBy("occ_id").orderBy(F.col("v").desc(), "since").rowsBetween(Window.unboundedPreceding, -1)
        return (newest.withColumn("until", F.coalesce(F.min("since").over(later), F.lit(NEVER)))
                .where("since < until").select("occ_id", "v.*", "since", "until"))

    def _baskets(self, versions: DataFrame) -> DataFrame:
        """The basket of every taxon after each commit that touches it, with its period."""
        known = self.codes.withColumn("known", F.lit(True))
        place = F.when((F.col("status") == "present") & F.col("known"), F.col("region"))
        # Withdrawn records have no place but count for the time of the last update.
        parts = (with_region(versions.where("taxon_id IS NOT NULL")).join(known, "region", "left")
                 .groupBy("taxon_id", "since", "until", place.alias("place"))
                 .agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("at")))
        taxa = parts.groupBy("taxon_id").agg(F.collect_list(F.struct("since", "until", "place", "n", "at")).alias("parts"))
        turns = F.array_sort(F.array_union("parts.since", "parts.until"))
        periods = F.arrays_zip(turns.alias("since"), F.slice(turns, 2, F.size(turns)).alias("until"))
        turned = taxa.select("taxon_id", "parts", F.explode(periods).alias("p")).select(
            "taxon_id", F.col("p.since").alias("since"), F.coalesce("p.until", F.lit(NEVER)).alias("until"),
            F.filter("parts", lambda x: (x["since"] <= F.col("p.since")) & (x["until"] > F.col("p.since"))).alias("held"))
        placed = turned.withColumn("placed", F.filter("held", lambda x: x["place"].isNotNull())).where(F.size("placed") > 0)
        return placed.select(
            "taxon_id", F.array_sort(F.array_distinct("placed.place")).alias("items"),
            F.aggregate("placed.n", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("records"),
            F.array_max("held.at").alias("updated_at"), "since", "until")

    def run(self, max_commits: int | None = None) -> DataFrame:
        """Apply every unapplied batch (or the next ``max_commits`` commits of them)."""
        feed = read_occurrences(self.spark, self.tables_dir).withColumn("load_date", F.to_date("loaded_at"))
        current = self._current()
        rows = unapplied_dates(feed, current["applied"] if current else {})
        commits = _commits([dt.date.fromisoformat(d) for d in rows], self.dates_per_commit)[:max_commits]
        if commits:
            tables = f"{self.base}/tables/v={uuid.uuid4().hex}"
            self._versions(feed, commits, current).write.parquet(f"{tables}/versions")
            self._baskets(self.spark.read.parquet(f"{tables}/versions")).write.parquet(f"{tables}/baskets")
            baskets = self.spark.read.parquet(f"{tables}/baskets")
        for number, commit in enumerate(commits, 1):
            before, applied = current, current["applied"] if current else {}
            current = {"applied": applied | {d.isoformat(): rows[d.isoformat()] for d in commit}, "tables": tables, "commit": number}
            if self.on_commit:
                self.on_commit(before and f"{before['tables']}/commit-{before['commit']}", f"{tables}/commit-{number}",
                               baskets.where(F.col("until") == number), baskets.where(F.col("since") == number),
                               self._table("baskets", current, BASKETS_SCHEMA))
            write_text_file(self.spark, f"{self.base}/_progress", json.dumps(current))
        if current is None:
            return self.spark.createDataFrame([], BASKETS_SCHEMA)
        return self._table("baskets", current, BASKETS_SCHEMA)


def basket_upsert_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      dates_per_commit: int = 31) -> DataFrame:
    """The per-taxon basket table after merging every nightly batch in load order."""
    base = out_dir or job_folder(spark, "basket_upsert", tables_dir)
    return NightlyBaskets(spark, tables_dir, base, dates_per_commit).run()


def incremental_itemset_refresh_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                    dates_per_commit: int = 92, min_support: float = 0.01) -> DataFrame:
    """Frequent territory sets of the taxon baskets, republished after every commit.

    Counts follow from the baskets that a commit changes; all baskets are read only when the
    border of the frequent sets moves.  Counts are kept beside the basket version they belong
    to, so a commit that is repeated after a stop starts from the right ones.
    """
    base = out_dir or job_folder(spark, "itemset_refresh", tables_dir)

    def publish(before: str | None, after: str, gone: DataFrame, new: DataFrame, baskets: DataFrame) -> None:
        if before is None:
            counted = count_with_border(baskets, min_support)
        else:
            counted = update_with_border(spark.read.parquet(f"{before}-counts"), gone, new, baskets, min_support)
        counted.write.parquet(f"{after}-counts")
        n = baskets.count()
        publish_table(counted.where(F.col("freq") >= min_count(min_support, n)).select(
            "items", "freq", F.lit(n).cast("bigint").alias("n")), base, "itemsets")

    NightlyBaskets(spark, tables_dir, base, dates_per_commit, on_commit=publish).run()
    try:
        return read_published(spark, base, "itemsets")
    except FileNotFoundError:
        return spark.createDataFrame([], "items array<string>, freq bigint, n bigint")
