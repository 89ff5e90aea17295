"""Jobs that read the occurrence feed as a stream and survive restarts.

Every job processes all data available now and stops (``availableNow``); run
again, it resumes from its checkpoint and only processes new files.  Results do
not depend on how the feed is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import normalize_region
from ..sources.tables import OCCURRENCES
from ..sources.territories import domain, small_domain
from ..streaming.feed import (CurrentStateSink, feed_stream, job_folder, latest,
                              run_available)

LATE_AFTER_DAYS = 365


def _kept_from_state(state: DataFrame, dom: DataFrame) -> DataFrame:
    live = state.where((F.col("status") == "present") & F.col("taxon_id").isNotNull())
    live = live.withColumn("region", normalize_region(F.col("region_code")))
    return live.join(F.broadcast(dom.select(F.col("code").alias("region"))), "region", "left_semi")


def _state_job(spark: SparkSession, tables_dir: str, job: str, derive_name: str, derive,
               folder: str | None, max_files_per_trigger: int | None) -> DataFrame:
    base = folder or job_folder(spark, job, tables_dir)
    sink = CurrentStateSink(base, {derive_name: derive})
    stream = feed_stream(spark, tables_dir, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(sink), f"{base}/_checkpoint")
    return latest(spark, f"{base}/{derive_name}")


def occurrence_stream_baskets_job(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-taxon territory baskets kept current from the streamed feed."""
    dom = domain(spark, tables_dir).select("code").cache()
    dom.count()

    def group(kept: DataFrame) -> DataFrame:
        return kept.groupBy("taxon_id").agg(F.array_sort(F.collect_set("region")).alias("items"),
                                            F.count(F.lit(1)).alias("records"))

    def baskets(ctx) -> DataFrame:
        """Upsert keyed by taxon: only taxa the batch touches are recomputed."""
        if ctx.prev is None or ctx.prev_state is None:
            return group(_kept_from_state(ctx.state, dom))
        ids = ctx.batch.select("occ_id").distinct()
        touched = (ctx.prev_state.join(ids, "occ_id", "left_semi").select("taxon_id")
                   .unionByName(ctx.batch.select("taxon_id"))
                   .where(F.col("taxon_id").isNotNull()).distinct())
        fresh = group(_kept_from_state(ctx.state.join(touched, "taxon_id", "left_semi"), dom))
        return ctx.prev.join(touched, "taxon_id", "left_anti").unionByName(fresh)

    out = _state_job(spark, tables_dir, "occurrence_stream_baskets", "baskets", baskets,
                     folder, max_files_per_trigger)
    if out is None:
        return spark.createDataFrame([], "taxon_id bigint, items array<string>, records bigint")
    return out


def stream_region_taxa_counts_job(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Taxa and records present per territory, kept current from the streamed feed."""
    dom = domain(spark, tables_dir).select("code").cache()
    dom.count()

    def counts(ctx) -> DataFrame:
        kept = _kept_from_state(ctx.state, dom)
        per = kept.groupBy(F.col("region").alias("code")).agg(
            F.countDistinct("taxon_id").alias("taxa"), F.count(F.lit(1)).alias("records"))
        return F.broadcast(dom).join(per, "code", "left").select(
            "code", F.coalesce("taxa", F.lit(0)).cast("bigint").alias("taxa"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))

    out = _state_job(spark, tables_dir, "stream_region_taxa_counts", "counts", counts,
                     folder, max_files_per_trigger)
    if out is None:
        return F.broadcast(dom).select("code", F.lit(0).cast("bigint").alias("taxa"),
                                       F.lit(0).cast("bigint").alias("records"))
    return out


def stream_dedup_occurrences_job(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Each record version ``(occ_id, loaded_at)`` appended exactly once to a table.

    The stream remembers every version it has written, so a row is kept however late it
    arrives; the file sink commits each batch once.  That state grows with the number of
    versions: on a large feed, use the RocksDB state store.
    """
    base = folder or job_folder(spark, "stream_dedup_occurrences", tables_dir)
    stream = feed_stream(spark, tables_dir, max_files_per_trigger).dropDuplicates(["occ_id", "loaded_at"])
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", f"{base}/table")
    run_available(writer, f"{base}/_checkpoint")
    return spark.read.schema(OCCURRENCES).parquet(f"{base}/table").select(
        "occ_id", "loaded_at", "taxon_id", "taxon_name", "region_code", "observed_at",
        "status", "source", "remarks")


def stream_region_daily_counts_job(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Records and taxa per territory and observation day; late rows go to a side table.

    Each micro-batch writes its counted facts ``(day, region, occ_id, taxon_id)``
    and its late rows under its batch id; the counts are distinct counts over all
    committed facts, so repeats and re-sent versions count once per day and region.
    """
    base = folder or job_folder(spark, "stream_region_daily_counts", tables_dir)
    dom, _ = small_domain(spark, tables_dir)
    codes = dom.select(F.col("code").alias("region")).cache()
    codes.count()

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("region", normalize_region(F.col("region_code")))
                .where((F.col("status") == "present") & F.col("taxon_id").isNotNull()
                       & F.col("observed_at").isNotNull()
                       & (F.col("observed_at") <= F.col("loaded_at")))
                .join(F.broadcast(codes), "region", "left_semi"))
        late = F.col("observed_at") < F.col("loaded_at") - F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
        rows.where(late).write.mode("overwrite").parquet(f"{base}/late/batch={batch_id}")
        facts = rows.where(~late).select(F.to_date("observed_at").alias("day"), "region",
                                         "occ_id", "taxon_id").distinct()
        facts.write.mode("overwrite").parquet(f"{base}/facts/batch={batch_id}")

    stream = feed_stream(spark, tables_dir, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(sink), f"{base}/_checkpoint")
    schema = "day date, region string, occ_id bigint, taxon_id bigint, batch bigint"
    try:
        facts = spark.read.schema(schema).parquet(f"{base}/facts")
    except AnalysisException as missing:  # no batch has been written yet
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "day date, region string, records bigint, taxa bigint")
    return facts.groupBy("day", "region").agg(F.countDistinct("occ_id").alias("records"),
                                              F.countDistinct("taxon_id").alias("taxa"))
