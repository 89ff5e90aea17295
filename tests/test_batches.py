"""Night-by-night maintenance: restart resumes, re-runs change nothing, results match batch."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from basketry.operators.mining import mine_itemsets
from basketry.plans import batch_jobs as B
from basketry.plans import checklist_jobs as C
from basketry.plans import mining_jobs as M
from basketry.plans import occurrence_jobs as O
from basketry.plans import territory_jobs as T
from basketry.plans.oracles import BASKETS_WITH_UPDATE_TIME_SQL
from basketry.sinks import read_published

from .compare import duck, rows_of_spark, rows_of_sql


def test_upsert_resumes_after_stop(spark, data_root):
    tables = os.path.join(data_root, "odd")
    base = tempfile.mkdtemp(prefix="run-")
    job = B.NightlyBaskets(spark, tables, base, dates_per_commit=120)
    job.run(max_commits=3)
    assert job._current() is not None
    final = job.run()
    assert rows_of_spark(final) == rows_of_sql(duck(tables), BASKETS_WITH_UPDATE_TIME_SQL)
    again = B.NightlyBaskets(spark, tables, base, dates_per_commit=120).run()
    assert rows_of_spark(again) == rows_of_spark(final)


def test_records_are_written_once_for_all_waiting_commits(spark, data_root):
    tables, base = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-")
    seen = []
    B.NightlyBaskets(spark, tables, base, dates_per_commit=300, on_commit=lambda before, after, gone, new, baskets: seen.append(
        (gone.count(), new.count(), baskets.count()))).run()
    assert len(seen) == 4
    for (_, _, n), (gone, new, after) in zip([(0, 0, 0), *seen], seen):
        assert n - gone + new == after
    assert len(os.listdir(f"{base}/tables")) == 1


def test_rows_that_arrive_late_for_an_applied_date_count(spark, data_root):
    whole = spark.read.parquet(os.path.join(data_root, "sf0.001", "occurrences.parquet"))
    tables, base = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    os.symlink(os.path.join(data_root, "sf0.001", "territories.parquet"), f"{tables}/territories.parquet")
    early = F.xxhash64("occ_id", "loaded_at") % 5 != 0
    whole.where(early).write.parquet(f"{tables}/occurrences.parquet")
    B.NightlyBaskets(spark, tables, base, dates_per_commit=600).run()
    whole.where(~early).write.mode("append").parquet(f"{tables}/occurrences.parquet")
    got = B.NightlyBaskets(spark, tables, base, dates_per_commit=600).run()
    want = O.occurrence_baskets_job(spark, tables)
    assert rows_of_spark(got.select("taxon_id", "items", "records")) == rows_of_spark(want.select("taxon_id", "items", "records"))


def test_current_records_are_merged_as_the_feed_grows(spark, data_root):
    whole = spark.read.parquet(os.path.join(data_root, "odd", "occurrences.parquet"))
    tables, base = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for part in range(3):
        whole.where(F.pmod(F.xxhash64("occ_id", "loaded_at"), F.lit(3)) == part).write.mode("append").parquet(f"{tables}/occurrences.parquet")
        got = O.occurrence_latest_versions_job(spark, tables, out_dir=base)
    want = O.occurrence_latest_versions_job(spark, os.path.join(data_root, "odd"), out_dir=tempfile.mkdtemp(prefix="run-"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_territory_vectors_follow_their_tables(spark, data_root):
    tables = tempfile.mkdtemp(prefix="run-")
    os.symlink(os.path.join(data_root, "odd", "territories.parquet"), f"{tables}/territories.parquet")
    lines = spark.read.parquet(os.path.join(data_root, "odd", "basket_lines.parquet"))
    sizes = []
    for part in range(2):
        lines.where(F.pmod("line_no", F.lit(2)) == part).write.mode("append").parquet(f"{tables}/basket_lines.parquet")
        sizes.append(T.entity_vectors_job(spark, tables).count())
        assert T.entity_vectors_job(spark, tables).count() == sizes[-1]
    assert sizes[0] < sizes[1] == T.entity_vectors_job(spark, os.path.join(data_root, "odd")).count()


def test_refreshed_itemsets_equal_full_mining(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = B.incremental_itemset_refresh_job(spark, tables, out_dir=tempfile.mkdtemp(prefix="run-"),
                                            dates_per_commit=365)
    mined = mine_itemsets(O.occurrence_baskets_job(spark, tables), 0.01)
    want = mined.itemsets.select("items", "freq", F.lit(mined.n_baskets).cast("bigint").alias("n"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_published_tables_are_identical_on_rerun(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    base = tempfile.mkdtemp(prefix="run-")
    M.mining_results_write_job(spark, tables, out_dir=base)
    first = (rows_of_spark(read_published(spark, base, "itemsets")),
             rows_of_spark(read_published(spark, base, "rules")))
    M.mining_results_write_job(spark, tables, out_dir=base)
    assert first == (rows_of_spark(read_published(spark, base, "itemsets")),
                     rows_of_spark(read_published(spark, base, "rules")))
    out = tempfile.mkdtemp(prefix="run-")
    rows = C.ingest_basket_lines_job(spark, tables, out_dir=out)
    baskets = rows_of_spark(spark.read.parquet(f"{out}/baskets"))
    C.ingest_basket_lines_job(spark, tables, out_dir=out)
    assert rows_of_spark(spark.read.parquet(f"{out}/baskets")) == baskets
    assert sum(baskets.values()) == rows.where(F.col("reason").isNull()).count()
