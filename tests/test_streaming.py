"""Streaming jobs give the batch answer whatever the micro-batches, and restart cleanly."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from basketry.plans import occurrence_jobs as O
from basketry.plans import stream_jobs as S

from .compare import rows_of_spark


@pytest.fixture(scope="module")
def split_feed(data_root):
    """The odd feed cut into five arrival-ordered files, plus the other tables."""
    src = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="run-")
    for t in ("territories", "taxa"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    feed = pq.read_table(os.path.join(src, "occurrences.parquet"))
    os.makedirs(os.path.join(folder, "occurrences.parquet"))
    step = (feed.num_rows + 4) // 5
    for i in range(5):
        pq.write_table(feed.slice(i * step, step),
                       os.path.join(folder, "occurrences.parquet", f"part-{i}.parquet"))
    return folder


def test_baskets_independent_of_micro_batches(spark, split_feed):
    out = tempfile.mkdtemp(prefix="run-")
    got = S.occurrence_stream_baskets_job(spark, split_feed, folder=out, max_files_per_trigger=1)
    assert rows_of_spark(got) == rows_of_spark(O.occurrence_baskets_job(spark, split_feed))
    again = S.occurrence_stream_baskets_job(spark, split_feed, folder=out, max_files_per_trigger=1)
    assert rows_of_spark(again) == rows_of_spark(got)


def test_dedup_writes_each_version_once(spark, split_feed):
    feed = spark.read.parquet(f"{split_feed}/occurrences.parquet")
    versions = rows_of_spark(feed.select("occ_id", "loaded_at").distinct())
    for files in (1, 2, None):
        out = tempfile.mkdtemp(prefix="run-")
        for _ in range(2):  # the second run starts from the first one's progress
            table = S.stream_dedup_occurrences_job(spark, split_feed, folder=out, max_files_per_trigger=files)
            assert rows_of_spark(table.select("occ_id", "loaded_at")) == versions


def test_counts_independent_of_micro_batches(spark, split_feed):
    one = S.stream_region_taxa_counts_job(spark, split_feed, folder=tempfile.mkdtemp(prefix="run-"))
    many = S.stream_region_taxa_counts_job(spark, split_feed, folder=tempfile.mkdtemp(prefix="run-"),
                                           max_files_per_trigger=1)
    assert rows_of_spark(one) == rows_of_spark(many)
    d1 = S.stream_region_daily_counts_job(spark, split_feed, folder=tempfile.mkdtemp(prefix="run-"))
    d2 = S.stream_region_daily_counts_job(spark, split_feed, folder=tempfile.mkdtemp(prefix="run-"),
                                          max_files_per_trigger=1)
    assert rows_of_spark(d1) == rows_of_spark(d2)
