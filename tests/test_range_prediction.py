"""Predicted additions to ranges against brute force and against the most common territories."""

from __future__ import annotations

import random
from collections import Counter

from basketry.plans.range_jobs import likely_additions, taxon_range_prediction_job
from basketry.sinks import read_published
from basketry.sources.occurrences import cutoff, kept_records, taxon_baskets


def test_likely_additions(spark):
    draw = random.Random(4)
    codes = [f"t{i:02d}" for i in range(14)]
    ranges = [sorted(draw.sample(codes[:12], draw.choice([1, 1, 2, 3, 5, 12]))) for _ in range(60)] + [["t13"]]
    size = Counter(c for r in ranges for c in r)
    both = Counter((a, b) for r in ranges for a in r for b in r)
    by_size = sorted(codes, key=lambda c: (-size[c], c))
    found = likely_additions(spark.createDataFrame([(i, r) for i, r in enumerate(ranges)], "id int, range array<string>"),
                             spark.createDataFrame([(c, 0) for c in codes], "code string, pos int"), 4).collect()
    assert len(found) == len({tuple(r) for r in ranges})
    for row in found:
        rest = [c for c in by_size if c not in row.range]
        score = {c: sum(10**9 * both[h, c] // size[h] for h in row.range) for c in rest}
        assert row.common == rest[:4]
        assert row.likely == sorted(rest, key=lambda c: -score[c])[:4]


def test_predictions_beat_the_most_common_territories(spark, small, tmp_path):
    found = taxon_range_prediction_job(spark, small, out_dir=str(tmp_path)).collect()
    assert len({(r.taxon_id, r.region) for r in found}) == len({(r.taxon_id, r["rank"]) for r in found}) == len(found)
    hits = read_published(spark, str(tmp_path), "hits").first()
    ranges = taxon_baskets(kept_records(spark, small, as_of=cutoff("2026-01-01"))).collect()
    territories = spark.read.parquet(f"{small}/territories.parquet").count()
    assert Counter(r.taxon_id for r in found) == {
        r.taxon_id: min(10, territories - len(r["items"])) for r in ranges if len(r["items"]) < territories}
    assert hits.taxa == len(ranges)
    assert hits.likely >= 1.4 * hits.common > 0


def test_later_records_change_no_prediction(spark, small, tmp_path):
    whole = taxon_range_prediction_job(spark, small, "2025-01-01", out_dir=str(tmp_path / "a"))
    feed = spark.read.parquet(f"{small}/occurrences.parquet").where("loaded_at < '2025-01-01'")
    feed.write.parquet(str(tmp_path / "then/occurrences.parquet"))
    spark.read.parquet(f"{small}/territories.parquet").write.parquet(str(tmp_path / "then/territories.parquet"))
    then = taxon_range_prediction_job(spark, str(tmp_path / "then"), "2025-01-01", out_dir=str(tmp_path / "b"))
    assert sorted(whole.collect()) == sorted(then.collect())


def test_no_taxa(spark, small, tmp_path):
    assert taxon_range_prediction_job(spark, small, "2000-01-01", out_dir=str(tmp_path)).count() == 0
