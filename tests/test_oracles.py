"""Every job that has reference SQL returns exactly what the SQL returns.

Runs on the small table copies with nulls, repeats and dirty values, and on the
smallest scale of the regular tables.
"""

from __future__ import annotations

import os

import pytest

from basketry.plans import batch_jobs as B
from basketry.plans import checklist_jobs as C
from basketry.plans import mining_jobs as M
from basketry.plans import occurrence_jobs as O
from basketry.plans import range_jobs as R
from basketry.plans import stream_jobs as S
from basketry.plans import territory_jobs as T
from basketry.plans.oracles import ORACLES

from .compare import diff, duck, rows_of_spark, rows_of_sql

JOBS = {
    "read_baskets": C.read_baskets_job,
    "basket_ids": C.basket_ids_job,
    "entity_domain": C.entity_domain_job,
    "render_lines": C.render_lines_job,
    "feature_vocabulary": C.feature_vocabulary_job,
    "baskets_containing": C.baskets_containing_job,
    "entity_vector": C.entity_vector_job,
    "basket_count": C.basket_count_job,
    "item_frequencies": C.item_frequencies_job,
    "basket_size_histogram": C.basket_size_histogram_job,
    "duplicate_basket_names": C.duplicate_basket_names_job,
    "out_of_domain_items": C.out_of_domain_items_job,
    "basket_quality_report": C.basket_quality_report_job,
    "pair_cooccurrence_counts": C.pair_cooccurrence_counts_job,
    "head_baskets_report": C.head_baskets_report_job,
    "ingest_basket_lines": C.ingest_basket_lines_job,
    "frequent_itemsets": M.frequent_itemsets_job,
    "association_rules": M.association_rules_job,
    "rule_interest": M.rule_interest_job,
    "rules_with_lift": M.rules_with_lift_job,
    "closed_itemsets": M.closed_itemsets_job,
    "maximal_itemsets": M.maximal_itemsets_job,
    "top_itemsets_per_size": M.top_itemsets_per_size_job,
    "top_rules_per_consequent": M.top_rules_per_consequent_job,
    "top_itemsets_report": M.top_itemsets_report_job,
    "top_rules_report": M.top_rules_report_job,
    "top_interest_report": M.top_interest_report_job,
    "top_rules_by_lift": M.top_rules_by_lift_job,
    "rule_recommendations": M.rule_recommendations_job,
    "mining_results_write": M.mining_results_write_job,
    "country_level_rules": M.country_level_rules_job,
    "nation_return_interest": M.nation_return_interest_job,
    "genus_level_itemsets": O.genus_level_itemsets_job,
    "itemsets_per_source": O.itemsets_per_source_job,
    "incremental_itemset_refresh": B.incremental_itemset_refresh_job,
    "entity_vectors": T.entity_vectors_job,
    "entity_sizes": T.entity_sizes_job,
    "squared_distance_all_pairs": T.squared_distance_all_pairs_job,
    "region_jaccard_all_pairs": T.region_jaccard_all_pairs_job,
    "nearest_territory": T.nearest_territory_job,
    "membership_report": T.membership_report_job,
    "distance_report": T.distance_report_job,
    "seed_centroids": T.seed_centroids_job,
    "occurrence_latest_versions": O.occurrence_latest_versions_job,
    "occurrence_baskets": O.occurrence_baskets_job,
    "checklist_feed_coverage": O.checklist_feed_coverage_job,
    "synonym_resolved_baskets": O.synonym_resolved_baskets_job,
    "basket_snapshot_diff": O.basket_snapshot_diff_job,
    "first_records_per_region": O.first_records_per_region_job,
    "monthly_new_arrivals": O.monthly_new_arrivals_job,
    "taxon_name_mismatches": O.taxon_name_mismatches_job,
    "orphan_taxon_ids": O.orphan_taxon_ids_job,
    "identical_range_groups": O.identical_range_groups_job,
    "ingest_occurrences": O.ingest_occurrences_job,
    "itemset_support_drift": O.itemset_support_drift_job,
    "approx_top_regions": O.approx_top_regions_job,
    "survey_completeness": R.survey_completeness_job,
    "similarity_by_distance": R.similarity_by_distance_job,
    "range_outliers": R.range_outliers_job,
    "basket_upsert": B.basket_upsert_job,
    "occurrence_stream_baskets": S.occurrence_stream_baskets_job,
    "stream_dedup_occurrences": S.stream_dedup_occurrences_job,
    "stream_region_taxa_counts": S.stream_region_taxa_counts_job,
    "stream_region_daily_counts": S.stream_region_daily_counts_job,
}

SLOW = {"basket_upsert", "incremental_itemset_refresh"}


def test_every_oracle_has_a_job():
    assert set(ORACLES) <= set(JOBS)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, scale, name):
    if name in SLOW and scale != "odd":
        pytest.skip("covered on the odd tables")
    tables = os.path.join(data_root, scale)
    got = rows_of_spark(JOBS[name](spark, tables))
    want = rows_of_sql(duck(tables), ORACLES[name])
    assert got == want, diff(got, want)
