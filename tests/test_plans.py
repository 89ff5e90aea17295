"""Plan properties: work stays in the JVM, and results do not depend on partitioning."""

from __future__ import annotations


import pytest

from basketry.plans import checklist_jobs as C
from basketry.plans import mining_jobs as M
from basketry.plans import occurrence_jobs as O
from basketry.plans import territory_jobs as T

from .compare import rows_of_spark

JVM_ONLY = [C.basket_ids_job, C.pair_cooccurrence_counts_job, M.frequent_itemsets_job,
            M.rule_interest_job, T.entity_vectors_job, T.squared_distance_all_pairs_job,
            O.occurrence_baskets_job, O.basket_snapshot_diff_job]


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, tiny, job):
    plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [T.kmeans_classes_job, M.rule_interest_job, C.basket_ids_job],
                         ids=lambda j: j.__name__)
def test_results_ignore_partition_count(spark, tiny, job):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    out = []
    try:
        for parts in ("3", "13"):
            spark.conf.set(key, parts)
            out.append(rows_of_spark(job(spark, tiny)))
    finally:
        spark.conf.set(key, before)
    assert out[0] == out[1]


def test_flagship_report_uses_python_only_for_rendering(spark, tiny):
    plan = M.top_interest_report_job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    # The only Python step formats the doubles of the few ranked rows.
    assert plan.count("ArrowEvalPython") <= 1 and "TakeOrderedAndProject" in plan


def test_feed_baskets_read_only_what_they_need(spark, tiny):
    plan = O.occurrence_baskets_job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "region_code" in plan
    assert not any(unused in plan for unused in ("taxon_name", "observed_at", "source"))
