"""Rows that share an id, columns with clashing names, few labels, huge components, URLs with
many parameters.  All rows are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.llm.exact_dedup import drop_exact_duplicates
from basketry.llm.quality import good_documents
from basketry.llm.simhash import drop_near_duplicates
from basketry.llm.topk import top_k
from basketry.llm.toxicity import fit_chain, score_documents
from basketry.llm.url_rules import judge_urls


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_exactly_the_marked_rows_go(spark, drop):
    rows = [(1, "a text"), (9, "a text"), (9, "entirely other words stand here"), (None, "a text"), (None, "one more kind of line")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, key int")
    assert sorted(map(repr, drop(docs).drop("key").collect())) == sorted(
        f"Row(doc_id={i}, text={t!r})" for i, t in (rows[0], rows[2], rows[4]))


def test_classifiers_take_clashing_columns_and_few_labels(spark):
    rows = [(i, f"word number {i}", 1, 2, "s", "en") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, label int, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(8)], "doc_id long, quality int, toxic int")
    assert good_documents(docs, labels).count() <= 8
    assert score_documents(docs, fit_chain(docs, labels, ["toxic"])).columns == ["doc_id"]  # no token in ten documents
    assert score_documents(docs.limit(0), fit_chain(docs.limit(0), labels, ["toxic"])).count() == 0


def test_chain_feeds_earlier_categories_to_later_ones(spark):
    # The second category follows from the first but for a word that turns it around.
    rows = [(i, " ".join(["rude" if i % 2 else "kind", "not" if i % 3 == 0 else "so", f"w{i % 5}"])) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS first", "int(doc_id % 2 = 1 AND doc_id % 3 > 0) AS second")
    chain = fit_chain(docs, labels, ["first", "second"])
    assert [m.numFeatures for m in chain.models] == [len(chain.words.vocabulary), len(chain.words.vocabulary) + 1]
    scores = score_documents(docs, chain).join(labels, "doc_id")
    assert scores.where("(p_first >= 0.5) = (first = 1) AND (p_second >= 0.4) = (second = 1)").count() == 240


def test_huge_components_have_scores(spark):
    rows = [(0, [1e300, 1.0]), (1, [1.0, 1.0]), (2, [-1e300, 0.0]), (3, [2.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, row int")
    found = top_k(vectors, F.col("vec_id") == 0, 5).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [3, 1, 2]
    assert top_k(vectors.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_many_common_parameters_and_mined_verdicts(spark):
    shared = "&".join(f"p{i}=1" for i in range(40))
    rows = [(i, f"http://a.org/x{i}?{shared}") for i in range(300)] + [(300 + i, f"http://bad.net/ads/{i}") for i in range(60)]
    rows += [(900, "http://other.info/y?p7=2"), (901, "http://third.info/ads/new"), (902, "http://third.info/new"), (903, None)]
    pages = spark.createDataFrame([(*r, "v") for r in rows], "page_id long, url string, verdict string")
    rules = spark.createDataFrame([("a.org", "/", "allow"), ("bad.net", "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules, otherwise="unknown").collect()}
    assert {i: found[i] for i in range(900, 904)} == {
        900: (None, "allow"), 901: (None, "block"), 902: (None, "unknown"), 903: (None, "unknown")}
    assert judge_urls(pages.limit(0), rules).count() == 0
