"""What the other documents of a site tell about one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import quality


def test_a_document_is_no_evidence_for_itself(spark, monkeypatch):
    # Made-up documents whose evidence is written in them.
    monkeypatch.setattr(quality, "_fit_classifier", lambda *_: quality.QualityModel(np.zeros(10), 0.0, 0.5))
    monkeypatch.setattr(quality, "_score", lambda text, model: F.col(text).cast("double"))

    def priors(alone: str) -> list[tuple[float, float]]:
        rows = [(0, alone, "lonely", "en")] + [(i, str(i % 5 - 2), f"s{i % 4}", "en" if i % 3 else "de") for i in range(1, 200)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
        model = quality.fit_quality(docs, docs)
        # The same corpus-wide figures, so that only the document's own sections may differ.
        model.overall, model.site_spread, model.section_spread = 0.5, 0.01, 0.01
        judged = quality.judge_quality(docs, model).orderBy("doc.doc_id").collect()
        return [(r.site_prior, r.section_prior) for r in judged]

    good, bad = priors("9"), priors("-9")
    assert good[0] == pytest.approx((0.5, 0.5)) and bad[0] == pytest.approx((0.5, 0.5))
    assert np.allclose(good[1:], bad[1:])


def test_priors_against_plain_python(spark):
    rows = [(i, str(i % 7 - 3), f"s{i % 5}", None if i % 3 else "de") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    model = quality.fit_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS quality"))
    judged = quality.judge_quality(docs, model).collect()
    chance = {r.doc.doc_id: 1 / (1 + np.exp(-r.evidence)) for r in judged}

    def shrunk(others: list[float], prior: float, spread: float) -> float:
        strength = max(prior * (1 - prior) / spread - 1, 1)
        return (sum(others) + strength * prior) / (len(others) + strength)

    for r in judged:
        mates = [d for d in rows if d[2] == r.doc.source and d[0] != r.doc.doc_id]
        site = shrunk([chance[d[0]] for d in mates], model.overall, model.site_spread)
        section = shrunk([chance[d[0]] for d in mates if d[3] == r.doc.lang], site, model.section_spread)
        assert (r.site_prior, r.section_prior) == pytest.approx((site, section))
