"""Document quality by hierarchical empirical Bayes.

A linear classifier on how a text is written gives each document its own evidence.  The
site a document comes from, and its section of that site, give it a prior: the mean
classifier probability of all their other documents, shrunk towards the level above by as
much as the spread between sites warrants.  A large site speaks for itself; a site with a
handful of documents is judged almost like the corpus as a whole.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import small_batches
from basketry.session import broadcast_if_small, materialize

# Labelled documents that the classifier is fitted on, at most.
TRAINING_SAMPLE = 20_000
_UPPER = string.ascii_uppercase.encode()
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_DIGITS = string.digits.encode()
_STOPS = b".,;:'-!?()\""
_SYMBOLS = bytes(set(string.punctuation.encode()) - set(_STOPS))


def style(text: str | None) -> list[float]:
    """How a text is written, whatever its language: shares of capitals, digits, punctuation
    and symbols, repeated and distinct words, word and line lengths."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * 10
    size, number = sum(map(len, words)), len(words)

    def share(of: bytes) -> float:
        return (len(raw) - len(raw.translate(None, of))) / size

    letters = share(_LETTERS)
    same = sum(map(bytes.__eq__, words, words[1:]))
    return [float(np.log1p(number)), share(_UPPER) / max(letters, 0.01), letters, share(_DIGITS),
            share(_STOPS), min(share(_SYMBOLS), 0.2), min(same / number, 0.2),
            len(set(words)) / number, size / number / 10, float(np.log1p(number / (raw.count(b"\n") + 1)))]


@dataclass
class QualityModel:
    """Weights of the classifier, its base rate, what is known of all sections and their sites,
    the rate of the whole corpus, and how much sites and sections differ."""

    weights: np.ndarray
    intercept: float
    base_rate: float
    sections: DataFrame | None = None
    overall: float = 0.5
    site_spread: float = 1e-6
    section_spread: float = 1e-6


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _chance(evidence: str) -> Column:
    return 1 / (1 + F.exp(-F.col(evidence)))


def _score(text: str, model: QualityModel) -> Column:
    """The classifier's log-odds that a text is good, within the range one text can tell."""
    weights, intercept = model.weights, model.intercept

    def run(texts: pd.Series) -> pd.Series:
        rows = np.array([style(t) for t in texts], dtype=float).reshape(len(texts), len(weights))
        return pd.Series(np.clip(rows @ weights + intercept, -12, 12))
    run.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "double")(text)


def _styles(texts: pd.Series) -> pd.Series:
    return pd.Series([style(t) for t in texts])


_styles.__annotations__ = {"texts": pd.Series, "return": pd.Series}


def _fit_classifier(docs: DataFrame, labels: DataFrame, sample: int) -> QualityModel:
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
              .select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(sample))
    texts = docs.select(F.col("doc_id").alias("own_id"), "text")
    known = materialize(texts.join(F.broadcast(chosen), F.col("own_id") == F.col("id"))
                        .select("label", F.pandas_udf(_styles, "array<double>")("text").alias("style")))
    good, bad = known.agg(F.count(F.when(F.col("label") == 1, 1)), F.count(F.when(F.col("label") == 0, 1))).first()
    if not good or not bad:
        return QualityModel(np.zeros(10), 0.0, 0.5)
    fitted = LogisticRegression(regParam=1e-4, maxIter=60).fit(
        known.select("label", array_to_vector("style").alias("features")))
    return QualityModel(fitted.coefficients.toArray(), fitted.intercept, good / (good + bad))


def _spread(groups: DataFrame, total: str, count: str, prior: Column) -> float:
    """How much the rates of the groups differ from ``prior`` beyond chance (method of moments)."""
    rate = F.col(total) / F.col(count)
    spread, noise = groups.agg(
        F.sum(F.col(count) * (rate - prior) ** 2) / F.sum(count),
        F.sum(prior * (1 - prior)) / F.sum(count)).first()
    return max((spread or 0.0) - (noise or 0.0), 1e-6)


def _shrunk(total: Column, count: Column, prior: Column, spread: float) -> Column:
    """Posterior mean of a group's rate under a Beta prior around ``prior``, which is the
    stronger the less the groups differ."""
    strength = F.greatest(prior * (1 - prior) / spread - 1, F.lit(1.0))
    return (total + strength * prior) / (count + strength)


def _places(site: str, section: str) -> list[Column]:
    """Join keys of a document's site and section; null is a place of its own."""
    site_key = F.xxhash64(F.col(site), F.col(site).isNull())
    return [site_key.alias("site"), F.xxhash64(site_key, F.col(section), F.col(section).isNull()).alias("section")]


def fit_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                sample: int = TRAINING_SAMPLE) -> QualityModel:
    """Fit the classifier on at most ``sample`` rows of ``labels`` (doc_id, quality 0 or 1)
    and the rates of sites and sections on all of ``docs``.

    Without labels of both kinds no text tells anything, and all documents stay.
    """
    model = _fit_classifier(small_batches(docs), labels, sample)
    sections = materialize(
        docs.select(*_places(site, section), _score("text", model).alias("evidence"))
        .groupBy("site", "section").agg(F.sum(_chance("evidence")).alias("total"), F.count(F.lit(1)).cast("double").alias("count")))
    overall = sections.agg(F.sum("total") / F.sum("count")).first()[0]
    model.overall = 0.5 if overall is None else overall
    sites = sections.groupBy("site").agg(F.sum("total").alias("site_total"), F.sum("count").alias("site_count"))
    model.site_spread = _spread(sites, "site_total", "site_count", F.lit(model.overall))
    model.sections = materialize(sections.join(sites, "site").drop("site"))
    site_rate = _shrunk(F.col("site_total"), F.col("site_count"), F.lit(model.overall), model.site_spread)
    model.section_spread = _spread(model.sections, "total", "count", site_rate)
    return model


def judge_quality(docs: DataFrame, model: QualityModel, site: str = "source", section: str = "lang") -> DataFrame:
    """A row per row of ``docs``, the documents that ``model`` was fitted on: the row as ``doc``,
    the classifier's ``evidence``, the priors that the other documents of its site and section
    give it, and ``quality``, the probability that it is good given all."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       _places(site, section)[1], _score("text", model).alias("evidence"))

    def others(total: str, count: str, prior: Column, spread: float) -> Column:
        rest = F.greatest(F.col(total) - _chance("evidence"), F.lit(0.0))
        return _shrunk(rest, F.col(count) - 1, prior, spread)

    judged = (rows.join(broadcast_if_small(model.sections), "section")
              .withColumn("site_prior", others("site_total", "site_count", F.lit(model.overall), model.site_spread))
              .withColumn("section_prior", others("total", "count", F.col("site_prior"), model.section_spread)))
    odds = F.col("evidence") - _logit(F.lit(model.base_rate)) + _logit(F.col("section_prior"))
    return judged.select("doc", "evidence", "site_prior", "section_prior", (1 / (1 + F.exp(-odds))).alias("quality"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, **places) -> DataFrame:
    """The documents whose quality is at least ``least``, with how they were judged.

    A null text counts as empty; an empty text has no style and is judged by the
    classifier's intercept and its site.
    """
    judged = judge_quality(docs, fit_quality(docs, labels, **places), **places)
    return judged.where(F.col("quality") >= least)
