"""Toxic documents by a classifier chain.

Categories are predicted one after another by linear models over the words of a text.
Each model also sees the probabilities of the categories before it.  While a chain is
fitted these come from models that did not see the document (out of fold), as they will
for new documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize

# Labelled documents that the chain is fitted on, at most.
TRAINING_SAMPLE = 20_000
_FOLDS = 3
# Labelled documents that a token must occur in to count.
_MIN_DOCS = 10
# Letters of the word beginnings that count beside whole words.
_BEGINNINGS = (5, 7)


@dataclass
class ToxicityChain:
    """A vocabulary and one fitted model per category, in order."""

    categories: Sequence[str]
    words: Model | None = None
    models: list[Model] = field(default_factory=list)


def _beginnings(words: str, letters: int) -> Column:
    """The first ``letters`` letters of each longer word.  ``letters`` is no default argument of
    the lambdas, since Spark passes a second parameter the word's index."""
    return F.transform(F.filter(words, lambda w: F.length(w) > letters),
                       lambda w: F.concat(F.substring(w, 1, letters), F.lit("*")))


def _with_tokens(rows: DataFrame) -> DataFrame:
    """``rows`` with ``tokens`` in place of ``text``: its words and, for languages that compound
    and inflect, how the longer ones begin."""
    words = F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"), ""))
    begins = [_beginnings("split", n) for n in _BEGINNINGS]
    # In a step of its own, so that each text is split once.
    return rows.withColumn("split", words).withColumn("tokens", F.concat("split", *begins)).drop("split", "text")


def _with_features(rows: DataFrame, earlier: Sequence[str]) -> DataFrame:
    if not earlier:
        return rows.withColumn("features", F.col("words"))
    return VectorAssembler(inputCols=["words", *[f"p_{c}" for c in earlier]], outputCol="features").transform(rows)


def _predict(rows: DataFrame, model: Model, category: str) -> DataFrame:
    scored = model.transform(rows)
    return (scored.withColumn(f"p_{category}", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str],
              sample: int = TRAINING_SAMPLE) -> ToxicityChain:
    """Fit a chain on at most ``sample`` rows of ``labels`` (doc_id and a 0/1 column per category).

    Categories of which the sample lacks either value are left out: nothing can be
    learned about them.  Rows with a null label don't take part.  If no token occurs in ten
    labelled documents, nothing can be learned at all and the chain is empty.
    """
    whole = " AND ".join(f"`{c}` IN (0, 1)" for c in categories)
    chosen = (labels.where(f"doc_id IS NOT NULL AND {whole}")
              .select(F.col("doc_id").alias("id"), *[F.col(c).cast("double").alias(f"is_{c}") for c in categories])
              .orderBy(F.xxhash64("id"), *[f"is_{c}" for c in categories]).limit(sample))
    known = materialize(_with_tokens(
        docs.select(F.col("doc_id").alias("own_id"), "text").join(F.broadcast(chosen), F.col("own_id") == F.col("id"))
        .select(*[f"is_{c}" for c in categories], "text",
                F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(_FOLDS)).alias("fold"))))
    means = known.agg(*[F.avg(f"is_{c}") for c in categories]).first()
    chain = ToxicityChain([c for c, m in zip(categories, means) if m is not None and 0 < m < 1])
    tokens = known.select(F.explode("tokens").alias("token")).groupBy("token").count()
    if not chain.categories or not tokens.where(F.col("count") >= _MIN_DOCS).limit(1).count():
        return ToxicityChain([])
    # The sample is bounded, so minDF alone limits the vocabulary.
    chain.words = CountVectorizer(inputCol="tokens", outputCol="words", binary=True, minDF=_MIN_DOCS,
                                  vocabSize=(1 << 31) - 1).fit(known)
    # The sample is bounded, so a few tasks suffice for each of the many short passes over it.
    known = materialize(chain.words.transform(known).drop("tokens").coalesce(6))
    for number, category in enumerate(chain.categories):
        learner = LogisticRegression(labelCol=f"is_{category}", regParam=0.002, elasticNetParam=1.0, maxIter=30)
        rows = _with_features(known, chain.categories[:number])
        chain.models.append(learner.fit(rows))
        if number + 1 < len(chain.categories):
            parts = [_predict(rows.where(F.col("fold") == f), learner.fit(rows.where(F.col("fold") != f)), category)
                     for f in range(_FOLDS)]
            known = parts[0]
            for part in parts[1:]:
                known = known.unionAll(part)
            known = materialize(known.coalesce(6))
    return chain


def score_documents(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``doc_id`` and ``p_<category>`` for every row of ``docs`` (doc_id, text).

    A null text counts as empty.  Categories the chain could not learn have no column.
    """
    rows = _with_tokens(docs.select("doc_id", "text"))
    if chain.words is None:
        return rows.select("doc_id")
    rows = chain.words.transform(rows).drop("tokens")
    for number, (category, model) in enumerate(zip(chain.categories, chain.models)):
        rows = _predict(_with_features(rows, chain.categories[:number]), model, category)
    return rows.drop("words")
