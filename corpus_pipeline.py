"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` writes every
result as Parquet and reads it again for the next stage, so a stage is never recomputed
and a lost executor costs only its own tasks.  All stages but the last return the columns
of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.byte_bpe import Tokenizer, encode_documents
from basketry.llm.exact_dedup import drop_exact_duplicates
from basketry.llm.mixing import mixed_documents
from basketry.llm.quality import good_documents
from basketry.llm.simhash import drop_near_duplicates
from basketry.session import fresh_output, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return good_documents(docs, labels).select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group whose texts are equal but for white space."""
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources in proportion to their weights; see ``mixed_documents``."""
    mixed = mixed_documents(docs)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers."""
    return encode_documents(docs, Tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_version),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the encoded corpus."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = fresh_output(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
