"""Corpus jobs over a folder of tables: one function ``(spark, tables_dir)`` per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.byte_bpe import Tokenizer, round_trip_report
from basketry.llm.exact_dedup import exact_duplicates
from basketry.llm.lexical_search import best_documents
from basketry.llm.mixing import mix_report
from basketry.llm.ngram_join import similar_documents
from basketry.llm.quality import good_documents
from basketry.llm.resampling import resample_by_importance
from basketry.llm.simhash import near_duplicates
from basketry.llm.suffixes import repeated_string_report
from basketry.llm.topk import top_k
from basketry.llm.toxicity import fit_chain, score_documents
from basketry.llm.url_rules import judge_urls
from basketry.llm.warc import archive_pages
from basketry.session import table_path

# Explicit URL rules: host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Probability from which a document counts as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every text, white space aside."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they form."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, distance=4)


def good_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, and how each was judged."""
    kept = good_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return kept.select("doc.doc_id", "quality", "evidence", "site_prior", "section_prior",
                       F.lit(True).alias("kept"))


def token_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document, with digests of the ids and of the text decoded from them."""
    return round_trip_report(_table(spark, tables_dir, "documents"), Tokenizer())


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1 in turn."""
    return mix_report(_table(spark, tables_dir, "documents"), cycle=(5, 2, 1))


def toxic_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxic documents, with the probability of each category in the chain.

    Text that is no prose comes first in the chain, since insults in it are rarely meant.
    """
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    scores = score_documents(docs, fit_chain(docs, labels, ["junk", "toxic"]))
    if "p_toxic" not in scores.columns:
        return scores.limit(0)
    return scores.where(F.col("p_toxic") >= TOXIC)


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by explicit rules and rules mined from them."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages"), rules)


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners by inner product of every fiftieth vector."""
    return top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def page_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the captures that the archives hold."""
    return archive_pages(_table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured",
        "archive", "offset", "range", "place")


def repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without strings of 100 bytes that occurred before."""
    return repeated_string_report(_table(spark, tables_dir, "documents"), 100)


def benchmark_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), 10)


def benchmark_like_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five per cent of the documents, drawn by how much they resemble the benchmark's texts."""
    return resample_by_importance(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), 5)


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their runs of four words."""
    return similar_documents(_table(spark, tables_dir, "documents"), 4, 85)
