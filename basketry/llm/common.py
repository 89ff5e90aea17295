"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.numbering import dense_index
from basketry.session import broadcast_if_small, materialize

# The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text in an Arrow string column; null is the empty text."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def small_batches(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """``docs``, whose texts Spark will hand to Python at most ``rows`` at a time.

    Texts are long, and Spark's batches are counted in rows.  This lowers the session's
    batch size for Arrow, which changes no result, and never raises it.
    """
    key, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", docs.sparkSession.conf
    if not 0 < int(conf.get(key)) <= rows:
        conf.set(key, str(rows))
    return docs


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def id_key(name: str = "doc_id") -> Column:
    """``name`` as a join key under which null ids meet each other (as the smallest long)."""
    return F.coalesce(F.col(name).cast("long"), F.lit(-(2**63)))


def _whole_rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), id_key().alias("key"))


def keep_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, but once each where rows repeat both doc_id and text.

    The columns of ``docs`` are returned as they are, whatever their names.  Texts are
    shuffled only for ids that occur on several rows.
    """
    rows = _whole_rows(docs)
    several = materialize(rows.groupBy("key").count().where("count > 1").select("key"))
    several = broadcast_if_small(several)
    again = rows.join(several, "key", "left_semi").withColumn("digest", F.xxhash64("row.text"))
    again = again.dropDuplicates(["key", "digest"])
    return rows.join(several, "key", "left_anti").select("row.*").unionAll(again.select("row.*"))


def keep_marked(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` marks as ``kept``, columns as they are, whatever their names.

    ``judge`` takes documents (doc_id, text) and returns doc_id and kept for each.  Where rows
    share a doc_id (null counts as one), they are judged under numbers of their own that
    follow the order of doc_id, null last, and text.
    """
    rows = _whole_rows(docs)
    if rows.groupBy("key").count().where("count > 1").limit(1).count():
        order = {"unnamed": F.col("row.doc_id").isNull(), "id": F.col("key"), "digest": F.xxhash64("row.text")}
        rows = dense_index(rows.withColumns(order), list(order), "number").select("row", F.col("number").alias("key"))
        kept = judge(rows.select(F.col("key").alias("doc_id"), "row.text"))
    else:
        kept = judge(docs)
    ids = materialize(kept.where("kept").select(id_key().alias("key")))
    return rows.join(broadcast_if_small(ids), "key", "left_semi").select("row.*")


# Lower-cases A-Z only; the second table also turns every ASCII character that is neither a
# letter nor a digit into a space.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
TERMS = bytes(c if c > 127 or bytes([c]).isalnum() else 32 for c in LOWER)


def strides(texts: list[bytes], size: int = 4_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """``texts`` in order, about ``size`` bytes at a time, each part with its first position."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield first, texts[first:i + 1]
            first, held = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]
