"""Exact deduplication by exchanging compressed fingerprints.

Two texts are equal when they are identical once white space is removed.  The texts
themselves are not shuffled to find that out:

1. every input split ("home") hashes its texts and sends each fingerprint range's owner
   one sorted, Golomb-coded list of its distinct fingerprints;
2. the owner merges the lists of all homes and returns to each a bitmap that marks the
   fingerprints which other homes also hold;
3. the documents so marked, and those whose fingerprint repeats within their home, are
   suspects.  Only their texts are shuffled, and grouped by their bytes.

A text held by a third of all documents costs an owner one code per home, and one
partial count per task when its bytes are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import WHITE_SPACE, id_key, keep_marked, shuffle_partitions, small_batches, utf8
from basketry.session import broadcast_if_small, materialize

_SUMMARY = "doc_id long, row long, home long, chars long, print long, text_sha256 string"
_CODES = "home long, owner long, codes binary"
_MARKS = "home long, owner long, marks binary"


def golomb_encode(values: np.ndarray) -> bytes:
    """Golomb-Rice code of ascending unsigned 64-bit integers.

    Header: count and number of remainder bits.  Then the gaps' quotients in unary and
    their remainders in fixed width.
    """
    n = len(values)
    if n == 0:
        return np.array([0, 0], dtype="<u8").tobytes()
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = max(1, int(values[-1]) // n)
    width = min(63, max(0, mean.bit_length() - 1))
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    ends = np.cumsum(quotients + 1)
    unary = np.zeros(int(ends[-1]), dtype=np.uint8)
    unary[ends - 1] = 1
    fixed = np.empty((n, width), dtype=np.uint8)
    for i in range(width):
        fixed[:, i] = (gaps >> np.uint64(i)) & np.uint64(1)
    head = np.array([n, width, len(unary)], dtype="<u8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(fixed.ravel()).tobytes()


def golomb_decode(codes: bytes) -> np.ndarray:
    """The integers of :func:`golomb_encode`."""
    n, width = (int(x) for x in np.frombuffer(codes, "<u8", 2))
    if n == 0:
        return np.zeros(0, dtype=np.uint64)
    length = int(np.frombuffer(codes, "<u8", 1, 16)[0])
    body = np.frombuffer(codes, np.uint8, offset=24)
    split = -(-length // 8)
    ends = np.flatnonzero(np.unpackbits(body[:split], count=length))
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(body[split:], count=n * width).reshape(n, width)
    gaps = quotients.astype(np.uint64) << np.uint64(width)
    for i in range(width):
        gaps |= bits[:, i].astype(np.uint64) << np.uint64(i)
    return np.cumsum(gaps, dtype=np.uint64)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(t.translate(None, WHITE_SPACE)) for t in utf8(batch["text"])]
        prints = np.array([int.from_bytes(d.digest()[:8], "little", signed=True)
                           for d in digests], dtype=np.int64)
        row = batch["row"]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], row, pa.array(row.to_numpy() >> 33), batch["chars"],
             pa.array(prints), pa.array([d.hexdigest() for d in digests], pa.string())],
            names=["doc_id", "row", "home", "chars", "print", "text_sha256"])


def _owner_of(prints: np.ndarray, owners: int) -> np.ndarray:
    """Equal ranges of the fingerprint space, in order."""
    return ((prints >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)


def _send(owners: int):
    def send(home: pa.Table) -> pa.Table:
        prints = np.unique(home["print"].to_numpy().view(np.uint64))
        owner = _owner_of(prints, owners)
        at = np.flatnonzero(np.diff(owner, prepend=owners + 1))
        parts = np.split(prints, at[1:])
        return pa.table({"home": pa.array([home["home"][0].as_py()] * len(at), pa.int64()),
                         "owner": pa.array(owner[at].astype(np.int64)),
                         "codes": pa.array([golomb_encode(p) for p in parts], pa.binary())})
    return send


def _answer(lists: pa.Table) -> pa.Table:
    """For each home's list, a bitmap of the fingerprints that another home also sent."""
    decoded = [golomb_decode(x) for x in lists["codes"].to_pylist()]
    values, counts = np.unique(np.concatenate(decoded), return_counts=True)
    shared = values[counts > 1]
    marks = [np.packbits(np.isin(d, shared, assume_unique=True)).tobytes() for d in decoded]
    return pa.table({"home": lists["home"], "owner": lists["owner"],
                     "marks": pa.array(marks, pa.binary())})


def _receive(owners: int):
    def receive(home: pa.Table, replies: pa.Table) -> pa.Table:
        prints, back, counts = np.unique(home["print"].to_numpy().view(np.uint64),
                                         return_inverse=True, return_counts=True)
        suspect = counts > 1
        sent = np.bincount(_owner_of(prints, owners).astype(np.int64), minlength=owners)
        starts = np.cumsum(sent) - sent
        for owner, marks in zip(replies["owner"].to_pylist(), replies["marks"].to_pylist()):
            marked = np.unpackbits(np.frombuffer(marks, np.uint8), count=sent[owner])
            suspect[starts[owner]:starts[owner] + sent[owner]] |= marked.astype(bool)
        return home.append_column("suspect", pa.array(suspect[back]))
    return receive


def _plain_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([t.translate(None, WHITE_SPACE) for t in utf8(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([texts], names=["plain"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    * ``keep_id``: the doc_id of the row that stays for this text: the one with the most
      characters in the original text, then the smallest doc_id (null last);
    * ``group_size``: rows with an equal text, ``kept``: whether this row is the one that
      stays (of rows that repeat a doc_id and text, exactly one);
    * ``text_sha256``: SHA-256 of the text without white space.

    A null text counts as empty; all empty texts are equal.  An empty table gives no rows.
    """
    owners = shuffle_partitions(small_batches(docs))
    summary = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                    F.monotonically_increasing_id().alias("row"),
                    F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"))
        .mapInArrow(_summarise, _SUMMARY))
    codes = summary.select("home", "print").groupBy("home").applyInArrow(_send(owners), _CODES)
    marks = codes.groupBy("owner").applyInArrow(_answer, _MARKS)
    checked = materialize(
        summary.groupBy("home").cogroup(marks.groupBy("home"))
        .applyInArrow(_receive(owners), _SUMMARY + ", suspect boolean"))

    # The suspects' texts, grouped by every byte: what counts as equal is decided here.
    suspects = checked.where("suspect")
    ids = broadcast_if_small(suspects.select(id_key().alias("key")).distinct())
    texts = (docs.select(id_key().alias("key"), "text").join(ids, "key", "left_semi")
             .select("text").mapInArrow(_plain_bytes, "plain binary"))
    verified = (texts.groupBy("plain").agg(F.count(F.lit(1)).alias("copies"))
                .where("copies > 1").select(F.sha2("plain", 256).alias("text_sha256")))
    best = F.min(F.struct((-F.col("chars")).alias("fewer"), F.col("doc_id").isNull().alias("unnamed"),
                          "doc_id", "row"))
    groups = (suspects.groupBy("text_sha256").agg(best.alias("best"), F.count(F.lit(1)).alias("size"))
              .join(verified, "text_sha256", "left_semi")
              .select("text_sha256", F.col("best.doc_id").alias("best_id"),
                      F.col("best.row").alias("best_row"), "size"))
    return checked.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | (F.col("row") == F.col("best_row"))).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of equal texts, columns as they are."""
    return keep_marked(docs, exact_duplicates)
