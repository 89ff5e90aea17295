"""Draw the documents that look most like a target text collection, by importance resampling.

Texts are described by hashed word n-grams.  A document's weight says how much more often
its n-grams occur in the target than in the whole corpus; with Gumbel noise added, the
highest weights are a sample without replacement in proportion to importance.

N-grams are never put together as strings.  The distinct words of some megabytes of text,
each between delimiters, form an Aho-Corasick dictionary whose payloads are the word's CRC
and length.  Scanning the texts emits one payload per word, and the CRC of an n-gram follows
from the payloads of its words alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import TERMS, small_batches, strides, utf8
from basketry.operators.numbering import dense_index
from basketry.session import materialize

BUCKETS = 10_000
_HIT = np.dtype([("end", np.int64), ("word", np.int64)])


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (table[0][crcs & 255] ^ table[1][(crcs >> 8) & 255]
            ^ table[2][(crcs >> 16) & 255] ^ table[3][crcs >> 24])


@lru_cache(maxsize=None)
def _shift_table(power: int) -> np.ndarray:
    """What ``2 ** power`` more bytes do to each byte of a CRC."""
    if power == 0:
        still = zlib.crc32(b"\0")
        return np.array([[zlib.crc32(b"\0", value << 8 * place) ^ still for value in range(256)]
                         for place in range(4)], dtype=np.uint32)
    half = _shift_table(power - 1)
    return _apply(half, half)


def append_crc(crcs: np.ndarray, more: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of texts with CRC ``crcs`` followed by ``sizes`` bytes with CRC ``more``."""
    crcs = crcs.copy()
    for power in range(int(sizes.max(initial=0)).bit_length()):
        longer = np.flatnonzero(sizes >> power & 1)
        crcs[longer] = _apply(_shift_table(power), crcs[longer])
    return crcs ^ more


def ngram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of one to three words and the text it is from, and words per text."""
    line = b" ".join([b"", *(t.translate(TERMS) for t in texts), b""])
    ends = np.cumsum([len(t) + 1 for t in texts])
    words = list(set(line.split()))
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    dictionary = ahocorasick.Automaton()
    for i, word in enumerate(words):
        dictionary.add_word(f" {word.decode('latin-1')} ", i)
    dictionary.make_automaton()
    hits = np.fromiter(dictionary.iter(line.decode("latin-1")), _HIT)

    word, text = hits["word"], np.searchsorted(ends, hits["end"])
    alone = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))[word]
    after = np.fromiter((zlib.crc32(b" " + w) for w in words), np.uint32, len(words))[word]
    size = np.fromiter(map(len, words), np.int64, len(words))[word] + 1
    two = append_crc(alone[:-1], after[1:], size[1:])
    three = append_crc(two[:-1], after[2:], size[2:])
    in_two, in_three = text[1:] == text[:-1], text[2:] == text[:-2]
    crcs = np.concatenate([alone, two[in_two], three[in_three]])
    return ((crcs % BUCKETS).astype(np.int64), np.concatenate([text, text[1:][in_two], text[2:][in_three]]),
            np.bincount(text, minlength=len(texts)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, packed = [np.zeros(0, np.int64)], []
        for _, texts in strides(utf8(batch["text"])):
            bucket, text, words = ngram_buckets(texts)
            order = np.argsort(text, kind="stable")
            cuts = np.cumsum(np.bincount(text, minlength=len(texts)))[:-1]
            packed += [b.tobytes() for b in np.split(bucket[order].astype(np.uint16), cuts)]
            counts.append(words)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.concatenate(counts)), pa.array(packed, pa.binary())],
            names=["doc_id", "n_words", "buckets"])


def describe_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, buckets`` of ``docs`` (doc_id, text): n-gram buckets in 16 bits each."""
    return materialize(small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                       .mapInArrow(_describe, "doc_id long, n_words long, buckets binary"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        counts += np.bincount(np.frombuffer(b"".join(batch["buckets"].to_pylist()), np.uint16), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["bucket", "n"])


def bucket_counts(described: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    counts = described.select("buckets").mapInArrow(_count, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket at most
        total[bucket] = n
    return total


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [np.frombuffer(b, np.uint16) for b in batch["buckets"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(b) for b in buckets], pa.int64()), batch["n_words"],
                 pa.array([int(gains[b].sum()) for b in buckets], pa.int64())],
                names=["doc_id", "n_features", "n_words", "weight"])
    return run


def resample_by_importance(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                           seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` per row of ``docs`` (doc_id, text).

    ``weight`` sums the gains of a document's n-grams, in thousandths of a natural
    logarithm, towards the texts of ``target`` (text); ``score`` adds noise that depends on
    ``seed`` and doc_id only.  Of the documents with at least ``min_words`` words, ``percent``
    per cent are drawn: those of the highest scores, ties to the smaller doc_id (null last).
    ``rank`` counts them from 1 and is null for all others.

    Null and empty texts have no features and weight 0.  Rows that repeat are drawn on their
    own.  With an empty target all weights come from the corpus alone; other columns are ignored.
    """
    described = describe_texts(docs)
    corpus = bucket_counts(described)
    wanted = bucket_counts(describe_texts(target.select(F.lit(None).alias("doc_id"), "text")))
    odds = (wanted + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (wanted.sum() + BUCKETS))
    gains = np.floor(1000 * np.log(odds)).astype(np.int64)
    weighed = described.mapInArrow(_weigh(gains), "doc_id long, n_features long, n_words long, weight long")
    label = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(label, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise))
    drawn = scored.where(F.col("n_words") >= min_words).count() * percent // 100
    order = {"short": F.col("n_words") < min_words, "down": -F.col("score"), "unnamed": F.col("doc_id").isNull()}
    ranked = dense_index(scored.withColumns(order), [*order, "doc_id"], "place")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
