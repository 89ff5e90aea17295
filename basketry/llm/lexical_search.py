"""Ranked full-text search over posting lists that are cut into geometric blocks.

Documents are dealt out in shards of similar ones.  In a shard every term's posting list is
clustered into blocks of documents that resemble each other, and each block keeps a summary:
the greatest share that any of its documents scores in every coordinate.  A query's product
with a summary bounds the scores of the whole block, so a block is skipped only if no
document in it can reach the best found so far; all other documents are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.common import TERMS, shuffle_partitions, small_batches, strides, utf8
from basketry.session import materialize

# Documents of a shard, documents that a block holds on average, and bytes of query text
# that are searched for in one pass over the documents.
SHARD = 8192
BLOCK = 48
QUERY_BYTES = 10_000_000
_DIRECTIONS = 12
_EXACT = 2**53
_VECTOR = "doc_id long, n long, lead long, terms binary, counts binary"


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(TERMS).split()


def _vectors(known: dict[bytes, int]):
    """Each text's number of terms, and how often it holds the known ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lead, terms, counts = [], [], [], []
            for _, texts in strides(utf8(batch["text"])):
                for words in map(terms_of, texts):
                    found = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
                    term, count = np.unique(found[found >= 0], return_counts=True)
                    sizes.append(len(words))
                    lead.append(int(term[-1]) if len(term) else -1)
                    terms.append(term.tobytes())
                    counts.append(count.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(lead, pa.int64()),
                 pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                names=["doc_id", "n", "lead", "terms", "counts"])
    return run


def _holders(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int32), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])
    return run


class Shard:
    """Documents as sparse vectors of what each term adds to a score, with their posting lists."""

    def __init__(self, sizes: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], n_terms: int,
                 documents: int, total: int):
        self.length = np.array([len(t) for t in terms])
        self.start = np.cumsum(self.length) - self.length
        self.term = np.concatenate(terms).astype(np.int64)
        often = np.concatenate(counts).astype(np.int64)
        shrink = np.array([25 + 75 * int(n) * documents // total for n in sizes], np.int64)
        self.share = 1_000_000_000 * often // (1000 * often + 8 * np.repeat(shrink, self.length))
        by_term = np.argsort(self.term, kind="stable")
        self.holder = np.repeat(np.arange(len(sizes)), self.length)[by_term]
        self.list_end = np.cumsum(np.bincount(self.term, minlength=n_terms))
        self.greatest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.greatest, self.term, self.share)
        # Where a document lies, seen from a few random directions: near documents resemble each other.
        axes = np.random.default_rng(0).standard_normal((n_terms, _DIRECTIONS))
        self.place = np.add.reduceat(np.vstack([axes[self.term] * self.share[:, None], np.zeros(_DIRECTIONS)]), self.start)
        self.place /= np.linalg.norm(self.place, axis=1, keepdims=True) + 1e-9

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold ``term``, and the block each of them is in."""
        docs = self.holder[self.list_end[term - 1] if term else 0:self.list_end[term]]
        if not len(docs):
            return docs, docs
        centres = docs[::BLOCK]
        return docs, (self.place[docs] @ self.place[centres].T).argmax(axis=1)

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of all vector entries of ``docs``, and which document each is of."""
        length = self.length[docs]
        which = np.repeat(np.arange(len(docs)), length)
        return np.arange(len(which)) + np.repeat(self.start[docs] - np.cumsum(length) + length, length), which


def search_shard(shard: Shard, ids: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query (terms and how often it holds each), the k best documents above 0 and their scores.

    Terms are taken from the heaviest on.  ``ids`` break ties, the smaller first.
    """
    value = [weights[t] * n for t, n in queries]
    # What a document can still reach that holds none of the query's terms up to this one.
    reach = [np.append(np.cumsum((v * shard.greatest[t])[::-1])[::-1], 0) for v, (t, _) in zip(value, queries)]
    kind = np.float64 if max((r[0] for r in reach), default=0) < _EXACT else np.int64
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    bar = np.ones(len(queries), np.int64)
    seen = np.zeros((len(queries), len(ids)), bool)
    asking: dict[int, list[tuple[int, int]]] = {}
    for q, (terms, _) in enumerate(queries):
        for step, term in enumerate(terms.tolist()):
            asking.setdefault(term, []).append((q, step))
    column = np.full(len(weights), -1)
    for term in sorted(asking, key=lambda t: (-weights[t], t)):
        open_queries = [q for q, step in asking[term] if reach[q][step] >= bar[q]]
        docs, block = shard.blocks(term) if open_queries else (column[:0], column[:0])
        if not len(docs):
            continue
        used = np.unique(np.concatenate([queries[q][0] for q in open_queries]))
        column[used] = np.arange(len(used))
        wanted = np.zeros((len(used), len(open_queries)), kind)
        for i, q in enumerate(open_queries):
            wanted[column[queries[q][0]], i] = value[q]
        at, which = shard.entries(docs)
        inside = column[shard.term[at]] >= 0
        at, which = at[inside], which[inside]
        summary = np.zeros((block.max() + 1, len(used)), kind)
        np.maximum.at(summary, (block[which], column[shard.term[at]]), shard.share[at])
        may_reach = (summary @ wanted >= bar[open_queries])[block]

        scored = np.flatnonzero(may_reach.any(axis=1))
        row = np.full(len(docs), -1)
        row[scored] = np.arange(len(scored))
        kept = row[which] >= 0
        vectors = np.zeros((len(scored), len(used)), kind)
        vectors[row[which[kept]], column[shard.term[at[kept]]]] = shard.share[at[kept]]
        scores = (vectors @ wanted).astype(np.int64)
        for i, q in enumerate(open_queries):
            new = np.flatnonzero(may_reach[scored, i] & ~seen[q, docs[scored]] & (scores[:, i] >= bar[q]))
            if len(new):
                seen[q, docs[scored[new]]] = True
                found = np.append(best[q][0], docs[scored[new]])
                score = np.append(best[q][1], scores[new, i])
                top = np.lexsort((ids[found], -score))[:k]
                best[q] = found[top], score[top]
                if len(top) == k:
                    bar[q] = score[top[-1]]
        column[used] = -1
    for q, (found, score) in enumerate(best):
        yield q, found, score


def _search(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, total: int, k: int):
    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        unpack = [[np.frombuffer(x, np.int32) for x in table[c].to_pylist()] for c in ("terms", "counts")]
        shard = Shard(table["n"].to_numpy(), *unpack, len(weights), documents, total)
        ids = table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        found = list(search_shard(shard, ids, queries, weights, k))
        docs = np.concatenate([f[1] for f in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
             table["doc_id"].combine_chunks().take(pa.array(docs, pa.int64())), pa.array(np.concatenate([f[2] for f in found]))],
            names=["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if held and sum(map(len, held)) + len(batch) > SHARD:
                yield search(held)
                held = []
            held.append(batch)
        if sum(map(len, held)):
            yield search(held)
    return run


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents for some items (item_id, text), which are few enough to send everywhere."""
    known: dict[bytes, int] = {}
    bags = [np.unique([known.setdefault(t, len(known)) for t in terms_of((text or "").encode())], return_counts=True)
            for _, text in items]
    vectors = materialize(docs.mapInArrow(_vectors(known), _VECTOR).where("n > 0"))
    documents, total = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    holders = np.zeros(len(known), np.int64)
    counts = vectors.select("terms").mapInArrow(_holders(len(known)), "term long, n long")
    for term, n in counts.groupBy("term").agg(F.sum("n")).collect():  # at most one row per term of the items
        holders[term] = n
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)
    queries = []
    for terms, often in bags:
        heaviest = np.lexsort((terms, -weights[terms.astype(np.int64)]))
        queries.append((terms.astype(np.int64)[heaviest], often[heaviest]))
    # Documents that share a term of the items come to lie in the same shard, however many they are.
    parts = min(shuffle_partitions(docs), documents // SHARD + 1)
    best = (vectors.where("lead >= 0").repartitionByRange(parts, "lead", "n", "doc_id")
            .mapInArrow(_search(queries, weights, documents, total or 1, k), "query long, doc_id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = docs.sparkSession.createDataFrame([(q, item[0]) for q, item in enumerate(items)], "query long, item_id long")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k best of ``docs`` (doc_id, text) for each of ``items``
    (item_id, text), all of them if fewer score above 0, ties to the smaller doc_id (null last).

    Rare terms weigh more, and a term that repeats adds less each time, the less the longer
    the document is.  Terms that an item repeats count as often.  Null texts hold no terms: such
    documents are never found, and such items find nothing.  Repeated rows each take a rank of
    their own; other columns are ignored.

    Items are searched for in blocks of about ``QUERY_BYTES``, each in a pass over all documents.
    """
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    bytes_asked = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = bytes_asked // QUERY_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [_search_block(texts, asked.where(block == b).collect(), k) for b in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result
