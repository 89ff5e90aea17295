"""Mixing sources to target weights, block by block.

The words of each source are packed into blocks of fixed length.  A source's share of the
mix becomes a number of slots, which are dealt to the output shards by a multinomial draw.
Each slot finds its block through a pseudorandom permutation of the source's block
indices, one permutation per pass over the source, and blocks join the slots by index.
No block list is shuffled or held, and a source is used evenly: a block is never used
twice more than another of its source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.common import WORD_PATTERN, id_key, keep_documents, shuffle_partitions, small_batches, utf8
from basketry.operators.numbering import dense_index
from basketry.session import broadcast_if_small, materialize

# Documents of one source whose offsets are summed in one task.
_CHUNK = 50_000
# Slots of an output shard, on average.
_SHARD = 8192
_WORDS = re.compile(WORD_PATTERN)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pa.array([len(t.split()) for t in utf8(batch["text"])], pa.int64())
        kept = [batch[c] for c in ("doc_id", "digest", "row", "source")]
        yield pa.RecordBatch.from_arrays([*kept, sizes],
                                         names=["doc_id", "digest", "row", "source", "size"])


def cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source, weight`` with the weights of ``cycle`` dealt to the sources in code-point
    order, null last, over and over."""
    ranked = dense_index(sources.select("source", F.col("source").isNull().alias("unnamed")),
                         ["unnamed", "source"], "rank")
    return ranked.select("source", F.element_at(
        F.array(*[F.lit(float(w)) for w in cycle]), (F.col("rank") % len(cycle) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """``source, source_size, target``: all words shared out by weight.

    No target exceeds ``most`` times its source; what is left over is shared by weight
    among the others until none is above.
    """
    totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
        .join(weights.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select("source", "source_size", "weight"))
    limit = most * F.col("source_size")
    words = totals.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:  # each turn fills at least one more source, so it ends
        above = limit <= rate * F.col("weight")
        now, used, open_weight = totals.agg(
            F.count(F.when(above, 1)), F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0))).first()
        if now == full or not open_weight:
            break
        full, rate = now, (words - used) / open_weight
    return totals.select("source", "source_size",
                         F.least(limit, rate * F.col("weight")).cast("double").alias("target"))


def permute(index: np.ndarray, size: int, key: Sequence[int]) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)``, chosen by ``key``, takes ``index``.

    A four-round Feistel network over the next even power of two; values that fall outside
    the range are sent through it again.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    rounds = np.random.SeedSequence(key).generate_state(4, np.uint64)
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in rounds:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _deal(shards: int, seed: int):
    """Slots of each source per shard."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, blocks, slots in zip(batch["number"], batch["blocks"], batch["slots"]):
                drawn = np.random.default_rng([seed, int(number) % 2**63]).multinomial(slots, np.full(shards, 1 / shards))
                shard = np.flatnonzero(drawn)
                yield pd.DataFrame({"number": number, "blocks": blocks, "shard": shard,
                                    "first": (np.cumsum(drawn) - drawn)[shard], "slots": drawn[shard]})
    return deal


def _pick(seed: int):
    """The block and the pass over its source behind each slot."""
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                slot = np.arange(r.first, r.first + r.slots)
                turn = slot // r.blocks
                for t in np.unique(turn):
                    index = permute(slot[turn == t] % r.blocks, r.blocks, [seed, r.number % 2**63, int(t)])
                    yield pd.DataFrame({"number": r.number, "shard": r.shard, "turn": t, "block": index})
    return pick


def mix(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1), block: int = 128, most: float = 3.0,
        seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The documents and the parts of them that the mix takes.

    The first table has a row per row of ``docs`` (doc_id, text, source): doc_id, digest,
    row, size (words; a null text has none), source_size, target.  The second has one row
    per taken piece: row, turn (the pass over the source), shard, and the words
    ``[start, end)`` of the document.  Equal input gives equal pieces.
    """
    rows = materialize(
        small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"),
                    F.monotonically_increasing_id().alias("row"), F.col("source").cast("string").alias("source"),
                    "text").mapInArrow(_count_words, "doc_id long, digest long, row long, source string, size long"))
    weights = cyclic_weights(rows.select("source").distinct(), cycle)
    sources = source_targets(rows, weights, most).withColumn("number", F.xxhash64(
        "source", F.col("source").isNull()))
    blocks = F.ceil(F.col("source_size") / block)
    sources = materialize(sources.withColumn("blocks", blocks).withColumn(
        "slots", F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks))
        .otherwise(0).cast("long")))

    # Offsets of the documents in their source: sums of chunks first, then within chunks.
    count = rows.count()
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(count // _CHUNK + 1))
    placed = rows.select("*", F.xxhash64("source", F.col("source").isNull()).alias("number"), chunk.alias("chunk"))
    before = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (placed.groupBy("number", "chunk").agg(F.sum("size").alias("words"))
              .select("number", "chunk", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base")))
    within = (Window.partitionBy("number", "chunk").orderBy("doc_id", "digest", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    offset = F.col("base") + F.coalesce(F.sum("size").over(within), F.lit(0))
    spans = placed.where("size > 0").join(broadcast_if_small(chunks), ["number", "chunk"]).select(
        "number", "row", "size", offset.alias("offset"))
    pieces = spans.select("*", F.explode(F.sequence(
        F.floor(F.col("offset") / block), F.floor((F.col("offset") + F.col("size") - 1) / block))).alias("block"))

    shards = int((sources.agg(F.sum("slots")).first()[0] or 0) // _SHARD + 1)
    slots = (sources.where("slots > 0").select("number", "blocks", "slots")
             .mapInPandas(_deal(shards, seed), "number long, blocks long, shard long, first long, slots long")
             .repartition(shuffle_partitions(docs), "number", "shard")
             .mapInPandas(_pick(seed), "number long, shard long, turn long, block long"))
    # Spark takes the slots for as few as the sources they come from, but they grow with the corpus.
    taken = slots.hint("merge").join(pieces, ["number", "block"]).select(
        "row", "turn", "shard", F.greatest(F.col("block") * block - F.col("offset"), F.lit(0)).alias("start"),
        F.least((F.col("block") + 1) * block - F.col("offset"), "size").alias("end"))
    known = rows.join(broadcast_if_small(sources.select(F.col("source").alias("name"), "source_size", "target")),
                      F.col("source").eqNullSafe(F.col("name")))
    return known.drop("name"), taken


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words taken."""
    rows, taken = mix(docs, **options)
    words = taken.groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
    return rows.join(words, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        "source")


def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series, sizes: pd.Series) -> pd.Series:
    """The words from each start to its end; a whole text stays as it is."""
    out = []
    for text, begin, end, size in zip(texts, starts, ends, sizes):
        runs: list[list[int]] = []
        for a, b in sorted(zip(begin, end)):
            if runs and runs[-1][1] == a:
                runs[-1][1] = b
            else:
                runs.append([a, b])
        if runs == [[0, size]]:
            out.append(text)
            continue
        words = [m.span() for m in _WORDS.finditer(text)]
        out.append("\n".join(text[words[a][0]:words[b - 1][1]] for a, b in runs))
    return pd.Series(out, dtype="object")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document comes once for every pass over its source that takes some of it, with the
    text taken in that pass; a document of which nothing is taken doesn't come.  Rows that
    repeat both doc_id and text are one document.
    """
    docs = keep_documents(docs)
    rows, taken = mix(docs, **options)
    parts = (taken.groupBy("row", "turn").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
             .join(rows, "row").select(id_key().alias("key"), "digest", "starts", "ends", "size"))
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), id_key().alias("key"),
                        F.xxhash64("text").alias("digest"))
    cut = texts.join(parts, ["key", "digest"]).select(
        "doc", F.pandas_udf(_cut, "string")("doc.text", "starts", "ends", "size").alias("cut"))
    return cut.select(*[(F.col("cut") if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns])
