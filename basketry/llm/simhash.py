"""Near-duplicate documents by SimHash fingerprints, candidates pruned by pigeonring chains.

A fingerprint's 64 bits are cut into ``distance + 1`` segments on a ring.  If two
fingerprints differ in at most ``distance`` bits, then from some segment onwards every
chain of consecutive segments stays within its share of that budget: no difference in the
first segment, at most ``floor(2 * distance / segments)`` in the first two, and so on.
Fingerprints therefore meet under keys made of one whole segment and half of the next
(one of the halves must agree too), and a pair is dropped at the first chain that goes
over its share, before the full distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import keep_marked, shuffle_partitions, small_batches, utf8
from basketry.llm.components import connected_components, spanning_links
from basketry.session import materialize

# Fingerprints of one key that are compared in one task; larger keys are dealt out in
# pairs of blocks of this size.
BLOCK = 4096
_PAIRS_HELD = 1 << 20
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BYTES = np.uint64(0x0101010101010101)


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text over its word shingles, repeats included."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(line, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
        hashes = [xxhash.xxh64_intdigest(line[i:j], 42)
                  for i, j in zip(starts, (ends[shingle - 1:] - 1).tolist())]
    values = np.array(hashes, dtype=np.uint64)
    # Bit j of every byte is counted in that byte's lane, up to 255 hashes at a time.
    cuts = np.arange(0, len(values), 255)
    counts = np.stack([np.add.reduceat((values >> np.uint64(j)) & _BYTES, cuts) for j in range(8)])
    lanes = counts.view(np.uint8).reshape(8, len(cuts), 8).sum(axis=1, dtype=np.int64)
    set_bits = (2 * lanes > len(values)).astype(np.uint8).T.ravel()
    return int.from_bytes(np.packbits(set_bits, bitorder="little").tobytes(), "little")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, shingle) for t in utf8(batch["text"])], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(prints.view(np.int64))],
                names=["doc_id", "row", "print"])
    return run


def _ring(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    edges = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _chains(distance: int) -> np.ndarray:
    """For each first segment, the masks of the chains of 2, 3, ... segments from it."""
    ring = _ring(distance)
    masks = [((1 << w) - 1) << a for a, w in ring]
    return np.array([[sum(masks[(i + j) % len(ring)] for j in range(n)) for n in range(2, len(ring) + 1)]
                     for i in range(len(ring))], dtype=np.uint64).reshape(len(ring), -1)


def _close(x: np.ndarray, chains, distance: int) -> np.ndarray:
    """Which differences ``x`` pass every chain; ``chains`` holds a mask or masks per length."""
    left = np.arange(len(x))
    for n, mask in enumerate(chains, start=2):
        share = n * distance // (distance + 1)
        mask = mask[left] if isinstance(mask, np.ndarray) else mask
        left = left[np.bitwise_count(x[left] & mask) <= share]
    return left


def _keys(distance: int) -> Column:
    """Every (segment, half of the next segment) of ``print`` as an array of integer keys."""
    ring, keys = _ring(distance), []
    for i, (start, width) in enumerate(ring):
        after, wide = ring[(i + 1) % len(ring)]
        part = F.shiftrightunsigned("print", start).bitwiseAND((1 << width) - 1)
        # With few bits to spend per segment, the next one may differ in one bit: one half agrees.
        for half, (a, w) in enumerate([(after, wide // 2), (after + wide // 2, wide - wide // 2)]):
            rest = F.shiftrightunsigned("print", a).bitwiseAND((1 << w) - 1)
            keys.append(((part * F.lit(1 << w) + rest) * 64 + F.lit(i * 2 + half)).cast("long"))
    return F.array(*keys)


def _compare(distance: int):
    chains = _chains(distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def emit() -> pa.RecordBatch:
            a, b = spanning_links(np.concatenate([p[0] for p in held]),
                                  np.concatenate([p[1] for p in held]))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                              names=["a", "b"])

        for prints, first, sizes in _groups(batches):
            begin = np.cumsum(sizes) - sizes
            small = np.repeat(sizes <= 64, sizes)
            group = np.repeat(np.arange(len(sizes)), sizes)
            for lag in range(1, int(min(64, sizes.max(initial=0)))):
                at = np.flatnonzero((group[lag:] == group[:-lag]) & small[lag:])
                x = prints[at] ^ prints[at + lag]
                masks = chains[first[at]].T
                left = at[_close(x, list(masks), distance)]
                held.append((prints[left], prints[left + lag]))
            for start, size in zip(begin[sizes > 64].tolist(), sizes[sizes > 64].tolist()):
                own, masks = prints[start:start + size], [np.uint64(m) for m in chains[first[start]]]
                for row in range(0, size, 256):
                    block = own[row:row + 256]
                    x = (block[:, None] ^ own[None, row:]).ravel()
                    i, j = np.divmod(_close(x, masks, distance), size - row)
                    held.append(spanning_links(block[i], own[row + j]))
                    if sum(len(p[0]) for p in held) > _PAIRS_HELD:
                        yield emit()
            if held and sum(len(p[0]) for p in held) > _PAIRS_HELD:
                yield emit()
        if held:
            yield emit()
    return run


def _groups(batches: Iterator[pa.RecordBatch]):
    """Whole groups of rows sorted by (key, cell): fingerprints, first segments, group sizes."""
    rest = None
    for batch in batches:
        table = np.stack([batch[c].to_numpy() for c in ("key", "cell", "print")])
        table = table if rest is None else np.concatenate([rest, table], axis=1)
        change = np.flatnonzero((table[:2, 1:] != table[:2, :-1]).any(axis=0)) + 1
        last = int(change[-1]) if len(change) else 0
        rest = table[:, last:]
        if last:
            yield _split(table[:, :last], change[:-1])
    if rest is not None and rest.shape[1]:
        yield _split(rest, np.zeros(0, dtype=np.int64))


def _split(table: np.ndarray, change: np.ndarray):
    edges = np.concatenate([[0], change, [table.shape[1]]])
    return table[2].view(np.uint64), (table[0] & 63) // 2, np.diff(edges)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``print`` within ``distance`` bits.

    Of the pairs found in one task only a spanning forest is returned, so a tight cluster
    of n fingerprints gives in the order of n links.  Keys with more than ``BLOCK``
    fingerprints are compared block against block in separate tasks.
    """
    keys = prints.select("print", F.explode(_keys(distance)).alias("key"))
    large = (keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
             .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("long")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)).cast("long") - 1))
    cells = (keys.join(large, "key", "left").select("key", "print", "blocks", other.alias("other"))
             .select("key", "print", F.when(F.col("blocks").isNull(), F.lit(0)).otherwise(
                 F.least(own, "other") * F.col("blocks") + F.greatest(own, "other")).cast("long").alias("cell")))
    return (cells.repartition(shuffle_partitions(prints), "key", "cell")
            .sortWithinPartitions("key", "cell").select("key", "cell", "print")
            .mapInArrow(_compare(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    ``fingerprint`` is the text's SimHash over ``shingle`` words as 16 hex digits (a null or
    blank text: zeros), ``component_id`` the smallest doc_id that can be reached over
    fingerprints differing in at most ``distance`` bits (1 to 31), null ids last, and
    ``kept`` marks the one row of each component that stays.
    """
    rows = materialize(
        small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                    F.monotonically_increasing_id().alias("row"))
        .mapInArrow(_fingerprints(shingle), "doc_id long, row long, print long"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    prints = materialize(rows.groupBy("print").agg(first.alias("first")))
    nodes = connected_components(near_links(prints.select("print"), distance))
    placed = prints.join(nodes.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    best = placed.groupBy("component").agg(F.min("first").alias("best"))
    named = placed.join(best, "component").select(
        "print", F.col("best.doc_id").alias("component_id"), F.col("best.row").alias("best_row"))
    return rows.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id",
        (F.col("row") == F.col("best_row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates, columns as they are."""
    return keep_marked(docs, lambda rows: near_duplicates(rows, shingle, distance))
