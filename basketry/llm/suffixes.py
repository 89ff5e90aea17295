"""Removing long byte strings that already occurred earlier in the corpus.

A suffix array over every byte of a large corpus would be many times its size.  This one
is sparse: of every ``length`` bytes in a row it has at least one *anchor*, the position
whose next few bytes hash lowest, so equal strings have their anchor at the same place.

1. Anchors whose next bytes occur nowhere else are dropped, by exchanging hashes.
2. Every group of documents sorts the suffixes at its remaining anchors into a run and
   sends it front-coded: each suffix without the prefix it shares with the one before.
3. Runs are merged by loser trees that remember shared prefixes and compare only what
   follows them.  The merged order, with its shared prefixes, tells which strings around
   an anchor are equal byte for byte; all but the first of each are removed.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import id_key, shuffle_partitions, small_batches, utf8
from basketry.operators.numbering import dense_index
from basketry.session import broadcast_if_small

# Documents that one task sorts into a run, on average.
_GROUP = 2000
_FACTOR = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 32) - 1)


def _gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position on."""
    part, width, out, done = text.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if size & width:
            out = part if out is None else (
                out[:len(out) - width] * np.uint64(pow(_FACTOR, width, 1 << 64)) + part[done:])
            done += width
            out = out[:len(text) - done + 1]
        if width * 2 > size:
            break
        part = part[:-width] * np.uint64(pow(_FACTOR, width, 1 << 64)) + part[width:]
        width *= 2
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, the hashes there, and the first and last start of the strings of
    ``length`` bytes that each is the anchor of."""
    gram = max(1, length // 4)
    if len(text) < length:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    hashes = _gram_hashes(np.frombuffer(text, np.uint8), gram)
    # The lowest hash wins, the leftmost of equal ones.
    lowest = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    window, width = length - gram + 1, 1
    while width * 2 <= window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < window:
        lowest = np.minimum(lowest[:len(lowest) - (window - width)], lowest[window - width:])
    place = (lowest & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return place[first], hashes[place[first]], first, np.append(first[1:], len(place)) - 1


def _send_hashes(length: int, owners: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(t, length)[:2] for t in utf8(batch["text"])]
            keys = np.repeat(batch["key"].to_numpy(), [len(a) for a, _ in found])
            if not len(keys):
                continue
            places, hashes = (np.concatenate(x) for x in zip(*found))
            _, first, back, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            known = counts[back] > 1  # repeated within this batch: no owner needs to tell
            rows = [(int(keys[0] % owners), b"", keys[known], places[known])] if known.any() else []
            owner = (hashes[first] % np.uint64(owners)).astype(np.int64)
            order = np.argsort(owner, kind="stable")
            edges = np.flatnonzero(np.diff(owner[order], prepend=-1))
            for part in np.split(first[order], edges[1:]):
                rows.append((int(hashes[part[0]] % np.uint64(owners)), hashes[part].tobytes(), keys[part], places[part]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
                 pa.array([r[2].astype(np.int64).tobytes() for r in rows], pa.binary()),
                 pa.array([r[3].astype(np.uint32).tobytes() for r in rows], pa.binary())],
                names=["owner", "hashes", "keys", "places"])
    return run


def _repeated(sent: pa.Table) -> pa.Table:
    """The anchors whose hash was sent more than once, and those already known to repeat."""
    rows = list(zip(*(sent[c].to_pylist() for c in ("hashes", "keys", "places"))))
    out = []
    for known in (True, False):
        own = [r for r in rows if (r[0] == b"") == known]
        keys, places = np.frombuffer(b"".join(r[1] for r in own), np.int64), np.frombuffer(b"".join(r[2] for r in own), np.uint32)
        if not known:
            hashes = np.frombuffer(b"".join(r[0] for r in own), np.uint64)
            _, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            keys, places = keys[counts[back] > 1], places[counts[back] > 1]
        out.append((keys, places))
    return pa.table({"key": pa.array(np.concatenate([x[0] for x in out])),
                     "place": pa.array(np.concatenate([x[1] for x in out]).astype(np.int64))})


def _shared(rows: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the one before; none for the first."""
    if not len(rows):
        return np.zeros(0, np.int64)
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    out = differs.argmax(axis=1)
    out[0] = 0
    return out


def _places_by_key(marks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((marks["place"].to_numpy(), marks["key"].to_numpy()))
    return marks["key"].to_numpy()[order], order


def _sorted_run(length: int, parts: int):
    before = length - max(1, length // 4)  # bytes that a string may have before its anchor

    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        out: list[tuple[int, bytes]] = []
        marked, order = _places_by_key(marks)
        place = marks["place"].to_numpy()[order]
        right, left, owner = [], [], []
        for key, text in sorted(zip(docs["key"].to_pylist(), utf8(docs["text"])), key=lambda d: d[0]):
            own = place[np.searchsorted(marked, key):np.searchsorted(marked, key, side="right")]
            if not len(own):
                continue
            at, hashes, first, last = anchors(text, length)
            repeated = np.isin(at, own)
            at, hashes, first, last = at[repeated], hashes[repeated], first[repeated], last[repeated]
            padded = np.frombuffer(bytes(before) + text + bytes(length), np.uint8)
            right.append(padded[(at + before)[:, None] + np.arange(length)])
            left.append(padded[(at + before - 1)[:, None] - np.arange(before)])
            owner.append(np.stack([np.full(len(at), key), at, at - last, at - first, (hashes % np.uint64(parts)).astype(np.int64)]))
        if owner:
            right, left, (keys, at, low, high, part) = np.concatenate(right), np.concatenate(left), np.concatenate(owner, axis=1)
            # What lies beyond the strings of an anchor doesn't matter.
            right[np.arange(length) >= (length - low)[:, None]] = 0
            left[np.arange(before) >= high[:, None]] = 0
            spans = np.stack([low, high], axis=1).astype(">u4").view(np.uint8)
            whole = np.ascontiguousarray(np.concatenate([right, left, spans], axis=1)).view(f"V{length + before + 8}").ravel()
            _, kept = np.unique(whole, return_index=True)
            again = np.ones(len(whole), bool)
            again[kept] = False  # all strings of the others occur earlier in this very run
            out.append((int(keys[0] % parts), pickle.dumps((keys[again], (at - high)[again], (at - low)[again] + length))))
            for number in np.unique(part[kept]):
                own = kept[part[kept] == number]
                shared = _shared(right[own])
                tails = right[own][np.arange(length) >= shared[:, None]].tobytes()
                sides = left[own][np.arange(before) < high[own, None]].tobytes()
                out.append((int(number), pickle.dumps((keys[own], at[own], low[own], high[own], shared.astype(np.uint16), tails, sides))))
        return pa.table({"part": pa.array([o[0] for o in out], pa.int64()), "run": pa.array([o[1] for o in out], pa.binary())})
    return run


def merge_front_coded(runs: list[tuple[list[int], bytes]], length: int) -> tuple[list[int], list[int]]:
    """Merge sorted runs of ``length``-byte strings, each given as the prefixes shared with the
    string before and the remaining bytes.

    Returns the run of each string in merged order and the prefix it shares with the one
    before.  Every string in the loser tree knows how much it shares with the last winner:
    of two, the one that shares more is smaller, and bytes are compared only if they share
    equally much, from there on.
    """
    size = len(runs)
    places, offsets = [0] * size, [0] * size
    texts: list[bytes | None] = [b""] * size
    common = [0] * size

    def advance(r: int) -> None:
        shared, tails = runs[r]
        i = places[r]
        if i == len(shared):
            texts[r], common[r] = None, -1
            return
        start, keep = offsets[r], shared[i]
        offsets[r] = start + length - keep
        texts[r], common[r], places[r] = texts[r][:keep] + tails[start:offsets[r]], keep, i + 1

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared prefix becomes the one with the winner."""
        x, y = common[a], common[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        s, t = texts[a], texts[b]
        if s == t:
            common[b] = length
            return a, b
        while s[x] == t[x]:
            x += 1
        if s[x] < t[x]:
            common[b] = x
            return a, b
        common[a] = x
        return b, a

    for r in range(size):
        advance(r)
    winners, losers = [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner, order, shares = (winners[1] if size > 1 else 0), [], []
    while size and texts[winner] is not None:
        order.append(winner)
        shares.append(common[winner])
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return order, shares


def _merge_runs(length: int):
    before = length - max(1, length // 4)

    def merge(sent: pa.Table) -> pa.Table:
        pieces = [pickle.loads(x) for x in sent["run"].to_pylist()]
        found = [p for p in pieces if len(p) == 3]
        runs = [p for p in pieces if len(p) == 7]
        if runs:
            order, shares = merge_front_coded([(r[4].tolist(), r[5]) for r in runs], length)
            keys, at, low, high = (np.concatenate([r[i] for r in runs]) for i in range(4))
            # Position in the merged order of each suffix, listed run by run.
            rank = np.argsort(np.array(order), kind="stable")
            left = np.zeros((len(keys), before), np.uint8)
            left[np.arange(before) < high[:, None]] = np.frombuffer(b"".join(r[6] for r in runs), np.uint8)
            side = np.argsort(left.view(f"V{before}").ravel(), kind="stable")
            side_shares = _shared(left[side])
            side_rank = np.empty_like(side)
            side_rank[side] = np.arange(len(side))
            by_place = np.lexsort((at, keys))
            shares = np.array(shares)
            least, most = np.full(len(keys), length), np.full(len(keys), -1)
            for back in range(int(low.min()), int(high.max()) + 1):
                own = by_place[(low[by_place] <= back) & (back <= high[by_place])]
                after = np.cumsum(shares < length - back)[rank[own]]
                ahead = np.cumsum(side_shares < back)[side_rank[own]]
                _, first = np.unique(after * (len(keys) + 1) + ahead, return_index=True)
                again = np.ones(len(own), bool)
                again[first] = False
                own = own[again]
                least[own], most[own] = np.minimum(least[own], back), back
            hit = most >= 0
            found.append((keys[hit], (at - most)[hit], (at - least)[hit] + length))
        keys, start, end = (np.concatenate([f[i] for f in found]).astype(np.int64) for i in range(3))
        return pa.table({"key": keys, "place": start, "end": end})
    return merge


def _cut(docs: pa.Table, spans: pa.Table) -> pa.Table:
    marked, order = _places_by_key(spans)
    start, end = spans["place"].to_numpy()[order], spans["end"].to_numpy()[order]
    sizes, removed, runs, kept = [], [], [], []
    for key, text in zip(docs["key"].to_pylist(), utf8(docs["text"])):
        own = slice(np.searchsorted(marked, key), np.searchsorted(marked, key, side="right"))
        depth = np.zeros(len(text) + 1, np.int64)
        np.add.at(depth, start[own], 1)
        np.add.at(depth, end[own], -1)
        gone = np.cumsum(depth)[:-1] > 0
        sizes.append(len(text))
        removed.append(int(gone.sum()))
        runs.append(int((gone[1:] & ~gone[:-1]).sum() + (len(gone) and gone[0])))
        kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
    return pa.table({"doc_id": docs["doc_id"], "copies": docs["copies"], "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                     "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})


def _in_order(docs: DataFrame) -> DataFrame:
    """The different texts of every doc_id, each with a ``key`` of its own that tells which comes
    first, and the number of ``copies``, the rows that have both in common."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if rows.groupBy(id_key()).count().where("count > 1").isEmpty():
        return rows.select("doc_id", "text", id_key().alias("key"), F.lit(1).cast("long").alias("copies"))
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    order = dense_index(rows.groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("copies")),
                        ["doc_id", "digest"], "key").withColumnsRenamed({"doc_id": "id", "digest": "of"})
    found = (rows.join(broadcast_if_small(order), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")))
             .select("doc_id", "text", "key", "copies"))
    return found.where("copies = 1").unionAll(found.where("copies > 1").dropDuplicates(["key"]))


def _with_copies(cut: DataFrame, length: int) -> DataFrame:
    """A row for each copy.  Nothing stays of the later ones, unless they are too short to hold a
    string of ``length`` bytes."""
    gone = (F.col("copy") > 1) & (F.col("n_bytes") >= length)
    return cut.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id", "n_bytes", F.when(gone, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(gone, 1).otherwise(F.col("n_spans")).alias("n_spans"),
        F.when(gone, F.lit("").cast("binary")).otherwise(F.col("kept")).alias("kept"))


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a row of smaller doc_id (null first), in one of the same doc_id whose
    text has the smaller SHA-256, or further ahead in the same text.  Returns a row per row
    of ``docs``: ``doc_id, n_bytes, n_removed, n_spans`` (runs removed) and ``kept``, the
    remaining bytes.  A null text counts as empty.  Strings never reach across rows.
    """
    docs = small_batches(docs).select("doc_id", "text")
    parts = shuffle_partitions(docs)
    groups = docs.count() // _GROUP + 1
    group = F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group")
    texts = _in_order(docs)
    grouped = texts.select("doc_id", "key", "text", "copies", group).groupBy("group")
    marks = (texts.select("key", "text").mapInArrow(_send_hashes(length, parts), "owner long, hashes binary, keys binary, places binary")
             .groupBy("owner").applyInArrow(_repeated, "key long, place long"))
    runs = grouped.cogroup(marks.select("key", "place", group).groupBy("group")).applyInArrow(
        _sorted_run(length, parts), "part long, run binary")
    spans = runs.groupBy("part").applyInArrow(_merge_runs(length), "key long, place long, end long")
    return _with_copies(grouped.cogroup(spans.select("key", "place", "end", group).groupBy("group")).applyInArrow(
        _cut, "doc_id long, copies long, n_bytes long, n_removed long, n_spans long, kept binary"), length)


def repeated_string_report(docs: DataFrame, length: int = 100) -> DataFrame:
    """Bytes and runs removed per row, and a digest of the bytes that stay."""
    return remove_repeated_strings(docs, length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
