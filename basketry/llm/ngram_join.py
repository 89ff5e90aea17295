"""Groups of documents whose sets of word n-grams are nearly equal: an exact Jaccard join.

All n-grams have one global order, rare ones first.  Two sets that agree in ``percent`` per
cent of their union share a known number of n-grams among the first ones of each, so sets that
share fewer never meet.  Those that may share enough form groups, and each group is joined in a
prefix tree: its sets, frequent n-grams first, share the paths of what they have in common.  A set
walks down the tree once for all sets below a path, and leaves a subtree as soon as what is
left of it, or of the set itself, can't make up the agreement that is missing.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import LOWER, shuffle_partitions, small_batches, utf8
from basketry.llm.components import connected_components, spanning_links
from basketry.session import broadcast_if_small, materialize

# Counters that tell frequent n-grams from rare ones.  N-grams may share a counter: that
# changes only how many sets meet, never which are linked.
COUNTERS = 1 << 20
_SLICE = 1 << 14
# N-grams that one task joins; larger groups are dealt out by set size and in pairs of blocks.
GROUP = 4_000_000
# A set shares at least one n-gram in _PART, among its first ones, with every set it is linked
# to.  Up to _FEW sets that hold the same n-gram meet in pairs.
_PART = 20
_FEW = 5
_PROBES = 64
_STEP = 2_000_000


def ngram_set(text: bytes, length: int) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct word n-grams of a UTF-8 text."""
    words = text.translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    line = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0] + [end + 1 for end in ends[:-1]]
    last = min(length, len(words)) - 1
    hashes = [xxhash.xxh3_64_intdigest(line[i:j]) for i, j in zip(starts, ends[last:])]
    return np.unique(np.array(hashes, dtype=np.uint64))


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(t, length) for t in utf8(batch["text"])]
            packed = [s.tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(map(xxhash.xxh3_128_digest, packed), pa.binary()), pa.array(packed, pa.binary())],
                names=["doc_id", "row", "n", "digest", "ngrams"])
    return run


def _unpack(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s, np.uint64) for s in column.to_pylist()]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        ngrams = np.concatenate([np.zeros(0, np.uint64), *_unpack(batch["ngrams"])])
        counts += np.bincount((ngrams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    parts = [zlib.compress(counts[i:i + _SLICE].tobytes(), 1) for i in range(0, COUNTERS, _SLICE)]
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                     names=["slice", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
            total[part] = total.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())],
                                     names=["slice", "counts"])


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How often each counter's n-grams occur: a table of fixed size."""
    schema = "slice int, counts binary"
    parts = (sets.select("ngrams").mapInArrow(_count, schema)
             .repartition(min(16, shuffle_partitions(sets)), "slice").mapInArrow(_add, schema))
    counts = np.zeros(COUNTERS, np.int64)
    for part, values in parts.collect():
        counts[part * _SLICE:(part + 1) * _SLICE] = np.frombuffer(values, np.int64)
    return np.minimum(counts, 2**32 - 1).astype(np.uint32)


def _needed(sizes: np.ndarray | int) -> np.ndarray | int:
    """How many of its first n-grams a set shares with every set that it is linked to."""
    return np.maximum(sizes // _PART, 1)


def _first_ngrams(counts: np.ndarray, percent: int):
    """As many first n-grams of every set as it takes to share ``_needed`` of them with each linked set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, sizes = [np.zeros(0, np.uint64)], []
            for ngrams in _unpack(batch["ngrams"]):
                size = len(ngrams) + -percent * len(ngrams) // 100 + _needed(len(ngrams))
                rare = np.lexsort((ngrams, counts[(ngrams % np.uint64(COUNTERS)).astype(np.int64)]))[:size]
                first.append(ngrams[rare])
                sizes.append(len(rare))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(first).view(np.int64)),
                 *(pa.array(np.repeat(batch[c].to_numpy(), sizes)) for c in ("row", "n"))], names=["ngram", "row", "n"])
    return run


def _meetings(percent: int):
    """Who meets whom in rows sorted by n-gram and size.

    The few holders of a rare n-gram meet in pairs (a, b).  Those of any other are held
    together by a hub (b < 0), a new one wherever sizes are too far apart for a link.  Rows
    with a = b say how many n-grams of ``a`` are held by few others and by many.
    """
    def count(a: np.ndarray, b: np.ndarray, n: np.ndarray, many: bool) -> pa.RecordBatch:
        order = np.lexsort((b, a))
        a, b, n = a[order], b[order], n[order]
        first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[:len(a)])
        times = np.diff(np.append(first, len(a)))
        columns = [a[first], b[first], _needed(n[first]), times * (not many), times * many]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["a", "b", "need", "few", "many"])

    def few(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        ngram, row, n = rows
        if not len(ngram):
            return
        both = np.append(ngram[1:] == ngram[:-1], False)
        shared = both | np.append(False, both)[:len(both)]
        yield count(row[shared], row[shared], n[shared], False)
        for apart in range(1, _FEW):
            near = (ngram[apart:] == ngram[:-apart]) & (100 * n[:-apart] >= percent * n[apart:])
            x, y, size = row[apart:][near], row[:-apart][near], n[:-apart][near]
            yield count(np.maximum(x, y), np.minimum(x, y), size, False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        hub, counted = -1, False  # of an n-gram whose holders go on in the next batch
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch[c].to_numpy() for c in ("ngram", "row", "n")])], axis=1)
            if not rows.shape[1]:
                continue
            ngram, row, n = rows
            starts = np.flatnonzero(np.append(True, ngram[1:] != ngram[:-1]))
            sizes = np.diff(np.append(starts, len(ngram)))
            many = sizes > _FEW
            many[0] |= counted
            often = np.repeat(many, sizes)
            whole = np.arange(len(ngram)) < starts[-1]
            yield from few(rows[:, ~often & whole])
            # Neighbours of similar size stay with the hub of the first of them.
            new = np.append(True, (ngram[1:] != ngram[:-1]) | (100 * n[:-1] < percent * n[1:]))
            hubs = -1 - ((ngram ^ (row * 0x9E3779B97F4A7C1)) & (2**62 - 1))
            if counted:
                hubs[0] = hub
            hubs = hubs[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            fresh = often.copy()
            fresh[0] &= not counted
            yield count(row[fresh], hubs[fresh], n[fresh], True)
            yield count(row[fresh], row[fresh], n[fresh], True)
            counted = bool(many[-1])
            held, hub = (rows[:, -1:], hubs[-1]) if counted else (rows[:, ~whole], -1)
        if not counted:
            yield from few(held)
    return run


def _near_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``row, near``: groups of sets outside of which no set has a link."""
    first = sets.mapInArrow(_first_ngrams(_frequencies(sets), percent), "ngram long, row long, n long")
    met = materialize(first.repartition(shuffle_partitions(sets), "ngram").sortWithinPartitions("ngram", "n")
                      .mapInArrow(_meetings(percent), "a long, b long, need long, few long, many long"))
    # What a set shares with all others together bounds what it shares with any of them.
    able = (met.where("a = b").groupBy("a").agg(F.max("need").alias("need"), F.sum("few").alias("few"), F.sum("many").alias("many"))
            .where("few + many >= need").select(F.col("a").alias("row"), F.col("many").alias("often")))
    able = broadcast_if_small(materialize(able))
    hubs = met.where("b < 0").join(able, F.col("a") == F.col("row"), "left_semi").select("a", "b")
    pairs = (met.where("b >= 0 AND a > b").groupBy("a", "b").agg(F.max("need").alias("need"), F.sum("few").alias("few"))
             .join(able.select(F.col("row").alias("a"), F.col("often").alias("often_a")), "a")
             .join(able.select(F.col("row").alias("b"), F.col("often").alias("often_b")), "b")
             .where("few + least(often_a, often_b) >= need").select("a", "b"))
    groups = connected_components(pairs.unionAll(hubs))
    return groups.where("node >= 0").select(F.col("node").alias("row"), F.col("component").alias("near"))


class PrefixTree:
    """The sets of one group as paths of a tree, most frequent n-grams first.

    ``sets`` are sorted, so the sets below a node are a range of them.  A node spells the
    n-grams between its parent's depth and its own.
    """

    def __init__(self, sizes: np.ndarray, sets: list[np.ndarray]):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, ngram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # N-grams of one set alone add nothing to any agreement; only the set's size counts them.
        rank = np.empty(len(count), np.int64)
        rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
        common = count[ngram] > 1
        owner, ngram = owner[common], rank[ngram[common]]
        path = ngram[np.lexsort((ngram, owner))]
        length = np.bincount(owner, minlength=len(sets))
        start = np.cumsum(length) - length
        texts = path.astype(">u4").tobytes()
        self.order = np.array(sorted(range(len(sets)), key=lambda i: texts[4 * start[i]:4 * (start[i] + length[i])]))
        self.size, self.length = sizes[self.order], length[self.order]
        self.start = np.cumsum(self.length) - self.length
        within = np.arange(len(path)) - np.repeat(self.start, self.length)
        self.path = path[np.repeat(start[self.order], self.length) + within]
        self.width = len(count) + 1
        self.keys = np.repeat(np.arange(len(sets)), self.length) * self.width + self.path
        self._build()

    def _shared(self, i: int) -> int:
        """How many n-grams the paths of set ``i`` and the one before begin with alike."""
        n = min(self.length[i - 1], self.length[i])
        a, b = self.start[i - 1], self.start[i]
        differ = self.path[a:a + n] != self.path[b:b + n]
        return int(differ.argmax()) if differ.any() else int(n)

    def _build(self) -> None:
        parent, depth, low, high = [-1], [0], [0], [len(self.size)]
        open_nodes = [0]
        for i in range(len(self.size)):
            shared = self._shared(i) if i else 0
            last = -1
            while depth[open_nodes[-1]] > shared:
                last = open_nodes.pop()
                high[last] = i
            top = open_nodes[-1]
            if last >= 0 and depth[top] < shared:  # the paths part within a node
                parent.append(top); depth.append(shared); low.append(low[last]); high.append(-1)
                top = len(parent) - 1
                open_nodes.append(top)
            if last >= 0:
                parent[last] = top
            # A set ends one step below its last n-gram, so that it is always a leaf.
            parent.append(top); depth.append(int(self.length[i]) + 1); low.append(i); high.append(-1)
            open_nodes.append(len(parent) - 1)
        self.parent, self.depth, self.low = map(np.array, (parent, depth, low))
        self.high = np.where(np.array(high) < 0, len(self.size), high)
        self.children = np.argsort(self.parent, kind="stable")[1:]
        ordered = self.parent[self.children]
        self.first = np.searchsorted(ordered, np.arange(len(parent)))
        self.fan = np.bincount(ordered, minlength=len(parent))
        self.smallest = self._below(np.minimum, self.size)
        self.longest = self._below(np.maximum, self.length)

    def _below(self, smallest_or_largest: np.ufunc, values: np.ndarray) -> np.ndarray:
        """The least or greatest value of the sets below every node."""
        ranges = np.stack([self.low, self.high], axis=1).ravel()
        return smallest_or_largest.reduceat(np.append(values, values[-1]), ranges)[::2]

    def links(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Links that connect all sets whose agreement reaches ``percent`` per cent of their union."""
        label = np.arange(len(self.size))
        for at in range(0, len(self.size), _PROBES):
            probes = np.arange(at, min(at + _PROBES, len(self.size)))
            a, b = self._walk(probes, label, percent)
            if len(a):
                members, roots = spanning_links(np.concatenate([a, np.arange(len(label))]), np.concatenate([b, label]))
                label[members] = roots
        linked = np.flatnonzero(label != np.arange(len(label)))
        return self.order[linked], self.order[label[linked]]

    def _walk(self, probes: np.ndarray, label: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        least, most = self._below(np.minimum, label), self._below(np.maximum, label)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        # Steps to take: a probe, the node it is at, n-grams agreed so far, and n-grams of it passed.
        work = [(probes, np.zeros(len(probes), np.int64), np.zeros(len(probes), np.int64), np.zeros(len(probes), np.int64))]
        while work:
            probe, node, agreed, passed = work.pop()
            fan = self.fan[node]
            if fan.sum() > _PROBES and len(node) > 1 and (
                    (fan * (self.longest[node] + 1 - np.minimum(self.depth[node], self.longest[node]))).sum() > _STEP):
                half = len(node) // 2
                work += [tuple(x[:half] for x in (probe, node, agreed, passed)), tuple(x[half:] for x in (probe, node, agreed, passed))]
                continue
            up = np.repeat(np.arange(len(node)), fan)
            child = self.children[np.repeat(self.first[node], fan) + np.arange(len(up)) - np.repeat(np.cumsum(fan) - fan, fan)]
            probe, top, agreed, passed = probe[up], self.depth[node][up], agreed[up], passed[up]
            # Every pair is met once, from its first set, and only while it may join two groups.
            new = (self.high[child] > probe + 1) & ~((least[child] == most[child]) & (least[child] == label[probe]))
            probe, child, top, agreed, passed = (x[new] for x in (probe, child, top, agreed, passed))
            bottom = np.minimum(self.depth[child], self.length[self.low[child]])
            steps = bottom - top
            ends = np.cumsum(steps)
            which = np.repeat(np.arange(len(child)), steps)
            at = np.arange(len(which)) - np.repeat(ends - steps, steps) + np.repeat(self.start[self.low[child]] + top, steps)
            wanted = probe[which] * self.width + self.path[at]
            place = np.searchsorted(self.keys, wanted, side="right")
            hit = (place > 0) & (self.keys[place - 1] == wanted)
            agreed = agreed + np.bincount(which[hit], minlength=len(child))
            walked = np.flatnonzero(steps)
            passed[walked] = place[ends[walked] - 1] - self.start[probe[walked]]
            left = np.minimum(self.length[probe] - passed, self.longest[child] - bottom)
            alive = (100 + percent) * (agreed + left) >= percent * (self.size[probe] + self.smallest[child])
            leaf = self.fan[child] == 0
            # At a leaf nothing is left, and what has been agreed on decides.
            ended = leaf & ((100 + percent) * agreed >= percent * (self.size[probe] + self.size[self.low[child]])) & (self.low[child] > probe)
            found.append((probe[ended], self.low[child][ended]))
            on = alive & ~leaf
            if on.any():
                work.append((probe[on], child[on], agreed[on], passed[on]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _join(percent: int):
    def run(group: pa.Table) -> pa.Table:
        rows = group["row"].to_numpy()
        a = b = np.zeros(0, np.int64)
        if len(rows) > 1:
            a, b = PrefixTree(group["n"].to_numpy(), _unpack(group["ngrams"])).links(percent)
        return pa.table({"a": pa.array(rows[a], pa.int64()), "b": pa.array(rows[b], pa.int64())})
    return run


def _similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of all linked ``sets`` (row, n, ngrams), which are distinct and not empty."""
    near = materialize(_near_sets(sets, percent).join(sets.select("row", "n"), "row"))

    # Groups too large for a task: only sets of neighbouring sizes can be linked, so each size
    # class meets itself and the next, if need be in pairs of blocks.
    loads = near.groupBy("near").agg(F.sum("n").alias("load"))
    width = math.log(100 / percent) * (1 + 1e-9)
    size = F.floor(F.log("n") / width).cast("int") if percent < 100 else F.col("n").cast("int")
    classes = F.when(F.col("load") <= GROUP, F.array(F.lit(-1))).otherwise(F.array(size, size + 1))
    dealt = near.join(loads, "near").select("near", "row", "n", F.explode(classes).alias("class"))
    blocks = (dealt.groupBy("near", "class").agg(F.sum("n").alias("load")).where(F.col("load") > GROUP)
              .select("near", "class", F.ceil(2 * F.col("load") / GROUP).cast("int").alias("blocks")))
    dealt = dealt.join(blocks, ["near", "class"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "near", "class", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"), "row")
    cells = materialize(dealt)

    def join(cells: DataFrame) -> DataFrame:
        return sets.join(broadcast_if_small(cells), "row").groupBy("near", "class", "i", "j").applyInArrow(_join(percent), "a long, b long")

    # Of many blocks, each meets itself and the first one.  What is still apart then meets too.
    found = materialize(join(cells.where("i = 0 OR i = j")))
    linked = connected_components(found)
    rest = cells.where("i > 0 AND i < j")
    if rest.limit(1).count():
        label = F.coalesce("component", "row")
        apart = (rest.join(linked.withColumnRenamed("node", "row"), "row", "left").groupBy("near", "class", "i", "j")
                 .agg(F.min(label).alias("least"), F.max(label).alias("most")).where("least < most"))
        more = join(rest.join(apart, ["near", "class", "i", "j"], "left_semi"))
        linked = connected_components(found.unionAll(more))
    return linked


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs`` (doc_id, text).

    A document is the set of its distinct runs of ``length`` words, A-Z lower-cased; with
    fewer words, all of them are one run.  Two documents are linked when their sets' common
    part is at least ``percent`` (5 to 100) per cent of the union.  ``component_id`` is the
    smallest doc_id that links lead to, null ids last; rows with equal sets always share it.

    Null texts and texts without words have no runs and are linked with nothing.  Other
    columns are ignored, and an empty table gives no rows.
    """
    rows = materialize(
        small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                   F.monotonically_increasing_id().alias("row"))
        .mapInArrow(_sets(length), "doc_id long, row long, n long, digest binary, ngrams binary"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("first")
    distinct = materialize(rows.where("n > 0").groupBy("digest").agg(
        F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), first))
    sets = rows.select("row", "n", "ngrams").join(broadcast_if_small(distinct.select("row")), "row", "left_semi")
    linked = _similar_sets(sets, percent).withColumnRenamed("node", "row")
    placed = distinct.join(linked, "row", "left")
    best = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("best"))
    several = placed.where("copies > 1 OR component IS NOT NULL").join(best, "component", "left").select(
        "digest", F.coalesce("best", "first")["doc_id"].alias("component_id"), F.lit(True).alias("several"))
    return rows.join(broadcast_if_small(materialize(several)), "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("several"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
