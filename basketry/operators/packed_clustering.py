"""Exact seeded k-means of very many entities over few features, such as taxa over territories.

An entity's vector is a line of bits, and many vectors share a row of a table that is written
once.  A pass reads it, compares each vector with all centres and returns the new centres'
member counts: nothing is shuffled or written but those.  Clusters are not kept between
passes, since the centres of the pass before tell where an entity was.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Numbers in the matrix of the vectors that are compared at once.
_BLOCK = 1 << 21
# Distances closer than this are compared as fractions; far above the rounding of doubles.
_NEAR = 1e-8


@dataclass
class Centres:
    """``n`` members of each centre, and how many of them have each feature (a line per centre)."""

    n: np.ndarray
    s: np.ndarray

    def __post_init__(self) -> None:
        self.q = (self.s * self.s).sum(axis=1)

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest centre of each vector, the first of equally near ones."""
        # Whole numbers below 2**53, so the product is exact.
        dot = vectors @ self.s.T.astype(float)
        # A vector's own size adds the same to all its distances.
        apart = self.q / self.n.astype(float) ** 2 - 2 * dot / self.n
        best, least = np.zeros(len(dot), np.int64), apart[:, 0].copy()
        for c in range(1, len(self.n)):
            closer = apart[:, c] < least
            near = np.flatnonzero(np.abs(apart[:, c] - least) <= _NEAR)
            closer[near] = self._closer(dot[near].astype(np.int64), c, best[near])
            best[closer], least[closer] = c, apart[closer, c]
        return best

    def _closer(self, dot: np.ndarray, c: int, best: np.ndarray) -> np.ndarray:
        """Whether centre ``c`` is nearer than ``best``, by exact fractions."""
        new = self.q[c] - 2 * self.n[c] * dot[:, c]
        old = self.q[best] - 2 * self.n[best] * dot[np.arange(len(dot)), best]
        closer = new < old
        other = np.flatnonzero(self.n[best] != self.n[c])
        # Python's numbers, as these products may exceed 64 bits.
        squares = self.n.astype(object) ** 2
        closer[other] = new[other].astype(object) * squares[best[other]] < old[other].astype(object) * squares[c]
        return closer

    def distance(self, vectors: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The squared distance of each vector to the centre ``own``."""
        dot = np.einsum("ij,ij->i", vectors, self.s[own].astype(float)).astype(np.int64)
        n = self.n[own]
        return (n * n * vectors.sum(axis=1).astype(np.int64) - 2 * n * dot + self.q[own]) / (n * n).astype(float)


def pack_vectors(inc: DataFrame, n_entities: int, features: list, partitions: int) -> DataFrame:
    """``pos, bits``: the vectors of entities ``0..n_entities-1``, many to a row."""
    width = len(features)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), max(1, _BLOCK // max(width, 1))):
                some = batch.slice(start, max(1, _BLOCK // max(width, 1)))
                held = some.column(1)
                has = np.zeros((len(some), width), bool)
                at = pc.index_in(held.flatten(), value_set=pa.array(features, held.type.value_type))
                has[pc.list_parent_indices(held).to_numpy(), at.to_numpy()] = True
                pos = some.column(0).to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_pydict({"pos": [pos.tobytes()], "bits": [np.packbits(has, axis=1).tobytes()]})

    # A row without a feature keeps entities that have none.
    every = inc.sparkSession.range(n_entities).select(F.col("id").alias("pos"), F.lit(None).alias("feature"))
    rows = inc.select(F.col("pos").cast("bigint").alias("pos"), "feature").unionAll(every)
    held = rows.repartition(partitions, "pos").groupBy("pos").agg(F.collect_set("feature").alias("held"))
    return materialize(held.mapInArrow(pack, "pos binary, bits binary"))


def unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and vectors (a line of zeros and ones each) of the rows of :func:`pack_vectors`."""
    for batch in batches:
        for pos, bits in zip(*batch.to_pydict().values()):
            pos = np.frombuffer(pos, np.int64)
            lines = np.frombuffer(bits, np.uint8).reshape(len(pos), -(-width // 8))
            yield pos, np.unpackbits(lines, axis=1, count=width).astype(float)


def features_at(vectors: DataFrame, features: list, positions: list[int]) -> dict[int, frozenset]:
    """The features of each of a few entities, by position."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pos, has in unpacked(batches, len(features)):
            for i in np.flatnonzero(np.isin(pos, positions)):
                yield pa.RecordBatch.from_pydict({"pos": pos[i:i + 1], "at": pa.array([np.flatnonzero(has[i]).tolist()], pa.list_(pa.int64()))})
    rows = vectors.mapInArrow(pick, "pos bigint, at array<bigint>").collect()
    return {r["pos"]: frozenset(features[i] for i in r["at"]) for r in rows}


def nearest_vectors(vectors: DataFrame, features: list, centres: dict[int, frozenset]) -> DataFrame:
    """``pos, near``: the squared distance of every vector to the nearest of ``centres``, and which it is.

    ``centres`` has the features of each centre by its position; the lowest position wins a tie.
    """
    width, order = len(features), sorted(centres)
    lines = np.array([[f in centres[p] for f in features] for p in order], float).reshape(len(order), width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, places = lines.sum(axis=1), np.array(order, np.int64)
        for pos, has in unpacked(batches, width):
            more = sizes - 2 * (has @ lines.T)
            best = more.argmin(axis=1)
            dist2 = has.sum(axis=1) + more[np.arange(len(pos)), best]
            near = pa.StructArray.from_arrays([pa.array(dist2.astype(np.int64)), pa.array(places[best])], ["dist2", "centre"])
            yield pa.RecordBatch.from_arrays([pa.array(pos), near], ["pos", "near"])
    return vectors.mapInArrow(compare, "pos bigint, near struct<dist2: bigint, centre: bigint>")


def pass_over(vectors: DataFrame, width: int, now: dict[int, Centres],
              before: dict[int, Centres]) -> dict[int, tuple[Centres, int]]:
    """Each run's members per centre after assigning every vector to the nearest centre of ``now``,
    and how many vectors had another one in ``before`` (all, if the run isn't there)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Beside the features, a column for the members and one for those that moved.
        sums = {run: np.zeros((len(centres.n), width + 2), np.int64) for run, centres in now.items()}
        for _, has in unpacked(batches, width):
            for run, centres in now.items():
                own = centres.nearest(has)
                moved = own != before[run].nearest(has) if run in before else np.ones(len(own), bool)
                member = (own == np.arange(len(centres.n))[:, None]).astype(float)
                sums[run] += np.column_stack([member @ has, member.sum(axis=1), member @ moved]).astype(np.int64)
        for run, found in sums.items():
            cluster, column = np.nonzero(found)
            yield pa.RecordBatch.from_pydict({
                "run": pa.array(np.full(len(cluster), run), pa.int32()), "cluster": pa.array(cluster, pa.int32()),
                "column": pa.array(column, pa.int32()), "n": found[cluster, column]})

    counted = vectors.mapInArrow(count, "run int, cluster int, column int, n bigint")
    rows = counted.groupBy("run", "cluster", "column").agg(F.sum("n").alias("n")).collect()
    sums = {run: np.zeros((len(centres.n), width + 2), np.int64) for run, centres in now.items()}
    for r in rows:
        sums[r["run"]][r["cluster"], r["column"]] = r["n"]
    return {run: (Centres(found[:, width], found[:, :width]), int(found[:, width + 1].sum())) for run, found in sums.items()}


def assigned(vectors: DataFrame, width: int, used: dict[int, Centres], final: dict[int, Centres]) -> DataFrame:
    """``run, pos, cluster, dist2``: the nearest centre of ``used``, and the distance to its place in ``final``."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pos, has in unpacked(batches, width):
            for run, centres in used.items():
                own = centres.nearest(has)
                yield pa.RecordBatch.from_pydict({
                    "run": pa.array(np.full(len(pos), run), pa.int32()), "pos": pos,
                    "cluster": pa.array(own, pa.int32()), "dist2": final[run].distance(has, own)})
    return vectors.mapInArrow(assign, "run int, pos bigint, cluster int, dist2 double")
