"""Exact top-k search by inner product, by distributed histogram selection.

Every query is scored against every vector, block against block.  Instead of keeping
candidates, each pass counts the scores in equal bins of a range; the global histogram
tells which bin holds the k-th best score, and the next pass divides that bin, until it
holds one value.  A last pass returns the scores that reach it, ties going to smaller ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.common import shuffle_partitions
from basketry.session import materialize

# Components of a block of vectors and of a block of queries, on average, at most.
VECTOR_BLOCK = 1 << 22
QUERY_BLOCK = 1 << 20
# Vectors that are worth a task of their own while there are idle ones.
VECTORS = 8192
# Bins that a range is divided into, and scores computed at a time.
_BINS = 1024
_PIECE = 1 << 21
_EXACT = 2**53
# Scores stay within this, so that sums of them fit 64 bits.
_LARGEST = 2.0**60


def _pack(whole: np.ndarray) -> bytes:
    """The numbers in as few bytes each as hold them: 1, 2, 4 or 8."""
    most = np.abs(whole).max(initial=0)
    return whole.astype(next(t for t in ("i1", "i2", "i4", "i8") if most <= np.iinfo(t).max)).tobytes()


def _quantise(scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, dims, norms = [], [], []
            for vector in batch["vector"].to_pylist():
                x = np.array([np.nan if c is None else c for c in vector or ()], dtype=np.float64)
                usable = vector is not None and np.isfinite(x).all()
                most = np.floor(np.sqrt(_LARGEST / max(len(x), 1)))
                whole = np.clip(np.floor(scale * x), -most, most).astype(np.int64) if usable else None
                packed.append(_pack(whole) if usable else None)
                dims.append(len(whole) if usable else None)
                norms.append(float(np.sqrt((whole.astype(np.float64) ** 2).sum())) if usable else None)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["row"], pa.array(dims, pa.int32()), pa.array(norms, pa.float64()),
                 pa.array(packed, pa.binary())], names=["vec_id", "row", "dim", "norm", "vector"])
    return run


def _matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    packed = column.to_pylist()
    out = np.zeros((len(packed), dim), np.int64)
    widths = np.array([len(p) // max(dim, 1) for p in packed], np.int64)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        out[own] = np.frombuffer(b"".join(packed[i] for i in own), f"i{width}").reshape(len(own), dim)
    return out


def _scores(queries: pa.Table, vectors: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Integer scores of the queries, some at a time; a query's own row scores least of all."""
    dim = queries["dim"][0].as_py()
    q, v = _matrix(queries["vector"], dim), _matrix(vectors["vector"], dim)
    bound = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * dim
    if bound < _EXACT:  # doubles hold every sum exactly
        q, v = q.astype(np.float64), v.astype(np.float64)
    own, rows = queries["row"].to_numpy(), vectors["row"].to_numpy()
    step = max(1, _PIECE // max(len(v), 1))
    for at in range(0, len(q), step):
        part = slice(at, at + step)
        scores = (q[part] @ v.T).astype(np.int64)
        scores[own[part, None] == rows] = np.iinfo(np.int64).min
        yield part, scores


def _count(k: int):
    """Per query, the scores in the top bins of its range that can hold the k-th best."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(vectors):
            low, width, span = (queries[c].to_numpy() for c in ("low", "width", "span"))
            rows = queries["row"].to_numpy()
            for part, scores in _scores(queries, vectors):
                bins = np.floor_divide(scores - low[part, None], width[part, None])
                inside = (scores >= low[part, None]) & (scores - low[part, None] < span[part, None])
                query, _ = np.nonzero(inside)
                cells, counts = np.unique(query * _BINS + bins[inside], return_counts=True)
                query, cell = np.divmod(cells, _BINS)
                # From the top: a bin below k scores of this block alone can't hold the k-th best.
                above = np.cumsum(counts[::-1])[::-1] - counts
                last = np.searchsorted(query, query, side="right")
                needed = above - np.append(above, 0)[last - 1] < k
                out.append(pd.DataFrame({"row": rows[part][query], "bin": cell, "n": counts})[needed])
        table = pd.concat(out) if out else pd.DataFrame({"row": [], "bin": [], "n": []})
        return pa.Table.from_pandas(table.astype("int64"), preserve_index=False)
    return run


def _select(k: int):
    """Per query, up to k of this block's scores that reach its k-th best, best first."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(vectors):
            order = np.argsort(vectors["vec_id"].fill_null(np.iinfo(np.int64).max).to_numpy(), kind="stable")
            vectors = vectors.take(pa.array(order))
            ids, low = vectors["vec_id"].to_pandas(), queries["low"].to_numpy()
            for part, scores in _scores(queries, vectors):
                reach = (scores >= low[part, None]) & (scores > np.iinfo(np.int64).min)
                query, found = np.nonzero(reach)
                best = pd.DataFrame({"row": queries["row"].to_numpy()[part][query], "vec_id": ids.to_numpy()[found],
                                     "score": scores[query, found]})
                best = best.sort_values(["row", "score"], ascending=[True, False], kind="stable")
                out.append(best.groupby("row").head(k))
        table = pd.concat(out) if out else pd.DataFrame({"row": [], "vec_id": [], "score": []})
        return pa.Table.from_pandas(table.astype({"row": "int64", "vec_id": "Int64", "score": "int64"}),
                                    preserve_index=False)
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: float = 256.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best partners of every query (all, if fewer).

    ``vectors`` has vec_id and embedding; rows for which ``is_query`` holds are searched
    against all other rows.  Components count as ``floor(scale * x)`` and scores are their
    integer inner products; components so large that scores could leave 64 bits count as the
    largest that can't.  Vectors that are null or hold null or non-finite components
    take no part, and vectors of different lengths don't meet.
    """
    known = materialize(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                       F.monotonically_increasing_id().alias("row"))
        .mapInArrow(_quantise(scale), "vec_id long, row long, dim int, norm double, vector binary")
        .where("vector IS NOT NULL"))
    total, longest, dims = known.agg(F.count(F.lit(1)), F.max("norm"), F.max("dim")).first()
    # Every vector meets every block of queries and every query every lane of vectors, so few
    # large ones cost the least to exchange.
    lanes = max(total * (dims or 0) // VECTOR_BLOCK, min(total // VECTORS, shuffle_partitions(vectors))) + 1
    queries = known.where(is_query)
    blocks = queries.count() * (dims or 0) // QUERY_BLOCK + 1
    reach = F.ceil(F.col("norm") * (longest or 0.0) * (1 + 1e-9)) + 1
    ranges = queries.select("row", (-reach).cast("long").alias("low"),
                            (2 * reach + 1).cast("long").alias("span"),
                            F.ceil((2 * reach + 1) / _BINS).cast("long").alias("width"), F.lit(k).cast("long").alias("wanted"))
    ranges = materialize(ranges)
    block = F.pmod(F.xxhash64("row"), F.lit(blocks))
    asked = queries.select("vec_id", "row", "dim", "vector", block.alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    held = known.select(*[F.col(c).alias(c) for c in ("vec_id", "row", "dim", "vector")], F.pmod(F.xxhash64("row"), F.lit(lanes)).cast("int").alias("lane"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    cell = ["dim", "lane", "block"]

    def meet(ranges: DataFrame, work, schema: str) -> DataFrame:
        ready = asked.join(ranges.select("row", "low", "width", "span"), "row")
        return ready.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInArrow(work, schema)

    while ranges.where("width > 0").limit(1).count():
        counts = meet(ranges.where("width > 0"), _count(k), "row long, bin long, n long")
        counts = counts.groupBy("row", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("row").orderBy(F.desc("bin")))
        found = (counts.withColumn("above", above).join(ranges, "row").where("above >= wanted")
                 .groupBy("row").agg(F.min(F.struct("above", "n", (-F.col("bin")).alias("down"))).alias("hit")))
        # A width of 0 marks a known k-th score; with fewer than k scores, all of them count.
        low = F.when(F.col("hit").isNull(), F.col("low")).otherwise(F.col("low") - F.col("hit.down") * F.col("width"))
        width = F.when(F.col("hit").isNull() | (F.col("width") <= 1), F.lit(0)).otherwise(F.ceil(F.col("width") / _BINS))
        ranges = materialize(ranges.join(found, "row", "left").select(
            "row", F.when(F.col("width") > 0, low).otherwise(F.col("low")).cast("long").alias("low"),
            F.col("width").alias("span"), F.when(F.col("width") > 0, width).otherwise(F.lit(0)).cast("long").alias("width"),
            F.when(F.col("hit").isNull(), F.col("wanted"))
            .otherwise(F.col("wanted") - F.col("hit.above") + F.col("hit.n")).alias("wanted")))
    best = meet(ranges, _select(k), "row long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(queries.select("row", F.col("vec_id").alias("query_id")), "row")
            .select("query_id", "rank", "vec_id", "score"))
