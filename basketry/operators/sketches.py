"""Sketches for similarity and counting that avoid comparing or holding full sets.

``bin_minhash`` is one-permutation MinHash: a feature's hash picks one of B bins
and a second, independent hash orders features within the bin; a set's sketch
is the minimum of each bin.  One pass over the (entity, feature) rows with a
map-side-combined ``min`` builds every sketch, however large an entity's set.
Two sketches agree in a non-empty bin with probability equal to the Jaccard
similarity, so the share of agreeing bins among bins non-empty in either sketch
estimates it; with fewer features than bins the estimate is nearly exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import dense_index


def bin_minhash(rows: DataFrame, bins: int, entity: str = "entity",
                feature: str = "feature") -> DataFrame:
    """``entity, sketch``: an array of ``bins`` per-bin minima (null for an empty bin)."""
    f = F.col(feature).cast("string")
    hashed = rows.select(
        F.col(entity).alias("entity"),
        F.pmod(F.xxhash64(f), F.lit(bins)).cast("int").alias("bin"),
        F.xxhash64(F.lit("order"), f).alias("h"))
    minima = hashed.groupBy("entity", "bin").agg(F.min("h").alias("h"))
    per = minima.groupBy("entity").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "h"))).alias("m"))
    return per.select("entity", F.transform(
        F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: F.element_at("m", i)).alias("sketch"))


def sketch_similarity(sketches: DataFrame, entities: DataFrame) -> DataFrame:
    """Estimated Jaccard similarity of every pair of sketched entities: ``a, b, jaccard_est``.

    Pairs are ordered ``a < b``.  ``entities`` is the (small) list of entities to
    compare; entities without a sketch have empty sets and similarity 0.
    """
    sk = sketches.join(entities.select("entity"), "entity", "left_semi")
    ranked = dense_index(sk, ["entity"], id_col="idx")
    n = ranked.count()
    last = n - 1
    later = (F.when(F.col("idx") < last, F.sequence(F.col("idx") + 1, F.lit(last)))
             .otherwise(F.array().cast("array<bigint>")))
    left = ranked.select(F.col("entity").alias("a"), F.col("sketch").alias("sa"),
                         F.explode(later).alias("idx"))
    right = ranked.select("idx", F.col("entity").alias("b"), F.col("sketch").alias("sb"))
    pairs = left.join(right, "idx")
    both = F.zip_with("sa", "sb", lambda x, y: F.struct(
        (x.isNotNull() & x.eqNullSafe(y)).cast("int").alias("hit"),
        (x.isNotNull() | y.isNotNull()).cast("int").alias("any")))
    hits = F.aggregate(both, F.lit(0), lambda acc, s: acc + s["hit"])
    anys = F.aggregate(both, F.lit(0), lambda acc, s: acc + s["any"])
    return pairs.select("a", "b", F.when(anys > 0, hits.cast("double") / anys).otherwise(0.0)
                        .alias("jaccard_est"))


def _mix(x: np.ndarray) -> np.ndarray:
    """The finishing step of splitmix64: every bit of a number changes half of the others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def band_keys(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """``sets`` (with non-empty lists ``items``) and one ``key`` per band: a row for each.

    A key stands for ``rows`` MinHash values.  Sets of Jaccard similarity ``j`` share a given
    band's key with probability ``j ** rows``.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("items")
            if not len(held):
                continue
            coded = held.flatten().dictionary_encode()
            base = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in coded.dictionary.to_pylist()], np.uint64)
            item = coded.indices.to_numpy()
            starts = held.offsets.to_numpy()[:-1] - held.offsets[0].as_py()
            keys = np.empty((len(held), bands), np.uint64)
            for band in range(bands):
                key = np.full(len(held), band, np.uint64)
                for number in range(band * rows, (band + 1) * rows):
                    order = _mix(base + _mix(np.array([number + 1], np.uint64)))
                    key = _mix(key * np.uint64(31) + np.minimum.reduceat(order[item], starts))
                keys[:, band] = key
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "keys"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sets.schema)
    signed = sets.mapInArrow(sign, f"{schema}, keys array<bigint>")
    return signed.select(*sets.columns, F.explode("keys").alias("key"))
