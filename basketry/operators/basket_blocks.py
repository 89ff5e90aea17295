"""Baskets as blocks of bits, in which item sets are counted quickly.

A block holds up to some hundred thousand baskets: for each item one string of bits, with a
bit per basket.  The baskets that hold a whole set are then the bitwise "and" of its items.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def basket_blocks(baskets: DataFrame, items: list[str], blocks: int) -> DataFrame:
    """``n, n_items, bits``: the baskets (one column of item lists) dealt evenly over ``blocks`` blocks."""
    def pack(batches):
        packed, n = [], 0
        for batch in batches:
            held = batch.column(0)
            at = pc.index_in(held.flatten(), value_set=pa.array(items, held.type.value_type))
            basket = pc.list_parent_indices(held).filter(at.is_valid())
            # Baskets that fill up the last word hold nothing.
            holds = np.zeros((len(items), -(-len(held) // 64) * 64), bool)
            holds[at.drop_null().to_numpy(), basket.to_numpy()] = True
            packed.append(np.packbits(holds, axis=1))
            n += len(held)
        if n:
            bits = np.concatenate(packed, axis=1).tobytes()
            yield pa.RecordBatch.from_pydict({"n": [n], "n_items": [len(items)], "bits": [bits]})
    return baskets.repartition(blocks).mapInArrow(pack, "n bigint, n_items bigint, bits binary")


def _over_blocks(blocks: DataFrame, items: list[str], count: Callable) -> DataFrame:
    """``items, freq, least`` of what ``count`` yields of each block: places in ``items``, and two numbers.

    ``count`` gets the block's row and its bits as 64-bit words, one line per item.
    """
    def run(batches):
        kinds = [pa.list_(pa.string()), pa.int64(), pa.int64()]
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["bits"], np.uint64).reshape(row["n_items"], -1)
                for some in batched(count(row, words), 10_000):
                    places, freq, least = zip(*some)
                    columns = [[items[i] for i in found] for found in places], freq, least
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                     ["items", "freq", "least"])
    return blocks.mapInArrow(run, "items array<string>, freq bigint, least bigint")


def frequent_by_block(blocks: DataFrame, items: list[str], least: int, total: int) -> DataFrame:
    """``items, freq, least``: the sets that are frequent within each block, and the count that this takes.

    Of all ``total`` baskets, ``least`` must hold a set; a block asks for its share of them.
    """
    def count(row, words):
        share = -(-least * row["n"] // total)
        # Depth first: a set, the items that may follow it, and the baskets that hold it with each.
        waiting = [((), range(len(items)), words, None)]
        while waiting:
            start, follow, held, last = waiting.pop()
            if last is not None:
                start, follow, held = (*start, follow[last]), follow[last + 1:], held[last + 1:] & held[last]
            counts = np.bitwise_count(held).sum(axis=1, dtype=np.int64)
            often = np.flatnonzero(counts >= share)
            follow, held = [follow[i] for i in often], held[often]
            for item, freq in zip(follow, counts[often].tolist()):
                yield (*start, item), freq, share
            waiting.extend((start, follow, held, i) for i in range(len(follow) - 1))
    return _over_blocks(blocks, items, count)


def count_in_blocks(blocks: DataFrame, items: list[str], sets: DataFrame) -> DataFrame:
    """``items, freq, least``: how many baskets of each block hold each of the ``sets`` (items); ``least`` is 0."""
    def count(row, words):
        place = {item: i for i, item in enumerate(items)}
        for found in row["sets"]:
            places = [place[item] for item in found]
            held = np.bitwise_and.reduce(words[places])
            yield places, int(np.bitwise_count(held).sum(dtype=np.int64)), 0
    some = sets.groupBy(F.pmod(F.xxhash64("items"), F.lit(16))).agg(F.collect_list("items").alias("sets"))
    return _over_blocks(blocks.crossJoin(some.select("sets")), items, count)
