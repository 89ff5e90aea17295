"""Byte-level BPE encoding and decoding of document texts.

Pre-tokens are looked up in two tiers.  A minimal perfect hash over the vocabulary
resolves those that are tokens as a whole, many at once; the others are merged by rank
with a heap over linked byte positions, which keeps very long pre-tokens near-linear.
Either result is remembered in the worker process, since most pre-tokens come again.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import small_batches

# How texts are split before encoding; goes with the rank files.  Words come first as the
# most frequent; what the other branches match begins differently.
SPLIT = r""" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# Bytes of pre-tokens and their ids that a worker process remembers in either half of its
# memory, what an entry takes beside its text, and characters that are split at a time.
_REMEMBERED = 16_000_000
_ENTRY = 200
_STRIDE = 300_000
_memory: dict[int, tuple[dict[str, bytes], dict[str, bytes]]] = {}


def _spread(hashes: np.ndarray, shift: np.ndarray | int) -> np.ndarray:
    x = hashes + np.asarray(shift, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class PerfectHash:
    """A minimal perfect hash of distinct byte strings: each has its own slot, none is free.

    Keys fall into small buckets.  The largest buckets first, each takes the first shift
    that sends its keys to free slots; buckets of one key name their slot outright.
    """

    def __init__(self, keys: Sequence[bytes]):
        size = len(keys)
        hashes = self._hash(keys)
        self.buckets = size // 3 + 1
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=self.buckets)
        starts = np.cumsum(counts) - counts
        self.shift = np.zeros(self.buckets, dtype=np.int64)
        self.slot_key = np.full(size, -1, dtype=np.int64)
        trials = np.arange(512, dtype=np.uint64)
        for b in np.argsort(-counts, kind="stable"):
            members = order[starts[b]:starts[b] + counts[b]]
            if len(members) < 2:
                break
            first = 0
            while True:
                slots = (_spread(hashes[members, None], trials + np.uint64(first)) % np.uint64(size)).astype(np.int64)
                ordered = np.sort(slots, axis=0)
                fits = (self.slot_key[slots] < 0).all(axis=0) & (ordered[1:] != ordered[:-1]).all(axis=0)
                if fits.any():
                    at = int(fits.argmax())
                    self.shift[b] = first + at
                    self.slot_key[slots[:, at]] = members
                    break
                first += len(trials)
        single = np.flatnonzero(counts == 1)
        free = np.flatnonzero(self.slot_key < 0)
        self.shift[single] = -1 - free
        self.slot_key[free] = order[starts[single]]
        self.keys = list(keys)

    @staticmethod
    def _hash(keys: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    def find(self, keys: Sequence[bytes]) -> list[int]:
        """The position of each key among the hashed ones, or -1."""
        if not keys or not self.keys:
            return [-1] * len(keys)
        hashes = self._hash(keys)
        shift = self.shift[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        slot = (_spread(hashes, np.maximum(shift, 0)) % np.uint64(len(self.keys))).astype(np.int64)
        found = self.slot_key[np.where(shift < 0, -1 - shift, slot)].tolist()
        own = self.keys
        return [i if own[i] == k else -1 for i, k in zip(found, keys)]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of ``piece``: always the neighbours of lowest rank merge next, leftmost first."""
    size = len(piece)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    # The rank of each part merged with the next one; -1 where they don't merge.
    joint = [ranks.get(piece[i:i + 2], -1) for i in range(size - 1)] + [-1]
    heap = [rank * size + i for i, rank in enumerate(joint) if rank >= 0]
    heapq.heapify(heap)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if joint[start] != rank:
            continue  # one of the two has merged with another since
        middle = after[start]
        end = after[start] = after[middle]
        joint[middle] = joint[start] = -1
        if end < size:
            before[end] = start
            if (rank := ranks.get(piece[start:after[end]], -1)) >= 0:
                joint[start] = rank
                heapq.heappush(heap, rank * size + start)
        left = before[start]
        if left >= 0:
            joint[left] = rank = ranks.get(piece[left:end], -1)
            if rank >= 0:
                heapq.heappush(heap, rank * size + left)
    tokens, at = [], 0
    while at < size:
        tokens.append(ranks[piece[at:after[at]]])
        at = after[at]
    return tokens


class Tokenizer:
    """A byte-level BPE vocabulary: token bytes in rank order of a rank file."""

    def __init__(self, path: str | None = None):
        """``path`` names a rank file, or the folder that holds ``byte_bpe_50k.tiktoken``
        (by default the folder in TOKENIZER_DIR).  Only the Spark driver reads it."""
        path = path or os.environ["TOKENIZER_DIR"]
        if os.path.isdir(path):
            path = os.path.join(path, RANK_FILE)
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.whole = PerfectHash(list(self.ranks))
        self.digest = xxhash.xxh3_64_intdigest(b"".join(token + b" " + rank + b"\n" for token, rank in pairs))

    def _learn(self, pieces: set[str], known: dict[str, bytes], older: dict[str, bytes]) -> None:
        again = pieces & older.keys()
        known.update((p, older[p]) for p in again)
        fresh = list(pieces - again)
        encoded = [p.encode() for p in fresh]
        for text, piece, at in zip(fresh, encoded, self.whole.find(encoded)):
            ids = [self.ranks[piece]] if at >= 0 else merge(piece, self.ranks)
            known[text] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        known, older = _memory.get(self.digest, ({}, {}))
        size, out = sum(map(_weight, known)), []
        for group in _strides(texts):
            pieces = [_split.findall(t) for t in group]
            if size > _REMEMBERED:  # what is in use moves on to the new half
                known, older, size = {}, known, 0
            new = set().union(*pieces).difference(known)
            self._learn(new, known, older)
            size += sum(map(_weight, new))
            out += [b"".join(map(known.__getitem__, p)) for p in pieces]
        _memory[self.digest] = known, older
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes behind token ids packed as by :meth:`encode`."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_split = regex.compile(SPLIT)


def _weight(piece: str) -> int:
    return _ENTRY + 5 * len(piece)


def _strides(texts: Sequence[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > _STRIDE:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id, n_tokens, tokens`` per row of ``docs`` (doc_id, text).

    ``tokens`` packs the ids of the whole text as little-endian unsigned 32-bit integers,
    without special tokens; a null or empty text has none.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = tokenizer.encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "n_tokens", "tokens"])
    return (small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n_tokens long, tokens binary"))


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, tokens) with the bytes of each text as ``decoded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([tokenizer.decode(x or b"") for x in batch["tokens"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])
    return (encoded.select("doc_id", "n_tokens", "tokens")
            .mapInArrow(run, "doc_id long, n_tokens long, tokens binary, decoded binary"))


def round_trip_report(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Per document its number of tokens, and SHA-256 digests of its ids and of the text
    decoded from them."""
    return decode_documents(encode_documents(docs, tokenizer), tokenizer).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
