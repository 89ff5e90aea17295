"""Importance resampling against counting n-grams as strings, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from basketry.llm.resampling import append_crc, resample_by_importance


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _buckets(text: str | None) -> list[int]:
    words = _words(text)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_crc_of_joined_texts():
    draw = random.Random(0)
    for a, b in [(b"", b"x"), (b"ab", b" c"), (draw.randbytes(30), draw.randbytes(100_000))]:
        crc = append_crc(*(np.array([x], t) for x, t in ((zlib.crc32(a), np.uint32), (zlib.crc32(b), np.uint32), (len(b), np.int64))))
        assert crc[0] == zlib.crc32(a + b)


def test_drawn_documents_equal_those_of_string_ngrams(spark):
    draw = random.Random(4)
    words = "one Two three, four-five É ñ9 a b c".split()
    docs = [(i, " ".join(draw.choices(words, k=draw.randrange(60)))) for i in range(300)]
    docs += [docs[5], (None, docs[6][1]), (900, None), (901, ""), (902, " -\x00."), (903, "w" * 70_000 + " x" * 30_000)]
    target = [(" ".join(draw.choices(words[:4], k=30)),) for _ in range(20)] + [(None,)]
    corpus, wanted = (Counter(b for t in texts for b in _buckets(t)) for texts in ([d[1] for d in docs], [t[0] for t in target]))
    big, small = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc, text in docs:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (big + 10_000) / ((corpus[b] + 1) * (small + 10_000))))
                     for b in _buckets(text))
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, len(_buckets(text)), weight, score, len(_words(text))])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {id(r): place for place, r in enumerate(able[:len(able) * 25 // 100], 1)}
    expected = sorted(repr((*r[:4], ranks.get(id(r)))) for r in rows)
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, weight int, place int")
    found = resample_by_importance(table, spark.createDataFrame(target, "text string"), percent=25).collect()
    assert sorted(repr(tuple(r)) for r in found) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert resample_by_importance(docs.limit(0), docs).count() == 0
    assert resample_by_importance(docs, docs.limit(0), percent=100).first()["rank"] == 1
