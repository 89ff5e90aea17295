"""Corpus operators against brute force, round trips and held-out labels, on small rows with
nulls, empty texts, ties and repeats.  All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from basketry.llm import mixing, suffixes, topk, toxicity
from basketry.llm.byte_bpe import SPLIT, Tokenizer, round_trip_report
from basketry.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, golomb_decode, golomb_encode
from basketry.llm.loser_tree import merge_runs
from basketry.llm.quality import good_documents
from basketry.llm.simhash import near_duplicates, near_links, simhash
from basketry.llm.toxicity import fit_chain, score_documents
from basketry.llm.url_rules import judge_urls
from basketry.llm.warc import archive_pages

DOCS = [(1, "a b\tc", "x"), (2, "ab c ", "x"), (3, None, None), (4, "", "y"), (5, " \n", "x"), (6, "é" * 3000, "y"),
        (7, "one two three four five", "x"), (8, "One two  three four five", None), (9, "other", "y"), (9, "other", "y")]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, row string, size int, key int"


@pytest.fixture
def docs(spark):
    """Odd documents, with more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, None, len(t or ""), "r", 1, 2) for i, t, s in DOCS], SCHEMA)


def test_golomb_codes_round_trip():
    for n in (0, 1, 2, 1000):
        values = np.unique(np.random.default_rng(n).integers(0, 2**64, n, dtype=np.uint64))
        assert (golomb_decode(golomb_encode(values)) == values).all()


def test_exact_duplicates(spark, docs):
    groups: dict[str, list] = {}
    for i, text, _ in DOCS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = sorted((i, min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g)
    rows = exact_duplicates(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_simhash_components(spark, docs):
    rows = near_duplicates(docs).collect()
    prints = {i: simhash((t or "").encode(), 4) for i, t, _ in DOCS}
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in rows) and len(rows) == len(DOCS)
    found = {r.doc_id: r.component_id for r in rows}
    assert found[8] == 7 and found[4] == found[5] == 3 and found[9] == 9


def test_near_links_connect_a_tight_cluster(spark, monkeypatch):
    monkeypatch.setattr("basketry.llm.simhash.BLOCK", 100)
    draw = random.Random(1)
    values = np.array(sorted({sum(1 << b for b in draw.sample(range(64), draw.randrange(6))) for _ in range(600)}), np.uint64)
    links = near_links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long"), 4).collect()
    label = {int(v): int(v) for v in values.view(np.int64)}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x
    for a, b in links:
        label[root(a)] = root(b)
    signed = values.view(np.int64).tolist()
    for i, v in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(v ^ values) <= 4):
            assert root(signed[i]) == root(signed[j])


def test_tokens_match_the_library_and_decode(spark, docs):
    own = Tokenizer()
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    texts = {i: t or "" for i, t, _ in DOCS}
    for r in round_trip_report(docs, own).collect():
        ids = np.array(library.encode_ordinary(texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_repeated_strings(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "_GROUP", 20)
    draw = random.Random(2)
    base = ["".join(draw.choice("ab c") for _ in range(90)) for _ in range(4)]
    rows = [(i, "".join(draw.choice(base)[draw.randrange(60):] for _ in range(draw.randrange(5)))) for i in range(60)]
    rows += [(100, None), (101, "a" * 50), (102, "\x00" * 40)]
    seen, expected = set(), {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - 11):
            gone[p:p + 12] |= raw[p:p + 12] in seen
            seen.add(raw[p:p + 12])
        expected[i] = (int(gone.sum()), bytes(np.frombuffer(raw, np.uint8)[~gone]))
    found = suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), 12).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found} == expected


def test_repeated_strings_of_rows_that_share_an_id(spark):
    same, other = "0123456789abcdef", "ghijklmnopqrstuv"
    rows = [(None, same), (None, other), (None, None), (None, "short"), (None, "short"), (-2**63, other + "w"),
            (7, same + other), (7, "new words of this row"), (7, "new words of this row"), (8, "words of this row")]
    seen, expected = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, hashlib.sha256((r[1] or "").encode()).digest())):
        raw, gone = (text or "").encode(), set()
        for p in range(len(raw) - 11):
            gone |= set(range(p, p + 12)) if raw[p:p + 12] in seen else set()
            seen.add(raw[p:p + 12])
        runs = sum(p - 1 not in gone for p in gone)
        expected.append((i, len(raw), len(gone), runs, bytes(b for p, b in enumerate(raw) if p not in gone)))
    found = suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), 12).collect()
    assert sorted(map(repr, expected)) == sorted(repr((*r[:4], bytes(r.kept))) for r in found)


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 90), f"s{i % 4}" if i % 4 else None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixing.mix_report(docs, block=16).collect()
    again = mixing.mix_report(docs, block=16).collect()
    assert {r.doc_id: r.taken for r in report} == {r.doc_id: r.taken for r in again}
    assert all(r.taken <= 3 * r.size for r in report)
    for source in {r.source for r in report}:
        own = [r for r in report if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 32
    mixed = mixing.mixed_documents(docs, block=16)
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in report)


def test_permutation():
    for n in (1, 2, 7, 300):
        assert sorted(mixing.permute(np.arange(n), n, [1, 2])) == list(range(n))


def test_top_k(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 100)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 4)
    rows = [(i, [0.5, float(i % 7), -i / 3]) for i in range(120)] + [(200, None), (250, [None, 1.0, 2.0]), (300, [float("nan")] * 3)]
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows[:120]}
    expected = []
    for q in range(0, 120, 50):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_k(vectors, topk.F.col("vec_id") % 50 == 0, 5).collect()
    assert sorted(map(tuple, found)) == expected


def test_vectors_are_packed_in_as_few_bytes_as_hold_them():
    rows = [[0, -127], [128, 1], [-32768, 0], [2**31, 5], [-(2**40), 3]]
    packed = [topk._pack(np.array(r)) for r in rows]
    assert [len(p) for p in packed] == [2, 4, 8, 16, 16]
    assert topk._matrix(pa.chunked_array([packed]), 2).tolist() == rows
    assert topk._matrix(pa.chunked_array([[b"", b""]]), 0).shape == (2, 0)


def test_loser_tree():
    draw = random.Random(3)
    for size in (0, 1, 2, 5, 8):
        runs = [sorted((draw.randrange(9), r) for _ in range(draw.randrange(9))) for r in range(size)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_archives(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.b/x", "t\r\n" * 40), (2, "http://A.b/x?q", "t\r\n" * 40), (3, None, None), (4, "x\r\ny", "\r\n\r\n\r\n")],
        "page_id long, url string, html string")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in archive_pages(pages).collect()}
    assert found == {1: (120, "response", None), 2: (120, "revisit", 1), 3: (0, "response", None), 4: (6, "response", None)}


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/es/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://X.a.org/es/1?q"), (2, "http://a.org/"), (3, "http://ba.org/es/"), (4, None), (5, "http://a.org")],
                                  "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(pages, rules).collect()}
    assert found == {1: ("x.a.org", "/es/1", "a.org/es/"), 2: ("a.org", "/", "org/"), 3: ("ba.org", "/es/", "org/"),
                     4: ("", "", None), 5: ("a.org", "", None)}


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held = labels.where("doc_id % 4 = 0").collect()
    good = {r[0] for r in good_documents(docs, labels.where("doc_id % 4 > 0")).select("doc.doc_id").collect()}
    assert sum((r.doc_id in good) == (r.quality == 1) for r in held) >= 0.95 * len(held)


def test_long_words_count_by_their_beginnings_too(spark):
    rows = spark.createDataFrame([("An Abcdefghij, abcdef",)], "text string")
    assert sorted(toxicity._with_tokens(rows).first().tokens) == [
        "abcde*", "abcde*", "abcdef", "abcdefg*", "abcdefghij", "an"]


def test_toxicity_knows_every_word_of_ten_documents(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b + c for a in letters for b in letters for c in letters]
    docs = spark.createDataFrame([(i, " ".join(words)) for i in range(10)], "doc_id long, text string")
    chain = fit_chain(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"), ["toxic"])
    assert set(chain.words.vocabulary) == set(words)


def test_toxicity_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = labels.where("doc_id % 4 = 0").collect()
    chain = fit_chain(docs, labels.where("doc_id % 4 > 0"), ["toxic"])
    found = {r[0] for r in score_documents(docs, chain).where("p_toxic >= 0.3").select("doc_id").collect()}
    toxic = {r.doc_id for r in held if r.toxic == 1}
    hits = len(toxic & found)
    assert hits >= 0.7 * len(toxic)
    assert hits >= 0.9 * len({r.doc_id for r in held} & found)


def test_pipeline_stages_take_odd_and_empty_documents(spark, data_root, docs):
    for given in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, given, f"{data_root}/sf0.001")
            assert out.columns == given.columns
            assert (out.count() == 0) == (given.count() == 0)
