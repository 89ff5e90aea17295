"""The capture index against a plain sort, with several captures of each URL, and records by
where they lie."""

from __future__ import annotations

import gzip
import hashlib
import random

from pyspark.sql import functions as F

from basketry.llm import warc


def test_index_is_in_global_order(spark, tmp_path, monkeypatch):
    # Small ranges, so that the captures of one URL are spread over several.
    monkeypatch.setattr(warc, "_RANGE", 40)
    rng = random.Random(5)
    urls = ["https://b.example.org/x", "http://a.example.org/", "https://example.com/y?z=1", "no scheme", ""]
    rows = []
    for page in range(300):
        url = urls[0] if page % 3 else rng.choice(urls)
        time = f"2024-0{rng.randint(1, 9)}-0{rng.randint(1, 9)}T00:00:00Z"
        rows.append((page, url, f"made up\r\n\r\n{page % 7}" * (page % 20), time))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, time string").repartition(5)
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder, F.col("time"))
    index = warc.capture_index(warc.read_archives(spark, folder)).orderBy("range", "place").collect()
    want = sorted((warc.url_key(url), time, page) for page, url, _, time in rows)
    assert [(r["url_key"], r["captured"], r["page_id"]) for r in index] == want
    assert len({r["range"] for r in index}) > 3
    html = {page: hashlib.sha256(text.encode()).hexdigest() for page, _, text, _ in rows}
    assert all(r["payload_digest"] == html[r["page_id"]] for r in index)


def test_captures_are_found_where_the_index_says(spark, tmp_path):
    odd = ["", "\r\n\r\n", "\r\nWARC/1.1\r\n\r\nends\r\n", "é" * 200, None, "same " * 40, "same " * 40]
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", odd[i % 7]) for i in range(70)],
                                  "page_id long, url string, html string").repartition(4)
    folder = str(tmp_path / "archives")
    index = {r.page_id: r for r in warc.archive_pages(pages, folder).collect()}
    assert len(index) == 70 and len({r.archive for r in index.values()}) == 4
    for page, r in index.items():
        record = gzip.open(f"{folder}/{r.archive}").read()[r.offset:]
        assert record.startswith(b"WARC/1.1\r\n") and f"<urn:x-page:{page}>".encode() in record.split(b"\r\n")[2]
    asked = spark.createDataFrame([index[i] for i in (1, 2, 3, 4, 5, 6)])
    found = {(r.archive, r.offset): bytes(r.payload).decode() for r in warc.fetch_payloads(spark, folder, asked).collect()}
    assert found == {(index[i].archive, index[i].offset): odd[i] or "" for i in (1, 2, 3, 4, 5)}
