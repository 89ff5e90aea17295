"""Writing web pages as WARC archives, reading them back, and indexing the captures.

Archives are gzip files of WARC/1.1 records; a payload that another page has already is
written as a revisit of it.  The capture index is built by an external merge: every
archive gives a sorted run, runs are cut at common key boundaries, and each key range
merges its pieces of all runs with a loser tree.  Read range by range, the result holds
every URL's captures together and in order of time.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import small_batches
from basketry.llm.loser_tree import merge_runs
from basketry.session import broadcast_if_small, fresh_output, materialize

# Payloads of fewer bytes are always written out.
REVISIT_BYTES = 100
# Captures of one key range, on average, and keys sampled to find the boundaries.
_RANGE = 50_000
_SAMPLE = 10_000
_END = "\r\n\r\n"
_ENTRY = ("url_key string, captured string, page_id long, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long, archive string, offset long")
_FIELDS = [field.split()[0] for field in _ENTRY.split(", ")]
_TYPES = [pa.string() if field.endswith("string") else pa.int64() for field in _ENTRY.split(", ")]


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"\r\n{name}: "), value)


def write_archives(pages: DataFrame, folder: str, captured: str | Column = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into gzip files in ``folder``.

    ``captured`` is the capture time of all pages, or a column of times, as ISO 8601 text.
    Of pages whose payloads are equal and have at least ``REVISIT_BYTES`` bytes, the one
    with the smallest page_id is a response and the others revisit it.  A null html is an
    empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    size = F.octet_length(html)
    digests = materialize(pages.select("page_id", F.sha2(html, 256).alias("digest"), size.alias("bytes"))
                          .where(F.col("bytes") >= REVISIT_BYTES).drop("bytes"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    again = digests.join(first.where("n > 1"), "digest").where("page_id > first").select(
        F.col("page_id").alias("again_id"), F.col("digest").alias("again_digest"), "first").distinct()
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"), size.cast("string").alias("size"),
                        (F.lit(captured) if isinstance(captured, str) else captured).alias("captured"))
    rows = rows.join(broadcast_if_small(again), (F.col("page_id") == F.col("again_id"))
                     & (F.col("digest") == F.col("again_digest")), "left")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    "size", F.lit(_END))
    revisit = F.col("first").isNotNull()
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    page = "<urn:x-page:%s>"
    record = F.concat(
        F.lit("WARC/1.1"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.format_string(page, F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        _header("WARC-Date", F.col("captured")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(
            _header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            _header("WARC-Refers-To", F.format_string(page, F.col("first").cast("string"))))).otherwise(""),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")), F.lit(_END), block)
    # A record ends with two line ends, which Spark's text writer puts after every row.
    rows.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(folder)


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the right, then the rest, without the scheme."""
    _, found, rest = url.partition("://")
    if not found:
        return url
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def _records(pieces: Iterator[bytes]) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offsets, header fields and blocks of the records in an archive cut at every double line end.

    Payloads may hold or end with line ends themselves, so cuts can fall within a block or
    into the end of a record; only the lengths in the headers count.
    """
    end, left, taken = _END.encode(), b"", 0
    while True:
        left = left.lstrip(b"\r\n")
        while end not in left:
            piece = next(pieces, None)
            if piece is None:
                if left:
                    raise ValueError("an archive ends within a record")
                return
            left = (left + piece + end).lstrip(b"\r\n")
            taken += len(piece) + len(end)
        offset = taken - len(left)
        head, _, left = left.partition(end)
        lines = head.decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
        size, parts, have = int(fields["content-length"]), [left], len(left)
        while have < size:
            parts += [next(pieces), end]
            have += len(parts[-2]) + len(end)
            taken += len(parts[-2]) + len(end)
        block = b"".join(parts)
        yield offset, fields, block[:size]
        left = block[size:]


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, dict[str, str], bytes]]:
    """Archive, offset, header fields and block of every record in the archives read."""
    pieces = (piece for batch in batches for piece in zip(batch["archive"].to_pylist(), batch["value"].to_pylist()))
    for archive, own in groupby(pieces, itemgetter(0)):
        for record in _records(map(itemgetter(1), own)):
            yield archive, *record


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def page(field: str | None) -> int | None:
        number = (field or "").removeprefix("<urn:x-page:").removesuffix(">")
        return int(number) if number else None

    def flush() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, names=_FIELDS)

    rows: list[tuple] = []
    for archive, offset, fields, block in _archives(batches):
        http, _, payload = block.partition(_END.encode())
        kind = fields["warc-type"]
        if kind == "revisit":
            size = int(http.rpartition(b"Content-Length: ")[2])
            digest = fields["warc-payload-digest"].removeprefix("sha256:")
        else:
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        rows.append((url_key(fields["warc-target-uri"]), fields["warc-date"], page(fields["warc-record-id"]),
                     size, digest, kind, page(fields.get("warc-refers-to")), archive, offset))
        if len(rows) >= 5000:
            yield flush()
    if rows:
        yield flush()


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, offset, fields, block in _archives(batches):
        if fields["warc-type"] == "response":
            columns = [[archive], [offset], [block.partition(_END.encode())[2]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.binary()))],
                names=["archive", "offset", "payload"])


def _pieces(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """What stands between double line ends, and the name of its archive.  Compressed archives
    are read whole, each by one task and in order."""
    pieces = spark.read.option("lineSep", _END).text(folder)
    return small_batches(pieces).select(F.col("_metadata.file_name").alias("archive"), F.col("value").cast("binary"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, in file order; a response's size and
    digest are taken from the payload read, a revisit's from its header.

    ``archive`` names the file and ``offset`` the record's first byte in its uncompressed content.
    """
    return _pieces(spark, folder).mapInArrow(_captures, _ENTRY)


def fetch_payloads(spark: SparkSession, folder: str, captures: DataFrame) -> DataFrame:
    """``archive, offset, payload`` of those ``captures`` (archive, offset) that are responses.

    Only archives that hold one of them are read.  A revisit has no payload of its own: ask
    for the capture of the page it refers to.
    """
    wanted = materialize(captures.select("archive", "offset").distinct())
    names = [r.archive for r in wanted.select("archive").distinct().collect()]
    found = _pieces(spark, [f"{folder}/{name}" for name in names] or folder).mapInArrow(
        _payloads, "archive string, offset long, payload binary")
    return found.join(broadcast_if_small(wanted), ["archive", "offset"], "left_semi")


def _order(row: dict) -> tuple:
    return row["url_key"], row["captured"], row["page_id"] is None, row["page_id"] or 0


def _cut_run(bounds: list[tuple]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = sorted((_order(r), tuple(r.values())) for b in batches for r in b.to_pylist())
        keys = [k for k, _ in run]
        edges = [0, *(bisect.bisect_left(keys, b) for b in bounds), len(run)]
        for number, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b:
                piece = [pa.array(c) for c in zip(*(r for _, r in run[a:b]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.array([_pack(piece)], pa.binary())], names=["range", "run"])
    return cut


def _pack(columns: list[pa.Array]) -> bytes:
    sink = pa.BufferOutputStream()
    table = pa.table(columns, names=_FIELDS)
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _merge_range(pieces: pa.Table) -> pa.Table:
    def read(run: bytes) -> Iterator[tuple]:
        for batch in pa.ipc.open_stream(run):
            yield from ((_order(r), tuple(r.values())) for r in batch.to_pylist())

    class Item(tuple):
        """An entry that compares by its key alone."""
        __slots__ = ()

        def __lt__(self, other: tuple) -> bool:
            return self[0] < other[0]

        def __eq__(self, other: object) -> bool:
            return isinstance(other, tuple) and self[0] == other[0]

        __hash__ = None

    merged = [x[1] for x in merge_runs([map(Item, read(r)) for r in pieces["run"].to_pylist()])]
    columns = [pa.array(c, t) for c, t in zip(zip(*merged), _TYPES)]
    number = pieces["range"][0].as_py()
    return pa.table([*columns, pa.array([number] * len(merged), pa.int64()), pa.array(range(len(merged)), pa.int64())],
                    names=[*_FIELDS, "range", "place"])


def capture_index(captures: DataFrame) -> DataFrame:
    """``captures`` in global order of URL key, capture time and page_id.

    ``range`` and ``place`` number the key ranges and the captures in them.  Boundaries
    come from a bounded sample of keys; they include time and page, so a URL with very many
    captures is spread over several ranges.
    """
    captures = materialize(captures)
    total = captures.count()
    ranges = total // _RANGE + 1
    # About _SAMPLE keys in all, from however many partitions.
    sample = (captures.select("url_key", "captured", "page_id").sample(min(1.0, _SAMPLE / total), seed=0).collect()
              if ranges > 1 else [])
    keys = sorted(_order(r.asDict()) for r in sample)
    bounds = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []
    runs = captures.mapInArrow(_cut_run(bounds), "range long, run binary")
    return runs.groupBy("range").applyInArrow(_merge_range, _ENTRY + ", range long, place long")


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` as archives, read them back and return their capture index.

    ``folder`` must not exist yet; by default it is a new one in the session's shared folder.
    """
    folder = folder or fresh_output(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return capture_index(read_archives(pages.sparkSession, folder))
