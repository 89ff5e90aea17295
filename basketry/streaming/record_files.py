"""Record files taken in as they arrive: JSON lines, newest version of each record wins.

The newest version of every record lives in the state store of the stream, one value per
record, so a batch costs what it brings and not what was kept before.  Only records that a
batch brings lines of are written, under the batch's id: a batch that is repeated after a failure
writes the same rows again.  Lines that can't be read are set aside by a stream of their own.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .feed import run_available

_FIELDS = "occ_id long, version long, taxon_id long, region_code string, observed_on string, status string"
_LINE = "file_name string, line_no int"
_RECORD = pa.struct([(name, {"long": pa.int64(), "string": pa.string()}[kind]) for name, kind in map(str.split, _FIELDS.split(", "))])
_NEWEST = ["version", "file_name", "line_no", "taxon_id", "region_code", "observed_on", "status"]
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _whole(value: object) -> int | None:
    """A JSON number without fraction or exponent that fits 64 bits, else None."""
    return value if type(value) is int and -2**63 <= value < 2**63 else None


def _text(value: object) -> str | None:
    # Half a surrogate pair is no character and can't be stored as UTF-8.
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def read_record(line: str) -> dict | None:
    """The record in a JSON line, or None if the line isn't one object with occ_id and version."""
    try:
        found = json.loads(line, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    ids = {name: _whole(found.get(name)) for name in ("occ_id", "version", "taxon_id")}
    if ids["occ_id"] is None or ids["version"] is None:
        return None
    return ids | {name: _text(found.get(name)) for name in ("region_code", "observed_on", "status")}


def _records(lines: pa.Array) -> pa.Array:
    return pa.array(map(read_record, lines.to_pylist()), _RECORD)


_records.__annotations__ = {"lines": pa.Array, "return": pa.Array}


def _parsed(line: str) -> Column:
    # Called so, Spark does not parse lines once to filter them and again for their fields.
    return F.arrow_udf(_records, _FIELDS).asNondeterministic()(F.col(line))


def file_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of ``file_name, line_no, line, record`` from all text files below ``folder``.

    File names are relative to the folder.  Lines end at LF, CR LF or CR; those of white space
    only are skipped but counted.  ``record`` is null where a line can't be read.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = folder.rstrip("/").rpartition("://")[2].replace("file:", "")
    name = F.substring_index(path, root + "/", -1)
    lines = reader.text(folder, wholetext=True).select(name.alias("file_name"), F.posexplode(F.split("value", r"\r\n|\n|\r")))
    return (lines.where(~F.col("col").rlike(r"^\s*$"))
            .select("file_name", (F.col("pos") + 1).alias("line_no"), F.col("col").alias("line"), _parsed("col").alias("record")))


def _newest(lines: DataFrame) -> DataFrame:
    """The newest line of every record: greatest version, then last by file name and line."""
    last = lines.groupBy("occ_id").agg(F.max(F.struct(*_NEWEST)).alias("r"))
    return last.select("occ_id", "r.*")


def take_in_records(spark: SparkSession, folder: str, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in all files that have arrived below ``folder`` since the last call, and return the
    newest version of every record that isn't deleted.

    Progress, changes and the lines set aside (``rejected``: file_name, line_no, line) are kept
    under ``base``.  The result doesn't depend on the order of arrival, on how files are grouped
    into batches, or on files and lines that come twice.
    """
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # keeps the records on disk, not in memory
    try:
        lines = file_lines(spark, folder, files_per_batch)
        changed = _newest(lines.where("record IS NOT NULL").select("file_name", "line_no", "record.*"))

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{base}/changes/batch={batch_id}")
        run_available(changed.writeStream.outputMode("update").foreachBatch(write), f"{base}/_records")
        rejected = lines.where("record IS NULL").select("file_name", "line_no", "line")
        run_available(rejected.writeStream.format("parquet").option("path", f"{base}/rejected"), f"{base}/_rejected")
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)
    return newest_records(spark, base)


def newest_records(spark: SparkSession, base: str) -> DataFrame:
    """The records taken in under ``base``: the last change of each, without deleted ones."""
    changes = spark.read.schema(f"batch long, {_LINE}, {_FIELDS}").parquet(f"{base}/changes")
    kept = _newest(changes).where("status IS DISTINCT FROM 'deleted'")
    return kept.select("occ_id", "version", "taxon_id", "region_code", "observed_on", "status")
