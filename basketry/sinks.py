"""Publishing result tables so that readers see either the old or the new version.

A table is written in full to a fresh version folder; only then is the small
``_LATEST`` pointer replaced by renaming a finished file over it, which is a
single atomic step on HDFS-like and local file systems.  A rerun over the same
input publishes a new version with identical content.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file atomically: write a temporary file, then rename it."""
    fs, hpath, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(hpath.toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(tmp, hpath, overwrite)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The whole text of a small file, or None when it does not exist."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def publish_table(df: DataFrame, base: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``base`` and make it current."""
    version = uuid.uuid4().hex
    path = f"{base.rstrip('/')}/{name}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_text_file(df.sparkSession, f"{base.rstrip('/')}/{name}/_LATEST", version)
    return path


def read_published(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the current version of table ``name`` published under ``base``."""
    version = read_text_file(spark, f"{base.rstrip('/')}/{name}/_LATEST")
    if version is None:
        raise FileNotFoundError(f"no published version of {name} under {base}")
    return spark.read.parquet(f"{base.rstrip('/')}/{name}/v={version}")


def table_version(spark: SparkSession, *paths: str) -> str:
    """A digest of names, sizes and modification times of all files at ``paths``: it changes
    whenever a table does."""
    files = []
    for path in paths:
        fs, hpath, _ = _fs(spark, path)
        files += [(s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(hpath)]
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()


def build_once(spark: SparkSession, base: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The published table ``name`` under ``base``, built and published if there is none yet."""
    try:
        return read_published(spark, base, name)
    except FileNotFoundError:
        publish_table(build(), base, name)
        return read_published(spark, base, name)
