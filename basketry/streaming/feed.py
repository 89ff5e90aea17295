"""The occurrence feed read as a stream, and sinks that apply micro-batches exactly once.

The feed is read with the file stream source and an explicit schema; progress
(offsets and commits) lives in the query's checkpoint folder, so a restarted
query processes exactly the files it has not committed.

The ``foreachBatch`` sinks here write everything under paths keyed by the batch
id and overwrite them: a batch replayed after a failure rewrites the same
files, so nothing is lost or written twice.  The per-record state of the feed is
kept as a versioned table (one version per batch), each version being the
previous one merged with the batch by "latest ``loaded_at`` wins".
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..sources.occurrences import current_records
from ..sources.tables import OCCURRENCES
from ..session import output_root

STATE_COLS = ["taxon_id", "region_code", "status"]


def stream_path(tables_dir: str, name: str) -> str:
    """A glob naming table ``name`` whether it is one Parquet file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def feed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                path: str | None = None) -> DataFrame:
    """The occurrence feed as a streaming DataFrame with its declared schema."""
    reader = spark.readStream.schema(OCCURRENCES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path or stream_path(tables_dir, "occurrences"))


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable output folder for a streaming job over ``tables_dir``.

    Running the job again over the same tables resumes from its checkpoint.
    """
    tag = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark).rstrip('/')}/{job}/{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the complete versions (with a ``_SUCCESS`` marker) under ``folder``."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_version(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/v={version}")


def latest_before(spark: SparkSession, folder: str, batch_id: int) -> int | None:
    older = [v for v in versions(spark, folder) if v < batch_id]
    return older[-1] if older else None


@dataclass
class BatchContext:
    """What a derived table sees for one micro-batch."""

    batch_id: int
    batch: DataFrame              # the batch's rows: occ_id, loaded_at and STATE_COLS
    state: DataFrame              # current record per occ_id after the batch
    prev_state: DataFrame | None  # current record per occ_id before the batch
    prev: DataFrame | None        # the derived table's previous version


class CurrentStateSink:
    """``foreachBatch`` function keeping the current version of every record.

    Version ``b`` of the state is version ``b-1`` (or the latest older one) merged
    with batch ``b``.  ``derive`` maps a name to a function of a ``BatchContext``
    returning the new version of that derived table, written beside the state.
    """

    def __init__(self, state_dir: str, derive=None):
        self.state_dir = state_dir
        self.derive = derive or {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = ["occ_id", "loaded_at", *STATE_COLS]
        rows = batch.select(*cols)
        prev = latest_before(spark, f"{self.state_dir}/state", batch_id)
        prev_state = None if prev is None else read_version(spark, f"{self.state_dir}/state", prev)
        merged = rows if prev_state is None else rows.unionByName(prev_state.select(*cols))
        current_records(merged, cols=STATE_COLS).write.mode("overwrite").parquet(
            f"{self.state_dir}/state/v={batch_id}")
        state = read_version(spark, f"{self.state_dir}/state", batch_id)
        for name, fn in self.derive.items():
            folder = f"{self.state_dir}/{name}"
            older = latest_before(spark, folder, batch_id)
            ctx = BatchContext(batch_id, rows, state, prev_state,
                               None if older is None else read_version(spark, folder, older))
            fn(ctx).write.mode("overwrite").parquet(f"{folder}/v={batch_id}")


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def latest(spark: SparkSession, folder: str) -> DataFrame | None:
    vs = versions(spark, folder)
    return read_version(spark, folder, vs[-1]) if vs else None

