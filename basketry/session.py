"""Session-level helpers: checkpoint folder, output folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast by a size check.
BROADCAST_ROW_LIMIT = 2_000_000

_OUTPUT_CONF = "spark.basketry.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, the shared folder used to cut lineage.

    The folder named by ``spark.checkpoint.dir`` (or set on the SparkContext) is used
    as it is.  Only a local-mode session without one gets a fresh private folder; a
    cluster session without a shared checkpoint folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running iterative jobs"
        )
    folder = tempfile.mkdtemp(prefix="basketry-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs that publish tables write them.

    ``spark.basketry.output.dir`` wins, and lets a later session resume a job; otherwise a
    folder beside this session's checkpoints is used, which is shared storage on a cluster.
    """
    configured = spark.conf.get(_OUTPUT_CONF, None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/basketry-output"


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of job ``name``."""
    return f"{output_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def fixed_plans(spark: SparkSession) -> Iterator[None]:
    """Plan the statements inside without adaptive execution, so that what they checkpoint
    records how it is partitioned; the session's setting is restored afterwards."""
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialize_partitioned(df: DataFrame, partitions: int, *cols: str) -> DataFrame:
    """Checkpoint ``df`` hash-partitioned and sorted by ``cols``, keeping both known.

    Under adaptive execution the final partitioning of a plan is decided at run
    time, so a checkpoint of it records none and every later join or grouping on
    ``cols`` would shuffle the table again.  Planning this one statement without
    adaptive execution lets the checkpoint record the hash partitioning, and joins
    and aggregations keyed by ``cols`` then reuse it without an exchange.
    """
    with fixed_plans(df.sparkSession):
        return materialize(df.repartition(partitions, *cols).sortWithinPartitions(*cols))


def broadcast_if_small(df: DataFrame, rows: int | None = None,
                       limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast of ``df`` only when its row count is known to be within ``limit``.

    ``rows`` may be passed when it is already known; otherwise ``df`` is counted.
    Above the limit the plain DataFrame is returned and Spark shuffles instead.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")
