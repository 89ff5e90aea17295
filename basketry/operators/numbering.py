"""Dense, gap-free row numbers in a global order, without a single-partition window.

A global ``row_number()`` runs in one task, which does not scale.  Instead the rows
are range-partitioned on the order key and sorted within partitions; each row gets
``monotonically_increasing_id()`` (partition index in the high bits, position in
the partition in the low bits).  The tagged rows are checkpointed, so every later
read sees the same ids.  Per-partition counts (one row per partition) then give
each partition its starting offset; that small table is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_MID = "_row_mid"
_PART = "_row_part"


def dense_index(df: DataFrame, order_cols: list[str], id_col: str = "id",
                partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: the 0-based position of each row when ordered by ``order_cols``.

    Ids run from 0 to N-1 with no gaps or repeats and do not depend on how the input
    is split.  Ties in ``order_cols`` get distinct ids in an unspecified order, so
    callers pass a unique key.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
    tagged = materialize(ranged.withColumn(_MID, F.monotonically_increasing_id()))

    part = F.shiftright(F.col(_MID), 33)
    sizes = tagged.groupBy(part.alias(_PART)).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_first"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so the window and broadcast are cheap.
    offsets = sizes.select(
        _PART, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))

    numbered = tagged.withColumn(_PART, part).join(F.broadcast(offsets), _PART)
    return numbered.withColumn(
        id_col, (F.col(_MID) - F.col("_first") + F.col("_offset")).cast("bigint")
    ).drop(_MID, _PART, "_first", "_offset")
