"""Checklist baskets: lines of ``name,item,item,...`` with no header and no quoting.

A line is split at every comma with empty pieces kept.  The first piece is the
basket name and the rest are its items in line order: a name-only line is an empty
basket, a blank line is an empty basket named ``''`` and a trailing comma adds an
empty-string item.  Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import dense_index
from .tables import read_table


def split_pieces(value: Column) -> Column:
    """All comma pieces of a line, empty ones included."""
    return F.split(value, ",", -1)


def line_name(value: Column) -> Column:
    """The basket name: the first comma piece."""
    return F.element_at(split_pieces(value), 1)


def line_items(value: Column) -> Column:
    """The items: every comma piece after the first, in line order."""
    parts = split_pieces(value)
    return F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``name`` and ``items`` parsed from ``value_col``; other columns are kept."""
    value = F.col(value_col)
    return lines.withColumn("name", line_name(value)).withColumn("items", line_items(value))


def read_basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checklist line table ``(file_name, line_no, value)`` read with its schema."""
    return read_table(spark, tables_dir, "basket_lines")


def read_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed checklist lines: ``file_name, line_no, name, items``."""
    lines = read_basket_lines(spark, tables_dir)
    return parse_lines(lines).select("file_name", "line_no", "name", "items")


def read_basket_text(spark: SparkSession, path: str) -> DataFrame:
    """Read checklist text files under ``path`` as ``(file_name, line_no, value)``.

    Line numbers are 1-based positions within each file.  Within one file split the
    text source yields lines in file order, so ``(file, split start, row tag)``
    orders lines as the file does; dense numbering over that key gives global
    positions, and subtracting each file's first position gives its line numbers.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_tag"),
        "value",
    )
    numbered = dense_index(raw, ["file_name", "_block", "_tag"], id_col="_pos")
    first = numbered.groupBy("file_name").agg(F.min("_pos").alias("_first"))
    return (numbered.join(first, "file_name")
            .select("file_name",
                    (F.col("_pos") - F.col("_first") + 1).alias("line_no"),
                    "value"))


def number_baskets(lines: DataFrame) -> DataFrame:
    """Give every line ``id``: its 0-based position ordered by ``file_name, line_no``."""
    return dense_index(lines, ["file_name", "line_no"], id_col="id")


def mining_items(items: Column) -> Column:
    """Items as a mining transaction: each item once, nulls dropped."""
    return F.array_distinct(F.filter(items, lambda x: x.isNotNull()))
