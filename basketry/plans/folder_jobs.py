"""Checklists in nested folders of text files: numbered baskets, and rules for chosen thresholds."""

from __future__ import annotations

import os
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.mining import mine_itemsets
from ..operators.numbering import dense_index
from ..sources.checklists import parse_lines

_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).text(folder)


def ingest_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files below ``folder`` as a basket.

    Columns: ``file_name`` (the path below ``folder``), ``line_no`` from 1 within the file,
    ``id`` (the position from 0 over all files in code-point order of their names), ``name``
    and ``items``.  An empty file has no lines; a blank line is a basket named ``''``.
    """
    root = re.sub(_AUTHORITY, "", folder) if re.match(_AUTHORITY, folder) else os.path.abspath(folder)
    # Spark gives file paths percent-encoded, in which a plus sign stands for itself.
    path = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))),
                            _AUTHORITY, "")
    lines = _read_lines(spark, folder).select(
        F.substring(path, len(root.rstrip("/")) + 2, 1 << 20).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value")
    numbered = dense_index(lines, ["file_name", "block", "row"])
    first = numbered.groupBy("file_name").agg(F.min("id").alias("first"))
    return parse_lines(numbered.join(first, "file_name")).select(
        "file_name", (F.col("id") - F.col("first") + 1).alias("line_no"), "id", "name", "items")


def folder_rules(spark: SparkSession, folder: str, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules of the checklists below ``folder``, scored by interest.

    Antecedents list their items rarest first; ``freq`` counts the consequent's baskets.
    """
    return folder_rule_runs(spark, folder, [(min_support, min_confidence)]).drop("run")


def folder_rule_runs(spark: SparkSession, folder: str, thresholds: list[tuple[float, float]]) -> DataFrame:
    """:func:`folder_rules` for each of several supports and confidences, with ``run`` from 1.

    The files are mined once, at the lowest support: what is frequent at a higher one is among it.
    """
    mined = mine_itemsets(parse_lines(_read_lines(spark, folder)), min(s for s, _ in thresholds))
    ordered = mined.frequency_order(F.col("antecedent"))
    runs = [mined.at(s).rules(c).select(
        F.lit(run).alias("run"), ordered.alias("antecedent"), "consequent", "confidence",
        F.col("consequent_freq").alias("freq"), "interest") for run, (s, c) in enumerate(thresholds, 1)]
    return reduce(DataFrame.unionAll, runs)
