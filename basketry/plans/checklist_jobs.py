"""Jobs over the checklist lines: parsing, numbering, rendering and validation.

Every job takes a SparkSession and the folder holding the Parquet tables and
returns a DataFrame; jobs that publish files also write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import normalize_region
from ..functions.text import join_line, python_list_text
from ..operators.cooccurrence import pair_counts
from ..operators.mining import item_frequencies
from ..operators.numbering import dense_index
from ..operators.ranking import top_n
from ..session import fresh_output, materialize, output_root
from ..sources.checklists import (number_baskets, parse_lines, read_basket_lines,
                                  read_baskets)
from ..sources.territories import code_at, small_domain


def read_baskets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every checklist line parsed into its basket name and items, in line order."""
    return read_baskets(spark, tables_dir)


def basket_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based basket ids in file-name then line-number order."""
    return number_baskets(read_basket_lines(spark, tables_dir)).select(
        "file_name", "line_no", "id")


def _n_lines(spark: SparkSession, tables_dir: str) -> int:
    return read_basket_lines(spark, tables_dir).count()


def item_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket count and support of every distinct item, with no threshold."""
    baskets = read_baskets(spark, tables_dir)
    n = float(_n_lines(spark, tables_dir))
    counts = item_frequencies(baskets)
    return counts.select("item", "baskets",
                         (F.col("baskets").cast("double") / F.lit(n)).alias("support"))


def entity_domain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct item with a dense code-point position and a domain flag."""
    counts = item_frequencies(read_baskets(spark, tables_dir)).withColumnRenamed("item", "entity")
    ranked = dense_index(counts, ["entity"], id_col="pos")
    dom, _ = small_domain(spark, tables_dir)
    flags = dom.select(F.col("code").alias("entity"), F.lit(True).alias("_known"))
    return ranked.join(flags, "entity", "left").select(
        "pos", "entity", F.coalesce("_known", F.lit(False)).alias("in_domain"), "baskets")


def feature_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct basket names (vector dimensions) and how many lines carry each."""
    return read_baskets(spark, tables_dir).groupBy("name").agg(
        F.count(F.lit(1)).alias("baskets"))


def basket_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: baskets, distinct names and empty baskets."""
    b = read_baskets(spark, tables_dir)
    return b.agg(F.count(F.lit(1)).alias("baskets"),
                 F.countDistinct("name").alias("names"),
                 F.count(F.when(F.size("items") == 0, 1)).alias("empty"))


def basket_size_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines list each number of distinct items, with the share of all lines."""
    b = read_baskets(spark, tables_dir)
    n = float(_n_lines(spark, tables_dir))
    sizes = b.select(F.size(F.array_distinct("items")).cast("int").alias("size"))
    hist = sizes.groupBy("size").agg(F.count(F.lit(1)).alias("baskets"))
    return hist.withColumn("share", F.col("baskets").cast("double") / F.lit(n))


def duplicate_basket_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names on two or more lines, with their line, file and distinct item counts."""
    b = read_baskets(spark, tables_dir)
    repeated = (b.groupBy("name")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.countDistinct("file_name").alias("files"))
                .where(F.col("lines") >= 2))
    items = (b.join(repeated.select("name"), "name", "left_semi")
             .select("name", F.explode(F.array_distinct("items")).alias("item"))
             .distinct().groupBy("name").agg(F.count(F.lit(1)).alias("items")))
    return repeated.join(items, "name", "left").select(
        "name", "lines", "files", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


def baskets_containing_job(spark: SparkSession, tables_dir: str, pos: int = 0) -> DataFrame:
    """Lines whose items include the territory code at domain position ``pos``."""
    code = code_at(spark, tables_dir, pos)
    b = read_baskets(spark, tables_dir)
    return b.where(F.array_contains("items", code)).select("file_name", "line_no", "name")


def entity_vector_job(spark: SparkSession, tables_dir: str, pos: int = 0) -> DataFrame:
    """The dense 0/1 vector of the territory at ``pos`` over every distinct basket name."""
    code = code_at(spark, tables_dir, pos)
    b = read_baskets(spark, tables_dir)
    return b.groupBy(F.col("name").alias("feature")).agg(
        F.max(F.array_contains("items", code).cast("bigint")).alias("value"))


def render_lines(baskets: DataFrame) -> DataFrame:
    """``id, line`` where line is ``id,name,['item', ...]`` for numbered baskets."""
    return baskets.select("id", join_line(F.col("id").cast("string"), F.col("name"),
                                          python_list_text("items")).alias("line"))


def write_lines(lines: DataFrame, order_col: str, path: str) -> None:
    """Write the ``line`` column as a text folder, one line per row, in ``order_col`` order."""
    lines.orderBy(order_col).select("line").write.mode("overwrite").text(path)


def render_lines_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render every numbered basket as a text line and write the lines in id order."""
    numbered = number_baskets(parse_lines(read_basket_lines(spark, tables_dir)))
    lines = render_lines(numbered)
    write_lines(lines, "id", out_dir or fresh_output(spark, "render_lines"))
    return lines


def head_baskets_report_job(spark: SparkSession, tables_dir: str, n: int = 11,
                            out_dir: str | None = None) -> DataFrame:
    """The first ``n`` baskets in file order as rendered lines, also written as text.

    The first n lines in (file name, line number) order have ids 0..n-1, their
    ranks in that order, so a top-n (each task keeps its own n best) gives them
    without numbering the whole table.
    """
    lines = parse_lines(read_basket_lines(spark, tables_dir))
    head = top_n(lines, n, [F.col("file_name").asc(), F.col("line_no").asc()], rank_col="_rank")
    head = head.withColumn("id", (F.col("_rank") - 1).cast("bigint"))
    report = head.select("id", "name", "items",
                         join_line(F.col("id").cast("string"), F.col("name"),
                                   python_list_text("items")).alias("line"))
    write_lines(report, "id", out_dir or fresh_output(spark, "head_baskets_report"))
    return report


def out_of_domain_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that are not territory codes, their basket counts and a likely code."""
    counts = item_frequencies(read_baskets(spark, tables_dir))
    dom, _ = small_domain(spark, tables_dir)
    codes = dom.select(F.col("code"))
    foreign = counts.join(codes, counts["item"] == codes["code"], "left_anti")
    guess = dom.select(F.col("code").alias("match"))
    return foreign.join(guess, normalize_region(F.col("item")) == F.col("match"), "left").select(
        "item", "baskets", "match")


def basket_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row counting blank, name-only, trailing-comma, repeated, foreign and shared-name lines."""
    b = parse_lines(read_basket_lines(spark, tables_dir))
    dom, _ = small_domain(spark, tables_dir)
    codes = dom.select("code")
    # Lines listing at least one item that is not exactly a domain code.
    exploded = b.select("file_name", "line_no", F.explode("items").alias("code"))
    foreign = (exploded.join(codes, "code", "left_anti")
               .select("file_name", "line_no").distinct()
               .withColumn("_foreign", F.lit(1)))
    shared = (b.groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= 2).select("name", F.lit(1).alias("_shared")))
    flagged = (b.join(foreign, ["file_name", "line_no"], "left")
               .join(shared, "name", "left"))
    pieces = F.size(F.split("value", ",", -1))
    return flagged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value") == "", 1)).alias("blank"),
        F.count(F.when((pieces == 1) & (F.col("value") != ""), 1)).alias("name_only"),
        F.count(F.when(F.col("value").endswith(","), 1)).alias("trailing_comma"),
        F.count(F.when(F.size(F.array_distinct("items")) < F.size("items"), 1)).alias("repeated_item"),
        F.count(F.col("_foreign")).alias("foreign_item"),
        F.count(F.col("_shared")).alias("shared_name"),
    )


def pair_cooccurrence_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For domain code pairs listed together, the number of lines listing both."""
    b = read_basket_lines(spark, tables_dir)
    dom, _ = small_domain(spark, tables_dir)
    listed = (parse_lines(b).select("file_name", "line_no", F.explode("items").alias("code"))
              .join(dom.select("code"), "code")
              .select(F.struct("file_name", "line_no").alias("line"), "code"))
    pairs = pair_counts(listed, "line", "code")
    return pairs.select(F.col("a").alias("code_a"), F.col("b").alias("code_b"),
                        F.col("together").alias("baskets"))



def ingest_basket_lines_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load checklist lines into a numbered basket table, quarantining blank lines.

    Quarantined lines keep their ids, so basket ids stay line positions.  Both
    tables are overwritten in full, so a rerun writes identical tables.
    """
    numbered = materialize(number_baskets(parse_lines(read_basket_lines(spark, tables_dir))))
    reason = F.when(F.col("value") == "", F.lit("blank"))
    rows = numbered.withColumn("reason", reason)
    base = out_dir or f"{output_root(spark).rstrip('/')}/ingest_basket_lines"
    rows.where(F.col("reason").isNull()).select("id", "name", "items").write.mode(
        "overwrite").parquet(f"{base}/baskets")
    rows.where(F.col("reason").isNotNull()).select("file_name", "line_no", "id", "reason").write.mode(
        "overwrite").parquet(f"{base}/quarantine")
    return rows.select("id", "name", "items", "reason")


def approx_basket_size_quantiles_job(spark: SparkSession, tables_dir: str,
                                     quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of basket size (distinct items per line) in one pass.

    ``percentile_approx`` keeps a mergeable sketch per task; an accuracy of 10,000
    bounds the rank error by N / 10,000.
    """
    sizes = read_baskets(spark, tables_dir).select(F.size(F.array_distinct("items")).alias("size"))
    est = sizes.agg(F.percentile_approx("size", list(quantiles), 10000).alias("v")).select(
        F.posexplode("v").alias("i", "size_est"))
    qs = spark.createDataFrame([(i, float(q)) for i, q in enumerate(quantiles)], "i int, q double")
    return est.join(F.broadcast(qs), "i").select("q", F.col("size_est").cast("bigint").alias("size_est"))
