"""Explicit schemas and readers for the Parquet tables the jobs consume.

Reading with a declared schema keeps types stable whatever the files hold, and a
schema that lists only the needed columns lets the Parquet scan prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import table_path

BASKET_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

TERRITORIES = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

CLUSTER_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("seed", T.LongType()),
    T.StructField("max_iter", T.IntegerType()),
])

TAXA = T.StructType([
    T.StructField("taxon_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("genus", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("rank", T.StringType()),
    T.StructField("accepted_id", T.LongType()),
    T.StructField("described_year", T.IntegerType()),
])

OCCURRENCES = T.StructType([
    T.StructField("occ_id", T.LongType()),
    T.StructField("taxon_id", T.LongType()),
    T.StructField("taxon_name", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("remarks", T.StringType()),
])

PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("taxon_name", T.StringType()),
    T.StructField("code_a", T.StringType()),
    T.StructField("code_b", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
])

PART = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_brand", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
])

CUSTOMER = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_nationkey", T.IntegerType()),
])

NATION = T.StructType([
    T.StructField("n_nationkey", T.IntegerType()),
    T.StructField("n_name", T.StringType()),
])

SCHEMAS = {
    "basket_lines": BASKET_LINES,
    "territories": TERRITORIES,
    "cluster_runs": CLUSTER_RUNS,
    "taxa": TAXA,
    "occurrences": OCCURRENCES,
    "probes": PROBES,
    "embeddings": EMBEDDINGS,
    "lineitem": LINEITEM,
    "part": PART,
    "events": EVENTS,
    "orders": ORDERS,
    "customer": CUSTOMER,
    "nation": NATION,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
