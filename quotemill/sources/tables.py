"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotemill.functions.text import nan_to_null, strip

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("captured", T.StringType()),
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

STORED_COLUMNS = [
    "commodity",
    "price",
    "day",
    "change",
    "weekly",
    "monthly",
    "ytd",
    "yoy",
    "date",
    "timestamp",
]

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("commodity", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("day", T.StringType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("weekly", T.StringType()),
        T.StructField("monthly", T.StringType()),
        T.StructField("ytd", T.StringType()),
        T.StructField("yoy", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

STORED_SCHEMA = T.StructType(
    [T.StructField("snapshot_id", T.LongType()), T.StructField("source", T.StringType())]
    + SNAPSHOT_SCHEMA.fields
)

TERMS_SCHEMA = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("term", T.StringType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("quote_count", T.IntegerType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

REGIONAL_SCHEMA = T.StructType([f for f in STORED_SCHEMA.fields if f.name in ("snapshot_id", "source", "commodity", "price", "timestamp")])

RATES_SCHEMA = T.StructType(
    [
        T.StructField("rate_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("usd", T.DoubleType()),
    ]
)

FACTORS_SCHEMA = T.StructType(
    [
        T.StructField("factor_id", T.LongType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("factor", T.DoubleType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Stored quotes with NaN prices and changes read as null."""
    df = spark.read.schema(STORED_SCHEMA).parquet(path)
    return df.withColumns({"price": nan_to_null("price"), "change": nan_to_null("change")})


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TERMS_SCHEMA).parquet(path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(path)


def read_regional(spark: SparkSession, path: str) -> DataFrame:
    """Regional quotes with NaN prices read as null."""
    return spark.read.schema(REGIONAL_SCHEMA).parquet(path).withColumn("price", nan_to_null("price"))


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RATES_SCHEMA).parquet(path)


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACTORS_SCHEMA).parquet(path)


def watchlists(terms: DataFrame) -> dict[str, list[str]]:
    """Every watchlist by name: its terms stripped, lower-cased and distinct, without empty ones."""
    keyed = terms.select("list_name", F.lower(strip("term")).alias("t"))
    lists = keyed.groupBy("list_name").agg(F.array_sort(F.collect_set(F.when(F.col("t") != "", F.col("t")))).alias("terms"))
    return {r["list_name"]: r["terms"] for r in lists.orderBy("list_name").collect()}


def watchlist(terms: DataFrame, list_name: str = "agri") -> list[str]:
    """Terms of one watchlist, stripped, lower-cased and distinct.

    Watchlists are settings kept in a table; Catalyst turns ``isin`` on one into
    a hash lookup.
    """
    keyed = terms.where(F.col("list_name") == list_name).select(F.lower(strip("term")).alias("t"))
    return sorted(r.t for r in keyed.where(F.col("t").isNotNull()).distinct().collect())
