"""Small helpers that several corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def text_bytes(column: str | Column = "text") -> Column:
    """The text as UTF-8 bytes, which Python workers read without decoding; null counts as empty."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.cast("string"), F.lit("")).cast("binary")


def kept(df: DataFrame) -> DataFrame:
    """The rows written once to the cluster's shared checkpoint folder, and read from there.

    Later stages then neither repeat the work nor depend on the executors that did it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def in_order(df: DataFrame, *columns: str) -> DataFrame:
    """The rows kept in the order of the columns: sorted within partitions, and from one partition to the next."""
    return kept(df.repartitionByRange(*columns).sortWithinPartitions(*columns))


def remainder(key: str, n: int) -> Column:
    """crc32 of the key's text modulo ``n``: a split of rows that needs no shuffle and never changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n
