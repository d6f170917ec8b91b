"""Ordered per-key scans (previous row, running maximum) that split hot keys.

A window partitioned by a key puts the whole key in one task; a url or a
source holding a third of all rows would then be sorted by one core.  Here
each key's sequence is cut into buckets by a column that grows with the
order (a day of a timestamp, a block of ids).  The window runs per
(key, bucket), and the value carried in from earlier buckets comes from a
small per-(key, bucket) aggregate scanned per key.  Both read one explicit
repartition by (key, bucket), so Spark reuses that exchange and the input
is computed once even though it feeds a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on keys where null equals null (series keys such as a unit may be null)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def previous_in_order(
    df: DataFrame, keys: list[str], order: list[str], values: list[str], bucket: Column, prefix: str = "prev_"
) -> DataFrame:
    """Add ``prev_<v>`` for each value: its value on the previous row of the key in ``order``.

    ``bucket`` must not decrease along ``order`` within a key.
    """
    base = df.withColumn("_b", bucket).repartition(*keys, "_b")
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    d = base.withColumn("_rn", F.row_number().over(w))
    d = d.withColumns({f"_in_{v}": F.lag(v).over(w) for v in values})
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(v).alias(f"_v_{v}") for v in values]
    last = base.groupBy(*keys, "_b").agg(F.max(F.struct(*fields)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    carry = last.select(*keys, "_b", F.lag("_last").over(wb).alias("_carry"))
    d = _join_on(d, carry, [*keys, "_b"])
    d = d.withColumns(
        {
            f"{prefix}{v}": F.when(F.col("_rn") == 1, F.col("_carry")[f"_v_{v}"]).otherwise(F.col(f"_in_{v}"))
            for v in values
        }
    )
    return d.drop("_b", "_rn", "_carry", *[f"_in_{v}" for v in values])


def max_before(df: DataFrame, keys: list[str], order: str, value: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the key's rows earlier in ``order`` (null for the first)."""
    base = df.withColumn("_b", bucket).repartition(*keys, "_b")
    w = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = base.withColumn("_in", F.max(value).over(w))
    per = base.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(*keys, "_b", F.max("_bmax").over(wb).alias("_carry"))
    d = _join_on(d, carry, [*keys, "_b"])
    return d.withColumn(out, F.greatest("_in", "_carry")).drop("_b", "_in", "_carry")
