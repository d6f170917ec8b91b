"""Bucketed ordered scans against plain per-key windows."""

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotemill.operators.ordered import max_before, previous_in_order


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    keys = ["a", "b", None, "hot"]
    out = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.4 else rnd.choice(keys)
        out.append((k, i, rnd.randrange(0, 50), rnd.random()))
    return out


def test_previous_in_order_matches_window(spark):
    df = spark.createDataFrame(_rows(), "k string, id int, t int, v double")
    got = previous_in_order(df, ["k"], ["t", "id"], ["v", "id"], F.floor(F.col("t") / 7))
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.withColumn("prev_v", F.lag("v").over(w)).withColumn("prev_id", F.lag("id").over(w))
    g = {(r.id): (r.prev_v, r.prev_id) for r in got.collect()}
    e = {(r.id): (r.prev_v, r.prev_id) for r in want.collect()}
    assert g == e


def test_max_before_matches_window(spark):
    df = spark.createDataFrame(_rows(), "k string, id int, t int, v double")
    got = max_before(df, ["k"], "id", "v", F.floor(F.col("id") / 13), "m")
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert {r.id: r.m for r in got.collect()} == {r.id: r.m for r in want.collect()}


def test_previous_in_order_with_null_order_values(spark):
    rows = [(k, i, (None if i % 5 == 0 else i // 3), float(i)) for i, k in enumerate(["a", "b", "a", None] * 30)]
    df = spark.createDataFrame(rows, "k string, id int, t int, v double")
    got = previous_in_order(df, ["k"], ["t", "id"], ["v"], F.floor(F.col("t") / 4))
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.withColumn("prev_v", F.lag("v").over(w))
    assert {r.id: r.prev_v for r in got.collect()} == {r.id: r.prev_v for r in want.collect()}
