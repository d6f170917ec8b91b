"""Sector model: held-out accuracy on the captured pages, and a small built case."""

from pyspark.sql import functions as F

from quotemill.operators.sectors import accuracy, heading_sector, train_and_label
from quotemill.plans import page_queries as pq


def test_held_out_accuracy_beats_majority(spark, sf_mid):
    labelled = pq.sector_classifier(spark, sf_mid)
    test = labelled.where(F.col("split") == "test")
    n = test.count()
    assert n >= 20
    majority = test.groupBy("sector").count().agg(F.max("count")).first()[0] / n
    acc = accuracy(labelled).first()["accuracy"]
    assert acc >= 0.7
    assert acc >= majority + 0.1
    assert labelled.where(F.col("split") == "unlabeled").where(F.col("predicted").isNull()).count() == 0


def test_every_table_scored_once(spark, sf_mid):
    labelled = pq.sector_classifier(spark, sf_mid)
    assert labelled.count() == labelled.select("page_id", "table_idx").distinct().count()


def test_heading_words(spark):
    df = spark.createDataFrame(
        [("Energy Futures",), ("Agricultural & Softs",), ("Metals and Energy",), ("",), (None,)], "h string"
    )
    got = [r.s for r in df.select(heading_sector(F.col("h")).alias("s")).collect()]
    assert got == ["energy", "agricultural", None, None, None]


def test_built_tables_learned(spark):
    # Made-up tables: every sector has its own commodity words, so held-out tables are easy.
    words = {
        "Energy": ["crude oil", "natural gas", "heating oil", "gasoline"],
        "Metals": ["gold", "silver", "copper", "platinum"],
        "Grains": ["corn", "wheat", "soybeans", "oats"],
    }
    rows = []
    pid = 0
    for heading, names in words.items():
        for k in range(40):
            rows.append((pid, 0, heading, names[k % 4 :] + names[: k % 4]))
            rows.append((pid, 1, "", names[:2]))
            pid += 1
    tables = spark.createDataFrame(rows, "page_id long, table_idx int, heading string, names array<string>")
    labelled = train_and_label(tables)
    acc = accuracy(labelled).first()
    assert acc["tables"] > 0 and acc["accuracy"] == 1.0
    guessed = {r.page_id: r.predicted for r in labelled.where(F.col("split") == "unlabeled").collect()}
    want = {pid: {"Energy": "energy", "Metals": "metals", "Grains": "agricultural"}[h] for pid, _, h, _ in rows if h}
    assert guessed == want
