"""Sector of a quote table learned from its commodity names.

Tables under a heading that names one sector give the training labels;
the model (multinomial naive Bayes over hashed name tokens, trained with
Spark ML's distributed aggregation) then labels tables without a usable
heading.  A deterministic hash split by page holds out a fifth of the
labelled tables to measure accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTORS = ["agricultural", "energy", "metals", "livestock", "index"]

# Heading words that name a sector (whole words, lower-case).
SECTOR_WORDS = {
    "agricultural": ["agricultural", "agriculture", "agri", "grains", "grain", "softs"],
    "energy": ["energy"],
    "metals": ["metals", "metal"],
    "livestock": ["livestock"],
    "index": ["index", "indexes", "indices"],
}

HOLD_OUT_SHARE = 5  # one page in five is held out
NUM_FEATURES = 1 << 16


def heading_sector(heading: Column) -> Column:
    """The sector a heading names, or null when it names none or several."""
    words = F.split(F.lower(heading), r"[^\p{L}]+")
    hits = [
        F.when(F.arrays_overlap(words, F.array(*[F.lit(w) for w in SECTOR_WORDS[s]])), F.lit(s))
        for s in SECTORS
    ]
    found = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return F.when(F.size(found) == 1, F.get(found, 0))


def name_tokens(names: Column) -> Column:
    """Lower-case letter words of all commodity names of a table."""
    words = F.flatten(F.transform(names, lambda n: F.split(F.lower(F.coalesce(n, F.lit(""))), r"[^\p{L}]+")))
    return F.filter(words, lambda w: F.length(w) > 1)


def train_and_label(tables: DataFrame) -> DataFrame:
    """tables: page_id, table_idx, heading, names (array of commodity names).

    Returns every table with sector (from its heading, null if unusable),
    predicted, probability and split ('train', 'test' or 'unlabeled').
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, StringIndexer

    t = tables.withColumn("sector", heading_sector(F.col("heading"))).withColumn("tokens", name_tokens(F.col("names")))
    held = (F.abs(F.xxhash64("page_id")) % HOLD_OUT_SHARE) == 0
    t = t.withColumn(
        "split",
        F.when(F.col("sector").isNull(), F.lit("unlabeled")).when(held, F.lit("test")).otherwise(F.lit("train")),
    )
    train = t.where(F.col("split") == "train")
    indexer = StringIndexer(inputCol="sector", outputCol="label", stringOrderType="alphabetAsc")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    model = Pipeline(stages=[indexer, tf, nb]).fit(train)
    labels = model.stages[0].labels
    scored = model.stages[2].transform(model.stages[1].transform(t))
    names = F.array(*[F.lit(x) for x in labels])
    prob = F.get(F.col("probability_arr"), F.col("prediction").cast("int"))
    scored = scored.withColumn("probability_arr", _vector_to_array(F.col("probability")))
    return scored.select(
        "page_id",
        "table_idx",
        "heading",
        "sector",
        F.get(names, F.col("prediction").cast("int")).alias("predicted"),
        prob.alias("probability"),
        "split",
    )


def _vector_to_array(v: Column) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(v)


def accuracy(labelled: DataFrame, split: str = "test") -> DataFrame:
    """Share of tables of ``split`` whose predicted sector equals the heading's."""
    t = labelled.where(F.col("split") == split)
    return t.agg(
        F.count(F.lit(1)).alias("tables"),
        F.avg((F.col("predicted") == F.col("sector")).cast("double")).alias("accuracy"),
    )
