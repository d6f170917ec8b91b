"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before it kept;
``data_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``.  All stages but
the last return the columns of ``documents``.  Rows with equal ids count as one document
and stay or go together; rows without an id are never taken for copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import decontaminate, paragraphs, pieces, simhash, toxicity
from quotemill.llm.common import read_table
from quotemill.llm.queries import toxicity_model
from quotemill.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return docs.where(toxicity.toxicity(toxicity_model(spark, data_dir)) < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    copies = simhash.simhash_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those with nothing else left go."""
    cut = paragraphs.without_passages(docs.withColumn("_had_text", F.trim("text") != ""), paragraphs.repeated_passages(docs))
    left = cut.where(~F.coalesce(F.col("_had_text") & (F.col("text") == ""), F.lit(False)))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    # Documents without an id are told apart by their text.
    own = F.coalesce(F.concat(F.lit("id "), F.col("doc_id").cast("string")), F.concat(F.lit("text "), F.sha2(F.coalesce("text", F.lit("")), 256)))
    keyed = docs.withColumn("_document", own)
    found = decontaminate.benchmark_passages(keyed, read_table(spark, data_dir, "benchmark"), id_col="_document")
    return keyed.join(found.select("_document").distinct(), "_document", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is a Parquet table in the cluster's shared folder."""
    docs, root = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
