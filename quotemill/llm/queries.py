"""The corpus operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables
``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import decontaminate, language, licenses, main_text, neighbours, packing, paragraphs, pieces, simhash, toxicity, urls
from quotemill.llm.common import read_table, remainder


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fitted on three quarters of the labels; the rest stays unseen for checks."""
    labels = read_table(spark, data_dir, "labels").where(remainder("doc_id", 4) != 2)
    return toxicity.fit_toxicity(labels, read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    score = toxicity.toxicity(toxicity_model(spark, data_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), score.alias("score"))
    return docs.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that an earlier document holds as well, with the place to cut."""
    return paragraphs.repeated_passages(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return licenses.licence_notices(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and by which site rule."""
    return urls.url_verdicts(read_table(spark, data_dir, "pages"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings with equal labels."""
    return neighbours.vector_groups(read_table(spark, data_dir, "embeddings"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them again."""
    return pieces.encode_documents(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by fingerprint."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or with few edits."""
    return decontaminate.benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs, held_out = read_table(spark, data_dir, "documents"), remainder("doc_id", 5) == 0
    model = language.fit_language(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences."""
    pieces_of = packing.pack_documents(read_table(spark, data_dir, "documents"))
    length = (F.octet_length("ids") / packing.TOKEN_BYTES).cast("long").alias("length")
    return pieces_of.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
