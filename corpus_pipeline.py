"""Prepare a corpus for training: each stage works on the documents that the one before it kept.

Run it on tables with documents (doc_id, text, lang, source, n_chars) and benchmark (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.llm import decontamination, encoding, language, near_duplicates, secrets
from tickyard.session import scratch_path


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose id is not in ``gone``; null ids are compared as well."""
    gone = gone.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(F.col("_gone")), "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is known, and set ``lang`` to it."""
    found = language.identify_languages(docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text"))),
                                        "_row", declared="lang", host="source")
    found = found.where("kept").groupBy("_row.doc_id", "_row.text").agg(F.first("language").alias("_language"))
    found = found.toDF("_id", "_text", "_language")
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_text"))
    return docs.join(found, same).withColumn("lang", F.col("_language")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id; of repeated ids, one row."""
    classes = near_duplicates.near_duplicate_classes(docs, "doc_id")
    kept = _without(docs, classes.where(F.col("class") != F.col("doc_id")))
    if classes.groupBy("doc_id").count().where("doc_id is not null and count > 1").isEmpty():
        return kept
    named = kept.where("doc_id is not null").dropDuplicates(["doc_id"])
    return named.union(kept.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, decontamination.find_leaks(docs, benchmark, "doc_id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts and count the characters anew."""
    masked = secrets.mask_secrets(docs, secrets.train_secret_tagger(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, for training."""
    return encoding.encode_texts(docs, drop=("text",)).drop("decoded")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
