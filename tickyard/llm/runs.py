"""The corpus operators applied to landed tables: one function of (spark, tables folder) for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.llm import (
    decontamination,
    encoding,
    language,
    licenses,
    likelihood,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    secrets,
    token_counts,
    whitening,
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the quality classifier's verdict for each document."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    labels = _read(spark, folder, "labels").groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = labels.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.TRAINING_ROWS)
    labelled = documents.join(F.broadcast(chosen), "doc_id").withColumnRenamed("doc_id", "id")
    return quality.rate_quality(documents, quality.train_quality(labelled), drop=("text",))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; its source takes the place of a host and ``lang`` is what it declares."""
    documents = _read(spark, folder, "documents")
    return language.identify_languages(documents, "doc_id", declared="lang", host="source")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, from its text, markup and address."""
    html = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    pages = _read(spark, folder, "pages").select(
        "page_id", html.alias("text"),
        F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]{2})", 1), F.lit("")).alias("declared"),
        F.try_parse_url("url", F.lit("HOST")).alias("host"))
    return language.identify_languages(pages, "page_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's token ids and of the text that they decode to."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return encoding.encode_texts(documents, digests=True, drop=("text",))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_classes(documents, "doc_id").withColumnRenamed("class", "class_id")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return decontamination.find_leaks(documents, _read(spark, folder, "benchmark"), "doc_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of each document, with its source as the directory that it lies in."""
    documents = _read(spark, folder, "documents").select("doc_id", "text", F.concat_ws("/", "source", "doc_id").alias("path"))
    return licenses.scan_licenses(documents, "doc_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the secrets in each document."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return secrets.find_secrets(documents, secrets.train_secret_tagger(documents), digests=True, drop=("text",))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the personal data in each document."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    model = personal_data.train_personal_data_tagger(documents)
    return personal_data.find_personal_data(documents, model, digests=True, drop=("text",))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and the digest of those that stay."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(documents, "doc_id", digests=True)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of each document; one in ten is held out of training."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return likelihood.score_texts(documents, "doc_id", held_out)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The largest principal components of the embeddings, whitened, for each of them."""
    return whitening.whiten(_read(spark, folder, "embeddings").select("vec_id", "embedding"), "vec_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long."""
    return token_counts.count_tokens(_read(spark, folder, "documents").select("doc_id", "text"), drop=("text",))
