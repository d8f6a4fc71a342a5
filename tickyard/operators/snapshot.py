"""Latest-per-symbol snapshots, search documents, upserts and promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from tickyard.functions.json_codec import decoded_columns, is_special, json_documents_equal, parse_object, sparse_object
from tickyard.operators.latest import latest_rows, newest_first_key
from tickyard.operators.ordering import small_ranked, with_global_position
from tickyard.schemas import TICK_TABLE_COLUMNS, WIDE_COLUMNS, WIDE_DOUBLES, WIDE_FIELDS, WIDE_SCHEMA

# Documents are compared as parsed JSON: every number as a double, text as text.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField(n, T.DoubleType() if isinstance(t, (T.DoubleType, T.LongType)) else t)
    for n, t in WIDE_FIELDS
])


def newest_per_symbol(ticks: DataFrame) -> DataFrame:
    """The export snapshot: per exact symbol the newest row of a tick table.

    Rows without a symbol are ignored. A null timestamp counts as newest;
    ties go to the higher seq.
    """
    rows = ticks.where(F.col("symbol").isNotNull())
    return latest_rows(rows, ["symbol"], newest_first_key(), TICK_TABLE_COLUMNS)


def latest_by_time(ticks: DataFrame) -> DataFrame:
    """Per exact symbol the row with the highest timestamp, then seq (timestamps present)."""
    return latest_rows(ticks, ["symbol"], [F.col("timestamp"), F.col("seq")], TICK_TABLE_COLUMNS)


def snapshot_documents(snapshot: DataFrame) -> DataFrame:
    """One sparse search document per snapshot row, id = symbol."""
    return snapshot.select(F.col("symbol").alias("doc_id"),
                           sparse_object(WIDE_COLUMNS, WIDE_DOUBLES).alias("document"))


def upsert_documents(existing: DataFrame, documents: DataFrame) -> DataFrame:
    """Replace whole documents by id; ids absent from ``documents`` stay unchanged."""
    kept = existing.join(documents.select("doc_id"), "doc_id", "left_anti")
    return kept.unionByName(documents.select("doc_id", "document"))


def index_change_set(existing: DataFrame, documents: DataFrame) -> DataFrame:
    """Classify each new document against the index as new, changed or unchanged."""
    old = existing.select("doc_id", F.col("document").alias("_old"))
    joined = documents.join(old, "doc_id", "left")
    change = (F.when(F.col("_old").isNull(), F.lit("new"))
              .when(json_documents_equal(F.col("document"), F.col("_old"), DOCUMENT_SCHEMA), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return joined.select("doc_id", "document", change.alias("change"))


def cleaned_documents(documents: DataFrame, master: DataFrame) -> DataFrame:
    """Decide for each stored document (doc_id, document) how it gets to the current form.

    ``action`` is the first that applies: ``delete`` when no master symbol
    equals its id, ``reject`` when it is not one JSON object, ``rewrite`` when
    its new form differs, else ``keep``. The new form, in ``document`` for the
    last two, has the wide fields that hold a finite value; a legacy
    ``sector`` stands in for a missing industry. ``old`` is the stored text.
    """
    listed = master.select(F.col("symbol").alias("doc_id"), F.lit(True).alias("_listed")).distinct()
    schema = T.StructType([*WIDE_SCHEMA.fields, T.StructField("sector", T.StringType())])
    parsed = documents.join(listed, "doc_id", "left").select(
        "doc_id", "_listed", F.col("document").alias("old"), parse_object(F.col("document"), schema).alias("_d"))
    read = parsed.select("doc_id", "_listed", "old", F.col("_d").isNull().alias("_broken"),
                         *decoded_columns(F.col("old"), "_d.", schema))
    read = read.withColumn("finnhubIndustry", F.coalesce("finnhubIndustry", "sector"))
    new = read.select("doc_id", "_listed", "old", "_broken", sparse_object(WIDE_COLUMNS, WIDE_DOUBLES).alias("_new"))
    action = (F.when(F.col("_listed").isNull(), "delete").when(F.col("_broken"), "reject")
              .when(json_documents_equal(F.col("_new"), F.col("old"), DOCUMENT_SCHEMA), "keep").otherwise("rewrite"))
    return new.withColumn("action", action).select(
        "doc_id", "action", F.when(F.col("action").isin("rewrite", "keep"), F.col("_new")).alias("document"), "old")


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """One row per exact (symbol, timestamp): the copy with the highest seq."""
    return latest_rows(ticks, ["symbol", "timestamp"], [F.col("seq")], TICK_TABLE_COLUMNS)


def promotion_rows(serving: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged rows a promotion adds: pairs serving lacks, highest staged seq per pair."""
    best = dedup_ticks(staged)
    served = serving.select("symbol", "timestamp")
    return best.join(served, ["symbol", "timestamp"], "left_anti").select(*TICK_TABLE_COLUMNS)


def promote_staging(serving: DataFrame, staged: DataFrame) -> DataFrame:
    """The serving table after promotion: every serving row kept, new pairs added."""
    return serving.select(*TICK_TABLE_COLUMNS).unionByName(promotion_rows(serving, staged))


def snapshot_as_of(staged: DataFrame, as_of_ms: int) -> DataFrame:
    """Per exact symbol the newest row stamped at or before ``as_of_ms``."""
    rows = staged.where(F.col("timestamp") <= F.lit(int(as_of_ms)))
    columns = ["symbol", "seq"] + [c for c in WIDE_COLUMNS if c != "symbol"]
    return latest_rows(rows, ["symbol"], [F.col("timestamp"), F.col("seq")], columns)


def latest_n_symbols(serving: DataFrame, n: int = 1000) -> DataFrame:
    """The export snapshot cut to the ``n`` most recently updated symbols, ranked."""
    order = [F.col("timestamp").isNull().desc(), F.col("timestamp").desc(), F.col("symbol").asc()]
    top = newest_per_symbol(serving).orderBy(*order).limit(int(n))
    ranked = small_ranked(top, order, "rank")
    return ranked.select("symbol", "rank", "seq", *[c for c in WIDE_COLUMNS if c != "symbol"])


def newest_first(serving: DataFrame) -> DataFrame:
    """Serving rows with a symbol in export order, with an explicit position."""
    rows = serving.where(F.col("symbol").isNotNull())
    order = [F.col("timestamp").isNull().desc(), F.col("timestamp").desc(), F.col("seq").desc()]
    return with_global_position(rows, order).select("position", *TICK_TABLE_COLUMNS)


def _finite(c: str):
    return F.col(c).isNotNull() & ~is_special(F.col(c))


def industry_summary(staged: DataFrame) -> DataFrame:
    """Per industry of the latest snapshot: symbols, total market cap, median positive P/E."""
    snap = latest_by_time(staged)
    return snap.groupBy("finnhubIndustry").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum(F.when(_finite("marketCapitalization"), F.col("marketCapitalization"))).alias("market_cap"),
        F.median(F.when(_finite("peRatio") & (F.col("peRatio") > 0), F.col("peRatio"))).alias("median_pe"),
    )


def top_market_cap_by_industry(staged: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest companies by market capitalisation within each industry."""
    snap = latest_by_time(staged).where(
        F.col("finnhubIndustry").isNotNull() & F.col("marketCapitalization").isNotNull()
        & ~F.isnan(F.col("marketCapitalization")))
    w = Window.partitionBy("finnhubIndustry").orderBy(F.col("marketCapitalization").desc(), F.col("symbol").asc())
    ranked = snap.withColumn("position", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("position") <= F.lit(k)) \
        .select("finnhubIndustry", "position", "symbol", "name", "marketCapitalization")
