"""Serving jobs: promote staging into serving, export and clean the search index,
audit promotion, and keep the tick history partitioned by trade day.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T

from tickyard.functions.timeparts import utc_day
from tickyard.operators.snapshot import cleaned_documents, newest_per_symbol, promotion_rows, snapshot_documents
from tickyard.schemas import TICK_TABLE_COLUMNS, TICK_TABLE_SCHEMA
from tickyard.session import materialize
from tickyard.sources.jdbc import symbol_rows
from tickyard.sources.search_index import SearchIndex

log = logging.getLogger(__name__)


def _write_by(period: Column, name: str, ticks: DataFrame, path: str, mode: str) -> None:
    """Write ticks into one folder for each ``period``; large ones are split, small ones share a task."""
    dated = ticks.withColumn(name, period).hint("rebalance", name)
    dated.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(name).parquet(path)


def _month() -> Column:
    return F.trunc(utc_day(F.col("timestamp")), "month")


def _read_serving(spark: SparkSession, path: str) -> DataFrame:
    # The schema is given, as a table without rows has no file to take it from.
    return spark.read.schema(T.StructType([*TICK_TABLE_SCHEMA.fields, T.StructField("month", T.DateType())])).parquet(path)


def load_serving(ticks: DataFrame, path: str) -> None:
    """Lay out a serving table by UTC month, for ``promote`` to add to."""
    _write_by(_month(), "month", ticks.select(*TICK_TABLE_COLUMNS), path, "errorifexists")


def promote(path: str, staged: DataFrame, report: Callable[[str], None] = log.info) -> DataFrame:
    """Append to the serving table at ``path`` the staged (symbol, timestamp) pairs that it lacks.

    Only the months and times that staging touches are read, and no row is
    rewritten. A promotion that failed or runs again adds what is missing.
    """
    spark, time = staged.sparkSession, F.col("timestamp")
    touched = staged.groupBy(_month().alias("month")).agg(F.min(time).alias("low"), F.max(time).alias("high")) \
        .where("month is not null").collect()  # bounded by the calendar
    served = _read_serving(spark, path).where(
        F.col("month").isin([r.month for r in touched])
        & time.between(min((r.low for r in touched), default=0), max((r.high for r in touched), default=0)))
    counts = Observation()
    new = promotion_rows(served, staged).observe(counts, F.count(F.lit(1)).alias("rows"))
    _write_by(_month(), "month", new, path, "append")
    report(f"{counts.get['rows']} ticks promoted")
    return _read_serving(spark, path).select(*TICK_TABLE_COLUMNS)


def export_snapshot(serving: DataFrame, index: SearchIndex, batch_id: int = 0,
                    report: Callable[[str], None] = log.info) -> None:
    """Write the newest tick per symbol of ``serving`` into the index as sparse documents.

    Documents are replaced whole by id = symbol; ids missing from the
    snapshot stay.
    """
    documents = snapshot_documents(newest_per_symbol(symbol_rows(serving)))
    report(f"{index.write(documents, batch_id)} documents written")


def clean_index(index: SearchIndex, documents: DataFrame, master: DataFrame, quarantine: str, batch_id: int = 0) -> DataFrame:
    """Bring the index's ``documents`` to the current form and remove those of symbols no longer listed.

    Returns what was decided for each document (see ``cleaned_documents``).
    Documents that cannot be read leave the index for the ``quarantine``
    folder, with their text.
    """
    decided = materialize(cleaned_documents(documents, master))
    decided.where(F.col("action") == "reject").select("doc_id", F.col("old").alias("document")) \
        .write.mode("overwrite").parquet(f"{quarantine}/batch_id={int(batch_id)}")
    index.write(decided.where(F.col("action") != "keep"), batch_id)
    return decided.select("doc_id", "action", "document")


def promotion_audit(staged: DataFrame, serving: DataFrame) -> DataFrame:
    """Per UTC day: staged pairs, those already served, those a promotion adds, serving rows."""
    pairs = staged.select("symbol", "timestamp").distinct()
    served_pairs = serving.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()) \
        .select("symbol", "timestamp").distinct().withColumn("_served", F.lit(1))
    marked = pairs.join(served_pairs, ["symbol", "timestamp"], "left")
    per_day = marked.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("staged_pairs"), F.count("_served").alias("served"))
    serving_days = serving.where(F.col("timestamp").isNotNull()) \
        .groupBy(utc_day(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("serving_rows"))
    out = per_day.join(serving_days, "day", "full")
    zero = F.lit(0).cast("long")
    staged_pairs = F.coalesce("staged_pairs", zero)
    served = F.coalesce("served", zero)
    return out.select("day", staged_pairs.alias("staged_pairs"), served.alias("served"),
                      (staged_pairs - served).alias("to_add"), F.coalesce("serving_rows", zero).alias("serving_rows"))


def write_history_by_day(staged: DataFrame, path: str) -> DataFrame:
    """Write the tick history partitioned by UTC trade day; rerun days replace only those days."""
    _write_by(utc_day(F.col("timestamp")), "day", staged, path, "overwrite")
    return staged.sparkSession.read.parquet(path)
