"""Batch reads of the landed tables.

Each table is one Parquet dataset under a root folder. Reads never infer a
schema beyond Parquet's own, and column pruning and filters reach the scan
because every job selects and filters declaratively after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "listing_responses", "symbol_universe", "api_responses", "tick_messages",
    "slim_messages", "staged_ticks", "serving_ticks", "index_documents",
    "exchange_volumes",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_stream_path(root: str, name: str) -> str:
    """The table's path for a stream: as a pattern, which Spark takes for a single file as well as for a folder."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))
