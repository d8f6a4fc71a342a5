"""Physical plan shape: single JSON parse, pruned scans, pushed filters, size-checked broadcast."""

import re

from pyspark.sql import DataFrame

from tickyard.operators.ticks import decode_wide_ticks, required_fields
from tickyard.plans import runs
from tickyard.sources.tables import read_table
from tickyard.streaming.consumers import MESSAGE_KEEP


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_decoder_parses_each_message_once(spark, tables_root):
    text = plan(runs.latest_valid_quotes(spark, str(tables_root / "sf0.01")))
    assert text.count("from_json(") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_wide_decoder_is_short_enough_to_be_compiled(spark, tables_root):
    """Java only interprets methods of more than 8,000 bytes."""
    messages = read_table(spark, str(tables_root / "sf0.01"), "tick_messages")
    for decoded in (required_fields(decode_wide_ticks(messages)), decode_wide_ticks(messages, MESSAGE_KEEP)):
        code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(decoded._jdf.queryExecution().executedPlan())
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
        assert sizes and max(sizes) <= 8000


def test_daily_bars_scan_is_pruned(spark, tables_root):
    text = plan(runs.daily_bars(spark, str(tables_root / "sf0.01")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    for unused in ("logo", "weburl", "name", "peRatio"):
        assert unused not in scan.split("ReadSchema")[1]


def test_snapshot_as_of_pushes_the_time_filter(spark, tables_root):
    text = plan(runs.snapshot_as_of(spark, str(tables_root / "sf0.01")))
    assert "PushedFilters: [IsNotNull(timestamp), LessThanOrEqual(timestamp,1760000000000)]" in text


def test_master_enrichment_is_broadcast(spark, tables_root):
    text = plan(runs.enrich_ticks_with_master(spark, str(tables_root / "sf0.01")))
    assert "BroadcastHashJoin" in text


def test_latest_per_symbol_aggregates_before_the_shuffle(spark, tables_root):
    text = plan(runs.latest_valid_quotes(spark, str(tables_root / "sf0.01")))
    assert "partial_max" in text
