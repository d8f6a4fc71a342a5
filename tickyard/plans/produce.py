"""Producer job: API responses to published wide tick messages.

Assembles each poll's four responses into one tick, applies the producer's
price gate, reports the skipped polls, and publishes the kept ticks as UTF-8
JSON messages with all 20 keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from tickyard.operators.responses import assemble_ticks, gated_ticks
from tickyard.operators.ticks import encode_ticks, skipped_by_price_gate
from tickyard.schemas import TICK_TABLE_COLUMNS
from tickyard.sources.topic import land_messages


def landing_publisher(path: str) -> Callable[[DataFrame], None]:
    """Publish ``(seq, value)`` messages to a landing folder; the poll seq is the landing id."""
    def publish(messages: DataFrame) -> None:
        landed = messages.select(
            F.col("seq").alias("msg_id"), F.lit(0).alias("kafka_partition"), F.col("seq").alias("kafka_offset"),
            F.timestamp_millis(F.col("timestamp")).alias("arrived_at"), "value")
        land_messages(landed, path)
    return publish


def skipped_poll_writer(path: str) -> Callable[[DataFrame], None]:
    """Report skipped polls (seq, symbol, timestamp) into a Parquet folder."""
    def report(skipped: DataFrame) -> None:
        skipped.write.mode("overwrite").parquet(path)
    return report


def produce_ticks(responses: DataFrame, publish: Callable[[DataFrame], None] | None = None,
                  report_skipped: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Assemble, gate, report and publish; returns the kept ticks (seq + 20 fields)."""
    assembled = assemble_ticks(responses)
    kept = gated_ticks(assembled).select(*TICK_TABLE_COLUMNS)
    if report_skipped is not None:
        report_skipped(skipped_by_price_gate(assembled).select("seq", "symbol", "timestamp"))
    if publish is not None:
        publish(encode_ticks(kept, keep=["seq", "timestamp"]))
    return kept
