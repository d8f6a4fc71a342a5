"""Stateful streaming jobs: live snapshots, bars and first-arrival deduplication.

Snapshots keep one state row per symbol with no watermark, so a symbol that
stops ticking keeps its row, and a late tick can never replace a newer one
because the state holds the maximum of (time, id) per symbol. Each trigger
writes only the documents, quotes or bars that changed, under its batch id, so
that a replayed batch replaces itself.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from tickyard.functions.json_codec import is_special
from tickyard.operators.snapshot import snapshot_documents
from tickyard.operators.ticks import decode_wide_ticks, required_fields
from tickyard.schemas import TICK_TABLE_COLUMNS, WIDE_COLUMNS
from tickyard.sources.search_index import SearchIndex
from tickyard.sources.store import ChangeLogTable
from tickyard.streaming.consumers import _trigger

log = logging.getLogger(__name__)


def _latest_state(stream: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    carried = [c for c in columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_order_{c}") for c in order], *[F.col(c) for c in carried])
    state = stream.groupBy(*keys).agg(F.max(packed).alias("_winner"))
    return state.select(*[F.col(c) if c in keys else F.col("_winner." + c).alias(c) for c in columns])


def start_latest_quotes(source: DataFrame, snapshot: ChangeLogTable, checkpoint: str,
                        trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Keep the latest valid quote per exact symbol current from a wide message stream.

    Each trigger writes the symbols whose state changed to the change log.
    """
    decoded = decode_wide_ticks(source, ["msg_id"])
    valid = required_fields(decoded).where(F.col("price") != F.lit(0.0))
    columns = ["symbol", "msg_id"] + [c for c in WIDE_COLUMNS if c != "symbol"]
    state = _latest_state(valid, ["symbol"], ["timestamp", "msg_id"], columns)
    writer = state.writeStream.outputMode("update").foreachBatch(snapshot.write) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_snapshot_index(staged_stream: DataFrame, index: SearchIndex, checkpoint: str,
                         trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Keep the latest-tick-per-symbol search index current from a staged tick stream.

    Each trigger writes the documents of symbols whose newest tick changed;
    documents of symbols that never tick stay as they are.
    """
    state = _latest_state(staged_stream, ["symbol"], ["timestamp", "seq"], TICK_TABLE_COLUMNS)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        written = index.write(snapshot_documents(changed), batch_id)
        log.info("batch %d: %d documents written", batch_id, written)

    writer = state.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger or {"processingTime": "30 seconds"}).start()


def _bar_aggregates() -> list:
    key = F.struct(F.col("timestamp"), F.col("msg_id"), F.col("price"))
    return [F.min(key).alias("_first"), F.max(key).alias("_last"), F.max("price").alias("high"),
            F.min("price").alias("low"), F.count(F.lit(1)).alias("ticks")]


def _bar_columns(window_start) -> list:
    return ["symbol", window_start.alias("window_start"), F.col("_first.price").alias("open"), "high", "low",
            F.col("_last.price").alias("close"), "ticks"]


def start_tick_bars(source: DataFrame, bars: ChangeLogTable, checkpoint: str, width_ms: int = 300_000,
                    trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Five-minute event-time bars per symbol, updated as late ticks arrive (no tick dropped).

    There is no watermark, so a tick counts however late it lands. A re-landed
    copy repeats its id: each bar keeps its ids, and prices do not change with repeats.
    """
    ticks = required_fields(decode_wide_ticks(source, ["msg_id"])).where(~is_special(F.col("price")))
    start_ms = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(width_ms))
    grouped = ticks.groupBy("symbol", F.timestamp_millis(start_ms).alias("_ws")).agg(
        *_bar_aggregates()[:-1], F.size(F.collect_set("msg_id")).cast("long").alias("ticks"))
    rows = grouped.select(*_bar_columns(F.col("_ws")))
    writer = rows.writeStream.outputMode("update").foreachBatch(bars.write) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_watermarked_bars(source: DataFrame, path: str, checkpoint: str, width: str = "5 minutes",
                           lateness: str = "10 minutes", trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Five-minute bars emitted once per closed window; ticks later than the watermark are dropped."""
    decoded = decode_wide_ticks(source, ["msg_id"])
    valid = required_fields(decoded).where(~is_special(F.col("price")))
    # A re-landed copy repeats its event time, so landing ids are deduplicated within the same watermark.
    timed = valid.withColumn("event_time", F.timestamp_millis(F.col("timestamp"))) \
        .withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["msg_id"])
    grouped = timed.groupBy("symbol", F.window("event_time", width).alias("w")).agg(*_bar_aggregates())
    rows = grouped.select(*_bar_columns(F.col("w.start")), F.col("w.end").alias("window_end"))
    writer = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(path)


DEDUP_COLUMNS = ["msg_id"] + WIDE_COLUMNS


def start_streaming_dedup(source: DataFrame, staging: ChangeLogTable, checkpoint: str,
                          trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Stage one row for every (symbol, timestamp) of a wide message stream: that with the lowest landing id.

    The state holds each pair's row so far, so one with a lower id that lands
    in a later micro-batch still takes its place. ``staging`` is keyed by both.
    """
    decoded = required_fields(decode_wide_ticks(source, ["msg_id"]))
    carried = [c for c in DEDUP_COLUMNS if c not in staging.keys]
    first = decoded.groupBy(*staging.keys).agg(F.min(F.struct(*carried)).alias("_first"))
    rows = first.select(*[F.col(c) if c in staging.keys else F.col("_first." + c).alias(c) for c in DEDUP_COLUMNS])
    writer = rows.writeStream.outputMode("update").foreachBatch(staging.write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
