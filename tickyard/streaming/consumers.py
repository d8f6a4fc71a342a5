"""Structured Streaming consumers of the tick topics.

The wide consumer decodes the topic with the fixed schema, keeps rows that
have a symbol, a timestamp and a non-NaN price, and appends each non-empty
micro-batch to the staging table. Writes go to a ``BatchTable`` slot keyed by
the batch id, so a batch replayed after a restart replaces its own slot
instead of being staged twice, and a failed write fails the query. Progress
lives in the checkpoint folder, which is never deleted: a restart resumes
from the recorded offsets and works through the backlog.

The slim topic goes to two sinks, each its own query with its own checkpoint:
a search index (an exactly-once file sink offline) and a table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, functions as F
from pyspark.sql.streaming import StreamingQuery

from tickyard.operators.ticks import batch_preview, decode_slim_ticks, decode_wide_ticks, is_valid_tick, \
    quarantine_rows, required_fields
from tickyard.operators.universe import with_listing
from tickyard.schemas import SLIM_COLUMNS, WIDE_COLUMNS

log = logging.getLogger(__name__)

MESSAGE_KEEP = ["msg_id", "kafka_partition", "kafka_offset", "arrived_at", "value"]


def _trigger(writer, trigger: dict[str, object] | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


class WideBatchStager:
    """``foreachBatch`` handler of the wide consumer.

    Each batch is written, optionally quarantined and previewed; the write
    itself counts the rows. A batch with a quarantine or a preview is persisted
    once, so that the topic is read once per batch; one that is only written
    is not kept. ``more`` names columns that are staged beside the wide fields.
    """

    def __init__(self, staging, quarantine=None, preview: Callable[[DataFrame], None] | None = None,
                 report: Callable[[str], None] = log.info,
                 on_written: Callable[[int], None] | None = None, more: list[str] | None = None):
        self.staging = staging
        self.quarantine = quarantine
        self.preview = preview
        self.report = report
        self.on_written = on_written
        self.more = more or []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        read_again = self.quarantine is not None or self.preview is not None
        if read_again:
            batch = batch.persist()
        try:
            valid = batch.where(is_valid_tick()).select(F.col("msg_id").alias("seq"), *WIDE_COLUMNS, *self.more)
            if self.quarantine is not None:
                self.quarantine.write(quarantine_rows(batch), batch_id)
            # Unlike isEmpty, take looks into no more partitions than it needs to find a row.
            if valid.isEmpty() if read_again else not valid.take(1):
                self.report(f"batch {batch_id}: empty, skipped")
                return
            counts = Observation()
            if self.staging.write(valid.observe(counts, F.count(F.lit(1)).alias("rows")), batch_id):
                self.report(f"batch {batch_id}: {counts.get['rows']} rows staged")
            if self.on_written is not None:
                self.on_written(batch_id)
            if self.preview is not None:
                self.preview(batch_preview(valid, 20, "seq"))
        finally:
            if read_again:
                batch.unpersist()


def show_preview(rows: DataFrame) -> None:
    """Console preview: untruncated rows, as an operator reads them."""
    rows.show(20, truncate=False)


def start_wide_consumer(source: DataFrame, stager: WideBatchStager, checkpoint: str,
                        trigger: dict[str, object] | None = None, name: str | None = None,
                        master: DataFrame | None = None) -> StreamingQuery:
    """Start the wide consumer on a stream of landed messages.

    With a symbol ``master`` each tick gets the listing columns of its exact
    symbol before it is staged, or nulls; the stager's ``more`` names them.
    Rejected messages and raw texts reach only a stager with a quarantine.
    """
    if stager.quarantine is None:
        decoded = required_fields(decode_wide_ticks(source))
    else:
        decoded = decode_wide_ticks(source, MESSAGE_KEEP)
    if master is not None:
        decoded = with_listing(decoded, master)
    writer = decoded.writeStream.outputMode("append").foreachBatch(stager) \
        .option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


class SlimTableSink:
    """``foreachBatch`` handler appending decoded slim rows to a batch table."""

    def __init__(self, table, on_written: Callable[[int], None] | None = None):
        self.table = table
        self.on_written = on_written

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch.select(*SLIM_COLUMNS), batch_id)
        if self.on_written is not None:
            self.on_written(batch_id)


def start_slim_index(source: DataFrame, path: str | None, checkpoint: str, trigger: dict[str, object] | None = None,
                     format: str = "json", options: dict[str, str] | None = None, name: str | None = None) -> StreamingQuery:
    """Append every decoded slim row to a search index, or to files at ``path``; nothing is filtered."""
    writer = decode_slim_ticks(source, []).select(*SLIM_COLUMNS).writeStream.outputMode("append").format(format) \
        .options(**(options or {})).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start(path)


def start_slim_table(source: DataFrame, sink: SlimTableSink, checkpoint: str,
                     trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Append every decoded slim row to a table; nothing is filtered."""
    writer = decode_slim_ticks(source, []).select(*SLIM_COLUMNS).writeStream.outputMode("append").foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def run_together(starts: list[Callable[[], StreamingQuery]], look_every: float = 1.0) -> None:
    """Start queries side by side and wait until all end.

    When one cannot start or fails, the others are stopped and its error is
    raised, so no sink falls behind unseen.
    """
    queries: list[StreamingQuery] = []
    try:
        for start in starts:
            queries.append(start())
        waiting = list(queries)
        while waiting:
            # Waiting on a failed query raises its error.
            waiting = [q for q in waiting if not q.awaitTermination(look_every)]
    finally:
        for query in queries:
            query.stop()
