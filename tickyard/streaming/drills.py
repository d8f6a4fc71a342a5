"""Recovery drills: stop consumers mid-stream and resume them on their checkpoints.

A drill lands part of a topic and runs the consumer until a chosen micro-batch
has been written but not yet committed (the handler raises right after the
write, as a crash at that point would), or until one has been committed. The
rest of the topic lands while the consumer is down; then it is restarted on the
same checkpoint and finishes. The result must equal one uninterrupted run.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class StopAfterWrite(RuntimeError):
    """Raised by a drill right after a batch write, before its commit."""


def crash_after(batch_to_fail: int) -> Callable[[int], None]:
    """A write hook that fails the query right after ``batch_to_fail`` is written, once."""
    state = {"done": False}

    def hook(batch_id: int) -> None:
        if not state["done"] and batch_id == batch_to_fail:
            state["done"] = True
            raise StopAfterWrite(f"drill: stopped after writing batch {batch_id}")
    return hook


def run_until_stopped(start: Callable[[], StreamingQuery]) -> bool:
    """Run a query to completion or to a drill stop; True when it was stopped."""
    query = start()
    try:
        query.awaitTermination()
        return False
    except Exception as err:  # the query surfaces the handler's exception
        if "drill: stopped" in str(err):
            return True
        raise


class BatchWatch(StreamingQueryListener):
    """Tells when the query named ``name`` has committed micro-batch ``batch_id``."""

    def __init__(self, name: str, batch_id: int) -> None:
        self.name, self.batch_id, self.reached = name, batch_id, threading.Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.name and event.progress.batchId >= self.batch_id:
            self.reached.set()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def stop_after_batch(spark: SparkSession, start: Callable[[str], StreamingQuery], batch_id: int = 0) -> None:
    """Run a query, which ``start`` starts under a given name, and stop it once a micro-batch is committed.

    It suits sinks without a handler that could fail. With a trigger that
    waits long between batches, no further one has begun by then.
    """
    name = f"drill-{uuid.uuid4().hex[:8]}"
    watch = BatchWatch(name, batch_id)
    spark.streams.addListener(watch)
    try:
        query = start(name)
        while not watch.reached.wait(0.2):
            if query.awaitTermination(0.1):  # raises when it failed
                return
        query.stop()
    finally:
        spark.streams.removeListener(watch)
