"""Consumers that run side by side, resume where they stopped, and end with an error when one fails."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickyard.operators.ticks import decode_wide_ticks, required_fields
from tickyard.operators.universe import symbol_master, with_listing
from tickyard.schemas import LISTING_COLUMNS, MESSAGE_SCHEMA, SLIM_SCHEMA, WIDE_COLUMNS, WIDE_SCHEMA
from tickyard.session import scratch_path
from tickyard.sources.store import BatchTable, ChangeLogTable
from tickyard.sources.tables import read_table
from tickyard.sources.topic import file_topic_source, land_in_steps, land_messages
from tickyard.streaming import drills, live
from tickyard.streaming.consumers import WideBatchStager, run_together, start_slim_index, start_wide_consumer
from tickyard.streaming.stateful import start_streaming_dedup, start_watermarked_bars

ARRIVED = dt.datetime(2025, 1, 6)


def messages(spark, values, first=0):
    rows = [(first + i, 0, first + i, ARRIVED, v if isinstance(v, bytes) else json.dumps(v).encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def tick(symbol, timestamp, price=1.0):
    return {"symbol": symbol, "timestamp": timestamp, "price": price}


@pytest.fixture
def places(spark):
    names = {n: scratch_path(spark, n) for n in live.PLACES}
    land_messages(messages(spark, [tick("A", 1), tick("", 5), tick("A", 3), b"junk", tick(None, 9)]), names["wide"])
    land_messages(messages(spark, [{**tick("A", 1), "volume": 5}, b"junk", tick("b", 7)]), names["slim"])
    return names


def arguments(places, folder):
    formats = {"slim_index": "json"}
    return [x for n, p in places.items() for x in (f"--{n.replace('_', '-')}", f"{formats.get(n, 'parquet')}:{p}")] + [
        "--checkpoints", folder, "--set", "wide.maxBytesPerTrigger=1"]


def report(spark, places):
    consumers = live.LiveConsumers(**{n: live.Place("json" if n == "slim_index" else "parquet", p) for n, p in places.items()},
                                   checkpoints="")
    return {tuple(r) for r in consumers.report(spark).collect()}


def test_command_drains_and_resumes(spark, places):
    folder = scratch_path(spark, "ckpt")
    for _ in range(2):  # a second start finds nothing new
        live.main(arguments(places, folder))
        assert report(spark, places) == {("staging", 3, 2, 5), ("slim_index", 3, 2, 7), ("slim_table", 3, 2, 7)}
    land_messages(messages(spark, [tick("C", 11)], 50), places["wide"])
    live.main(arguments(places, folder))
    assert report(spark, places) == {("staging", 4, 3, 11), ("slim_index", 3, 2, 7), ("slim_table", 3, 2, 7)}


def test_empty_topics_leave_empty_sinks(spark):
    places = {n: scratch_path(spark, n) for n in live.PLACES}
    for topic in ("wide", "slim"):
        land_messages(messages(spark, []), places[topic])
    live.main(arguments(places, scratch_path(spark, "ckpt")))
    assert report(spark, places) == {(s, 0, 0, None) for s in ("staging", "slim_index", "slim_table")}


def test_one_failure_stops_all(spark, places):
    class FailingTable:
        def write(self, batch, batch_id):
            raise OSError("the disk is full")

    started = []

    def healthy():  # would wait for an hour
        started.append(start_slim_index(file_topic_source(spark, places["slim"]), places["slim_index"],
                                        scratch_path(spark, "ckpt"), {"processingTime": "1 hour"}))
        return started[0]

    with pytest.raises(Exception, match="the disk is full"):
        run_together([healthy, lambda: start_wide_consumer(
            file_topic_source(spark, places["wide"]), WideBatchStager(FailingTable()), scratch_path(spark, "ckpt"))])
    assert not started[0].isActive


def test_stopped_between_batches(spark):
    topic, index, checkpoint = (scratch_path(spark, n) for n in ("topic", "index", "ckpt"))
    land_in_steps(messages(spark, [tick("A", i) for i in range(30)]), topic, 3)

    def start(name=None, trigger=None):
        return start_slim_index(file_topic_source(spark, topic, 1), index, checkpoint, trigger, name=name)

    drills.stop_after_batch(spark, lambda name: start(name, {"processingTime": "1 hour"}))
    assert 0 < spark.read.schema(SLIM_SCHEMA).json(index).count() < 30
    run_together([start])
    assert sorted(r.timestamp for r in spark.read.schema(SLIM_SCHEMA).json(index).collect()) == list(range(30))


@pytest.mark.parametrize("steps", [1, 3])
def test_enriched_stream_equals_batch(spark, tables_root, steps):
    odd = str(tables_root / "odd")
    landed, master = read_table(spark, odd, "tick_messages"), symbol_master(read_table(spark, odd, "listing_responses"))
    topic, staging, more = scratch_path(spark, "topic"), BatchTable(scratch_path(spark, "staging")), LISTING_COLUMNS[1:]
    land_in_steps(landed, topic, steps)
    start_wide_consumer(file_topic_source(spark, topic, 1), WideBatchStager(staging, more=more),
                        scratch_path(spark, "ckpt"), master=master).awaitTermination()
    wanted = with_listing(required_fields(decode_wide_ticks(landed)), master).select(*WIDE_COLUMNS, *more)
    found = staging.read(spark, wanted.schema)
    assert found.count() == wanted.count() > 0
    assert found.where(F.col("mic").isNotNull()).count() > 0
    text = [F.to_json(F.struct(*wanted.columns)).alias("row")]
    assert sorted(found.select(*text).collect()) == sorted(wanted.select(*text).collect())


def test_listings_are_read_once_for_all_batches_of_a_stream(spark):
    listed = [{"symbol": "A", "mic": "X1"}, {"symbol": "A", "mic": "X2"}, {"symbol": None, "mic": "X3"}, 7, {"symbol": "", "mic": "X4"}]
    responses = spark.createDataFrame([(1, "US", 200, json.dumps(listed)), (2, "L", 200, None), (3, "T", 500, "[]")],
                                      "exch_ord int, exchange string, status int, body string")
    topic, staging, more = scratch_path(spark, "topic"), BatchTable(scratch_path(spark, "staging")), LISTING_COLUMNS[1:]
    for ticks in ([tick("A", 1), tick("A", 1), tick("a", 2)], [tick(None, 3), tick("", 4), tick("A", 5)]):
        land_messages(messages(spark, ticks).coalesce(1), topic)
    source = file_topic_source(spark, topic, 1)
    joined = with_listing(decode_wide_ticks(source), symbol_master(responses))
    assert "posexplode" not in joined._jdf.queryExecution().analyzed().toString()
    start_wide_consumer(source, WideBatchStager(staging, more=more), scratch_path(spark, "ckpt"),
                        master=symbol_master(responses)).awaitTermination()
    schema = StructType([*WIDE_SCHEMA.fields, *(StructField(c, StringType()) for c in more)])
    found = staging.read_with_batch(spark, schema).select("batch_id", "symbol", "timestamp", F.coalesce("mic", F.lit("none"))).collect()
    assert sorted(map(tuple, found)) == [(0, "A", 1, "X1"), (0, "A", 1, "X1"), (0, "a", 2, "none"), (1, "", 4, "X4"), (1, "A", 5, "X1")]


def test_late_tick_is_dropped_after_its_window_closed(spark):
    topic, bars = scratch_path(spark, "topic"), scratch_path(spark, "bars")
    start, minute = 1_736_150_400_000, 60_000
    for n, at in enumerate(([0, 1], [60], [2, 61], [130])):  # minute 2 arrives an hour late
        land_messages(messages(spark, [tick("A", start + m * minute, 5.0 + m) for m in at], 10 * n), topic)
    start_watermarked_bars(file_topic_source(spark, topic, 1), bars, scratch_path(spark, "ckpt")).awaitTermination()
    found = {r.open: (r.close, r.ticks) for r in spark.read.parquet(bars).collect()}
    assert found == {5.0: (6.0, 2), 65.0: (66.0, 2)}


def test_lower_id_that_lands_later_is_kept(spark):
    topic = scratch_path(spark, "topic")
    staging = ChangeLogTable(scratch_path(spark, "staging"), ["symbol", "timestamp"])
    for first, price in ((20, 2.0), (10, 1.0), (30, 3.0)):
        land_messages(messages(spark, [tick("A", 1, price)], first), topic)
    start_streaming_dedup(file_topic_source(spark, topic, 1), staging, scratch_path(spark, "ckpt")).awaitTermination()
    assert [r.price for r in staging.read(spark, WIDE_SCHEMA).collect()] == [1.0]
