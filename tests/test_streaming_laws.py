"""Streaming results do not depend on arrival order or on how the stream is cut into micro-batches."""

import json

import pytest
from pyspark.sql import functions as F

from tickyard.operators.snapshot import newest_per_symbol, snapshot_documents, upsert_documents
from tickyard.operators.ticks import decode_wide_ticks, required_fields
from tickyard.schemas import TICK_TABLE_SCHEMA, WIDE_COLUMNS
from tickyard.session import scratch_path
from tickyard.sources.search_index import SearchIndex
from tickyard.sources.store import BatchTable
from tickyard.sources.tables import read_table, table_path
from tickyard.sources.topic import file_topic_source, land_in_steps
from tickyard.streaming.consumers import WideBatchStager, start_wide_consumer
from tickyard.streaming.stateful import start_snapshot_index


@pytest.fixture(scope="module")
def odd(tables_root):
    return str(tables_root / "odd")


@pytest.mark.parametrize("chunks, descending", [(1, False), (3, True), (5, False)])
def test_snapshot_stream_is_order_and_split_free(spark, odd, chunks, descending):
    staged = read_table(spark, odd, "staged_ticks")
    landing = scratch_path(spark, "staged-landing")
    order = staged.withColumn("_arrival", -F.col("seq") if descending else F.col("seq"))
    land_in_steps(order, landing, chunks, "_arrival")
    index = SearchIndex("stocks", scratch_path(spark, "index"), existing=table_path(odd, "index_documents"))
    stream = file_topic_source(spark, landing, 1, schema=TICK_TABLE_SCHEMA)
    start_snapshot_index(stream, index, scratch_path(spark, "ckpt"), {"availableNow": True}).awaitTermination()
    got = {r.doc_id: json.loads(r.document) for r in index.read(spark).collect()}
    batch = upsert_documents(read_table(spark, odd, "index_documents"),
                             snapshot_documents(newest_per_symbol(staged)))
    want = {r.doc_id: json.loads(r.document) for r in batch.collect()}
    assert got == want


@pytest.mark.parametrize("chunks", [1, 4])
def test_staging_is_split_free(spark, odd, chunks):
    messages = read_table(spark, odd, "tick_messages")
    topic = scratch_path(spark, "topic")
    land_in_steps(messages, topic, chunks)
    staging = BatchTable(scratch_path(spark, "staging"))
    start_wide_consumer(file_topic_source(spark, topic, 1), WideBatchStager(staging),
                        scratch_path(spark, "ckpt")).awaitTermination()
    got = sorted(tuple(r) for r in staging.read(spark, TICK_TABLE_SCHEMA).select(*WIDE_COLUMNS)
                 .na.fill(-1.0).collect())
    want = sorted(tuple(r) for r in required_fields(decode_wide_ticks(messages)).select(*WIDE_COLUMNS)
                  .na.fill(-1.0).collect())
    assert len(got) == len(want)
    assert [tuple(str(v) for v in r) for r in got] == [tuple(str(v) for v in r) for r in want]


def test_steps_of_several_files_stay_micro_batches(spark):
    """A step is written by several tasks, also where it has fewer rows than files, and is still one micro-batch."""
    ids = [*range(300), *[300] * 500, 301]
    rows = spark.createDataFrame([(i, b'{"symbol":"A","timestamp":1,"price":2.0}') for i in ids], "msg_id long, value binary")
    messages = rows.select(F.col("msg_id"), F.lit(0).alias("kafka_partition"), F.col("msg_id").alias("kafka_offset"),
                           F.lit(None).cast("timestamp").alias("arrived_at"), "value")
    topic, staging = scratch_path(spark, "topic"), BatchTable(scratch_path(spark, "staging"))
    land_in_steps(messages, topic, 4, files=3)
    files = spark.read.parquet(topic).groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in files) < 300
    start_wide_consumer(file_topic_source(spark, topic, 3), WideBatchStager(staging), scratch_path(spark, "ckpt")).awaitTermination()
    batches = staging.read_with_batch(spark, TICK_TABLE_SCHEMA).groupBy("batch_id").agg(
        F.min("seq").alias("low"), F.max("seq").alias("high"), F.count("*").alias("n")).orderBy("batch_id").collect()
    assert sum(r.n for r in batches) == len(ids)
    assert len(batches) == 3
    assert all(a.high < b.low for a, b in zip(batches[:-1], batches[1:], strict=True))


@pytest.fixture
def small_reads(spark):
    """Read tasks of a megabyte, as if tables were large."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1m")
    yield
    spark.conf.set(key, before)
