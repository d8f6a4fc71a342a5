"""All live consumers of the tick topics, started by one command.

    python -m tickyard.streaming.live --checkpoints s3://ticks/checkpoints \\
        --wide kafka:realtime-stock-data --slim kafka:slim-stock-data \\
        --set wide.kafka.bootstrap.servers=broker:9092 --set slim.kafka.bootstrap.servers=broker:9092 \\
        --staging parquet:s3://ticks/staging --slim-index json:s3://ticks/slim-index \\
        --slim-table parquet:s3://ticks/slim-table --every "10 seconds"

Each place is FORMAT:ADDRESS, and ``--set PLACE.OPTION=VALUE`` gives its Spark
options. Every sink has its own folder under ``--checkpoints`` and resumes from
it when the command is started again. The command ends with an error as soon as
one consumer fails; without ``--every`` it ends when the topics are drained.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickyard.schemas import MESSAGE_SCHEMA, SLIM_SCHEMA, TICK_TABLE_SCHEMA
from tickyard.session import get_session
from tickyard.sources.store import BatchTable, JdbcBatchTable
from tickyard.sources.topic import BYTES_PER_TRIGGER, kafka_source
from tickyard.streaming.consumers import SlimTableSink, WideBatchStager, run_together, start_slim_index, \
    start_slim_table, start_wide_consumer

PLACES = ("wide", "slim", "staging", "slim_index", "slim_table")


@dataclass(frozen=True)
class Place:
    """A topic or a sink: a Spark format, its options, and a folder, topic or table name."""

    format: str
    address: str
    options: dict[str, str] = field(default_factory=dict)

    def messages(self, spark: SparkSession) -> DataFrame:
        """The landed messages of a topic as a stream, from the first one on."""
        if self.format == "kafka":
            options = dict(self.options)
            return kafka_source(spark, options.pop("kafka.bootstrap.servers"), self.address, options=options)
        return spark.readStream.schema(MESSAGE_SCHEMA).format(self.format).options(
            **{"maxBytesPerTrigger": str(BYTES_PER_TRIGGER), **self.options}).load(self.address)

    def table(self) -> BatchTable | JdbcBatchTable:
        """A table that stores each micro-batch once: in a database for ``jdbc``, else in files."""
        if self.format == "jdbc":
            options = dict(self.options)
            return JdbcBatchTable(options.pop("url"), self.address, options)
        return BatchTable(self.address, format=self.format, options=self.options)


@dataclass(frozen=True)
class LiveConsumers:
    """The wide topic into staging, and the slim topic into an index and a table."""

    wide: Place
    slim: Place
    staging: Place
    slim_index: Place
    slim_table: Place
    checkpoints: str

    def run(self, spark: SparkSession, trigger: dict[str, object] | None = None) -> None:
        """Run all consumers until they end; by default they end when the topics are drained."""
        folder = self.checkpoints.rstrip("/")
        run_together([
            lambda: start_wide_consumer(self.wide.messages(spark), WideBatchStager(self.staging.table()),
                                        f"{folder}/staging", trigger),
            lambda: start_slim_index(self.slim.messages(spark), self.slim_index.address, f"{folder}/slim_index", trigger,
                                     self.slim_index.format, self.slim_index.options),
            lambda: start_slim_table(self.slim.messages(spark), SlimTableSink(self.slim_table.table()),
                                     f"{folder}/slim_table", trigger),
        ])

    def report(self, spark: SparkSession) -> DataFrame:
        """Per sink kept in files or a database: its rows, distinct symbols and newest time."""
        index = spark.read.schema(SLIM_SCHEMA).format(self.slim_index.format).options(
            **self.slim_index.options).load(self.slim_index.address)
        sinks = {"staging": self.staging.table().read(spark, TICK_TABLE_SCHEMA), "slim_index": index,
                 "slim_table": self.slim_table.table().read(spark, SLIM_SCHEMA)}
        out = [rows.agg(F.lit(sink).alias("sink"), F.count("*").alias("rows"), F.countDistinct("symbol").alias("symbols"),
                        F.max("timestamp").alias("last_ms")) for sink, rows in sinks.items()]
        return out[0].union(out[1]).union(out[2])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickyard.streaming.live", description="Run all live tick consumers.")
    for place in PLACES:
        parser.add_argument(f"--{place.replace('_', '-')}", required=True, metavar="FORMAT:ADDRESS")
    parser.add_argument("--checkpoints", required=True, help="shared folder for the consumers' progress")
    parser.add_argument("--set", action="append", default=[], metavar="PLACE.OPTION=VALUE", help="a Spark option of one place")
    parser.add_argument("--every", help="time between micro-batches; without it the command drains the topics and ends")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    options: dict[str, dict[str, str]] = {place: {} for place in PLACES}
    for given in args.set:
        name, _, value = given.partition("=")
        place, _, option = name.partition(".")
        if place.replace("-", "_") not in options or not option:
            parser.error(f"--set takes PLACE.OPTION=VALUE, not {name}")
        options[place.replace("-", "_")][option] = value
    places = {p: Place(*getattr(args, p).partition(":")[::2], options[p]) for p in PLACES}
    spark = get_session(app="tickyard-live", master=args.master)
    LiveConsumers(**places, checkpoints=args.checkpoints).run(
        spark, {"processingTime": args.every} if args.every else None)
    return 0


if __name__ == "__main__":
    sys.exit(main())
