"""Message topics: a Kafka topic, or a landing folder of message files.

Both forms expose the columns of ``MESSAGE_SCHEMA``. On Kafka the landing id
is derived from (partition, offset), which is the broker's own order; offline,
a landing folder holds Parquet files of landed messages and is read as a file
stream, with micro-batches sized by the files' bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickyard.schemas import MESSAGE_SCHEMA

# Kafka offsets stay below 2**40 per partition; the id keeps (partition, offset) order.
_OFFSET_BITS = 40


def kafka_source(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one Kafka topic as a stream of landed messages (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << _OFFSET_BITS) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value"),
    )


BYTES_PER_TRIGGER = 1 << 30


def file_topic_source(spark: SparkSession, path: str, files_per_trigger: int | None = None, schema=MESSAGE_SCHEMA,
                      bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Read landed Parquet files as a stream, oldest files first.

    A micro-batch takes files of about ``bytes_per_trigger`` together, one at
    least, or ``files_per_trigger`` files where that is given.
    """
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {"maxBytesPerTrigger": bytes_per_trigger}
    return spark.readStream.schema(schema).options(**limit).parquet(path)


def kafka_sink(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish one unkeyed message per row of ``value`` to a Kafka topic (batch)."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def land_messages(messages: DataFrame, path: str) -> None:
    """Append topic messages to a landing folder; columns of ``MESSAGE_SCHEMA`` that they lack are null."""
    columns = [F.col(f.name) if f.name in messages.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in MESSAGE_SCHEMA.fields]
    messages.select(*columns).write.mode("append").parquet(path)


def files_per_step(rows: DataFrame, steps: int) -> int:
    """How many files each of ``steps`` even parts of a table needs, so that a file is about one read task's share."""
    return max(1, -(-rows.rdd.getNumPartitions() // steps))


def land_in_steps(rows: DataFrame, path: str, steps: int, order_col: str = "msg_id", files: int = 1) -> None:
    """Append rows in ``steps`` writes of ``files`` files each, in the order of ``order_col``.

    A stream that takes as many files per trigger then sees them as they arrived. A step with too few rows for its
    files gets empty ones.
    """
    bounds = rows.approxQuantile(order_col, [i / steps for i in range(1, steps)], 0.001) if steps > 1 else []
    edges = [None, *sorted(set(bounds)), None]
    landed = 0
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        above = F.lit(True) if low is None else F.col(order_col) > F.lit(low)
        below = F.lit(True) if high is None else F.col(order_col) <= F.lit(high)
        part = above & below | F.col(order_col).isNull() if low is None else above & below
        part = rows.where(part)
        (part.repartition(files) if files > 1 else part.coalesce(1)).write.mode("append").parquet(path)
        landed += files
        if files > 1:
            for _ in range(landed - len(rows.sparkSession.read.schema(rows.schema).parquet(path).inputFiles())):
                rows.limit(0).coalesce(1).write.mode("append").parquet(path)
