"""Idempotent file and JDBC tables for micro-batch writes.

Plain Parquet folders cannot be merged in place, and a folder must not be
overwritten while it is being read. Small conventions make every write of this
package safe to replay:

* ``BatchTable``: an append-only table where each micro-batch lands in its own
  slot, keyed by the batch id. Writing a batch again replaces the same slot,
  so a batch replayed after a restart is never stored twice.
* ``ChangeLogTable``: a keyed table (an index, a snapshot, bars) whose batches
  write only the keys they changed, merged on read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


class BatchTable:
    """Append-only table of files with one replaceable slot per micro-batch."""

    def __init__(self, path: str, partition_by: list[str] | None = None, format: str = "parquet",
                 options: dict[str, str] | None = None):
        self.path = path.rstrip("/")
        self.partition_by = partition_by or []
        self.format = format
        self.options = options or {}

    def write(self, batch: DataFrame, batch_id: int) -> bool:
        """Store a batch; false when it was stored before and is left as it is."""
        writer = batch.write.mode("overwrite").format(self.format).options(**self.options)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(f"{self.path}/batch_id={int(batch_id)}")
        return True

    def read_with_batch(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All stored rows with their ``batch_id``; empty with ``schema`` when nothing was written."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        try:
            return (spark.read.schema(full).format(self.format).options(**self.options)
                    .option("basePath", self.path).load(f"{self.path}/batch_id=*"))
        except Exception as err:  # no slot written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return spark.createDataFrame([], full)
            raise

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return self.read_with_batch(spark, schema).drop("batch_id")


class JdbcBatchTable:
    """Append-only JDBC table that stores each micro-batch exactly once.

    Rows carry the batch id and a write-attempt id; a ledger table records the
    attempt that finished for each batch. A batch already in the ledger is
    skipped on replay, and rows of an attempt that never reached the ledger
    (a crash mid-write) stay invisible to ``read``.
    """

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None):
        self.url = url
        self.table = table
        self.ledger = f"{table}_batches"
        self.properties = dict(properties or {})

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=self.properties)

    def _ledger(self, spark: SparkSession) -> DataFrame | None:
        try:
            return self._read(spark, self.ledger)
        except Exception as err:
            text = str(err).lower()
            if "does not exist" in text or "not found" in text or "no such table" in text:
                return None
            raise

    def write(self, batch: DataFrame, batch_id: int) -> bool:
        spark = batch.sparkSession
        ledger = self._ledger(spark)
        if ledger is not None and ledger.where(F.col("batch_id") == F.lit(int(batch_id))).limit(1).count():
            return False
        attempt = uuid.uuid4().hex
        (batch.withColumn("_batch_id", F.lit(int(batch_id)).cast("long"))
              .withColumn("_attempt", F.lit(attempt))
              .write.jdbc(self.url, self.table, mode="append", properties=self.properties))
        entry = spark.createDataFrame([(int(batch_id), attempt)], "batch_id long, attempt string")
        entry.write.jdbc(self.url, self.ledger, mode="append", properties=self.properties)
        return True

    def read_with_batch(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        ledger = self._ledger(spark)
        if ledger is None:
            return spark.createDataFrame([], full)
        rows = self._read(spark, self.table)
        # The ledger holds one row per finished batch: small by construction.
        done = ledger.select(F.col("batch_id").alias("_batch_id"), F.col("attempt").alias("_attempt"))
        joined = rows.join(F.broadcast(done), ["_batch_id", "_attempt"], "left_semi")
        return joined.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields],
                             F.col("_batch_id").alias("batch_id"))

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return self.read_with_batch(spark, schema).drop("batch_id")


class ChangeLogTable:
    """A keyed table stored as per-batch change slots and merged on read.

    Each micro-batch writes the full new value of every key it changed into
    its own slot (replayable by batch id); a reader takes, per key, the row
    of the highest batch. Writes cost what changed, not the table size.
    """

    def __init__(self, path: str, keys: list[str], format: str = "parquet", options: dict[str, str] | None = None):
        self.slots = BatchTable(path, format=format, options=options)
        self.keys = keys

    def write(self, changed: DataFrame, batch_id: int) -> None:
        self.slots.write(changed, batch_id)

    def read(self, spark: SparkSession, schema: T.StructType, base: DataFrame | None = None) -> DataFrame:
        """The newest row of each key; rows of ``base`` are older than any batch."""
        rows = self.slots.read_with_batch(spark, schema)
        if base is not None:
            rows = rows.unionByName(base.select(*schema.fieldNames()).withColumn("batch_id", F.lit(-1).cast("long")))
        carried = [f.name for f in schema.fields if f.name not in self.keys]
        packed = F.struct(F.col("batch_id"), *[F.col(c) for c in carried])
        merged = rows.groupBy(*self.keys).agg(F.max(packed).alias("_row"))
        return merged.select(*[F.col(c) if c in self.keys else F.col("_row." + c).alias(c)
                               for c in [f.name for f in schema.fields]])
