"""Ordered, per-key sequence steps (previous row, carried value, running max)
that stay parallel when one key holds a large share of the rows.

A window partitioned only by symbol sends all of a hot symbol's rows to one
task. Here every window is partitioned by (key, bucket), where the bucket is
a coarse slice of the ordering column (an hour of event time, a range of
landing ids). What crosses a bucket boundary comes from a small
table with one row per non-empty (key, bucket): the bucket's last row, or
its last carried value. That table is ordered per key by a second window whose
partitions are as long as the number of buckets, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from tickyard.session import materialize

HOUR_MS = 3_600_000


def time_bucket(ms: Column, width_ms: int = HOUR_MS) -> Column:
    return F.floor(ms / F.lit(width_ms)).cast("long")


def _placed(df: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    # One struct of keys and bucket serves the windows, the bucket table and the
    # join, so rows are shuffled once. Structs are equal where both hold nulls,
    # so rows with a null key see their own earlier buckets.
    return df.withColumn("_at", F.struct(*keys, bucket))


def _across(keys: list[str], bucket: str) -> WindowSpec:
    return Window.partitionBy(*[F.col("_at")[k] for k in keys]).orderBy(F.col("_at")[bucket])


def with_previous(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                  carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``order`` and ``carry`` column: that of the previous row.

    Rows are ordered per ``keys`` by ``order``; ``bucket`` must be
    non-decreasing along that order (a coarsened first order column).
    The first row of each key gets nulls.
    """
    packed_cols = order + [c for c in carry if c not in order]
    packed = F.struct(*[F.col(c) for c in packed_cols])
    placed = _placed(df, keys, bucket)
    local = placed.withColumn("_prev_local", F.lag(packed).over(Window.partitionBy("_at").orderBy(*order)))
    tails = placed.groupBy("_at").agg(F.max(packed).alias("_tail"))
    tails = tails.select("_at", F.lag("_tail").over(_across(keys, bucket)).alias("_prev_bucket"))
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_bucket"))
    return local.join(tails, "_at", "left").select(*df.columns, *[prev[c].alias(prefix + c) for c in packed_cols])


def with_carried_last(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                      value: str, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row, per ``keys`` in ``order``."""
    placed = _placed(df, keys, bucket)
    within = Window.partitionBy("_at").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.withColumn("_carry_local", F.last(F.col(value), ignorenulls=True).over(within))
    # Per non-empty bucket, its last non-null value (null when it has none).
    packed = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    tails = placed.groupBy("_at").agg(F.max(F.when(F.col(value).isNotNull(), packed)).alias("_tail"))
    before = _across(keys, bucket).rowsBetween(Window.unboundedPreceding, -1)
    filled = tails.select("_at", F.last(F.col("_tail._v"), ignorenulls=True).over(before).alias("_carry_prev"))
    return local.join(filled, "_at", "left").withColumn(name, F.coalesce("_carry_local", "_carry_prev")) \
        .drop("_at", "_carry_local", "_carry_prev")


def with_max_before(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                    value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` on rows before each row, per ``keys`` in ``order``; null if none."""
    placed = _placed(df, keys, bucket)
    within = Window.partitionBy("_at").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_max_local", F.max(value).over(within))
    tops = placed.groupBy("_at").agg(F.max(value).alias("_top"))
    before = _across(keys, bucket).rowsBetween(Window.unboundedPreceding, -1)
    earlier = tops.select("_at", F.max("_top").over(before).alias("_max_prev"))
    return local.join(earlier, "_at", "left").withColumn(name, F.greatest("_max_local", "_max_prev")) \
        .drop("_at", "_max_local", "_max_prev")


def with_running_max_before(df: DataFrame, order: str, value: str, name: str,
                            ranges: int | None = None) -> DataFrame:
    """Add ``name``: the max of ``value`` over rows with a smaller ``order`` (global order).

    Spark cuts the rows into ranges of ``order``, as many as the session's
    shuffle partitions unless ``ranges`` says otherwise; the per-range maxima
    form a table with one row per range.
    """
    cut = df.repartitionByRange(ranges, order) if ranges else df.repartitionByRange(order)
    # Written once, so that every reader sees the same ranges.
    tagged = materialize(cut.withColumn("_b", F.spark_partition_id()))
    within = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_max_local", F.max(value).over(within))
    before = tagged.groupBy("_b").agg(F.max(value).alias("_bmax")).select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_max_prev"))
    return local.join(F.broadcast(before), "_b", "left").withColumn(name, F.greatest("_max_local", "_max_prev")) \
        .drop("_b", "_max_local", "_max_prev")
