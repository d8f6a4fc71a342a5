"""Traded volume between ticks and the daily volume-weighted price.

The feed's ``volume`` is cumulative: shares traded so far that UTC day. The
shares traded between two ticks are what a report adds to the largest one
before it within the same symbol and day, so a report that falls back and
recovers counts no share twice; the first report of a day counts from zero.
Infinite and missing volumes report nothing. The running maximum is taken in
(symbol, day, hour) buckets, so a hot symbol's day is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickyard.functions.timeparts import utc_day
from tickyard.operators.bars import counted_price
from tickyard.operators.sequence import HOUR_MS, time_bucket, with_max_before


def volume_increments(staged: DataFrame) -> DataFrame:
    """Per staged tick (one per seq): its cumulative volume and the shares traded since the previous report."""
    ticks = staged.select("seq", "symbol", "timestamp", "price", "volume").dropDuplicates(["seq"])
    volume = F.col("volume")
    ticks = ticks.withColumn("day", utc_day(F.col("timestamp"))) \
        .withColumn("_reported", F.when(~F.isnan(volume) & (F.abs(volume) < float("inf")), volume)) \
        .withColumn("_bucket", time_bucket(F.col("timestamp"), HOUR_MS))
    stepped = with_max_before(ticks, ["symbol", "day"], "_bucket", ["timestamp", "seq"], "_reported", "_so_far")
    # greatest() passes over nulls, so a day starts from zero.
    added = F.greatest(F.col("_reported") - F.greatest(F.col("_so_far"), F.lit(0.0)), F.lit(0.0))
    increment = F.when(F.col("_reported").isNotNull(), added)
    return stepped.select("seq", "symbol", "timestamp", "day", "price", "volume", increment.alias("increment"))


def vwap_daily(staged: DataFrame) -> DataFrame:
    """Per symbol and UTC day: shares traded between reports and their volume-weighted price."""
    inc = volume_increments(staged)
    traded = inc.where(counted_price() & (F.col("increment") > 0))
    return traded.groupBy("symbol", "day").agg(
        F.sum("increment").alias("shares"),
        (F.sum(F.col("price") * F.col("increment")) / F.sum("increment")).alias("vwap"),
        F.count(F.lit(1)).alias("ticks"),
    )
