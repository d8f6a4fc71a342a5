"""Delivery monitoring of the wide tick topic: duplicates, lateness, gaps, jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickyard.functions.json_codec import is_special
from tickyard.functions.timeparts import epoch_ms, utc_hour_start
from tickyard.operators.sequence import HOUR_MS, time_bucket, with_carried_last, with_previous, \
    with_running_max_before
from tickyard.operators.ticks import decode_slim_ticks, decode_wide_ticks, required_fields
from tickyard.schemas import SLIM_SCHEMA
from tickyard.session import materialize

LATE_MS = 600_000


def valid_ticks_once(messages: DataFrame, columns: list[str], keep: list[str] | None = None,
                     reused: bool = False) -> DataFrame:
    """``columns`` of decoded rows kept by the staging rule, one row per landing id.

    Re-landed copies are whole-row repeats, so they are dropped after
    decoding and projecting: the shuffle on msg_id carries only ``columns``.
    With ``reused`` the result is materialized, for plans that read it in
    several branches.
    """
    decoded = required_fields(decode_wide_ticks(messages, keep or ["msg_id"]))
    once = decoded.select(*columns).dropDuplicates(["msg_id"])
    return materialize(once) if reused else once


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Message values landed more than once, compared byte for byte."""
    groups = messages.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.min("msg_id").alias("first_msg_id"),
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("msg_id").alias("distinct_ids"),
    )
    return groups.where(F.col("copies") >= 2).select("first_msg_id", "copies", "distinct_ids")


def late_arrivals(messages: DataFrame, late_ms: int = LATE_MS) -> DataFrame:
    """Valid ticks stamped more than ``late_ms`` before the newest time already received."""
    ticks = valid_ticks_once(messages, ["msg_id", "symbol", "timestamp"], reused=True)
    seen = with_running_max_before(ticks, "msg_id", "timestamp", "max_seen_ms")
    late = seen.where(F.col("timestamp") < F.col("max_seen_ms") - F.lit(late_ms))
    return late.select("msg_id", "symbol", "timestamp", "max_seen_ms",
                       (F.col("max_seen_ms") - F.col("timestamp")).alias("lateness_ms"))


def hourly_tick_counts(messages: DataFrame, late_ms: int = LATE_MS) -> DataFrame:
    """Per symbol and UTC event hour: valid ticks, and those that arrived over 10 minutes late."""
    ticks = valid_ticks_once(messages, ["msg_id", "symbol", "timestamp", "arrived_at"], ["msg_id", "arrived_at"])
    lag_ms = epoch_ms(F.col("arrived_at")) - F.col("timestamp")
    return ticks.groupBy("symbol", utc_hour_start(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(lag_ms > F.lit(late_ms), F.lit(1))).alias("late"),
    )


def price_jump_alerts(messages: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Ticks whose price moved more than ``threshold`` from the symbol's previous tick."""
    ticks = valid_ticks_once(messages, ["msg_id", "symbol", "timestamp", "price"], reused=True) \
        .where(~is_special(F.col("price")) & (F.col("price") > 0))
    ticks = ticks.withColumn("_bucket", time_bucket(F.col("timestamp"), HOUR_MS))
    stepped = with_previous(ticks, ["symbol"], "_bucket", ["timestamp", "msg_id"], ["price"])
    change = F.col("price") / F.col("prev_price") - F.lit(1.0)
    return stepped.where(F.col("prev_price").isNotNull() & (F.abs(change) > F.lit(threshold))) \
        .select("msg_id", "symbol", "timestamp", "prev_price", "price", change.alias("change"))


def poll_sessions(messages: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Per symbol, sessions of ticks separated by gaps over ``gap_ms``."""
    ticks = valid_ticks_once(messages, ["msg_id", "symbol", "timestamp"], reused=True)
    ticks = ticks.withColumn("_bucket", time_bucket(F.col("timestamp"), HOUR_MS))
    stepped = with_previous(ticks, ["symbol"], "_bucket", ["timestamp", "msg_id"], [])
    starts = F.col("prev_timestamp").isNull() | (F.col("timestamp") - F.col("prev_timestamp") > F.lit(gap_ms))
    flagged = stepped.withColumn("_start", F.when(starts, F.col("timestamp")))
    labelled = with_carried_last(flagged, ["symbol"], "_bucket", ["timestamp", "msg_id"], "_start",
                                 "session_start")
    return labelled.groupBy("symbol", "session_start").agg(
        F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("ticks"),
    ).select("symbol", "session_start", "session_end", "ticks")


def arrival_lag_hourly(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of arrival: valid ticks and their delivery lag (arrival minus poll time), in ms.

    Quantiles are approximate (mergeable summaries); count and maximum are exact.
    """
    ticks = valid_ticks_once(messages, ["msg_id", "timestamp", "arrived_at"], ["msg_id", "arrived_at"])
    arrived = epoch_ms(F.col("arrived_at"))
    lag = (arrived - F.col("timestamp")).alias("lag_ms")
    rows = ticks.select(utc_hour_start(arrived).alias("hour"), lag)
    q = F.percentile_approx("lag_ms", [0.5, 0.95], accuracy)
    agg = rows.groupBy("hour").agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q"), F.max("lag_ms").alias("max_lag_ms"))
    return agg.select("hour", "ticks", F.col("_q")[0].alias("p50_lag_ms"), F.col("_q")[1].alias("p95_lag_ms"),
                      "max_lag_ms")


def repeated_slim_documents(messages: DataFrame) -> DataFrame:
    """Documents that an index without ids holds more than once after taking every slim message.

    ``copies`` counts the documents and ``messages`` the distinct landing ids behind them; counting per id first
    keeps the many equal documents of junk messages out of a single task.
    """
    fields = SLIM_SCHEMA.fieldNames()
    landed = decode_slim_ticks(messages).groupBy(*fields, "msg_id").agg(F.count("*").alias("landed"))
    held = landed.groupBy(*fields).agg(F.sum("landed").alias("copies"), F.count("*").alias("messages"))
    return held.where("copies > 1")
