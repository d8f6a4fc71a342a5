"""Daily bars from the tick history: the base of every daily indicator.

Bars come from one grouped aggregate on (symbol, UTC day) with partial
aggregation before the shuffle, so a hot symbol is reduced inside every
input task. Everything downstream works on at most one row per symbol and
day, so per-symbol windows over bars are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickyard.functions.json_codec import is_special
from tickyard.functions.timeparts import utc_day
from tickyard.operators.latest import latest_rows


def counted_price() -> Column:
    """Ticks that count for bars: a finite price above zero."""
    p = F.col("price")
    return p.isNotNull() & ~is_special(p) & (p > F.lit(0.0))


def _finite_volume() -> Column:
    v = F.col("volume")
    return F.when(v.isNotNull() & ~F.isnan(v), v)


def closing_ticks(staged: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of each symbol's last counted tick of a UTC day, beside ``symbol`` and ``day``."""
    ticks = staged.where(counted_price()).withColumn("day", utc_day(F.col("timestamp")))
    return latest_rows(ticks, ["symbol", "day"], [F.col("timestamp"), F.col("seq")], ["symbol", "day", *columns])


def daily_bars_with_close_rsi(staged: DataFrame) -> DataFrame:
    """Daily bars plus ``close_rsi``: the feed RSI of the day's closing tick."""
    ticks = staged.where(counted_price()).withColumn("day", utc_day(F.col("timestamp")))
    key = F.struct(F.col("timestamp"), F.col("seq"), F.col("price"), F.col("rsi"))
    bars = ticks.groupBy("symbol", "day").agg(
        F.min(key).alias("_first"),
        F.max(key).alias("_last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(_finite_volume()).alias("volume"),
        F.countDistinct("seq").alias("ticks"),
    )
    return bars.select("symbol", "day", F.col("_first.price").alias("open"), "high", "low",
                       F.col("_last.price").alias("close"), "volume", "ticks",
                       F.col("_last.rsi").alias("close_rsi"))


def daily_bars(staged: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and tick count per exact symbol and UTC day."""
    return daily_bars_with_close_rsi(staged).drop("close_rsi")


def daily_closes(staged: DataFrame) -> DataFrame:
    return daily_bars(staged).select("symbol", "day", "close")


def by_day(symbol: str = "symbol") -> Window:
    return Window.partitionBy(symbol).orderBy("day")


def daily_returns(staged: DataFrame) -> DataFrame:
    """Close-to-close return per symbol between consecutive close days."""
    closes = daily_closes(staged)
    w = by_day()
    stepped = closes.select("symbol", "day", "close",
                            F.lag("day").over(w).alias("prev_day"),
                            F.lag("close").over(w).alias("_prev_close"))
    return stepped.where(F.col("prev_day").isNotNull()).select(
        "symbol", "day", "prev_day", "close", (F.col("close") / F.col("_prev_close") - F.lit(1.0)).alias("ret"))


def daily_close_filled(staged: DataFrame) -> DataFrame:
    """A calendar-complete close series per symbol, carrying the last close forward."""
    closes = daily_closes(staged)
    last_day = closes.agg(F.max("day")).first()[0]
    if last_day is None:
        return closes.select("symbol", "day", "close", F.lit(False).alias("filled"))
    spans = closes.groupBy("symbol").agg(F.min("day").alias("_first"))
    calendar = spans.select("symbol", F.explode(F.sequence(F.col("_first"), F.lit(last_day))).alias("day"))
    joined = calendar.join(closes, ["symbol", "day"], "left")
    carried = F.last("close", ignorenulls=True).over(
        by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select("symbol", "day", carried.alias("close"), F.col("close").isNull().alias("filled"))
