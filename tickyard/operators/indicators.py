"""Daily indicators, screening labels and cross-sectional daily reports.

Inputs are daily bars (one row per symbol and day), so per-symbol windows
are bounded by the number of close days. Recursive smoothers (Wilder RSI,
EMA/MACD) cannot be written as window frames; they run per symbol through
``applyInPandas`` over that symbol's bounded daily series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tickyard.functions.json_codec import is_special
from tickyard.operators.bars import by_day, closing_ticks, daily_bars, daily_bars_with_close_rsi, daily_closes, daily_returns
from tickyard.operators.latest import latest_rows

RSI_PERIOD = 14


def range_52week(staged: DataFrame) -> DataFrame:
    """Per symbol and day: highest and lowest counted price over the trailing 364 days."""
    bars = daily_bars(staged)
    w = Window.partitionBy("symbol").orderBy(F.unix_date("day")).rangeBetween(-363, 0)
    return bars.select("symbol", "day", F.max("high").over(w).alias("high_52w"),
                       F.min("low").over(w).alias("low_52w"))


def _with_changes(staged: DataFrame) -> DataFrame:
    closes = daily_closes(staged)
    w = by_day()
    return closes.select("symbol", "day", "close",
                         (F.col("close") - F.lag("close").over(w)).alias("change"),
                         (F.row_number().over(w) - F.lit(1)).alias("_changes"))


def _rsi_from(gains: Column, losses: Column) -> Column:
    total = gains + losses
    return F.when(total == F.lit(0.0), F.lit(50.0)).otherwise(F.lit(100.0) * (gains / total))


def rsi_daily(staged: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """14-change RSI per symbol and close day from simple sums; null before 14 changes."""
    ch = _with_changes(staged)
    frame = by_day().rowsBetween(-(period - 1), Window.currentRow)
    gains = F.sum(F.greatest(F.col("change"), F.lit(0.0))).over(frame)
    losses = F.sum(F.greatest(-F.col("change"), F.lit(0.0))).over(frame)
    rsi = F.when(F.col("_changes") >= F.lit(period), _rsi_from(gains, losses))
    return ch.select("symbol", "day", "close", rsi.alias("rsi"))


_WILDER_OUT = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("close", T.DoubleType()), T.StructField("rsi", T.DoubleType()),
])


def _wilder_group(pdf: pd.DataFrame, period: int = RSI_PERIOD) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    close = pdf["close"].to_numpy(dtype="float64")
    rsi = np.full(len(close), np.nan)
    if len(close) > period:
        change = np.diff(close)
        gain = np.maximum(change, 0.0)
        loss = np.maximum(-change, 0.0)
        avg_g = gain[:period].mean()
        avg_l = loss[:period].mean()
        for i in range(period, len(close)):
            if i > period:
                avg_g = (avg_g * (period - 1) + gain[i - 1]) / period
                avg_l = (avg_l * (period - 1) + loss[i - 1]) / period
            total = avg_g + avg_l
            rsi[i] = 50.0 if total == 0 else 100.0 * (avg_g / total)
    out = pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "day": pdf["day"].to_numpy(),
                        "close": close, "rsi": rsi})
    out["rsi"] = out["rsi"].astype("float64").where(~np.isnan(rsi), None)
    return out


def rsi_wilder(staged: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Wilder-smoothed RSI per symbol and close day, null before the 14th change."""
    closes = daily_closes(staged)
    return closes.groupBy("symbol").applyInPandas(lambda p: _wilder_group(p, period), _WILDER_OUT)


_MACD_OUT = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("close", T.DoubleType()), T.StructField("ema_12", T.DoubleType()),
    T.StructField("ema_26", T.DoubleType()), T.StructField("macd", T.DoubleType()),
    T.StructField("signal", T.DoubleType()), T.StructField("hist", T.DoubleType()),
])


def _ema(values: np.ndarray, n: int) -> np.ndarray:
    a = 2.0 / (n + 1.0)
    out = np.empty(len(values))
    acc = values[0]
    for i, v in enumerate(values):
        acc = v if i == 0 else a * v + (1.0 - a) * acc
        out[i] = acc
    return out


def _macd_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    close = pdf["close"].to_numpy(dtype="float64")
    e12 = _ema(close, 12)
    e26 = _ema(close, 26)
    macd = e12 - e26
    signal = _ema(macd, 9)
    return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "day": pdf["day"].to_numpy(), "close": close,
                         "ema_12": e12, "ema_26": e26, "macd": macd, "signal": signal, "hist": macd - signal})


def macd_daily(staged: DataFrame) -> DataFrame:
    """MACD (12, 26, 9) per symbol and close day, stepping over close days."""
    return daily_closes(staged).groupBy("symbol").applyInPandas(_macd_group, _MACD_OUT)


def moving_averages(staged: DataFrame, windows: tuple[int, ...] = (20, 50, 200)) -> DataFrame:
    """Simple moving averages of the close over the last N close days; null below N."""
    closes = daily_closes(staged)
    cols = []
    for n in windows:
        frame = by_day().rowsBetween(-(n - 1), Window.currentRow)
        cols.append(F.when(F.count("close").over(frame) >= F.lit(n), F.avg("close").over(frame))
                    .alias(f"sma_{n}"))
    return closes.select("symbol", "day", "close", *cols)


def volatility(staged: DataFrame, n: int = 30) -> DataFrame:
    """Sample standard deviation of the last ``n`` daily log returns; null below ``n``."""
    closes = daily_closes(staged)
    logret = closes.select("symbol", "day", F.log(F.col("close") / F.lag("close").over(by_day())).alias("r"))
    rets = logret.where(F.col("r").isNotNull())
    frame = by_day().rowsBetween(-(n - 1), Window.currentRow)
    vol = F.when(F.count("r").over(frame) >= F.lit(n), F.stddev_samp("r").over(frame))
    return rets.select("symbol", "day", "r", vol.alias(f"vol_{n}"))


def beta_estimate(staged: DataFrame, min_days: int = 30) -> DataFrame:
    """Beta of each symbol's daily returns against the equal-weight market return."""
    rets = daily_returns(staged)
    market = rets.groupBy("day").agg(F.avg("ret").alias("_mkt"))
    joined = rets.join(market, "day")
    stats = joined.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_samp("ret", "_mkt").alias("_cov"),
        F.var_samp("_mkt").alias("_var"),
    ).where(F.col("days") >= F.lit(min_days))
    feed = latest_rows(staged, ["symbol"], [F.col("timestamp"), F.col("seq")], ["symbol", "beta"])
    out = stats.join(feed, "symbol", "left")
    beta = F.when(F.col("_var") == F.lit(0.0), F.lit(None).cast("double")).otherwise(F.col("_cov") / F.col("_var"))
    return out.select("symbol", "days", beta.alias("beta_est"), F.col("beta").alias("feed_beta"))


def near_52week_extremes(staged: DataFrame, band: float = 0.05) -> DataFrame:
    """Symbols whose latest close is within ``band`` of the computed 52-week high or low."""
    ranges = range_52week(staged)
    closes = daily_closes(staged)
    last = latest_rows(closes, ["symbol"], [F.col("day")], ["symbol", "day", "close"])
    joined = last.join(ranges, ["symbol", "day"])
    near_high = F.col("close") >= F.lit(1.0 - band) * F.col("high_52w")
    near_low = F.col("close") <= F.lit(1.0 + band) * F.col("low_52w")
    return joined.select("symbol", "day", "close", "high_52w", "low_52w",
                         near_high.alias("near_high"), near_low.alias("near_low")) \
        .where(F.col("near_high") | F.col("near_low"))


def rsi_signal_crossings(staged: DataFrame, upper: float = 70.0, lower: float = 30.0) -> DataFrame:
    """Close days where the daily RSI crosses into overbought or oversold."""
    rsi = rsi_daily(staged)
    stepped = rsi.withColumn("prev_rsi", F.lag("rsi").over(by_day()))
    signal = (F.when((F.col("prev_rsi") <= upper) & (F.col("rsi") > upper), F.lit("overbought"))
              .when((F.col("prev_rsi") >= lower) & (F.col("rsi") < lower), F.lit("oversold")))
    return stepped.where(F.col("rsi").isNotNull() & F.col("prev_rsi").isNotNull()) \
        .select("symbol", "day", "prev_rsi", "rsi", signal.alias("signal")).where(F.col("signal").isNotNull())


def ma_crossovers(staged: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Golden and death crosses of the fast and slow moving averages of close."""
    ma = moving_averages(staged, (fast, slow))
    f, s = f"sma_{fast}", f"sma_{slow}"
    w = by_day()
    stepped = ma.select("symbol", "day", f, s, F.lag(f).over(w).alias("_pf"), F.lag(s).over(w).alias("_ps"))
    cross = (F.when((F.col("_pf") <= F.col("_ps")) & (F.col(f) > F.col(s)), F.lit("golden"))
             .when((F.col("_pf") >= F.col("_ps")) & (F.col(f) < F.col(s)), F.lit("death")))
    present = F.col(f).isNotNull() & F.col(s).isNotNull() & F.col("_pf").isNotNull() & F.col("_ps").isNotNull()
    return stepped.where(present).select("symbol", "day", f, s, cross.alias("cross")) \
        .where(F.col("cross").isNotNull())


def rsi_feed_comparison(staged: DataFrame) -> DataFrame:
    """The feed's RSI at each day's closing tick against the Wilder RSI from closes."""
    feed = daily_bars_with_close_rsi(staged).select("symbol", "day", F.col("close_rsi").alias("feed_rsi"))
    wilder = rsi_wilder(staged).select("symbol", "day", F.col("rsi").alias("wilder_rsi"))
    joined = feed.join(wilder, ["symbol", "day"], "left")
    return joined.select("symbol", "day", "feed_rsi", "wilder_rsi",
                         (F.col("feed_rsi") - F.col("wilder_rsi")).alias("diff"))


def top_movers(staged: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day the ``k`` largest gainers and losers by close-to-close return."""
    rets = daily_returns(staged)
    sided = rets.where(F.col("ret") != F.lit(0.0)).withColumn(
        "side", F.when(F.col("ret") > 0, F.lit("gainer")).otherwise(F.lit("loser")))
    strength = F.when(F.col("side") == "gainer", -F.col("ret")).otherwise(F.col("ret"))
    w = Window.partitionBy("day", "side").orderBy(strength.asc(), F.col("symbol").asc())
    ranked = sided.withColumn("position", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("position") <= F.lit(k)).select("day", "side", "position", "symbol", "ret")


def market_breadth(staged: DataFrame) -> DataFrame:
    """Per UTC day: symbols that closed up, down and unchanged."""
    rets = daily_returns(staged)
    return rets.groupBy("day").agg(
        F.count(F.when(F.col("ret") > 0, F.lit(1))).alias("advancers"),
        F.count(F.when(F.col("ret") < 0, F.lit(1))).alias("decliners"),
        F.count(F.when(F.col("ret") == 0, F.lit(1))).alias("unchanged"),
    )


def _usable(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def signal_bands(ticks: DataFrame, near: float = 0.05) -> DataFrame:
    """Screening labels for every tick: RSI, beta, P/B, EPS sign and nearness to high/low."""
    rsi = F.when(_usable("rsi"), F.when(F.col("rsi") > 70, F.lit("overbought"))
                 .when(F.col("rsi") < 30, F.lit("oversold")).otherwise(F.lit("neutral")))
    beta = F.when(_usable("beta"), F.when(F.col("beta") > 1, F.lit("volatile"))
                  .when(F.col("beta") < 1, F.lit("stable")).otherwise(F.lit("neutral")))
    pb = F.when(_usable("pbRatio"), F.when(F.col("pbRatio") < 1, F.lit("cheap")).otherwise(F.lit("neutral")))
    eps = F.when(_usable("eps"), F.when(F.col("eps") < 0, F.lit("loss_making")).otherwise(F.lit("neutral")))
    near_high = F.when(_usable("price", "high_52week"),
                       F.col("price") >= F.lit(1.0 - near) * F.col("high_52week"))
    near_low = F.when(_usable("price", "low_52week"),
                      F.col("price") <= F.lit(1.0 + near) * F.col("low_52week"))
    return ticks.select("seq", "symbol", "timestamp", rsi.alias("rsi_band"), beta.alias("beta_band"),
                        pb.alias("pb_band"), eps.alias("eps_band"), near_high.alias("near_high"),
                        near_low.alias("near_low"))


def finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~is_special(F.col(c))


def rsi_trades(staged: DataFrame, oversold: float = 30.0, overbought: float = 70.0) -> DataFrame:
    """One row per purchase when each symbol is bought oversold and sold overbought, at the day's close.

    Only days that change the position count: a purchase follows no signal or a sale, a sale follows a purchase.
    An RSI within 1e-9 of a limit is on it. A symbol still held has no sale.
    """
    signal = F.when(F.col("rsi") < oversold - 1e-9, "buy").when(F.col("rsi") > overbought + 1e-9, "sell")
    signals = rsi_daily(staged).withColumn("signal", signal).where("signal is not null")
    before = F.coalesce(F.lag("signal").over(by_day()), F.lit("sell"))
    orders = signals.withColumn("before", before).where("signal != before")
    sales = orders.withColumns({"sell_day": F.lead("day").over(by_day()), "sell_price": F.lead("close").over(by_day())})
    return sales.where("signal = 'buy'").select(
        "symbol", F.col("day").alias("buy_day"), F.col("close").alias("buy_price"), "sell_day", "sell_price",
        (F.col("sell_price") / F.col("close") - 1.0).alias("ret"))


def industry_index(staged: DataFrame) -> DataFrame:
    """Daily return and level of each industry, its symbols weighted by market capitalisation.

    Industry and weight come from the closing tick of the day that a return starts from, so nothing learned
    later enters. Symbols without an industry or a finite weight above zero are left out.
    """
    ticks = closing_ticks(staged, ["price", "finnhubIndustry", "marketCapitalization"])
    industry, weight, close = (F.lag(c).over(by_day()) for c in ("finnhubIndustry", "marketCapitalization", "price"))
    returns = ticks.select("day", industry.alias("finnhubIndustry"), weight.alias("weight"),
                           (F.col("price") / close - 1.0).alias("ret"))
    weighted = returns.where(F.col("finnhubIndustry").isNotNull() & (F.col("weight") > 0) & ~is_special(F.col("weight")))
    days = weighted.groupBy("finnhubIndustry", "day").agg(
        F.count("*").alias("symbols"), F.sum("weight").alias("market_cap"),
        (F.sum(F.col("weight") * F.col("ret")) / F.sum("weight")).alias("ret"))
    so_far = Window.partitionBy("finnhubIndustry").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("level", 100.0 * F.product(1.0 + F.col("ret")).over(so_far))
