"""Signals and traded volumes on prices made up for these tests, with results worked out by hand."""

import datetime as dt

import pytest

from tickyard.operators.indicators import ma_crossovers, rsi_feed_comparison, rsi_signal_crossings
from tickyard.operators.volume import volume_increments, vwap_daily

DAY_MS = 86_400_000
FIRST = dt.date(2025, 1, 6)
START = (FIRST - dt.date(1970, 1, 1)).days * DAY_MS


def ticks(spark, rows):
    """Staged ticks from (milliseconds after the first day's start, price, volume, rsi)."""
    rows = [(n, "A", START + ms, float(p), v, r) for n, (ms, p, v, r) in enumerate(rows)]
    return spark.createDataFrame(rows, "seq long, symbol string, timestamp long, price double, volume double, rsi double")


def closes(spark, prices, feed=None):
    return ticks(spark, [(d * DAY_MS, p, None, (feed or {}).get(d)) for d, p in enumerate(prices)])


def swinging():
    """Seven rises and seven falls of 1, then a rise of 12 and a fall of 60."""
    return [100, 101] * 7 + [100, 112, 52]


def day(n):
    return FIRST + dt.timedelta(days=n)


def test_moving_averages_cross_both_ways(spark):
    found = ma_crossovers(closes(spark, [10, 8, 12, 6]), fast=1, slow=2).collect()
    assert sorted((r.day, r.sma_1, r.sma_2, r.cross) for r in found) == [(day(2), 12, 10, "golden"), (day(3), 6, 9, "death")]


def test_rsi_signals(spark):
    found = sorted(rsi_signal_crossings(closes(spark, swinging())).collect(), key=lambda r: r.day)
    assert [(r.day, r.signal) for r in found] == [(day(15), "overbought"), (day(16), "oversold")]
    assert [r.rsi for r in found] == pytest.approx([100 * 18 / 25, 100 * 18 / 84])


def test_feed_rsi_against_wilder(spark):
    rows = rsi_feed_comparison(closes(spark, swinging(), {13: 40.0, 14: 60.0, 15: 70.0})).collect()
    found = {r.day: (r.feed_rsi, r.wilder_rsi, r["diff"]) for r in rows}
    assert found[day(13)] == (40, None, None)
    assert found[day(14)] == pytest.approx((60, 50, 10))
    assert found[day(15)] == pytest.approx((70, 74, -4))


def test_shares_count_once_when_a_report_falls_back(spark):
    hour = 3_600_000
    staged = ticks(spark, [(0, 10, 100.0, None), (1, 10, 90.0, None), (2 * hour, 20, 120.0, None),
                           (3 * hour, 10, float("inf"), None), (4 * hour, 10, None, None), (5 * hour, 10, 150.0, None)])
    added = {r.seq: r.increment for r in volume_increments(staged).collect()}
    assert added == {0: 100, 1: 0, 2: 20, 3: None, 4: None, 5: 30}
    (total,) = vwap_daily(staged).collect()
    assert (total.shares, total.vwap, total.ticks) == (150, pytest.approx((1000 + 400 + 300) / 150), 3)


def test_bucket_join_reuses_the_windows_partitioning(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = volume_increments(closes(spark, [1, 2]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Rows: by seq, then by bucket. Bucket table: by seq, by bucket, by key, and back by bucket for the join.
    assert text.count("Exchange hashpartitioning") == 6
