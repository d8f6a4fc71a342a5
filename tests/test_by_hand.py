"""Daily analytics on a few closes whose results are worked out by hand."""

import datetime as dt

import pytest

from tests.test_strict_inputs import staged
from tickyard.operators import bars, indicators, snapshot

START = dt.date(2025, 1, 6)
CLOSES = [("A", 0, 100), ("A", 1, 110), ("A", 3, 99), ("B", 0, 50), ("B", 1, 50), ("B", 2, 40), ("C", 1, 7)]


def day(n):
    return START + dt.timedelta(n)


@pytest.fixture(scope="module")
def history(spark):
    return staged(spark, CLOSES).persist()


def found(df, *columns):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect()}


def test_returns_skip_days_without_ticks(history):
    returns = [r for r in found(bars.daily_returns(history), "symbol", "day", "ret") if r[2] is not None]
    assert set(returns) == {("A", day(1), 0.1), ("A", day(3), -0.1), ("B", day(1), 0.0), ("B", day(2), -0.2)}


def test_closes_are_carried_over_gaps_only(history):
    rows = found(bars.daily_close_filled(history), "symbol", "day", "close")
    assert {r for r in rows if r[0] == "A" and r[1] <= day(3)} == {
        ("A", day(0), 100.0), ("A", day(1), 110.0), ("A", day(2), 110.0), ("A", day(3), 99.0)}
    assert min(r[1] for r in rows if r[0] == "C") == day(1)


def test_breadth(history):
    rows = found(indicators.market_breadth(history), "day", "advancers", "decliners", "unchanged")
    assert rows == {(day(1), 1, 0, 1), (day(2), 0, 1, 0), (day(3), 0, 1, 0)}


def test_promotion_adds_the_newest_copy_of_missing_pairs(spark):
    held = staged(spark, [("A", 0, 1), ("A", 1, 2)])
    new = staged(spark, [("A", 0, 9), ("B", 0, 3), ("B", 0, 4), ("a", 0, 5)])
    assert found(snapshot.promotion_rows(held, new), "symbol", "price", "seq") == {("B", 4.0, 2), ("a", 5.0, 3)}
