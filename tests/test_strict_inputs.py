"""Inputs made up for these tests, on which lenient parsing or lost precision would show."""

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from tickyard.functions.json_codec import is_json_object
from tickyard.operators.correlation import pairwise_return_correlation
from tickyard.operators.indicators import rsi_daily
from tickyard.operators.ticks import decode_wide_ticks
from tickyard.operators.universe import listing_elements
from tickyard.schemas import TICK_TABLE_COLUMNS, WIDE_COLUMNS
from tickyard.sources.store import ChangeLogTable
from tickyard.streaming.stateful import start_tick_bars

OBJECTS = {'{"a":1}': True, ' {"a":{}} ': True, "{}": True, '{"a":NaN}': True, "{'a':1}": False, '{"a":1} x': False,
           '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, '{"a":': False, "[]": False, "null": False, "": False, None: False,
           '{"a":1}] x': False, '{"a":1},{}]': False, '{"a":1}]}': False, '{"a":1},': False, '\n{"a":1}\r\n': True, '{"a":"}': False}


def test_one_json_object(spark):
    df = spark.createDataFrame([(t,) for t in OBJECTS], "t string")
    assert {r[0]: r[1] for r in df.select("t", is_json_object(df["t"])).collect()} == OBJECTS


def test_decoding_rejects_trailing_text_and_literals_as_text(spark):
    values = ['{"symbol":"A","price":1} x', '{"symbol":"A","name":NaN,"price":2}']
    df = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "msg_id long, value binary")
    rows = {r.msg_id: r for r in decode_wide_ticks(df).collect()}
    assert all(rows[0][c] is None for c in WIDE_COLUMNS)
    assert (rows[1].symbol, rows[1].name, rows[1].price) == ("A", None, 2.0)


def test_listing_elements_are_objects(spark):
    one = json.dumps({"symbol": "A"})
    bodies = [f'[{one},"{{}}",3,{json.dumps(one)}]', f"[{one}] junk", f"[{one}]] junk", f"[{one}],[]]", one, "[]"]
    df = spark.createDataFrame([(i, "X", 200, b) for i, b in enumerate(bodies)], "exch_ord int, exchange string, status int, body string")
    assert [r.symbol for r in listing_elements(df).collect()] == ["A"]


def staged(spark, closes):
    kinds = "seq long, " + ", ".join(f"`{c}` {'string' if c == 'symbol' else 'long' if c == 'timestamp' else 'double'}"
                                     for c in ("symbol", "timestamp", "price"))
    start = 1_736_121_600_000
    rows = [(i, s, start + d * 86_400_000, float(p)) for i, (s, d, p) in enumerate(closes)]
    df = spark.createDataFrame(rows, kinds)
    return df.selectExpr("*", *(f"CAST(NULL AS DOUBLE) AS `{c}`" for c in TICK_TABLE_COLUMNS if c not in df.columns))


def test_rsi_of_rising_closes_is_100(spark):
    closes = [("A", d, 10 + 0.1 * d + 0.01 * d * d) for d in range(60)]
    assert {r.rsi for r in rsi_daily(staged(spark, closes)).collect()} == {None, 100.0}


def test_extreme_return_outside_shared_days_keeps_the_pair(spark):
    closes = [("A", d, 10 + (d * 7 % 5)) for d in range(80)] + [("B", d, 20 + (d * 3 % 7)) for d in range(80)]
    closes += [("A", 81, 1e12)]
    found = pairwise_return_correlation(staged(spark, closes)).collect()
    assert [(r.symbol_a, r.symbol_b, r.days) for r in found] == [("A", "B", 79)]


def test_bars_keep_ticks_that_land_hours_late(spark, tmp_path):
    start = 1_736_150_400_000
    for n, late in enumerate((0, 0, 4)):  # the third batch arrives four hours behind the newest
        arrived = dt.datetime(2025, 1, 6, 12 - late)
        rows = [(n, arrived, json.dumps({"symbol": "A", "timestamp": start + n, "price": 5.0 + n}).encode())] * 2
        df = spark.createDataFrame(rows, "msg_id long, arrived_at timestamp, value binary")
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        source = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/topic")
        bars = ChangeLogTable(f"{tmp_path}/bars", ["symbol", "window_start"])
        start_tick_bars(source, bars, f"{tmp_path}/ckpt", trigger={"availableNow": True}).awaitTermination()
    found = bars.read(spark, T.StructType.fromDDL(
        "symbol string, window_start timestamp, open double, high double, low double, close double, ticks long")).collect()
    assert [(r.open, r.close, r.high, r.ticks) for r in found] == [(5.0, 7.0, 7.0, 3)]
