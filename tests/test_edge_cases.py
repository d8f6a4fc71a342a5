"""Hand-built edge cases for decoding, assembly, snapshots, universe, stores and sequence helpers.

All messages, responses and ticks below are made up for the tests.
"""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F, types as T

from tickyard.operators import snapshot, ticks, universe
from tickyard.operators.approx import misra_gries
from tickyard.operators.sequence import with_carried_last, with_previous, with_running_max_before
from tickyard.schemas import MESSAGE_SCHEMA, TICK_TABLE_SCHEMA, WIDE_COLUMNS
from tickyard.session import scratch_path
from tickyard.sources.store import ChangeLogTable


def messages(spark, values):
    now = dt.datetime(2025, 1, 6)
    data = [(i, 0, i, now, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def decode_one(spark, value):
    return ticks.decode_wide_ticks(messages(spark, [value])).first()


BASE = '{"symbol":"A","timestamp":1,"price":2'


@pytest.mark.parametrize("text, symbol, timestamp, price", [
    (BASE + "}", "A", 1, 2.0),
    (BASE + ',"extra":{"x":[1,2]}}', "A", 1, 2.0),
    ('{"symbol":"A","timestamp":1,"price":0}', "A", 1, 0.0),
    ('{"symbol":"A","timestamp":1,"price":NaN}', "A", 1, float("nan")),
    ('{"symbol":"A","timestamp":1,"price":Infinity}', "A", 1, float("inf")),
    ('{"symbol":"A","timestamp":1,"price":-Infinity}', "A", 1, float("-inf")),
    ('{"symbol":"A","timestamp":1,"price":"2.5"}', "A", 1, None),
    ('{"symbol":"A","timestamp":1,"price":"NaN"}', "A", 1, None),
    ('{"symbol":"A","timestamp":1,"price":"Infinity"}', "A", 1, None),
    ('{"symbol":"A","timestamp":1.5,"price":2}', "A", None, 2.0),
    ('{"symbol":"A","timestamp":1e3,"price":2}', "A", None, 2.0),
    ('{"symbol":7,"timestamp":1,"price":2}', "7", 1, 2.0),
    ('{"symbol":"","timestamp":1,"price":2}', "", 1, 2.0),
    ('{"symbol":" a ","timestamp":1,"price":2}', " a ", 1, 2.0),
    ('{"symbol":true,"timestamp":1,"price":2}', None, 1, 2.0),
    ('{"symbol":{"s":"A"},"timestamp":1,"price":2}', None, 1, 2.0),
    ('{"symbol":["A"],"timestamp":1,"price":2}', None, 1, 2.0),
    ('{"symbol":"true","timestamp":1,"price":2}', "true", 1, 2.0),
    ('{"Symbol":"A","timestamp":1,"price":2}', None, 1, 2.0),
    ('{"symbol":"A","timestamp":1,"price":2', None, None, None),
    ("{'symbol':'A','timestamp':1,'price':2}", None, None, None),
    ('[{"symbol":"A","timestamp":1,"price":2}]', None, None, None),
    ("﻿" + BASE + "}", None, None, None),
    ("null", None, None, None),
    ("", None, None, None),
    ("not json", None, None, None),
    (None, None, None, None),
])
def test_decode_cases(spark, text, symbol, timestamp, price):
    row = decode_one(spark, text)
    assert row.symbol == symbol
    assert row.timestamp == timestamp
    if price is not None and math.isnan(price):
        assert math.isnan(row.price)
    else:
        assert row.price == price


@pytest.mark.parametrize("value, name", [
    ('"Acme"', "Acme"), ('""', ""), ('"3M"', "3M"), ('"-1"', "-1"), ('"true"', "true"), ('"truest"', "truest"), ('"NaN"', "NaN"),
    ('"{}"', "{}"), ("3", None), ("-1.5", None), ("true", None), ("false", None), ("NaN", None), ("-Infinity", None),
    ('{"x":1}', None), ("[]", None), ("null", None),
])
def test_name_must_be_a_string(spark, value, name):
    assert decode_one(spark, BASE + f',"name":{value}}}').name == name


def test_decode_keeps_other_fields_when_one_is_mistyped(spark):
    row = decode_one(spark, BASE + ',"beta":"n/a","eps":1.5,"name":"Caf\\u00e9 \\"Q\\""}')
    assert row.beta is None and row.eps == 1.5 and row.name == 'Café "Q"'


def test_slim_volume_must_be_integral(spark):
    msgs = messages(spark, ['{"symbol":"A","price":196.98,"volume":10,"timestamp":5}',
                            '{"symbol":"A","price":196.98,"volume":10.0,"timestamp":5}'])
    rows = ticks.decode_slim_ticks(msgs).orderBy("msg_id").collect()
    assert rows[0].volume == 10 and rows[1].volume is None
    assert rows[0].price == pytest.approx(196.97999572753906, abs=1e-12)


def test_encode_then_decode_is_exact(spark):
    values = [
        ("A", 1, 1.5, None, float("nan"), float("inf"), 'quote " and \\ backslash', "ünïcode ✓", -0.0, 1e-300),
        (" b ", 2, -3.25, 1e300, float("-inf"), None, "", None, 123456789.123456789, 2.91833816e7),
    ]
    rows = []
    for s, ts, p, h, lo, v, name, country, pe, pb in values:
        r = {c: None for c in WIDE_COLUMNS}
        r.update(symbol=s, timestamp=ts, price=p, high_52week=h, low_52week=lo, volume=v, name=name,
                 country=country, peRatio=pe, pbRatio=pb)
        rows.append(tuple([ts] + [r[c] for c in WIDE_COLUMNS]))
    df = spark.createDataFrame(rows, TICK_TABLE_SCHEMA)
    encoded = ticks.encode_ticks(df, keep=["seq"])
    landed = encoded.select(F.col("seq").alias("msg_id"), F.lit(0).alias("kafka_partition"),
                            F.col("seq").alias("kafka_offset"), F.current_timestamp().alias("arrived_at"), "value")
    decoded = {r.msg_id: r for r in ticks.decode_wide_ticks(landed).collect()}
    for original in df.collect():
        back = decoded[original.seq]
        for c in WIDE_COLUMNS:
            a, b = original[c], back[c]
            if isinstance(a, float) and math.isnan(a):
                assert math.isnan(b), c
            else:
                assert a == b and (not isinstance(a, float) or math.copysign(1, a) == math.copysign(1, b)), c
    text = bytes(encoded.orderBy("seq").first().value).decode("utf-8")
    assert '"low_52week":NaN' in text and '"volume":Infinity' in text and '"high_52week":null' in text


RESPONSE_SCHEMA = "seq long, symbol string, requested_at timestamp, endpoint string, status int, body string"
QUOTE = '{"c": 10.5, "h": 11, "l": 10, "v": 1000}'
PROFILE = '{"name": "Acme", "country": "US", "exchange": "X", "finnhubIndustry": "Tech", ' \
          '"marketCapitalization": 12.5, "weburl": "w", "logo": "l"}'
METRIC = '{"metric": {"peBasicExclExtraTTM": 20, "pbAnnual": 2, "dividendYieldIndicatedAnnual": 1, "beta": 1.1, ' \
         '"epsInclExtraItemsTTM": 3, "totalDebt/totalEquity": 0.5}}'
INDICATOR = '{"rsi": {"value": [40, 55.5]}}'


def poll(seq, quote=QUOTE, profile=PROFILE, metric=METRIC, indicator=INDICATOR, statuses=None, drop=()):
    at = dt.datetime(2025, 3, 1, 12, 0, 0, 123456)
    bodies = {"quote": quote, "profile": profile, "metric": metric, "indicator": indicator}
    out = []
    for e, b in bodies.items():
        if e in drop:
            continue
        out.append((seq, "S", at, e, (statuses or {}).get(e, 200), b))
    return out


CASES = {
    0: (poll(0), "qpmi"),
    1: (poll(1, quote=None, statuses={"quote": None}), ""),
    2: (poll(2, profile="<html>oops</html>", statuses={"profile": 504}), "q"),
    3: (poll(3, profile='{"error":"limit"}', statuses={"profile": 429}), "q_mi"),
    4: (poll(4, metric="{}"), "qp_i"),
    5: (poll(5, metric='{"metric":null}'), "qp"),
    6: (poll(6, indicator='{"rsi":{"value":[]}}'), "qpm"),
    7: (poll(7, indicator='{"rsi":[40,55]}'), "qpm"),
    8: (poll(8, quote='{"error":"limit"}', statuses={"quote": 429}), "_pmi"),
    9: (poll(9, drop=("metric", "indicator")), "qp"),
    10: (poll(10, metric='{"metric":[1,2]}'), "qp"),
}


def tick(seq, symbol, ts, price=1.0, beta=1.0):
    r = {c: None for c in WIDE_COLUMNS}
    r.update(symbol=symbol, timestamp=ts, price=price, beta=beta)
    return tuple([seq] + [r[c] for c in WIDE_COLUMNS])


def test_snapshot_rules(spark):
    rows = [tick(1, "A", 200), tick(2, "A", 100),            # a late older tick loses
            tick(3, "B", 100), tick(4, "B", 100, price=9.0),  # tie on time: higher seq wins
            tick(5, "C", 100), tick(6, "C", None),             # a null timestamp counts as newest
            tick(7, "D", 100, beta=0.5), tick(8, "D", 200, beta=float("nan")),
            tick(9, None, 300)]
    snap = {r.symbol: r for r in snapshot.newest_per_symbol(spark.createDataFrame(rows, TICK_TABLE_SCHEMA)).collect()}
    assert set(snap) == {"A", "B", "C", "D"}
    assert snap["A"].seq == 1 and snap["B"].seq == 4 and snap["C"].seq == 6 and snap["D"].seq == 8
    docs = {r.doc_id: json.loads(r.document) for r in
            snapshot.snapshot_documents(spark.createDataFrame([snap["D"]], TICK_TABLE_SCHEMA)).collect()}
    assert "beta" not in docs["D"] and docs["D"]["price"] == 1.0
    existing = spark.createDataFrame([("D", '{"symbol":"D","beta":0.5}'), ("Z", '{"symbol":"Z"}')],
                                     "doc_id string, document string")
    new = spark.createDataFrame([(k, json.dumps(v)) for k, v in docs.items()], "doc_id string, document string")
    merged = {r.doc_id: json.loads(r.document) for r in snapshot.upsert_documents(existing, new).collect()}
    assert merged["Z"] == {"symbol": "Z"} and "beta" not in merged["D"]


def test_promotion_is_idempotent(spark):
    serving = spark.createDataFrame([tick(1, "A", 100), tick(1, "A", 100), tick(2, None, 100),
                                     tick(3, "B", None)], TICK_TABLE_SCHEMA)
    staged = spark.createDataFrame([tick(10, "A", 100), tick(11, "A", 200), tick(12, "A", 200, price=5.0),
                                    tick(13, "a", 100), tick(14, "B", 100)], TICK_TABLE_SCHEMA)
    once = snapshot.promote_staging(serving, staged)
    twice = snapshot.promote_staging(once, staged)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect())
    added = {r.seq for r in once.collect()} - {1, 2, 3}
    assert added == {12, 13, 14}


def test_universe_order_and_ranks(spark):
    uni = spark.createDataFrame([(0, "B"), (1, None), (2, "A"), (3, "B")], "ord long, symbol string")
    assert [(r.symbol, r.position) for r in universe.universe_symbols(uni).orderBy("position").collect()] == \
        [("B", 1), ("A", 2)]
    assert sorted((r.rank, r.symbol) for r in universe.stock_order(uni).collect()) == \
        [(1, "B"), (2, None), (3, "A"), (4, "B")]


def test_listing_rules(spark):
    el = '{"symbol":"%s","displaySymbol":"%s","description":"d","type":"","currency":"USD","mic":"%s","figi":"%s"}'
    body0 = "[" + ",".join([el % ("A", "A", "XNAS", "f1"), el % ("A", "A", "XNAS", "f2"),
                            el % ("A", "A", "XNYS", "f3"), '"not an object"', "7",
                            '{"symbol":null,"displaySymbol":"N"}']) + "]"
    rows = [(0, "US", 200, body0), (1, "NASDAQ", 200, "[" + el % ("A", "A", "XNAS", "f9") + "]"),
            (2, "NYSE", 200, '{"not": "an array"}'), (3, "AMEX", 502, "<html>down</html>")]
    resp = spark.createDataFrame(rows, "exch_ord int, exchange string, status int, body string")
    master = {(r.symbol, r.mic): r.ord for r in universe.symbol_master(resp).collect()}
    assert master == {("A", "XNAS"): 0, ("A", "XNYS"): 2, (None, None): 5}
    failures = [r.exchange for r in universe.listing_failures(resp).collect()]
    assert failures == ["AMEX"]


def _skewed(spark):
    # One hot key holds a third of the rows; some keys appear in a single bucket.
    random.seed(11)
    rows = []
    for i in range(1500):
        key = "HOT" if i % 3 == 0 else f"K{i % 37}"
        ts = random.randint(0, 20 * 3_600_000)
        value = None if i % 5 == 0 else i
        rows.append((key, ts, i, value))
    return rows, spark.createDataFrame(rows, "key string, ts long, id long, v long") \
        .withColumn("b", F.floor(F.col("ts") / 3_600_000))


def test_previous_and_carried_helpers_match_brute_force(spark):
    rows, df = _skewed(spark)
    prev = {r.id: (r.prev_ts, r.prev_id, r.prev_v) for r in
            with_previous(df, ["key"], "b", ["ts", "id"], ["v"]).collect()}
    carried = {r.id: r.last_v for r in with_carried_last(df, ["key"], "b", ["ts", "id"], "v", "last_v").collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        last = None
        for i, r in enumerate(rs):
            p = rs[i - 1] if i else None
            assert prev[r[2]] == ((p[1], p[2], p[3]) if p else (None, None, None))
            if r[3] is not None:
                last = r[3]
            assert carried[r[2]] == last


def test_running_max_before_matches_brute_force(spark):
    rows, df = _skewed(spark)
    got = {r.id: r.m for r in with_running_max_before(df, "id", "ts", "m", ranges=5).collect()}
    best = None
    for r in sorted(rows, key=lambda r: r[2]):
        assert got[r[2]] == best
        best = r[1] if best is None else max(best, r[1])


def test_misra_gries_bound_on_skewed_partitions():
    import pandas as pd
    random.seed(5)
    symbols = ["HOT"] * 3000 + [f"S{random.randint(0, 4000)}" for _ in range(7000)]
    random.shuffle(symbols)
    k = 50
    estimates, total = {}, len(symbols)
    for part in range(4):
        chunk = symbols[part::4]
        batches = [pd.DataFrame({"symbol": chunk[i:i + 500]}) for i in range(0, len(chunk), 500)]
        for out in misra_gries(iter(batches), k):
            assert out["symbol"].iloc[-1] is None and out["count"].iloc[-1] == len(chunk)
            for s, c in zip(out["symbol"][:-1], out["count"][:-1]):
                estimates[s] = estimates.get(s, 0) + c
    exact = {s: symbols.count(s) for s in set(symbols)}
    for s, c in exact.items():
        assert c - total / (k + 1) <= estimates.get(s, 0) <= c


def test_change_log_table(spark):
    log = ChangeLogTable(scratch_path(spark, "changes"), ["k"])
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    log.write(spark.createDataFrame([("a", 2)], schema), 1)
    log.write(spark.createDataFrame([("a", 2)], schema), 1)
    assert sorted(tuple(r) for r in log.read(spark, schema).collect()) == [("a", 2), ("b", 1)]


def test_text_fields_other_than_symbol_reject_numbers(spark):
    row = decode_one(spark, BASE + ',"name":5,"country":"5","exchange":false}')
    assert row.name is None and row.country == "5" and row.exchange is None


def test_running_max_before_with_clustered_ids(spark):
    random.seed(8)
    ids = list(range(1000)) + [10 ** 12 + i for i in range(500)] + [2 ** 50 + 7 * i for i in range(300)]
    rows = [(i, random.randint(0, 10 ** 6)) for i in ids]
    df = spark.createDataFrame(rows, "id long, ts long").repartition(7)
    got = {r.id: r.m for r in with_running_max_before(df, "id", "ts", "m", ranges=5).collect()}
    best = None
    for i, ts in sorted(rows):
        assert got[i] == best
        best = ts if best is None else max(best, ts)


def test_drill_stops_after_a_write_and_resumes_without_duplicates(spark):
    from tickyard.sources.store import BatchTable
    from tickyard.sources.topic import file_topic_source, land_in_steps
    from tickyard.streaming.consumers import WideBatchStager, start_wide_consumer
    from tickyard.streaming.drills import crash_after, run_until_stopped

    values = ['{"symbol":"S%d","timestamp":%d,"price":1.5}' % (i % 3, i) for i in range(40)] + ["junk"]
    msgs = messages(spark, values)
    topic, staging = scratch_path(spark, "drill-topic"), BatchTable(scratch_path(spark, "drill-staging"))
    checkpoint = scratch_path(spark, "drill-ckpt")
    land_in_steps(msgs.where("msg_id < 20"), topic, 2)
    stager = WideBatchStager(staging, on_written=crash_after(1))

    def start():
        return start_wide_consumer(file_topic_source(spark, topic, 1), stager, checkpoint)
    assert run_until_stopped(start)            # stopped right after batch 1 was written
    land_in_steps(msgs.where("msg_id >= 20"), topic, 2)
    assert not run_until_stopped(start)        # resumes: replays batch 1, then the backlog
    rows = staging.read_with_batch(spark, TICK_TABLE_SCHEMA).collect()
    assert sorted(r.seq for r in rows) == list(range(40))
    assert len({r.batch_id for r in rows}) == 4


def test_sequence_helpers_treat_null_keys_as_one_key(spark):
    rows = [(None, 0, 1, 10), (None, 4_000_000, 2, None), (None, 8_000_000, 3, 30), ("K", 0, 4, 40),
            ("K", 9_000_000, 5, None)]
    df = spark.createDataFrame(rows, "key string, ts long, id long, v long") \
        .withColumn("b", F.floor(F.col("ts") / 3_600_000))
    prev = {r.id: r.prev_id for r in with_previous(df, ["key"], "b", ["ts", "id"], []).collect()}
    assert prev == {1: None, 2: 1, 3: 2, 4: None, 5: 4}
    carried = {r.id: r.c for r in with_carried_last(df, ["key"], "b", ["ts", "id"], "v", "c").collect()}
    assert carried == {1: 10, 2: 10, 3: 30, 4: 40, 5: 40}


def test_change_set_ignores_number_format_and_key_order(spark):
    existing = spark.createDataFrame([
        ("A", '{"price": 29183381.6, "symbol": "A", "timestamp": 1700000000000}'),
        ("B", '{"symbol": "B", "price": 1.0, "sector": "Tech"}'),
        ("C", '{"symbol": "C", "price": 2.0}'),
    ], "doc_id string, document string")
    new = spark.createDataFrame([
        ("A", '{"symbol":"A","timestamp":1.7E12,"price":2.91833816E7}'),
        ("B", '{"symbol":"B","price":1.0}'),
        ("C", '{"symbol":"C","price":2.5}'),
        ("D", '{"symbol":"D"}'),
    ], "doc_id string, document string")
    got = {r.doc_id: r.change for r in snapshot.index_change_set(existing, new).collect()}
    assert got == {"A": "unchanged", "B": "changed", "C": "changed", "D": "new"}
