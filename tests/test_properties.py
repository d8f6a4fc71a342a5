"""Properties over generated rows: codec round trip, idempotent merges, order-free snapshots.

All rows are generated for the tests.
"""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings, strategies as st

from tickyard.operators import snapshot, ticks
from tickyard.schemas import MESSAGE_SCHEMA, TICK_TABLE_SCHEMA, WIDE_FIELDS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
longs = st.one_of(st.none(), st.integers(min_value=-(2 ** 62), max_value=2 ** 62))


def tick_rows(min_size=1, max_size=25):
    fields = []
    for name, dtype in WIDE_FIELDS:
        kind = dtype.simpleString()
        fields.append(text if kind == "string" else longs if kind == "bigint" else doubles)
    row = st.tuples(*fields)
    return st.lists(row, min_size=min_size, max_size=max_size).map(
        lambda rs: [(i,) + r for i, r in enumerate(rs)])


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    if isinstance(a, float) and isinstance(b, float):
        return a == b and math.copysign(1, a) == math.copysign(1, b)
    return a == b


@SETTINGS
@given(rows=tick_rows())
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, TICK_TABLE_SCHEMA)
    encoded = ticks.encode_ticks(df, keep=["seq"])
    landed = encoded.selectExpr("seq AS msg_id", "0 AS kafka_partition", "seq AS kafka_offset",
                                "current_timestamp() AS arrived_at", "value")
    back = {r.msg_id: r for r in ticks.decode_wide_ticks(landed).collect()}
    for r in rows:
        got = back[r[0]]
        for (name, _), value in zip(WIDE_FIELDS, r[1:]):
            assert same(value, got[name]), (name, value, got[name])


@SETTINGS
@given(existing=st.dictionaries(st.text(max_size=3), st.text(max_size=5), max_size=8),
       new=st.dictionaries(st.text(max_size=3), st.text(max_size=5), max_size=8))
def test_upsert_is_idempotent_and_replaces_whole_documents(spark, existing, new):
    schema = "doc_id string, document string"
    e = spark.createDataFrame(list(existing.items()), schema)
    n = spark.createDataFrame(list(new.items()), schema)
    once = snapshot.upsert_documents(e, n)
    twice = snapshot.upsert_documents(once, n)
    expected = {**existing, **new}
    assert dict(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == sorted(expected.items())


symbols = st.sampled_from(["A", "B", "a", " A", ""])
message = st.tuples(symbols, st.integers(min_value=0, max_value=50),
                    st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, float("nan"), float("inf")])))


@SETTINGS
@given(base=st.lists(message, min_size=1, max_size=30), repeats=st.lists(st.integers(min_value=0, max_value=29)))
def test_latest_quotes_ignore_repeats_and_order(spark, base, repeats):
    def as_rows(items):
        out = []
        for msg_id, (sym, ts, price) in items:
            body = '{"symbol":"%s","timestamp":%d,"price":%s}' % (
                sym, ts, "null" if price is None else ("NaN" if math.isnan(price) else
                                                       "Infinity" if math.isinf(price) else repr(price)))
            out.append((msg_id, 0, msg_id, dt.datetime(2025, 1, 6), body.encode()))
        return out
    items = list(enumerate(base))
    extra = [items[i % len(items)] for i in repeats]
    shuffled = list(reversed(items + extra))

    def latest(rows):
        df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
        return sorted((tuple(r) for r in ticks.latest_valid_quotes(df).select("symbol", "msg_id").collect()))
    assert latest(as_rows(items)) == latest(as_rows(shuffled))
