"""Reporting jobs on rows made up for these tests, with results worked out by hand."""

from tickyard.operators.monitoring import repeated_slim_documents
from tickyard.plans.reporting import build_reporting_mart
from tickyard.schemas import TICK_TABLE_SCHEMA

DAY_MS = 86_400_000


def test_documents_held_twice(spark):
    tick = '{"symbol":"A","price":1.5,"volume":3,"timestamp":7}'
    texts = [(1, tick), (1, tick), (2, tick), (3, '{"symbol":"B"}'), (4, "junk"), (5, None)]
    rows = spark.createDataFrame([(i, t and bytearray(t.encode())) for i, t in texts], "msg_id long, value binary")
    found = {r.symbol: (r.price, r.copies, r.messages) for r in repeated_slim_documents(rows).collect()}
    assert found == {"A": (1.5, 3, 2), None: (None, 2, 2)}


def test_facts_keep_the_profile_valid_on_their_day(spark, tmp_path):
    def tick(seq, day, price, name, symbol="A"):
        given = {"seq": seq, "symbol": symbol, "timestamp": day and day * DAY_MS + seq, "price": price, "name": name}
        return tuple(given.get(f) for f in TICK_TABLE_SCHEMA.fieldNames())

    rows = [tick(1, 1, 10.0, None), tick(2, 2, 11.0, "Old"), tick(3, 2, None, "New"), tick(4, 3, 12.0, "New"),
            tick(4, 3, 12.0, "New"), tick(5, None, 13.0, "None"), tick(6, 3, 14.0, "None", None)]
    facts = build_reporting_mart(spark.createDataFrame(rows, TICK_TABLE_SCHEMA), f"{tmp_path}/c", f"{tmp_path}/f")
    assert sorted((r.close, r.name, r.company_from_ms) for r in facts.collect()) == [
        (10, None, None), (11, "Old", 2 * DAY_MS + 2), (12, "New", 2 * DAY_MS + 3)]
    assert spark.read.parquet(f"{tmp_path}/c").count() == 2
