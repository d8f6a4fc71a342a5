"""The search index as a sink: bulk requests to a server, files, and the upkeep of stored documents."""

import io
import json
from urllib.error import HTTPError

import pytest
from pyspark.sql import Row

from tickyard.operators.snapshot import cleaned_documents
from tickyard.plans.serving import clean_index
from tickyard.session import scratch_path
from tickyard.sources import search_index
from tickyard.sources.search_index import BulkIndexSource, SearchIndex

SCHEMA = "doc_id string, document string"


class Server:
    """Answers bulk requests in place of a server; it is busy for an id's first ``busy`` requests."""

    def __init__(self, busy=(), refuse=()):
        self.documents, self.requests = None, []
        self.busy, self.refuse = set(busy), set(refuse)

    def __call__(self, request, timeout):
        self.requests.append((request.get_method(), request.full_url))
        if request.get_method() == "HEAD" and self.documents is None:
            raise HTTPError(request.full_url, 404, "absent", {}, io.BytesIO())
        if request.get_method() == "PUT":
            self.documents = {}
        items, lines = [], (request.data or b"").decode().splitlines()
        while lines:
            action, meta = next(iter(json.loads(lines.pop(0)).items()))
            document = json.loads(lines.pop(0)) if action == "index" else None
            status = 429 if meta["_id"] in self.busy else 400 if meta["_id"] in self.refuse else 200
            self.busy.discard(meta["_id"])
            if status == 200 and action == "index":
                self.documents[meta["_id"]] = document
            elif status == 200 and self.documents.pop(meta["_id"], None) is None:
                status = 404
            items.append({action: {"_id": meta["_id"], "status": status}})
        return io.BytesIO(json.dumps({"items": items}).encode())


def bulk_write(monkeypatch, server, rows, **options):
    monkeypatch.setattr(search_index, "urlopen", server)
    monkeypatch.setattr(search_index.time, "sleep", lambda s: None)
    source = BulkIndexSource({"address": "http://index.test/", "index": "stocks", **options})
    source.writer(None, False).write(iter([Row(doc_id=i, document=d) for i, d in rows]))


def test_bulk_requests_replace_by_id(monkeypatch):
    server = Server(busy=["B"])
    rows = [("A", '{"price":1}'), (" b\n", '{\n"price":2}'), ("B", '{"price":3}'), ("", "{}"), ("gone", None)]
    for _ in range(2):  # a repeated write changes nothing
        bulk_write(monkeypatch, server, rows, documents="2")
        assert server.documents == {"A": {"price": 1}, " b\n": {"price": 2}, "B": {"price": 3}, "": {}}
    assert server.requests.count(("PUT", "http://index.test/stocks")) == 1
    bulk_write(monkeypatch, server, [("A", None)])
    assert "A" not in server.documents


def test_refused_documents_fail_the_write(monkeypatch):
    with pytest.raises(OSError, match="refused 1 documents"):
        bulk_write(monkeypatch, Server(refuse=["A"]), [("A", "{}"), ("B", "{}")])
    with pytest.raises(OSError, match="too busy"):
        bulk_write(monkeypatch, Server(busy=["A"]), [("A", "{}")], retries="0")


@pytest.mark.parametrize("format", ["json", "parquet", "orc"])
def test_index_in_files(spark, format):
    index = SearchIndex("stocks", scratch_path(spark, "index"), format)
    assert index.read(spark).count() == 0
    first = spark.createDataFrame([("A", "{}"), ("B", '{"price":1}'), ("", "{}")], SCHEMA)
    assert index.write(first, 0) == index.write(first, 0) == 3
    assert index.write(spark.createDataFrame([("B", None), ("A", '{"price":2}')], SCHEMA), 1) == 1
    assert {tuple(r) for r in index.read(spark).collect()} == {("A", '{"price":2}'), ("", "{}")}


STORED = {
    "A": ('{"symbol":"A","price":1}', "keep", {"symbol": "A", "price": 1.0}),
    "B": ('{"symbol":"B","sector":"Tech"}', "rewrite", {"symbol": "B", "finnhubIndustry": "Tech"}),
    "C": ('{"symbol":"C","sector":"Old","finnhubIndustry":"New"}', "rewrite", {"symbol": "C", "finnhubIndustry": "New"}),
    "D": ('{"symbol":"D","sector":5,"price":"1","name":null,"beta":NaN}', "rewrite", {"symbol": "D"}),
    "E": ('{"symbol":"E"} x', "reject", None),
    "F": ("[]", "reject", None),
    "G": ('{"symbol":7,"timestamp":1.5}', "rewrite", {"symbol": "7"}),
    "H": ("{}", "keep", {}),
    "gone": ('{"symbol":"gone"}', "delete", None),
    "a": ("junk", "delete", None),
}


def test_cleaning_twice_keeps_everything(spark):
    stored = scratch_path(spark, "stored")
    spark.createDataFrame([(k, v[0]) for k, v in STORED.items()], SCHEMA).write.parquet(stored)
    master = spark.createDataFrame([(s,) for s in [*"ABCDEFGH", "A", None]], "symbol string")
    index, held = SearchIndex("stocks", scratch_path(spark, "index"), existing=stored), scratch_path(spark, "held")
    found = {r.doc_id: r for r in clean_index(index, index.read(spark), master, held).collect()}
    assert {k: (r.action, r.document and json.loads(r.document)) for k, r in found.items()} == {
        k: v[1:] for k, v in STORED.items()}
    assert {tuple(r)[:2] for r in spark.read.parquet(held).collect()} == {(k, STORED[k][0]) for k in "EF"}
    again = cleaned_documents(index.read(spark), master).collect()
    assert {r.doc_id: r.action for r in again} == dict.fromkeys("ABCDGH", "keep")
