"""A search index: documents that are replaced whole, each under its own id.

``SearchIndex`` writes to a server that takes bulk requests (Elasticsearch,
OpenSearch) through the data source below, or to a folder in any of Spark's
file formats. Writing a batch again changes nothing in either, so a stream can
replay it after a restart.
"""

from __future__ import annotations

import base64
import json
import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, Observation, Row, SparkSession, functions as F, types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage

from tickyard.sources.store import ChangeLogTable

BULK = "search_bulk"
DOCUMENT_COLUMNS = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("document", T.StringType())])


def bulk_lines(doc_id: str, document: str | None) -> str:
    """A document's part of a bulk request: put it under its id, or delete the id when there is none."""
    if document is None:
        return json.dumps({"delete": {"_id": doc_id}}) + "\n"
    return json.dumps({"index": {"_id": doc_id}}) + "\n" + document.replace("\n", " ") + "\n"


class BulkWriter(DataSourceWriter, DataSourceStreamWriter):
    """Sends each partition's rows (doc_id, document) in requests of bounded size.

    Options: ``address`` and ``index``; ``documents`` per request (1,000);
    ``retries`` of documents that a busy server turns away (8), with growing
    pauses; ``user`` and ``password``. Any other refusal fails the write.
    """

    def __init__(self, options: dict[str, str]) -> None:
        self.url = f"{options['address'].rstrip('/')}/{options['index']}"
        self.size = int(options.get("documents", "1000"))
        self.retries = int(options.get("retries", "8"))
        self.headers = {"Content-Type": "application/x-ndjson"}
        if "user" in options:
            login = f"{options['user']}:{options.get('password', '')}".encode()
            self.headers["Authorization"] = "Basic " + base64.b64encode(login).decode()

    def call(self, method: str, path: str = "", body: str | None = None) -> dict:
        data = None if body is None else body.encode()
        with urlopen(Request(self.url + path, data, self.headers, method=method), timeout=60) as answer:
            return json.loads(answer.read() or b"{}")

    def ensure_index(self) -> None:
        """Create the index when it is absent; one that exists keeps its documents and settings."""
        try:
            self.call("HEAD")
        except HTTPError as error:
            if error.code != 404:
                raise
            self.call("PUT")

    def send(self, documents: list[tuple[str, str | None]]) -> None:
        for attempt in range(self.retries + 1):
            answer = self.call("POST", "/_bulk", "".join(bulk_lines(*d) for d in documents))
            results = [next(iter(item.values())) for item in answer["items"]]
            busy = [d for d, r in zip(documents, results, strict=True) if r["status"] == 429]
            refused = [r for d, r in zip(documents, results, strict=True)
                       if r["status"] >= 300 and r["status"] != 429 and not (r["status"] == 404 and d[1] is None)]
            if refused:
                raise OSError(f"the index refused {len(refused)} documents, the first with {refused[0]}")
            if not busy:
                return
            documents = busy
            time.sleep(min(30, 0.5 * 2**attempt))
        raise OSError(f"the index was too busy for {len(documents)} documents")

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        held: list[tuple[str, str | None]] = []
        for row in iterator:
            held.append((row.doc_id, row.document))
            if len(held) >= self.size:
                self.send(held)
                held = []
        if held:
            self.send(held)
        return WriterCommitMessage()


class BulkIndexSource(DataSource):
    """Spark format ``search_bulk``: writes rows (doc_id, document), batch or streaming, through bulk requests."""

    @classmethod
    def name(cls) -> str:
        return BULK

    def writer(self, schema: T.StructType, overwrite: bool) -> BulkWriter:
        writer = BulkWriter(self.options)
        writer.ensure_index()
        return writer

    def streamWriter(self, schema: T.StructType, overwrite: bool) -> BulkWriter:
        return self.writer(schema, overwrite)


@dataclass(frozen=True)
class SearchIndex:
    """An index named ``name`` at ``address``: the server's URL for ``search_bulk``, else a shared folder.

    ``existing`` is a folder of documents (Parquet) that an index kept in
    files held before; it is read, never written.
    """

    name: str
    address: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    existing: str | None = None

    def _changes(self) -> ChangeLogTable:
        return ChangeLogTable(f"{self.address.rstrip('/')}/{self.name}", ["doc_id"], self.format, self.options)

    def write(self, documents: DataFrame, batch_id: int = 0) -> int:
        """Put each document under its id and remove ids whose document is null; returns how many were put.

        ``documents`` has each id once. In files, a batch takes the place of
        one written under the same number, and later numbers win.
        """
        counts = Observation()
        rows = documents.select("doc_id", "document").observe(counts, F.count("document").alias("written"))
        if self.format == BULK:
            rows.sparkSession.dataSource.register(BulkIndexSource)
            rows.write.format(BULK).mode("append").options(
                **self.options, address=self.address, index=self.name).save()
        else:
            self._changes().write(rows, batch_id)
        return counts.get["written"]

    def read(self, spark: SparkSession) -> DataFrame:
        """The documents of an index kept in files, one row per id."""
        base = None if self.existing is None else spark.read.parquet(self.existing)
        return self._changes().read(spark, DOCUMENT_COLUMNS, base).where(F.col("document").isNotNull())
