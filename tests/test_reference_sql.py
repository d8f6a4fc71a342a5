"""Every job that ships reference SQL returns the same rows as that SQL (DuckDB)."""

import duckdb
import pytest

from compare import assert_same_rows
from tickyard.plans import runs as batch_runs
from tickyard.reference_sql import reference_sql
from tickyard.sources.tables import TABLES

SQL = reference_sql()


def _oracle(root, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(SQL))
def test_job_matches_reference_sql(spark, tables_root, job, dataset):
    root = str(tables_root / dataset)
    df = getattr(batch_runs, job)(spark, root)
    columns = df.columns
    actual = [tuple(r) for r in df.collect()]
    expected = _oracle(root, SQL[job], columns)
    assert_same_rows(actual, expected, columns, context=f"{job}@{dataset}")
