"""Hard negatives against all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickyard.llm import hard_negatives
from tickyard.llm.hard_negatives import SortedLists, mine_hard_negatives

SCHEMA = "id long, label int, embedding array<float>, score int"


def rows(n=300, size=5, labels=3):
    rng = np.random.default_rng(5)
    x = np.round(rng.standard_normal((n, size)), 1)  # many ties
    x[::11] = x[0]
    return [(i, int(rng.integers(labels)), v.tolist(), 0) for i, v in enumerate(x.astype(np.float32))]


def by_all_pairs(rows, step):
    scaled = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, label, v, _ in rows}
    out = set()
    for anchor, (label, x) in scaled.items():
        if anchor % step:
            continue
        scored = sorted((-int(x @ y), i, kind) for i, (kind, y) in scaled.items() if i != anchor)
        for goal, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(s, i) for s, i, kind in scored if kind != label and 50 * -goal <= 100 * -s <= 95 * -goal][:3]
            out |= {(anchor, positive, r, i, -goal, -s) for r, (s, i) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block", [8192, 60])
def test_equal_to_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block // 4)
    given = rows()
    odd = [(1000, None, [1.0] * 5, 0), (1050, 1, None, 0), (1100, 1, [math.nan] * 5, 0), (None, 1, [9.0] * 5, 0),
           (1150, 2, [1.0, None, 1.0, 1.0, 1.0], 0), given[10], given[10], (given[7][0], 9, [5.0] * 5, 0)]
    df = spark.createDataFrame(given + odd, SCHEMA).repartition(3)
    found = [tuple(r) for r in mine_hard_negatives(df, "id", F.col("id") % 10 == 0).collect()]
    assert len(found) > 100 and len(found) == len(set(found))
    assert set(found) == by_all_pairs(given, 10)


def test_few_rows(spark):
    for few in ([], [(0, 1, [1.0], 0)], [(0, 1, [0.0], 0), (1, 1, [0.0], 0), (2, 1, [], 0)]):
        assert mine_hard_negatives(spark.createDataFrame(few, SCHEMA), "id", F.lit(True)).count() == 0


def test_search_stops_early():
    x = np.array([[i, 0] for i in range(2000)])
    met = next(SortedLists(np.arange(2000), x).search(np.array([3, -1])))
    assert len(met[0]) < 100 and met[0].max() == 1999
    assert met[2] < np.sort(met[1])[-5]
