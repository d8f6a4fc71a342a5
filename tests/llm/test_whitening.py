"""Whitening against numpy's eigenvectors of the same covariance."""

import math

import numpy as np
import pytest

from tickyard.llm.contour import count_above, largest_eigenpairs
from tickyard.llm.whitening import whiten

SCHEMA = "id long, embedding array<float>, component string"


def embeddings(n=80, size=6):
    x = np.random.default_rng(3).standard_normal((n, size)).astype(np.float32) * np.arange(1, size + 1, dtype=np.float32)
    return [(i, row.tolist(), "x") for i, row in enumerate(x)]


def test_equal_to_numpy(spark):
    rows = embeddings()
    rows += [(100, rows[0][1], "x"), (0, rows[0][1], "x"), (None, rows[1][1], None)]  # copies count once in the fit
    odd = [(200, None, "x"), (201, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (202, [math.nan] * 6, "x"), (203, [math.inf] * 6, "x")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA), "id").collect()
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(rows)
    by_key = {(r.id, r.component): r for r in found}
    for (id, *_), own in zip(rows, x, strict=True):
        for c in range(1, 5):
            r = by_key[id, c]
            assert (r.n, r.deviation) == (n, int(((n * own - sums) ** 2).sum()))
            projected = (own - sums / n) @ vectors[:, -c] / math.sqrt(values[-c])
            assert abs(r.whitened) == pytest.approx(abs(projected), abs=1e-9)
            assert r.explained == pytest.approx(values[-c] / values.sum())
            assert r.identity_error < 1e-9


def test_without_variance(spark):
    one = embeddings(1)
    for rows in ([], one, one * 3, [(1, None, None)], [(1, [], None), (2, [], None)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA), "id").count() == 0
    short = whiten(spark.createDataFrame([(1, [1.0], None), (2, [1.0, 2.0], None)], SCHEMA), "id").collect()
    assert [(r.component, r.n, abs(round(r.whitened, 6))) for r in short] == [(1, 2, 1.0)] * 2


def test_far_values(spark):
    rows = embeddings() + [(500, [1e30] * 6, None)]
    found = {r.id: r for r in whiten(spark.createDataFrame(rows, SCHEMA), "id").collect()}
    assert len(found) == len(rows) and found[500].deviation is None


@pytest.mark.parametrize("values", [[9, 5, 4, 3, 1], [5, 5, 5, 5, 5, 1], [7, 2, 0, 0, 0, 0], [1e9, 3, 2, 1, 0.5], [3]])
def test_largest_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    wanted = [v for v in values if v][:4]
    found, vectors = largest_eigenpairs(matrix, 4)
    assert found == pytest.approx(wanted)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values) * len(values)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(wanted)), abs=1e-12)
    assert count_above(matrix, 2.5) == sum(v > 2.5 for v in values)
