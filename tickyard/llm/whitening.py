"""Whiten embeddings: the largest principal components, each scaled to a variance of one.

Three passes over the distinct vectors count and sum them, sum the products of their centred entries, and check the
whitened values. The components come from the covariance by contour integration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.llm.contour import largest_eigenpairs
from tickyard.llm.vectors import SCALE, filled_up, matrix, usable, whole_numbers
from tickyard.session import materialize

COMPONENTS = 4
_LARGEST = float(2**62)


def _summed(rows: DataFrame, size: int, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the matrix that ``add`` makes of some of them; each task gives its rows once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, any_rows = 0, False
        for batch in batches:
            total, any_rows = total + add(matrix(batch.column("x"), size)), True
        if any_rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["row", "part"])

    out = add(np.zeros((0, size), np.int64))
    if out.size:
        kind = "long" if out.dtype.kind == "i" else "double"
        parts = rows.select("x").mapInArrow(run, f"row long, part array<{kind}>").groupBy("row")
        for row, *cells in parts.agg(*(F.sum(F.col("part")[i]) for i in range(out.shape[1]))).collect():
            out[row] = cells
    return out


def whiten(df: DataFrame, id: str, vector: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Rows (id, component, n, deviation, whitened, explained, identity_error), one for each usable row and component.

    Entries are taken times ``scale`` and rounded down. The components are fitted to the ``n`` distinct vectors and
    numbered from 1 by falling variance; ``explained`` is a component's share of all variance. ``deviation`` is the
    vector's squared distance from the mean, times n squared, and null beyond a long's range. ``identity_error`` is
    the largest difference between the whitened values' covariance and the identity.

    Rows whose vector is null or has null or non-finite entries are left out. Shorter vectors count as filled up with
    zeros. Repeated rows each have their result. Components without variance have none, so that equal vectors, a
    single one or an empty table give no rows. The driver holds the covariance, which is as large as the square of
    the vectors' length.
    """
    rows = df.where(usable(vector)).select(F.col(id).alias("_id"), whole_numbers(vector, scale).alias("x"))
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.select("_id", filled_up("x", size).alias("x"))
    distinct = materialize(rows.select("x").distinct())
    counted = _summed(distinct, size, lambda x: np.append(x.sum(0), len(x))[None])[0]
    n, sums = int(counted[-1]), counted[:-1]
    mean = sums / max(1, n)

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _summed(distinct, size, products) / max(1, n)
    values, vectors = largest_eigenpairs(covariance, components)
    found, factors = len(values), vectors / np.sqrt(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        return ((x - mean) @ factors).T @ ((x - mean) @ factors)

    check = _summed(distinct, size, whitened_products) / max(1, n) - np.eye(found)
    error, explained = float(np.abs(check).max(initial=0)), values / max(np.trace(covariance), 1e-300)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), size)
            far = (((x - mean) * n) ** 2).sum(1) >= _LARGEST
            with np.errstate(over="ignore"):
                deviation = ((x * n - sums) ** 2).sum(1)
            times = len(x) * found
            yield pa.RecordBatch.from_arrays([
                batch.column("_id").take(pa.array(np.repeat(np.arange(len(x)), found))),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(times, n)), pa.array(np.repeat(deviation, found), mask=np.repeat(far, found)),
                pa.array(((x - mean) @ factors).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(times, error))], names)

    names = [id, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kind = df.schema[id].dataType.simpleString()
    return rows.mapInArrow(apply, f"`{id}` {kind}, component int, n long, deviation long, whitened double, "
                                  "explained double, identity_error double")
