"""Vectors of embeddings as whole numbers, whose sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    bad = F.exists(F.col(vector), lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """Each entry times ``scale``, rounded down, as an array of longs."""
    return F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * F.lit(float(scale))))


def filled_up(vector: str, size: int) -> Column:
    """A vector with zeros behind it, up to ``size`` entries."""
    return F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(vector)))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` entries each as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)
