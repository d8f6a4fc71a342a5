"""Samples of the values in a column, of a stated size whatever the size of the table."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_values(rows: DataFrame, column: str, by: str, size: int) -> dict[Any, list[Any]]:
    """At most ``size`` distinct values of ``column`` for each value of ``by``, which must have few.

    Those with the smallest hashes are taken, so neither the order of rows nor their copies matter. A first pass
    counts the distinct values by the magnitude of their hash; the second fetches only the magnitudes needed, about
    twice the sample at most.
    """
    code = F.xxhash64(column).bitwiseAND((1 << 63) - 1)
    level = F.ceil(F.log2(code + 1.0)).cast("int")
    counted = rows.groupBy(F.col(by).alias("key"), level.alias("level")).agg(F.approx_count_distinct(code).alias("n"))
    limits: dict[Any, int] = {}
    taken: dict[Any, int] = {}
    for key, top, n in sorted(counted.where("key is not null and level is not null").collect(), key=lambda r: r.level):
        if taken.get(key, 0) < size:
            limits[key], taken[key] = top, taken.get(key, 0) + n
    out: dict[Any, list[Any]] = {key: [] for key in limits}
    if limits:
        wanted = F.lit(False)
        for key, top in limits.items():
            wanted |= (level <= top) & (F.col(by) == F.lit(key))
        # The hash comes first, so that most rows never need ``by``.
        few = rows.where((level <= max(limits.values())) & wanted).select(by, column, code.alias("code")).distinct()
        for key, value, _ in sorted(few.collect(), key=lambda r: (r[2], str(r[1]))):
            if len(out[key]) < size:
                out[key].append(value)
    return out
