"""Newest row per key, as an aggregate rather than a window.

``max(struct(order..., values...))`` picks the whole winning row per key with
a partial (map-side) aggregate before the shuffle, so a hot key that holds a
large share of the rows is reduced inside every input task instead of being
gathered into one. The struct's leading fields are the ordering; the rest are
carried along, so the winner's nulls are never filled from older rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def latest_rows(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    ``columns`` are the output columns (keys included, in output order).
    Rows tied on the whole ``order`` tuple must be identical for the result
    to be deterministic.
    """
    carried = [c for c in columns if c not in keys]
    packed = F.struct(*[o.alias(f"_order{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in carried])
    winners = df.groupBy(*keys).agg(F.max(packed).alias("_winner"))
    return winners.select(*[F.col(c) if c in keys else F.col("_winner." + c).alias(c) for c in columns])


def newest_first_key(timestamp: str = "timestamp", tiebreak: str = "seq") -> list[Column]:
    """Ordering where a null timestamp counts as newest, then timestamp, then ``tiebreak``."""
    return [F.col(timestamp).isNull(), F.col(timestamp), F.col(tiebreak)]
