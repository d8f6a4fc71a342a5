"""Approximate aggregates in bounded memory.

* distinct symbols per day: HyperLogLog++ (``approx_count_distinct``);
* daily price quartiles: Spark's mergeable quantile summaries
  (``percentile_approx``), with an accuracy that bounds the rank error;
* heavy symbols: a Misra-Gries summary of ``k`` counters per partition.
  Summaries of all partitions are summed per symbol; the sum undercounts a
  symbol by at most total / (k + 1), so with k = 2,000 every estimate is
  within 0.05% of the total: cutting at 1% minus that error lists every
  symbol with at least 1% and none below 0.95%.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from tickyard.functions.timeparts import utc_day
from tickyard.operators.bars import counted_price
from tickyard.operators.monitoring import valid_ticks_once
from tickyard.operators.ticks import decode_wide_ticks, required_fields
from tickyard.session import materialize

HEAVY_COUNTERS = 2_000


def approx_distinct_symbols_daily(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct exact symbols per UTC day among valid wide ticks."""
    ticks = required_fields(decode_wide_ticks(messages))
    return ticks.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("symbol", rsd).alias("distinct_symbols"))


def approx_price_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily 25th, 50th and 75th percentile price per symbol."""
    ticks = staged.where(counted_price()).withColumn("day", utc_day(F.col("timestamp")))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = ticks.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("symbol", "day", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


_SUMMARY = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("count", T.LongType())])


def misra_gries(batches: Iterator[pd.DataFrame], k: int = HEAVY_COUNTERS) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition's ``symbol`` column, at most ``k`` counters.

    A last row with a null symbol carries the partition's row count, so the
    total is known without a second pass over the input.
    """
    counters: dict[str, int] = {}
    rows = 0
    for pdf in batches:
        rows += len(pdf)
        for symbol, n in pdf["symbol"].value_counts(dropna=True).items():
            counters[symbol] = counters.get(symbol, 0) + int(n)
        if len(counters) > k:
            cut = sorted(counters.values(), reverse=True)[k]
            counters = {s: c - cut for s, c in counters.items() if c > cut}
    yield pd.DataFrame({"symbol": list(counters.keys()) + [None], "count": list(counters.values()) + [rows]},
                       columns=["symbol", "count"]).astype({"count": "int64"})


def approx_heavy_symbols(messages: DataFrame, share: float = 0.01, k: int = HEAVY_COUNTERS) -> DataFrame:
    """Symbols with at least ``share`` of valid ticks, counted with per-partition summaries."""
    ticks = valid_ticks_once(messages, ["msg_id", "symbol"]).select("symbol")
    # At most k + 1 rows per input partition: small enough to keep and read twice.
    summaries = materialize(ticks.mapInPandas(lambda it: misra_gries(it, k), _SUMMARY))
    total = summaries.where(F.col("symbol").isNull()).agg(F.sum("count")).first()[0] or 0
    estimates = summaries.where(F.col("symbol").isNotNull()).groupBy("symbol") \
        .agg(F.sum("count").alias("est_ticks"))
    # Estimates undercount by at most total / (k + 1) and never overcount, so this cut lists
    # every symbol at or above ``share`` and none below ``share`` minus that error.
    cut = share * total - total / (k + 1)
    return estimates.where(F.col("est_ticks") >= F.lit(cut)).select("symbol", F.col("est_ticks").cast("long"))
