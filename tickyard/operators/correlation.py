"""Pairwise Pearson correlation of daily returns, computed block by block.

Symbols are hashed into blocks. Every daily return is sent to each block
pair its symbol's block takes part in, and each block pair is one group that
computes all its pairs' co-moment sums with matrix products (numpy) over the
days both symbols have a return. Group size is two blocks of daily series,
bounded by the block size and the calendar, however many ticks a symbol has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from tickyard.operators.bars import daily_returns

_OUT = T.StructType([
    T.StructField("symbol_a", T.StringType()), T.StructField("symbol_b", T.StringType()),
    T.StructField("days", T.LongType()), T.StructField("corr", T.DoubleType()),
])


def _pairs_of_blocks(pdf: pd.DataFrame, min_days: int) -> pd.DataFrame:
    lo, hi = int(pdf["_lo"].iloc[0]), int(pdf["_hi"].iloc[0])
    wide = pdf.pivot_table(index="day", columns="symbol", values="ret", aggfunc="first")
    symbols = np.array(wide.columns, dtype=object)
    blocks = pdf.drop_duplicates("symbol").set_index("symbol")["_block"].reindex(symbols).to_numpy()
    x = wide.to_numpy(dtype="float64")
    present = ~np.isnan(x)
    # Centre each series on its own mean to keep the co-moment sums well conditioned.
    means = np.nanmean(x, axis=0)
    xc = np.where(present, x - means, 0.0)
    m = present.astype("float64")
    a_idx = np.where(blocks == lo)[0]
    b_idx = np.where(blocks == hi)[0]
    xa, xb, ma, mb = xc[:, a_idx], xc[:, b_idx], m[:, a_idx], m[:, b_idx]
    n = ma.T @ mb
    sx, sy = xa.T @ mb, ma.T @ xb
    sxx, syy = (xa * xa).T @ mb, ma.T @ (xb * xb)
    sxy = xa.T @ xb
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sxy - sx * sy / n
        vx = sxx - sx * sx / n
        vy = syy - sy * sy / n
        corr = cov / np.sqrt(vx * vy)
    # Where a return outside the shared days dominates the sums, little of a variance is left to trust;
    # such pairs are computed again from their shared days alone.
    doubtful = (n >= min_days) & ~((vx > 1e-6 * sxx) & (vy > 1e-6 * syy))
    for i, j in zip(*np.nonzero(doubtful)):
        both = present[:, a_idx[i]] & present[:, b_idx[j]]
        u, v = x[both, a_idx[i]], x[both, b_idx[j]]
        u, v = u - u.mean(), v - v.mean()
        norm = np.sqrt((u @ u) * (v @ v)) if np.ptp(u) > 0 and np.ptp(v) > 0 else 0.0
        corr[i, j] = u @ v / norm if norm > 0 else np.nan
    ok = (n >= min_days) & ~np.isnan(corr)
    sa = symbols[a_idx][:, None]
    sb = symbols[b_idx][None, :]
    sa_b = np.broadcast_to(sa, n.shape)
    sb_b = np.broadcast_to(sb, n.shape)
    less = np.vectorize(lambda u, v: u.encode("utf-8") < v.encode("utf-8"), otypes=[bool])(sa_b, sb_b) \
        if n.size else np.zeros(n.shape, dtype=bool)
    # Within one block each unordered pair appears twice; across blocks once, in either order.
    keep = ok & less if lo == hi else ok
    ia, ib = np.nonzero(keep)
    first, second, swap = sa_b[ia, ib], sb_b[ia, ib], ~less[ia, ib]
    return pd.DataFrame({
        "symbol_a": np.where(swap, second, first), "symbol_b": np.where(swap, first, second),
        "days": n[ia, ib].astype("int64"), "corr": np.clip(corr[ia, ib], -1.0, 1.0),
    }, columns=["symbol_a", "symbol_b", "days", "corr"])


def pairwise_return_correlation(staged: DataFrame, min_days: int = 60, block_size: int = 256) -> DataFrame:
    """Correlation of daily returns for every symbol pair sharing ``min_days`` return days."""
    rets = daily_returns(staged).select("symbol", "day", "ret")
    symbols = rets.select("symbol").distinct().count()
    blocks = max(1, -(-symbols // block_size))
    tagged = rets.withColumn("_block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    fanned = tagged.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    fanned = fanned.select("symbol", "day", "ret", "_block",
                           F.least("_block", "_other").alias("_lo"), F.greatest("_block", "_other").alias("_hi"))
    return fanned.groupBy("_lo", "_hi").applyInPandas(lambda p: _pairs_of_blocks(p, min_days), _OUT)
