"""As-of enrichment: each slim tick takes profile fields from the latest wide
tick of the same symbol stamped at or before it.

Both sides are unioned into one time-ordered stream per symbol and the last
wide row is carried forward onto slim rows, with the carry split into
hourly buckets so a hot symbol stays parallel (see ``operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickyard.operators.sequence import HOUR_MS, time_bucket, with_carried_last
from tickyard.session import materialize


def slim_asof_enrich(slim: DataFrame, staged: DataFrame) -> DataFrame:
    """Slim ticks (one per msg_id) with name, industry and time of the as-of wide tick."""
    slim_rows = materialize(slim.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
                            .select("msg_id", "symbol", "timestamp", "price", "volume")
                            .dropDuplicates(["msg_id"]))
    left = slim_rows.select("symbol", "timestamp", F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_seq"),
                            "msg_id", "price", "volume",
                            F.lit(None).cast("struct<asof_ms:bigint,name:string,finnhubIndustry:string>")
                            .alias("_wide"))
    right = staged.select("symbol", "timestamp", F.lit(0).alias("_side"), F.col("seq").alias("_seq"),
                          F.lit(None).cast("long").alias("msg_id"), F.lit(None).cast("float").alias("price"),
                          F.lit(None).cast("long").alias("volume"),
                          F.struct(F.col("timestamp").alias("asof_ms"), "name", "finnhubIndustry").alias("_wide"))
    both = left.unionByName(right).withColumn("_bucket", time_bucket(F.col("timestamp"), HOUR_MS))
    # Wide rows sort before slim rows of the same time, then by seq, so the carried row
    # at a slim tick is the highest (timestamp, seq) at or before it.
    carried = with_carried_last(both, ["symbol"], "_bucket", ["timestamp", "_side", "_seq", "msg_id"],
                                "_wide", "_asof")
    out = carried.where(F.col("_side") == 1)
    return out.select("msg_id", "symbol", "timestamp", "price", "volume",
                      F.col("_asof.name").alias("name"), F.col("_asof.finnhubIndustry").alias("finnhubIndustry"),
                      F.col("_asof.asof_ms").alias("asof_ms"))
