"""Slowly changing (type 2) history of company profiles carried by ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickyard.operators.sequence import HOUR_MS, time_bucket, with_previous

PROFILE_HISTORY_FIELDS = ["name", "country", "exchange", "finnhubIndustry", "weburl"]


def profile_history(staged: DataFrame) -> DataFrame:
    """One row per profile version per symbol, with validity interval and current flag."""
    has_profile = F.lit(False)
    for c in PROFILE_HISTORY_FIELDS:
        has_profile = has_profile | F.col(c).isNotNull()
    rows = staged.where(has_profile).select("symbol", "timestamp", "seq", *PROFILE_HISTORY_FIELDS)
    rows = rows.withColumn("_bucket", time_bucket(F.col("timestamp"), HOUR_MS))
    stepped = with_previous(rows, ["symbol"], "_bucket", ["timestamp", "seq"], PROFILE_HISTORY_FIELDS)
    changed = F.col("prev_timestamp").isNull()
    for c in PROFILE_HISTORY_FIELDS:
        changed = changed | ~F.col(c).eqNullSafe(F.col("prev_" + c))
    versions = stepped.where(changed).select("symbol", *PROFILE_HISTORY_FIELDS, "timestamp", "seq")
    # Versions are one row per change, far fewer than ticks: a per-symbol window is fine.
    w = Window.partitionBy("symbol").orderBy("timestamp", "seq")
    nxt = F.lead("timestamp").over(w)
    return versions.select("symbol", *PROFILE_HISTORY_FIELDS, F.col("timestamp").alias("valid_from_ms"),
                           nxt.alias("valid_to_ms"), F.lead("seq").over(w).isNull().alias("is_current"))
