"""UTC calendar parts of epoch-millisecond times, by arithmetic only.

Computing days and hours from the long keeps results independent of the
session time zone and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond long."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(ts)


def floor_ms(ms: Column, step: int) -> Column:
    """Round an epoch-millisecond long down to a multiple of ``step``."""
    return ms - F.pmod(ms, F.lit(step))


def utc_hour_start(ms: Column) -> Column:
    """Start of the UTC hour holding an epoch-millisecond long, as a timestamp."""
    return F.timestamp_millis(floor_ms(ms, MS_PER_HOUR))
