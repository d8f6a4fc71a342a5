"""A star schema for reporting: daily price facts and the company profiles they refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.operators.bars import closing_ticks, daily_bars
from tickyard.operators.profiles import profile_history


def build_reporting_mart(serving: DataFrame, companies_path: str, facts_path: str) -> DataFrame:
    """Write the company dimension and the daily facts, and return the facts.

    A fact has the company profile valid at the day's last counted tick; a later profile leaves it as it was.
    Serving rows without a symbol or time are left out. Raises ValueError if a fact matches several profiles.
    """
    spark = serving.sparkSession
    ticks = serving.where("symbol is not null and timestamp is not null")
    profile_history(ticks).write.parquet(companies_path)
    companies = spark.read.parquet(companies_path).select(
        F.col("symbol").alias("_symbol"), F.col("valid_from_ms").alias("company_from_ms"), "valid_to_ms",
        "name", "country", "exchange", "finnhubIndustry")

    last = closing_ticks(ticks, ["timestamp", "marketCapitalization", "peRatio"])
    days = daily_bars(ticks).drop("ticks").join(last, ["symbol", "day"])
    valid = ((F.col("symbol") == F.col("_symbol")) & (F.col("company_from_ms") <= F.col("timestamp"))
             & (F.col("valid_to_ms").isNull() | (F.col("timestamp") < F.col("valid_to_ms"))))
    days.join(companies, valid, "left").drop("_symbol", "valid_to_ms", "timestamp").write.parquet(facts_path)

    facts = spark.read.parquet(facts_path)
    if not facts.groupBy("symbol", "day").count().where("count > 1").isEmpty():
        raise ValueError("a daily fact matches more than one company profile")
    return facts
