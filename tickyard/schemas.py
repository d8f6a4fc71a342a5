"""Schemas of the records that move through the engine.

Every field is nullable: messages and API answers are untrusted, so a missing
or wrongly typed value becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The wide tick, in message order: symbol, poll time, quote, profile, ratios, RSI.
WIDE_FIELDS: list[tuple[str, T.DataType]] = [
    ("symbol", T.StringType()),
    ("timestamp", T.LongType()),
    ("price", T.DoubleType()),
    ("high_52week", T.DoubleType()),
    ("low_52week", T.DoubleType()),
    ("volume", T.DoubleType()),
    ("name", T.StringType()),
    ("country", T.StringType()),
    ("exchange", T.StringType()),
    ("finnhubIndustry", T.StringType()),
    ("marketCapitalization", T.DoubleType()),
    ("weburl", T.StringType()),
    ("logo", T.StringType()),
    ("peRatio", T.DoubleType()),
    ("pbRatio", T.DoubleType()),
    ("dividendYield", T.DoubleType()),
    ("beta", T.DoubleType()),
    ("eps", T.DoubleType()),
    ("debtToEquity", T.DoubleType()),
    ("rsi", T.DoubleType()),
]
WIDE_COLUMNS = [name for name, _ in WIDE_FIELDS]
WIDE_DOUBLES = [name for name, t in WIDE_FIELDS if isinstance(t, T.DoubleType)]
WIDE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in WIDE_FIELDS])

# Staged and serving tables: an ingest id, then the 20 wide fields.
TICK_TABLE_SCHEMA = T.StructType([T.StructField("seq", T.LongType())] + list(WIDE_SCHEMA.fields))
TICK_TABLE_COLUMNS = ["seq"] + WIDE_COLUMNS

# The slim tick: a 32-bit price and an integral volume.
SLIM_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.FloatType()),
    T.StructField("volume", T.LongType()),
    T.StructField("timestamp", T.LongType()),
])
SLIM_COLUMNS = [f.name for f in SLIM_SCHEMA.fields]

# Landed topic messages, as a broker delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# One element of an exchange symbol list; other keys are dropped.
LISTING_COLUMNS = ["symbol", "displaySymbol", "description", "type", "currency", "mic"]
LISTING_ELEMENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS])

# Per-endpoint API bodies, typed as the assembler reads them.
QUOTE_BODY_SCHEMA = T.StructType([
    T.StructField("c", T.DoubleType()),
    T.StructField("h", T.DoubleType()),
    T.StructField("l", T.DoubleType()),
    T.StructField("v", T.DoubleType()),
])
PROFILE_FIELDS = ["name", "country", "exchange", "finnhubIndustry", "marketCapitalization", "weburl", "logo"]
PROFILE_BODY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("finnhubIndustry", T.StringType()),
    T.StructField("marketCapitalization", T.DoubleType()),
    T.StructField("weburl", T.StringType()),
    T.StructField("logo", T.StringType()),
    T.StructField("shareOutstanding", T.DoubleType()),
])
# Ratio keys under "metric" and the wide field each one fills.
RATIO_KEYS: list[tuple[str, str]] = [
    ("peBasicExclExtraTTM", "peRatio"),
    ("pbAnnual", "pbRatio"),
    ("dividendYieldIndicatedAnnual", "dividendYield"),
    ("beta", "beta"),
    ("epsInclExtraItemsTTM", "eps"),
    ("totalDebt/totalEquity", "debtToEquity"),
]
METRIC_BODY_SCHEMA = T.StructType([
    T.StructField("metric", T.StructType([T.StructField(k, T.DoubleType()) for k, _ in RATIO_KEYS])),
])
INDICATOR_BODY_SCHEMA = T.StructType([
    T.StructField("rsi", T.StructType([T.StructField("value", T.ArrayType(T.StringType()))])),
])
ENDPOINTS = ["quote", "profile", "metric", "indicator"]
