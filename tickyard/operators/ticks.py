"""Decoding, validation and display of wide and slim tick messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tickyard.functions.json_codec import (decoded_columns, encode_object, message_text,
                                           parse_object)
from tickyard.operators.latest import latest_rows
from tickyard.schemas import SLIM_SCHEMA, WIDE_COLUMNS, WIDE_DOUBLES, WIDE_SCHEMA

_KEEP = "_k_"


def decode_messages(messages: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Decode ``value`` with ``schema``, keeping the ``keep`` columns beside the fields.

    The JSON text is parsed exactly once per row: the parsed struct is
    flattened by a generator, so the optimizer cannot copy the parse into
    each field or below a filter.
    """
    text = messages.select(*[F.col(c).alias(_KEEP + c) for c in keep],
                           message_text(F.col("value")).alias("_text"))
    parsed = text.select(*[_KEEP + c for c in keep], "_text",
                         F.inline(F.array(parse_object(F.col("_text"), schema))))
    guarded = decoded_columns(F.col("_text"), "", schema)
    return parsed.select(*[F.col(_KEEP + c).alias(c) for c in keep], *guarded)


def decode_wide_ticks(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every landed wide message as ``msg_id`` plus the 20 typed wide fields; junk is all-null."""
    return decode_messages(messages, WIDE_SCHEMA, keep if keep is not None else ["msg_id"])


def decode_slim_ticks(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every landed slim message as ``msg_id`` plus its four typed fields; nothing is filtered."""
    return decode_messages(messages, SLIM_SCHEMA, keep if keep is not None else ["msg_id"])


def is_valid_tick() -> Column:
    """The staging rule: symbol, timestamp and a non-NaN price are present."""
    return (F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()
            & F.col("price").isNotNull() & ~F.isnan(F.col("price")))


def required_fields(ticks: DataFrame) -> DataFrame:
    """Drop rows lacking symbol, timestamp or price; a NaN price counts as missing.

    Zero, negative and infinite prices and empty or padded symbols stay.
    """
    return ticks.where(is_valid_tick())


def has_usable_price() -> Column:
    """The producer's gate: a price that is present and not zero (NaN and negatives pass)."""
    return F.col("price").isNotNull() & (F.col("price") != F.lit(0.0))


def priced_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.where(has_usable_price())


def skipped_by_price_gate(ticks: DataFrame) -> DataFrame:
    return ticks.where(~has_usable_price())


def symbol_not_null(df: DataFrame) -> DataFrame:
    return df.where(F.col("symbol").isNotNull())


def drop_logo(ticks: DataFrame) -> DataFrame:
    """Display projection: everything but the logo URL."""
    return ticks.drop("logo")


def batch_preview(batch: DataFrame, n: int = 20, order_col: str | None = None) -> DataFrame:
    """Up to ``n`` rows of a batch, without the logo, for an operator's console."""
    shown = drop_logo(batch)
    if order_col and order_col in shown.columns:
        shown = shown.orderBy(order_col)
    return shown.limit(n)


def failing_fields() -> Column:
    """Comma-joined names of the required fields a decoded row lacks."""
    return F.concat_ws(
        ",",
        F.when(F.col("symbol").isNull(), F.lit("symbol")),
        F.when(F.col("timestamp").isNull(), F.lit("timestamp")),
        F.when(F.col("price").isNull() | F.isnan(F.col("price")), F.lit("price")),
    )


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Rejected messages with their raw text and failing fields.

    ``decoded`` must carry ``msg_id``, ``kafka_partition``, ``kafka_offset``
    and ``value`` beside the decoded fields.
    """
    rejected = decoded.where(~is_valid_tick())
    return rejected.select(
        "msg_id", "kafka_partition", "kafka_offset",
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw"),
        failing_fields().alias("missing"),
    )


def latest_valid_quotes(messages: DataFrame) -> DataFrame:
    """The newest valid quote per exact symbol, from landed wide messages.

    Valid: symbol and timestamp present, price present, not zero, not NaN.
    The newest row has the highest timestamp, ties to the highest msg_id.
    """
    decoded = decode_wide_ticks(messages)
    valid = required_fields(decoded).where(F.col("price") != F.lit(0.0))
    columns = ["symbol", "msg_id"] + [c for c in WIDE_COLUMNS if c != "symbol"]
    return latest_rows(valid, ["symbol"], [F.col("timestamp"), F.col("msg_id")], columns)


def encode_ticks(ticks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Wide ticks as topic message values: UTF-8 JSON with all 20 keys, nulls written."""
    return ticks.select(*(keep or []), encode_object(WIDE_COLUMNS, WIDE_DOUBLES).alias("value"))
