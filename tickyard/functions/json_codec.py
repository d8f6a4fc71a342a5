"""JSON decoding and encoding of tick messages, as built-in column expressions.

Decoding is one permissive ``from_json`` per message with a fixed schema: junk
(truncated text, non-JSON, ``null``, arrays) becomes an all-null struct, and a
wrongly typed value nulls only its own field. Two cheap guards tighten Spark's
JSON reader to the message format: a JSON string is never read as a double
(``"NaN"`` stays a string, not NaN), and a boolean, object or array never
passes as text in a string field. Both guards only look at the raw text when
the parsed value is already suspicious, so the common path parses once.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# Reader options: strict quoting, NaN/Infinity literals accepted as numbers.
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

_INF = float("inf")


def message_text(value: Column) -> Column:
    """UTF-8 text of a binary message value (bytes are not re-validated)."""
    return value.cast("string")


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text into a struct of ``schema``'s fields; null unless the text is exactly one JSON object.

    In brackets and with an empty object behind it, one object is an array of
    two elements, while any text after the object breaks the array, ends it
    early or adds to it. So one parse tells whether the text is valid and
    reads its fields.
    """
    blanks = F.lit(" \t\r\n")
    whole = F.ltrim(text, blanks).startswith("{") & F.rtrim(text, blanks).endswith("}")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(schema), JSON_READ_OPTIONS)
    # The function's argument is evaluated once, however often it is used.
    return F.transform(F.array(elements), lambda e: F.when(whole & (F.size(e) == F.lit(2)), e[0]))[0]


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON object; false for null."""
    return parse_object(text, T.StructType([T.StructField("_", T.StringType())])).isNotNull()


def _key_holds_string(text: Column, key: str) -> Column:
    # True when the raw text writes this key with a JSON string value.
    pattern = '"' + key.replace("/", "\\/") + '"\\s*:\\s*"'
    return text.rlike(pattern)


def is_special(x: Column) -> Column:
    """NaN or an infinity."""
    return F.isnan(x) | (x == F.lit(_INF)) | (x == F.lit(-_INF))


# Text fields that also take a JSON number's text (the symbol); others must be JSON strings.
NUMBER_TEXT_FIELDS = frozenset({"symbol"})

# How the text of a boolean, object, array, NaN or infinity begins or reads as a whole.
_OTHER_TYPES = r'true\z|false\z|\{|\[|"?-?(NaN|Infinity)"?$'


def guard_field(text: Column, name: str, value: Column, dtype: T.DataType) -> Column:
    """Apply the type guards of the message format to one parsed field."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(is_special(value) & _key_holds_string(text, name), F.lit(None).cast(dtype)) \
            .otherwise(value)
    if isinstance(dtype, T.StringType):
        # A single test: with several for each wide field, the method that Spark generates passes the
        # 8,000 bytes up to which Java compiles methods, and is interpreted for every row.
        suspicious = value.rlike(f"^({_OTHER_TYPES})" if name in NUMBER_TEXT_FIELDS else f"^({_OTHER_TYPES}|-?[0-9])")
        return F.when(suspicious & ~_key_holds_string(text, name), F.lit(None).cast(dtype)) \
            .otherwise(value)
    return value


def decoded_columns(text: Column, parsed_prefix: str, schema: T.StructType) -> list[Column]:
    """Guarded field columns, reading parsed fields named ``{prefix}{field}``."""
    return [guard_field(text, f.name, F.col(parsed_prefix + f.name), f.dataType).alias(f.name)
            for f in schema.fields]


def encode_object(fields: list[str], double_fields: list[str]) -> Column:
    """UTF-8 JSON object of the given columns, nulls written as null.

    NaN and infinities are written as the bare literals NaN, Infinity and
    -Infinity, which the decoder reads back as the same doubles.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    if double_fields:
        keys = "|".join(double_fields)
        text = F.regexp_replace(text, f'"({keys})":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return text.cast("binary")


def sparse_object(fields: list[str], double_fields: list[str]) -> Column:
    """JSON object text of the given columns with null, NaN and infinite values left out."""
    cols = []
    for c in fields:
        if c in double_fields:
            cols.append(F.when(is_special(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return F.to_json(F.struct(*cols))


def json_documents_equal(left: Column, right: Column, schema: T.StructType) -> Column:
    """Equality of two JSON documents as parsed values.

    Same key set, and equal values under ``schema`` (numbers compared as
    doubles, so key order and number formatting do not matter). A number and
    its text as a string differ.
    """
    lkeys = F.array_sort(F.json_object_keys(left))
    rkeys = F.array_sort(F.json_object_keys(right))
    lval = F.from_json(left, schema, JSON_READ_OPTIONS)
    rval = F.from_json(right, schema, JSON_READ_OPTIONS)
    equal = lkeys.eqNullSafe(rkeys) & lval.eqNullSafe(rval)
    for name in NUMBER_TEXT_FIELDS & set(schema.fieldNames()):
        equal &= F.coalesce(_key_holds_string(left, name) == _key_holds_string(right, name), F.lit(True))
    return equal
