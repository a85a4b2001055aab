"""Decoding of feed message payloads (UTF-8 JSON objects) with VARIANT.

VARIANT parsing refuses duplicate keys, bare NaN/Infinity, single quotes and
truncated text, ignores text after the first value, and tells an absent key
(SQL NULL) from a JSON null (a non-null variant holding null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickforge.functions.text import finite, parse_price_text, parse_timestamp_text, parse_volume_text


def payload_text(payload: Column) -> Column:
    """Payload bytes as text, NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def readable_payload(payload: Column) -> Column:
    """Payload bytes as text with each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def parse_object(text: Column) -> Column:
    """Parse JSON text into a VARIANT, NULL on malformed input."""
    return F.try_parse_json(text)


def field(v: Column, key: str) -> Column:
    """A top-level field as a VARIANT: SQL NULL if absent, variant null if JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def kind(x: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID..."""
    return F.schema_of_variant(x)


def is_json_null(x: Column) -> Column:
    """True for a variant holding JSON null (an absent key is SQL NULL instead)."""
    return F.is_variant_null(x)


def is_object(v: Column, text: Column | None = None) -> Column:
    """True when the payload parsed to a JSON object.

    Given the source text, a parsed payload is an object exactly when its
    first non-blank character is ``{``; that test avoids walking the whole
    value to build its schema.
    """
    if text is not None:
        return v.isNotNull() & text.rlike(r"^[ \t\r\n]*\{")
    return v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")


def _string_value(x: Column) -> Column:
    return F.try_variant_get(x, "$", "string")


def _is_number_or_bool(k: Column) -> Column:
    return k.isin("BIGINT", "DOUBLE", "BOOLEAN", "FLOAT") | k.startswith("DECIMAL")


def price_value(x: Column) -> Column:
    """Finite double from a JSON number, boolean (1/0) or numeric string; else NULL."""
    k = kind(x)
    from_text = parse_price_text(_string_value(x))
    from_number = F.try_variant_get(x, "$", "double")
    value = F.when(k == "STRING", from_text).when(_is_number_or_bool(k), from_number)
    return F.when(finite(value), value)


def volume_value(x: Column) -> Column:
    """Bigint from a JSON number (truncated toward zero), boolean or integer string."""
    k = kind(x)
    return F.when(k == "STRING", parse_volume_text(_string_value(x))).when(
        _is_number_or_bool(k), F.try_variant_get(x, "$", "bigint")
    )


def timestamp_value(x: Column) -> Column:
    """Instant from an ISO-8601 string value; NULL for anything else."""
    return F.when(kind(x) == "STRING", parse_timestamp_text(_string_value(x)))


def text_value(x: Column) -> Column:
    """A string value as given; other values as their JSON text; null/absent as NULL."""
    return (
        F.when(x.isNull() | is_json_null(x), F.lit(None).cast("string"))
        .when(kind(x) == "STRING", _string_value(x))
        .otherwise(F.to_json(x))
    )
