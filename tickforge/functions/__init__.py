"""Column expressions used by the operators (all built-in Spark functions)."""

from tickforge.functions.ordering import first_key, last_key, positive_double_code
from tickforge.functions.text import (
    finite,
    parse_price_text,
    parse_timestamp_text,
    parse_volume_text,
    unicode_trim,
)

__all__ = [
    "finite",
    "first_key",
    "last_key",
    "parse_price_text",
    "parse_timestamp_text",
    "parse_volume_text",
    "positive_double_code",
    "unicode_trim",
]
