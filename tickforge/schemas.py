"""Table schemas, allow-lists and text grammars shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Symbols the cleansing job accepts (exact, case-sensitive).
TRACKED_SYMBOLS = ("RELIANCE", "INFY", "TCS", "WIPRO", "HDFC")

# Exchanges the cleansing job accepts (exact, case-sensitive).
EXCHANGES = ("NSE", "BSE")

# Column names of the six tick fields, in CSV field order.
TICK_FIELDS = ("timestamp", "symbol", "price", "volume", "exchange", "data_source")

# The patterns end with \z because $ also matches before a final line feed.
# Price text: optional sign, digits with an optional point (or a leading point),
# optional exponent.  Anything else (``1.5d``, ``0x1p3``, ``nan``, ``inf``) is refused.
PRICE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Volume text: an optional sign and ASCII digits only.
VOLUME_PATTERN = r"^[+-]?\d+\z"

# ISO-8601 instants: a date, optionally a time to hours, minutes, seconds and
# fractions, and a zone only after the seconds.  No zone means UTC.
TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?)?)?)?\z"
)

# Header lines of the CSV exports start with this text (checked before trimming).
CSV_HEADER_PREFIX = "timestamp"

# Reject reasons, in the order the cleansing rules are checked.
CSV_REASONS = (
    "too_few_fields",
    "bad_price",
    "bad_volume",
    "unknown_symbol",
    "non_positive_price",
    "negative_volume",
    "unknown_exchange",
    "bad_timestamp",
)
MESSAGE_REASONS = ("bad_json", "missing_key", "bad_price", "bad_volume", "bad_timestamp")
BAR_INPUT_REASONS = (
    "missing_timestamp",
    "bad_price",
    "non_positive_price",
    "bad_volume",
    "negative_volume",
)
PROMOTE_REASONS = (
    "missing_field",
    "unknown_symbol",
    "non_positive_price",
    "negative_volume",
    "unknown_exchange",
)

BRONZE = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", LongType()),
        StructField("exchange", StringType()),
        StructField("data_source", StringType()),
    ]
)

SILVER = StructType(BRONZE.fields + [StructField("processed_at", TimestampType())])

GOLD = StructType(
    [
        StructField("date", DateType()),
        StructField("symbol", StringType()),
        StructField("open_price", DoubleType()),
        StructField("high_price", DoubleType()),
        StructField("low_price", DoubleType()),
        StructField("close_price", DoubleType()),
        StructField("total_volume", LongType()),
    ]
)

REJECTS = StructType(
    [
        StructField("stage", StringType()),
        StructField("reason", StringType()),
        StructField("payload", StringType()),
    ]
)

TICK_MESSAGES = StructType(
    [
        StructField("message_id", LongType()),
        StructField("publish_time", TimestampType()),
        StructField("payload", BinaryType()),
    ]
)

PRICE_LINES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

GOLD_COLUMNS = [f.name for f in GOLD.fields]
SILVER_COLUMNS = [f.name for f in SILVER.fields]
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]
