"""Cleansing of historical price CSV lines.

Lines are split on every comma (quotes are data), fields are trimmed of Unicode
white space and typed, and each line is tagged with the first rule it fails.
Tagging instead of filtering makes accepted rows, reject lists and reject
counts three views of one definition.  Everything is a narrow projection, so
the cleansing stage needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.text import (
    parse_price_text,
    parse_timestamp_text,
    parse_volume_text,
    unicode_trim,
)
from tickforge.operators import rules as R
from tickforge.operators.barrier import materialize
from tickforge.schemas import CSV_HEADER_PREFIX, EXCHANGES, TICK_FIELDS, TRACKED_SYMBOLS


def is_header(line: Column) -> Column:
    """Header lines start with ``timestamp`` (case-sensitive, before trimming)."""
    return line.startswith(CSV_HEADER_PREFIX)


def split_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields``: the line split on every comma, with no quoting rules."""
    return df.withColumn("_fields", F.split(F.col(line_col), ",", -1))


def type_fields(df: DataFrame) -> DataFrame:
    """Add the trimmed text fields and their typed values (NULL when unparseable)."""
    fields = F.col("_fields")
    raw = {name: unicode_trim(F.get(fields, i)) for i, name in enumerate(TICK_FIELDS)}
    return df.select(
        "*",
        F.size(fields).alias("_n_fields"),
        *[raw[name].alias(f"_t_{name}") for name in TICK_FIELDS],
    ).select(
        "*",
        parse_timestamp_text(F.col("_t_timestamp")).alias("_ts"),
        parse_price_text(F.col("_t_price")).alias("_price"),
        parse_volume_text(F.col("_t_volume")).alias("_volume"),
    )


def csv_reason(
    symbols: Sequence[str] = TRACKED_SYMBOLS, exchanges: Sequence[str] = EXCHANGES
) -> Column:
    """First failing rule of a typed line, or NULL when the line is accepted."""
    price, volume = F.col("_price"), F.col("_volume")
    return R.first_failure(
        [
            (F.col("_n_fields") >= 6, "too_few_fields"),
            (R.price_is_number(price), "bad_price"),
            (R.volume_is_integer(volume), "bad_volume"),
            (R.allow_symbols(F.col("_t_symbol"), symbols), "unknown_symbol"),
            (R.price_positive(price), "non_positive_price"),
            (R.volume_non_negative(volume), "negative_volume"),
            (R.allow_exchanges(F.col("_t_exchange"), exchanges), "unknown_exchange"),
            (R.timestamp_is_iso(F.col("_ts")), "bad_timestamp"),
        ]
    )


def tag_price_lines(
    df: DataFrame,
    line_col: str = "line",
    symbols: Sequence[str] = TRACKED_SYMBOLS,
    exchanges: Sequence[str] = EXCHANGES,
) -> DataFrame:
    """Tag every line: ``header`` (bool), ``reason`` and the six typed tick columns.

    The input's own columns are kept.  Accepted lines have ``header = false``
    and a NULL reason; header lines have a NULL reason and are skipped by the
    views below.
    """
    return tag_fields(split_fields(df, line_col), df.columns, is_header(F.col(line_col)), symbols, exchanges)


def tag_fields(
    split: DataFrame,
    own: Sequence[str],
    header: Column,
    symbols: Sequence[str] = TRACKED_SYMBOLS,
    exchanges: Sequence[str] = EXCHANGES,
) -> DataFrame:
    """Tag lines that are already split; the columns ``own`` are kept."""
    typed = type_fields(split)
    return materialize(typed.select(
        *[F.col(c) for c in own],
        header.alias("header"),
        F.when(~header, csv_reason(symbols, exchanges)).alias("reason"),
        F.col("_ts").alias("timestamp"),
        F.col("_t_symbol").alias("symbol"),
        F.col("_price").alias("price"),
        F.col("_volume").alias("volume"),
        F.col("_t_exchange").alias("exchange"),
        F.col("_t_data_source").alias("data_source"),
    ))


def accepted_lines(tagged: DataFrame, processed_at: Column, *kept: str) -> DataFrame:
    """Silver rows of the accepted lines, stamped with one processing time; the columns ``kept`` stay."""
    return tagged.where(~F.col("header") & F.col("reason").isNull()).select(
        *TICK_FIELDS, processed_at.cast("timestamp").alias("processed_at"), *kept
    )


def rejected_lines(tagged: DataFrame, line_col: str = "line") -> DataFrame:
    """Reject rows ``(stage, reason, payload)`` with the line text as stored."""
    return tagged.where(F.col("reason").isNotNull()).select(
        F.lit("csv").alias("stage"), "reason", F.col(line_col).alias("payload")
    )
