"""Open-high-low-close-volume bars.

One ``groupBy(...).agg(...)`` per bar size.  Open and close use packed
DECIMAL order keys (see ``functions.ordering``) so the aggregate stays a hash
aggregate with map-side partial aggregation: a symbol holding a third of all
ticks is reduced on every map task before the single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.ordering import first_key, last_key
from tickforge.functions.text import finite, parse_price_text, parse_timestamp_text, parse_volume_text
from tickforge.operators import rules as R
from tickforge.schemas import GOLD_COLUMNS


def usable(ts: str = "timestamp", price: str = "price", volume: str = "volume") -> Column:
    """Rows a bar may use: a time, a finite positive price, a non-negative volume.

    The same rules as ``bar_input_reason``, written as one conjunction so that
    the scan can take the null and range parts as pushed-down filters.
    """
    p = F.col(price)
    v = F.col(volume)
    return F.col(ts).isNotNull() & finite(p) & (p > 0) & v.isNotNull() & (v >= 0)


def coerce_measures(df: DataFrame) -> DataFrame:
    """Type ``timestamp``, ``price`` and ``volume`` for aggregation.

    Typed columns pass through unchanged (the casts fold away).  Text columns,
    as in a cleaned layer stored without types, go through the same strict
    parsers as the cleansing job, so text that does not convert becomes NULL
    and the row is then not usable for a bar.
    """
    types = dict(df.dtypes)
    parsers = {
        "timestamp": (parse_timestamp_text, "timestamp"),
        "price": (parse_price_text, "double"),
        "volume": (parse_volume_text, "bigint"),
    }
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in parsers:
            parse, sql_type = parsers[name]
            c = (parse(c) if types[name] == "string" else c.cast(sql_type)).alias(name)
        cols.append(c)
    return df.select(*cols)


def usable_ticks(df: DataFrame) -> DataFrame:
    """Only the rows a bar may use."""
    return df.where(usable())


def trade_date(ts: str = "timestamp") -> Column:
    """UTC calendar date of an instant (the session zone is pinned to UTC)."""
    return F.to_date(F.col(ts))


def ohlc_columns(
    ts: str = "timestamp",
    price: str = "price",
    volume: str = "volume",
    volume_name: str = "total_volume",
    ticks_name: str | None = None,
) -> list[Column]:
    """Aggregate expressions of one bar."""
    t, p = F.col(ts), F.col(price)
    cols = [
        F.min_by(p, first_key(t, p)).alias("open_price"),
        F.max(p).alias("high_price"),
        F.min(p).alias("low_price"),
        F.max_by(p, last_key(t, p)).alias("close_price"),
        F.sum(F.col(volume)).cast("bigint").alias(volume_name),
    ]
    if ticks_name:
        cols.append(F.count(F.lit(1)).alias(ticks_name))
    return cols


def ohlc(
    df: DataFrame,
    keys: Sequence[Column | str],
    volume_name: str = "total_volume",
    ticks_name: str | None = None,
) -> DataFrame:
    """Bars of usable rows per group of ``keys`` (NULL keys form their own group)."""
    return (
        df.where(usable())
        .groupBy(*keys)
        .agg(*ohlc_columns(volume_name=volume_name, ticks_name=ticks_name))
    )


def daily_bars(ticks: DataFrame, ticks_name: str | None = None) -> DataFrame:
    """Gold bars per UTC date and symbol; bars with high below low are dropped."""
    bars = ohlc(coerce_measures(ticks), [trade_date().alias("date"), F.col("symbol")], ticks_name=ticks_name)
    cols = GOLD_COLUMNS + ([ticks_name] if ticks_name else [])
    return bars.where(F.col("high_price") >= F.col("low_price")).select(*cols)


def roll_up_bars(bars: DataFrame, period: Column, period_name: str) -> DataFrame:
    """Roll daily bars into longer periods: open of the first day, close of the last.

    Dates are unique per symbol in daily bars, so ``min_by``/``max_by`` over the
    date are deterministic.
    """
    return (
        bars.where(F.col("symbol").isNotNull())
        .groupBy("symbol", period.alias(period_name))
        .agg(
            F.min_by("open_price", "date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "date").alias("close_price"),
            F.sum("total_volume").cast("bigint").alias("total_volume"),
            F.count(F.lit(1)).cast("int").alias("trading_days"),
        )
    )


def bar_input_reason() -> Column:
    """Why the daily summary ignores a silver row (NULL when it is used)."""
    p, v = F.col("price"), F.col("volume")
    return R.first_failure(
        [
            (R.has_timestamp(F.col("timestamp")), "missing_timestamp"),
            (R.price_is_number(p), "bad_price"),
            (R.price_positive(p), "non_positive_price"),
            (R.volume_is_integer(v), "bad_volume"),
            (R.volume_non_negative(v), "negative_volume"),
        ]
    )
