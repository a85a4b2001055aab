"""Per-symbol daily series: returns, moving windows, drawdown, streaks, trends.

Every window here is partitioned by symbol over daily bars, so a partition
holds at most one row per trading day of one symbol, whatever the tick volume.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _by_symbol():
    return Window.partitionBy("symbol").orderBy("date")


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close return, log return and opening gap against the previous bar."""
    w = _by_symbol()
    prev = bars.where(F.col("symbol").isNotNull()).select(
        "date",
        "symbol",
        "open_price",
        "close_price",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("close_price").over(w).alias("prev_close"),
    )
    return prev.where(F.col("prev_date").isNotNull()).select(
        "date",
        "symbol",
        "prev_date",
        (F.col("close_price") / F.col("prev_close") - 1).alias("close_return"),
        F.ln(F.col("close_price") / F.col("prev_close")).alias("log_return"),
        (F.col("open_price") / F.col("prev_close") - 1).alias("open_gap"),
    )


def _trailing_mean(col: str, n: int):
    w = _by_symbol().rowsBetween(-(n - 1), 0)
    return F.when(F.count(F.col(col)).over(w) >= n, F.avg(F.col(col)).over(w))


def moving_averages(bars: DataFrame, short: int = 5, long: int = 20) -> DataFrame:
    """Simple moving averages of the close over the last ``short``/``long`` bars."""
    return bars.where(F.col("symbol").isNotNull()).select(
        "date",
        "symbol",
        "close_price",
        _trailing_mean("close_price", short).alias(f"sma_{short}"),
        _trailing_mean("close_price", long).alias(f"sma_{long}"),
    )


def rolling_volatility(returns: DataFrame, n: int = 20, periods_per_year: int = 252) -> DataFrame:
    """Sample standard deviation of log returns over the last ``n`` return rows."""
    w = _by_symbol().rowsBetween(-(n - 1), 0)
    vol = F.when(F.count("log_return").over(w) >= n, F.stddev_samp("log_return").over(w))
    return returns.select(
        "date",
        "symbol",
        vol.alias(f"vol_{n}"),
        (vol * F.lit(math.sqrt(periods_per_year))).alias(f"vol_{n}_annual"),
    )


def ewma(bars: DataFrame, span: int = 10) -> DataFrame:
    """Recursive exponentially weighted average of the close per symbol.

    The recursion is sequential, so each symbol's bar series (one row per
    trading day) is smoothed with pandas inside ``applyInPandas``.
    """
    alpha = 2.0 / (span + 1.0)

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        pdf["ewma"] = pdf["close_price"].ewm(alpha=alpha, adjust=False).mean()
        return pdf[["date", "symbol", "close_price", "ewma"]]

    return (
        bars.where(F.col("symbol").isNotNull())
        .select("date", "symbol", "close_price")
        .groupBy("symbol")
        .applyInPandas(smooth, "date date, symbol string, close_price double, ewma double")
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Largest fall from a running peak of the close, with its peak and trough dates."""
    w = _by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    marked = bars.where(F.col("symbol").isNotNull()).select(
        "date",
        "symbol",
        "close_price",
        F.max("close_price").over(w).alias("peak"),
    ).withColumn("drawdown", 1 - F.col("close_price") / F.col("peak"))
    worst = marked.groupBy("symbol").agg(
        F.max("drawdown").alias("max_drawdown"), F.count(F.lit(1)).alias("bars")
    )
    trough = (
        marked.join(worst, "symbol")
        .where((F.col("drawdown") == F.col("max_drawdown")) & (F.col("max_drawdown") > 0))
        .groupBy("symbol")
        .agg(F.min_by("peak", "date").alias("trough_peak"), F.min("date").alias("trough_date"))
    )
    peak = (
        marked.join(trough, "symbol")
        .where((F.col("date") <= F.col("trough_date")) & (F.col("close_price") == F.col("trough_peak")))
        .groupBy("symbol")
        .agg(F.min("date").alias("peak_date"))
    )
    return (
        worst.join(trough, "symbol", "left")
        .join(peak, "symbol", "left")
        .select(
            "symbol",
            "max_drawdown",
            "peak_date",
            "trough_date",
            F.col("bars").cast("bigint").alias("bars"),
        )
    )


def up_day_streaks(bars: DataFrame) -> DataFrame:
    """Longest run of consecutive bars closing above the previous bar."""
    w = _by_symbol()
    marked = bars.where(F.col("symbol").isNotNull()).select(
        "date",
        "symbol",
        F.coalesce(F.col("close_price") > F.lag("close_price").over(w), F.lit(False)).alias("up"),
        F.row_number().over(w).alias("pos"),
    )
    # Bars of one streak share (position - count of up bars so far).
    runs = marked.withColumn(
        "run", F.col("pos") - F.sum(F.col("up").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    streaks = (
        runs.where("up")
        .groupBy("symbol", "run")
        .agg(F.count(F.lit(1)).alias("len"), F.min("date").alias("start"), F.max("date").alias("end"))
    )
    # Longest first, then earliest start: one numeric key keeps max_by a hash aggregate.
    rank_key = F.col("len").cast("bigint") * F.lit(10_000_000) - F.datediff("start", F.lit("1970-01-01"))
    best = streaks.groupBy("symbol").agg(
        F.max_by("start", rank_key).alias("start"),
        F.max_by("end", rank_key).alias("end"),
        F.max("len").alias("longest"),
    )
    symbols = bars.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    return symbols.join(best, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("longest"), F.lit(0)).cast("int").alias("longest_streak"),
        F.col("start").alias("streak_start"),
        F.col("end").alias("streak_end"),
    )


def trend_slope(bars: DataFrame, origin: str = "2025-01-01") -> DataFrame:
    """Ordinary least-squares line of the close against days since ``origin``."""
    x = F.datediff(F.col("date"), F.lit(origin).cast("date")).cast("double")
    pts = bars.where(F.col("symbol").isNotNull()).select("symbol", x.alias("x"), F.col("close_price").alias("y"))
    agg = pts.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"),
        F.var_pop("y").alias("syy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    fit = (F.col("bars") >= 2) & (F.col("sxx") > 0)
    slope = F.when(fit, F.col("sxy") / F.col("sxx"))
    return agg.select(
        "symbol",
        F.col("bars").cast("bigint").alias("bars"),
        slope.alias("slope"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias(
            "r_squared"
        ),
    )


def trading_days(bars: DataFrame) -> DataFrame:
    """Dates on which any bar exists."""
    return bars.select("date").distinct()


def missing_bar_days(bars: DataFrame) -> DataFrame:
    """Trading days inside a symbol's first..last bar range on which it has no bar.

    Candidate days come from ``sequence`` over each symbol's range, then equi
    semi/anti joins; no range join is needed.
    """
    named = bars.where(F.col("symbol").isNotNull())
    span = named.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = span.select("symbol", F.explode(F.sequence("first", "last")).alias("date"))
    return (
        days.join(trading_days(bars), "date", "left_semi")
        .join(named.select("symbol", "date"), ["symbol", "date"], "left_anti")
        .select("symbol", "date")
    )


def forward_filled_closes(bars: DataFrame) -> DataFrame:
    """Close per symbol on every trading day from its first bar, carrying the last close."""
    named = bars.where(F.col("symbol").isNotNull())
    days = trading_days(bars)
    # One scalar: the last trading day overall.
    last_day = days.agg(F.max("date")).first()[0]
    span = named.groupBy("symbol").agg(F.min("date").alias("first"))
    grid = span.select("symbol", F.explode(F.sequence("first", F.lit(last_day))).alias("date")).join(
        days, "date", "left_semi"
    )
    joined = grid.join(
        named.select("symbol", "date", "close_price", F.col("date").alias("bar_date")),
        ["symbol", "date"],
        "left",
    )
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "symbol",
        "date",
        F.last("close_price", ignorenulls=True).over(w).alias("close_price"),
        F.last("bar_date", ignorenulls=True).over(w).alias("source_date"),
        F.col("bar_date").isNull().alias("filled"),
    )


def crossover_backtest(bars: DataFrame, shorts: tuple[int, int] = (2, 10), longs: tuple[int, int] = (11, 30)) -> DataFrame:
    """Growth from holding a symbol while its short moving average is above its long one.

    Every length from ``shorts[0]`` to ``shorts[1]`` is tried with every one of ``longs``.  A
    decision uses closes up to its own bar and holds until the next one; decisions start at the
    first bar with all averages.  Symbols without a bar after that are left out.  All grid
    points of a bar are judged in one pass over the bars.
    """
    first, days = longs[1], Window.partitionBy("symbol").orderBy("date")
    means = F.array(*[F.avg("close_price").over(days.rowsBetween(1 - k, 0)) for k in range(shorts[0], first + 1)])
    closes = bars.select(
        "symbol", "date", "close_price",
        F.row_number().over(days).alias("n"),
        F.lead("close_price").over(days).alias("next_close"),
        means.alias("means"),
    )
    closes = closes.withColumn("means_before", F.when(F.col("n") > first, F.lag("means").over(days)))
    grid = closes.where((F.col("n") >= first) & F.col("next_close").isNotNull())
    grid = grid.withColumn("short_bars", F.explode(F.sequence(*map(F.lit, shorts))))
    grid = grid.withColumn("long_bars", F.explode(F.sequence(*map(F.lit, longs))))

    def above(column: str) -> Column:
        short, long = (F.element_at(column, F.col(x) - (shorts[0] - 1)) for x in ("short_bars", "long_bars"))
        return F.coalesce(short - long > 1e-9 * F.greatest(short, long), F.lit(False))

    held = above("means")
    return grid.groupBy("symbol", "short_bars", "long_bars").agg(
        F.count_if(held).alias("bars_held"),
        F.count_if(held & ~above("means_before")).alias("trades"),
        F.coalesce(F.product(F.when(held, F.col("next_close") / F.col("close_price"))), F.lit(1.0)).alias("strategy_growth"),
        (F.max_by("next_close", "n") / F.min_by("close_price", "n")).alias("hold_growth"),
    )
