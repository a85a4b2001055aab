"""Runnable analytics over daily bars and ticks, taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators import bars as B
from tickforge.operators import series as S
from tickforge.operators import sequences as SQ
from tickforge.operators import stats as ST
from tickforge.operators.components import connected_components
from tickforge.operators.messages import decoded_feed
from tickforge.operators.precedents import day_shapes, similar_days
from tickforge.plans.batch import feed_bars, silver_bars, silver_ticks, tick_messages
from tickforge.session import computed_once


def _feed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("date")
    b = feed_bars(spark, data_dir).where(F.col("symbol").isNotNull())
    r = b.select("date", "symbol", "total_volume", (F.col("close_price") / F.lag("close_price").over(w) - 1).alias("close_return"))
    return r


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close return, log return and opening gap of each daily bar against the symbol's previous bar."""
    return S.daily_returns(silver_bars(spark, data_dir))


def moving_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five- and twenty-bar simple moving averages of each symbol's daily close."""
    return S.moving_averages(silver_bars(spark, data_dir), 5, 20)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-return rolling volatility of daily log returns, plain and annualised (252 days)."""
    return S.rolling_volatility(daily_returns(spark, data_dir), 20, 252)


def ewma_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive exponentially weighted average of each symbol's daily close (span 10)."""
    return S.ewma(silver_bars(spark, data_dir), span=10)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's largest fall of the daily close from its running peak, with peak and trough dates."""
    return S.max_drawdown(silver_bars(spark, data_dir))


def up_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's longest run of consecutive rising daily closes and its dates."""
    return S.up_day_streaks(silver_bars(spark, data_dir))


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of each symbol's daily close against days since 2025-01-01."""
    return S.trend_slope(silver_bars(spark, data_dir), origin="2025-01-01")


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving-average crossover trading on every feed symbol, over a grid of average lengths."""
    return S.crossover_backtest(feed_bars(spark, data_dir).where(F.col("symbol").isNotNull()))


def missing_bar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days inside a symbol's first..last bar range on which it has no bar."""
    return S.missing_bar_days(computed_once(silver_bars(spark, data_dir)))


def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A close for every symbol and trading day from its first bar, carrying the last known close."""
    return S.forward_filled_closes(computed_once(silver_bars(spark, data_dir)))


def top_movers_daily(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Per date, the symbols with the largest absolute close-to-close move (ties kept).

    The rank window is partitioned by date, so each task ranks one day's symbols.
    """
    r = _feed_returns(spark, data_dir).where(F.col("close_return").isNotNull())
    w = Window.partitionBy("date").orderBy(F.desc(F.abs("close_return")))
    return r.select("date", "symbol", "close_return", F.rank().over(w).cast("int").alias("rank")).where(
        F.col("rank") <= top
    )


def top_volume_symbols(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The most traded symbols by total volume (ties at the boundary kept).

    Totals are one row per symbol; the cut-off is the ``top``-th largest total,
    found with a bounded ``limit`` and applied as a filter, so no global window
    gathers the table.
    """
    b = feed_bars(spark, data_dir).where(F.col("symbol").isNotNull())
    tot = b.groupBy("symbol").agg(
        F.sum("total_volume").cast("bigint").alias("total_volume"), F.count(F.lit(1)).alias("trading_days")
    )
    # One scalar: the smallest total among the leading ``top`` rows.
    cut = tot.orderBy(F.desc("total_volume")).limit(top).agg(F.min("total_volume")).first()[0]
    if cut is None:
        return tot.limit(0).withColumn("rank", F.lit(0))
    leaders = tot.where(F.col("total_volume") >= F.lit(cut))
    w = Window.orderBy(F.desc("total_volume"))
    # ``leaders`` holds about ``top`` rows (more only with ties), so one window over it is small.
    return leaders.select("symbol", "total_volume", "trading_days", F.rank().over(w).cast("int").alias("rank"))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily close returns for every pair of symbols sharing dates."""
    return ST.pairwise_return_correlation(daily_returns(spark, data_dir), "close_return")


def correlation_groups(spark: SparkSession, data_dir: str, min_days: int = 20, threshold: float = 0.5) -> DataFrame:
    """Connected components of the graph linking strongly correlated symbols."""
    r = _feed_returns(spark, data_dir).where(F.col("close_return").isNotNull())
    corr = ST.pairwise_return_correlation(r, "close_return")
    edges = corr.where((F.col("n_days") >= min_days) & (F.col("correlation") >= threshold)).select(
        F.col("symbol_a").alias("src"), F.col("symbol_b").alias("dst")
    )
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("symbol"), F.col("label").alias("group_id"), F.col("group_size").cast("bigint")
    )


def symbol_return_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """K-means peer groups of feed symbols by mean return, return volatility and liquidity."""
    feats = ST.return_profile_features(computed_once(feed_bars(spark, data_dir)), min_bars=10)
    return ST.kmeans_fixed_start(feats, "symbol", ["f_mean", "f_std", "f_liq"], k=k)


def volume_forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day volume forecasts for the last ten feed dates, learned from earlier bars only."""
    return ST.volume_forecast(computed_once(feed_bars(spark, data_dir)), holdout_dates=10, lags=5)


def sigma_clipped_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day, price statistics after repeatedly removing ticks beyond three standard deviations."""
    used = silver_ticks(spark, data_dir).where(B.usable()).select(B.trade_date().alias("date"), "symbol", "price")
    return ST.sigma_clip_stats(used, ["date", "symbol"], k=3.0)


def garch_volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """GARCH(1,1) next-day volatility per symbol from daily log returns of the silver bars."""
    return ST.garch_forecast(daily_returns(spark, data_dir))


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-scores of each feed tick's price (per symbol and day) and size (per symbol and hour)."""
    f = decoded_feed(tick_messages(spark, data_dir)).where(B.usable() & F.col("symbol").isNotNull())
    return ST.anomaly_scores(computed_once(f))


def cross_exchange_spread(spark: SparkSession, data_dir: str, tolerance_s: int = 60) -> DataFrame:
    """Each NSE tick against the latest BSE tick of its symbol at most 60 seconds earlier."""
    used = silver_ticks(spark, data_dir).where(B.usable() & F.col("symbol").isNotNull())
    nse = used.where(F.col("exchange") == "NSE").select("timestamp", "symbol", F.col("price").alias("nse_price"))
    bse = used.where(F.col("exchange") == "BSE").select("timestamp", "symbol", "price")
    m = SQ.latest_before(nse, bse, "symbol", tolerance_s)
    return m.where(F.col("match_ts").isNotNull()).select(
        "timestamp",
        "symbol",
        "nse_price",
        F.col("match_ts").alias("bse_timestamp"),
        F.col("match_price").alias("bse_price"),
        (F.col("nse_price") - F.col("match_price")).alias("spread"),
    )


def price_spike_ticks(spark: SparkSession, data_dir: str, threshold: float = 0.02) -> DataFrame:
    """Ticks moving more than 2% from the previous tick of the same symbol and day."""
    used = silver_ticks(spark, data_dir).where(B.usable() & F.col("symbol").isNotNull())
    t = used.select("timestamp", "symbol", "price", "volume", B.trade_date().alias("date"))
    p = SQ.previous_price(t, ["symbol", "date"])
    change = F.col("price") / F.col("prev_price") - 1
    return p.where(F.col("prev_price").isNotNull() & (F.abs(change) > threshold)).select(
        "timestamp", "symbol", "price", "prev_price", change.alias("change"), "volume"
    )


def intraday_gaps(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Stretches over fifteen minutes without a tick, per symbol and trading day."""
    used = silver_ticks(spark, data_dir).where(B.usable() & F.col("symbol").isNotNull())
    distinct = used.select("symbol", B.trade_date().alias("date"), "timestamp").distinct()
    p = SQ.previous_time(distinct, ["symbol", "date"], bucket_seconds=900)
    gap = (F.unix_micros("timestamp") - F.unix_micros("prev_ts")) / F.lit(60_000_000.0)
    return p.where(F.col("prev_ts").isNotNull() & (gap > minutes)).select(
        "symbol", "date", F.col("prev_ts").alias("gap_start"), F.col("timestamp").alias("gap_end"), gap.alias("gap_minutes")
    )


def similar_trading_days(spark: SparkSession, data_dir: str, least: int = 20, nearest: int = 5) -> DataFrame:
    """The five earlier days, of any symbol, whose price moved most like each day with twenty or more ticks in the session."""
    return similar_days(day_shapes(decoded_feed(tick_messages(spark, data_dir)), least), nearest)
