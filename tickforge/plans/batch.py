"""Runnable batch queries over the raw tables in ``data_dir``.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame.  Jobs that write
layers do so into a fresh lake under the session's checkpoint folder and
return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators import bars as B
from tickforge.operators import feed as FD
from tickforge.operators import quality as Q
from tickforge.operators.csv_lines import rejected_lines, tag_price_lines
from tickforge.operators.messages import bronze_rows, decoded_feed, rejected_messages, tag_messages
from tickforge.plans import jobs
from tickforge.schemas import GOLD_COLUMNS, SILVER_COLUMNS, TRACKED_SYMBOLS
from tickforge.session import computed_once, run_folder, use_utc
from tickforge.sources import tables as T


# ----------------------------------------------------------------- inputs
def silver_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table with its seven columns."""
    return T.read_table(use_utc(spark), data_dir, "silver_ticks").select(*SILVER_COLUMNS)


def tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed deliveries: id, publish time and payload bytes."""
    return T.read_table(use_utc(spark), data_dir, "tick_messages").select(
        "message_id", "publish_time", "payload"
    )


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines with their file and line number."""
    return T.read_table(use_utc(spark), data_dir, "price_lines").select("source_file", "line_no", "line")


def prior_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing gold table as left by earlier runs."""
    return T.read_table(use_utc(spark), data_dir, "daily_bars_prior").select(*GOLD_COLUMNS)


def silver_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars computed from the silver table."""
    return B.daily_bars(silver_ticks(spark, data_dir))


def feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of every feed symbol from de-duplicated, accepted messages."""
    return B.daily_bars(decoded_feed(tick_messages(spark, data_dir)), ticks_name="ticks")


def _lake(spark: SparkSession, job: str) -> T.Lake:
    return T.Lake(run_folder(spark, job))


# ------------------------------------------------------------- pipelines
def daily_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver -> gold: one OHLC bar per UTC date and symbol, appended to gold."""
    lake = _lake(spark, "daily-summary")
    jobs.summarize_daily(spark, silver_ticks(spark, data_dir), lake, mode="append")
    return T.read_layer(spark, lake, "gold")


def cleanse_price_lines(spark: SparkSession, data_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """CSV lines -> silver, rejects written alongside; one processing time per run."""
    lake = _lake(spark, "cleanse")
    jobs.cleanse_lines(spark, price_lines(spark, data_dir), lake, processed_at)
    return T.read_layer(spark, lake, "silver")


def cleanse_price_files(spark: SparkSession, folder: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """All CSV price files of a folder and its subfolders -> silver, as ``cleanse_price_lines`` does for a table of lines."""
    lake = _lake(spark, "cleanse-files")
    jobs.cleanse_lines(spark, T.scan_text_lines(spark, folder), lake, processed_at, line_col="value")
    return T.read_layer(spark, lake, "silver")


def daily_summary_replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute bars and overwrite the dates they cover in the existing gold table."""
    lake = _lake(spark, "replace-dates")
    jobs.seed_gold(spark, prior_gold(spark, data_dir), lake)
    jobs.summarize_daily(spark, silver_ticks(spark, data_dir), lake, mode="replace_dates")
    return T.read_layer(spark, lake, "gold")


def daily_summary_upsert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute bars and merge them into the existing gold table by (date, symbol)."""
    lake = _lake(spark, "upsert")
    jobs.seed_gold(spark, prior_gold(spark, data_dir), lake)
    jobs.summarize_daily(spark, silver_ticks(spark, data_dir), lake, mode="upsert")
    return T.read_layer(spark, lake, "gold")


def daily_summary_incremental(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 1, 20)) -> DataFrame:
    """Scheduled run for one date: replace that date in the existing gold table."""
    lake = _lake(spark, "incremental")
    jobs.seed_gold(spark, prior_gold(spark, data_dir), lake)
    jobs.summarize_one_day(spark, silver_ticks(spark, data_dir), lake, day)
    return T.read_layer(spark, lake, "gold")


def csv_to_gold_daily(spark: SparkSession, data_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Landing CSV -> silver -> gold in one run; returns the new gold bars."""
    lake = _lake(spark, "csv-to-gold")
    jobs.cleanse_lines(spark, price_lines(spark, data_dir), lake, processed_at)
    jobs.summarize_daily(spark, T.read_layer(spark, lake, "silver"), lake, mode="append")
    return T.read_layer(spark, lake, "gold")


def audit_then_publish_bars(spark: SparkSession, data_dir: str, max_rejected: float = 0.01) -> DataFrame:
    """Publish the bars of dates that pass an audit of their silver rows; returns the audit by date."""
    lake = _lake(spark, "audited")
    jobs.seed_gold(spark, prior_gold(spark, data_dir), lake)
    audit = jobs.publish_audited_bars(spark, silver_ticks(spark, data_dir), lake, max_rejected)
    kept = T.read_layer(spark, lake, "gold").groupBy("date").agg(F.count("*").alias("gold_rows"))
    return audit.join(kept, "date", "left").fillna(0, ["gold_rows"])


def feed_bars_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision that scheduled daily runs over the feed make to the daily bars.

    The table ``current_bars`` of the run's folder holds the last revision of each.
    """
    root = run_folder(spark, "feed-runs")
    path = f"{root}/bar_parts"
    jobs.take_in_feed(tick_messages(spark, data_dir), path)
    jobs.update_current_bars(spark, path, f"{root}/current_bars")
    return jobs.bar_revisions(spark, path)


def promote_bronze_to_silver(spark: SparkSession, data_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Feed messages -> bronze -> silver with the cleansing rules."""
    lake = _lake(spark, "promote")
    jobs.ingest_messages_batch(spark, tick_messages(spark, data_dir), lake)
    jobs.promote_bronze(spark, T.read_layer(spark, lake, "bronze"), lake, processed_at)
    return T.read_layer(spark, lake, "silver")


def bronze_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows of every accepted delivery (batch form of the stream ingest)."""
    return bronze_rows(tag_messages(tick_messages(spark, data_dir)))


# --------------------------------------------------------------- rejects
def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV line the cleansing job drops, with its first failing rule and the line as stored."""
    return rejected_lines(tag_price_lines(price_lines(spark, data_dir)))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed delivery the ingest drops, with its first failing rule and readable payload."""
    return rejected_messages(tag_messages(tick_messages(spark, data_dir)))


def bar_input_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows the daily summary ignores, with the reason and the whole row as JSON text."""
    return Q.rejected_bar_inputs(silver_ticks(spark, data_dir))


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per stage and reason across CSV cleansing, message ingest and the daily summary."""
    return Q.reject_counts(
        csv_rejects(spark, data_dir), message_rejects(spark, data_dir), bar_input_rejects(spark, data_dir)
    )


# ------------------------------------------------------------ bar reports
def daily_bars_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of every feed symbol from accepted messages, one delivery per message id."""
    return feed_bars(spark, data_dir)


def daily_bars_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars after collapsing reload copies of silver rows."""
    distinct = FD.silver_reload_copies(silver_ticks(spark, data_dir))
    return B.daily_bars(distinct)


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLC bars per symbol from usable silver rows."""
    ticks = silver_ticks(spark, data_dir)
    bars = B.ohlc(
        ticks,
        [F.col("symbol"), F.date_trunc("minute", "timestamp").alias("minute_start")],
        volume_name="volume",
        ticks_name="ticks",
    )
    return bars.select("symbol", "minute_start", "open_price", "high_price", "low_price", "close_price", "volume", "ticks")


def interval_bars_by_exchange(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Fifteen-minute OHLC bars per symbol and exchange from the de-duplicated feed."""
    width = minutes * 60 * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(width)).cast("bigint") * F.lit(width))
    bars = B.ohlc(
        decoded_feed(tick_messages(spark, data_dir)),
        [F.col("symbol"), F.col("exchange"), start.alias("window_start")],
        volume_name="volume",
        ticks_name="ticks",
    )
    return bars.select(
        "symbol",
        "exchange",
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "ticks",
    )


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price per UTC date and symbol from usable silver rows."""
    used = silver_ticks(spark, data_dir).where(B.usable())
    agg = used.groupBy(B.trade_date().alias("date"), "symbol").agg(
        F.sum(F.col("price") * F.col("volume")).alias("pv"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return agg.select(
        "date",
        "symbol",
        F.when(F.col("total_volume") > 0, F.col("pv") / F.col("total_volume")).alias("vwap"),
        "total_volume",
        "ticks",
    )


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars rolled up to ISO weeks starting on Monday."""
    out = B.roll_up_bars(silver_bars(spark, data_dir), F.date_trunc("week", "date").cast("date"), "week_start")
    return out.select("symbol", "week_start", "open_price", "high_price", "low_price", "close_price", "total_volume", "trading_days")


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars rolled up to calendar months."""
    out = B.roll_up_bars(silver_bars(spark, data_dir), F.trunc("date", "month"), "month_start")
    return out.select("symbol", "month_start", "open_price", "high_price", "low_price", "close_price", "total_volume", "trading_days")


def exchange_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's daily volume split between NSE, BSE and other venues, with BSE's share."""
    used = silver_ticks(spark, data_dir).where(B.usable())
    ex = F.col("exchange")

    def vol(cond):
        return F.sum(F.when(cond, F.col("volume")).otherwise(F.lit(0))).cast("bigint")

    agg = used.groupBy(B.trade_date().alias("date"), "symbol").agg(
        vol(ex == "NSE").alias("nse_volume"),
        vol(ex == "BSE").alias("bse_volume"),
        vol(ex.isNull() | ~ex.isin("NSE", "BSE")).alias("other_volume"),
    )
    both = F.col("nse_volume") + F.col("bse_volume")
    return agg.select("*", F.when(both > 0, F.col("bse_volume") / both).alias("bse_share"))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and ticks by symbol and exchange, per symbol and overall, told apart by level."""
    used = silver_ticks(spark, data_dir).where(B.usable())
    agg = used.rollup("symbol", "exchange").agg(
        F.grouping_id().alias("gid"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("ticks"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return agg.select("symbol", "exchange", level.cast("int").alias("level"), "total_volume", "ticks")


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and ticks over every subset of date, symbol and exchange, told apart by grouping_id."""
    used = silver_ticks(spark, data_dir).where(B.usable()).withColumn("date", B.trade_date())
    agg = used.cube("date", "symbol", "exchange").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return agg.select("date", "symbol", "exchange", "grouping_id", "total_volume", "ticks")


def volume_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hour slots of India Standard Time (UTC+05:30, no daylight saving)."""
    used = silver_ticks(spark, data_dir).where(B.usable())
    ist_minutes = F.pmod(F.floor(F.unix_micros("timestamp") / F.lit(60_000_000)) + F.lit(330), F.lit(1440))
    slot = F.floor(ist_minutes / 30) * 30
    text = F.format_string("%02d:%02d", (slot / 60).cast("int"), (slot % 60).cast("int"))
    agg = used.groupBy("symbol", text.alias("slot_start")).agg(
        F.sum("volume").cast("bigint").alias("total_volume"), F.count(F.lit(1)).alias("ticks")
    )
    # At most 48 slots per symbol, so a window per symbol is small.
    sym_volume = F.sum("total_volume").over(Window.partitionBy("symbol"))
    j = agg.withColumn("sym_volume", sym_volume)
    return j.select(
        "symbol",
        "slot_start",
        "total_volume",
        "ticks",
        F.when(F.col("sym_volume") > 0, F.col("total_volume") / F.col("sym_volume")).alias("volume_share"),
    )


def preview_layer(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first rows of silver in ascending order of every column, for a quick look."""
    return T.preview(silver_ticks(spark, data_dir), n)


def source_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars from the landing CSV against bars from silver, per (date, symbol)."""
    tagged = tag_price_lines(price_lines(spark, data_dir))
    accepted = tagged.where(~F.col("header") & F.col("reason").isNull())
    a = B.daily_bars(accepted).select(
        "date", "symbol", F.col("close_price").alias("csv_close"), F.col("total_volume").alias("csv_volume")
    )
    b = silver_bars(spark, data_dir).select(
        F.col("date").alias("b_date"),
        F.col("symbol").alias("b_symbol"),
        F.col("close_price").alias("silver_close"),
        F.col("total_volume").alias("silver_volume"),
    )
    j = a.join(b, (a["date"] == b["b_date"]) & a["symbol"].eqNullSafe(b["b_symbol"]), "full_outer")
    status = (
        F.when(F.col("b_date").isNull(), F.lit("csv_only"))
        .when(F.col("date").isNull(), F.lit("silver_only"))
        .when(
            (F.col("csv_close") == F.col("silver_close")) & (F.col("csv_volume") == F.col("silver_volume")),
            F.lit("match"),
        )
        .otherwise(F.lit("differs"))
    )
    return j.select(
        F.coalesce("date", "b_date").alias("date"),
        F.when(F.col("date").isNull(), F.col("b_symbol")).otherwise(F.col("symbol")).alias("symbol"),
        "csv_close",
        "silver_close",
        "csv_volume",
        "silver_volume",
        status.alias("status"),
    )


def gold_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed check of every row of the existing gold table."""
    return Q.gold_checks(prior_gold(spark, data_dir))


def stale_gold_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior gold bars that disagree with a recomputation, on dates both cover."""
    prior = prior_gold(spark, data_dir)
    new = computed_once(silver_bars(spark, data_dir))
    common = prior.select("date").distinct().join(new.select("date").distinct(), "date")
    p = prior.join(common, "date", "left_semi")
    n = new.join(common, "date", "left_semi")
    vals = ["open_price", "high_price", "low_price", "close_price", "total_volume"]
    nn = n.select(F.col("date").alias("n_date"), F.col("symbol").alias("n_symbol"), *[F.col(v).alias(f"n_{v}") for v in vals])
    pj = p.join(nn, (p["date"] == nn["n_date"]) & p["symbol"].eqNullSafe(nn["n_symbol"]), "left")
    same = None
    for v in vals:
        s = F.col(v).eqNullSafe(F.col(f"n_{v}"))
        same = s if same is None else same & s
    per_key = pj.groupBy("date", "symbol").agg(
        F.count(F.lit(1)).alias("prior_rows"),
        F.max(F.col("n_date").isNotNull().cast("int")).alias("has_new"),
        F.max((~same).cast("int")).alias("any_diff"),
    )
    with_prior = per_key.select(
        "date",
        "symbol",
        F.when(F.col("has_new") == 0, F.lit("only_prior"))
        .when(F.col("any_diff") == 1, F.lit("differs"))
        .otherwise(F.lit("same"))
        .alias("status"),
        "prior_rows",
    )
    only_new = n.join(p.select("date", "symbol"), (n["date"] == p["date"]) & n["symbol"].eqNullSafe(p["symbol"]), "left_anti").select(
        "date", "symbol", F.lit("only_new").alias("status"), F.lit(0).cast("bigint").alias("prior_rows")
    )
    return with_prior.where(F.col("status") != "same").unionByName(only_new)


# ------------------------------------------------------------- encoding
def tick_payloads(
    spark: SparkSession, data_dir: str, exchange: str = "NSE", data_source: str = "market-api-simulator"
) -> DataFrame:
    """Silver ticks rendered as feed payload text (``value``), one per usable-for-replay row."""
    from tickforge.functions.encode import tick_message
    from tickforge.functions.text import finite

    s = silver_ticks(spark, data_dir)
    ok = (
        F.col("timestamp").isNotNull()
        & F.col("symbol").isNotNull()
        & finite(F.col("price"))
        & F.col("volume").isNotNull()
    )
    return s.where(ok).select(
        tick_message(
            F.col("timestamp"), F.col("symbol"), F.col("price"), F.col("volume"), F.lit(exchange), F.lit(data_source)
        ).alias("value")
    )


def encode_tick_messages(
    spark: SparkSession, data_dir: str, exchange: str = "NSE", data_source: str = "market-api-simulator"
) -> DataFrame:
    """Render silver ticks as feed payloads and write them as UTF-8 text files, one
    payload per line, for replay into the stream; returns what was written."""
    out = f"{run_folder(spark, 'encoded-messages')}/payloads"
    tick_payloads(spark, data_dir, exchange, data_source).write.text(out)
    return spark.read.text(out)


# --------------------------------------------------------- de-duplication
def dedup_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id with the number of times the broker delivered it."""
    return FD.redelivered_messages(tick_messages(spark, data_dir))


def dedup_silver_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct silver tick with its first load time and number of copies."""
    return FD.silver_reload_copies(silver_ticks(spark, data_dir))


def publisher_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads published under two or more message ids (publisher retries)."""
    return FD.publisher_retries(tick_messages(spark, data_dir))


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files whose content repeats a file with a smaller name."""
    return FD.resent_files(price_lines(spark, data_dir))


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines, headers, accepted and rejected lines and the most common reject reason."""
    return FD.file_audit(price_lines(spark, data_dir))


def redelivery_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily deliveries, distinct ids and redelivery rate by UTC publish date."""
    return FD.redelivery_rate(tick_messages(spark, data_dir))


def message_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level JSON key of the feed: how many messages carry it, by value kind."""
    return FD.schema_profile(FD.parsed_objects(tick_messages(spark, data_dir)))


def symbol_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected CSV symbols that become an allowed symbol after light repair.

    Lines are first reduced to distinct raw symbols with counts; only those
    distinct texts pass through the NFKC normalisation helper.
    """
    from pyspark.sql.functions import pandas_udf

    tagged = tag_price_lines(price_lines(spark, data_dir))
    rejected = tagged.where(F.col("reason") == "unknown_symbol")
    counts = rejected.groupBy(F.col("symbol").alias("raw_symbol")).agg(F.count(F.lit(1)).alias("lines"))

    @pandas_udf("string")
    def nfkc(s):
        import unicodedata

        return s.map(lambda x: None if x is None else unicodedata.normalize("NFKC", x))

    unquoted = F.regexp_replace(F.col("raw_symbol"), r'^"(.*)"$', "$1")
    repaired = F.upper(F.regexp_replace(nfkc(unquoted), r"(?U)^\s+|\s+$", ""))
    out = counts.select("raw_symbol", repaired.alias("repaired_symbol"), "lines")
    return out.where(F.col("repaired_symbol").isin(*TRACKED_SYMBOLS))


# ------------------------------------------------------------ feed health
def _timed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_feed(tick_messages(spark, data_dir)).where(F.col("timestamp").isNotNull())


def arrival_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minimum, average and maximum of publish time minus event time, and late counts."""
    f = _timed_feed(spark, data_dir).withColumn("lat", FD.latency_seconds("publish_time", "timestamp"))
    return f.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("lat").alias("min_latency_s"),
        F.avg("lat").alias("avg_latency_s"),
        F.max("lat").alias("max_latency_s"),
        F.sum((F.col("lat") > 60).cast("int")).cast("bigint").alias("late_messages"),
    )


def late_message_report(spark: SparkSession, data_dir: str, threshold_s: float = 3600.0) -> DataFrame:
    """Feed messages published more than an hour after their event time."""
    f = _timed_feed(spark, data_dir).withColumn("latency_s", FD.latency_seconds("publish_time", "timestamp"))
    return f.where(F.col("latency_s") > threshold_s).select(
        "message_id", "symbol", "timestamp", "publish_time", "latency_s", F.to_date("timestamp").alias("event_date")
    )


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, its latest event and publish times and how stale it is against the newest message."""
    msgs = tick_messages(spark, data_dir)
    # One scalar: the newest publish time of the whole feed.
    newest = msgs.agg(F.max("publish_time")).first()[0]
    f = _timed_feed(spark, data_dir).where(F.col("symbol").isNotNull())
    agg = f.groupBy("symbol").agg(
        F.max("timestamp").alias("last_event"),
        F.max("publish_time").alias("last_publish"),
        F.count(F.lit(1)).alias("messages"),
    )
    stale = (F.unix_micros(F.lit(newest).cast("timestamp")) - F.unix_micros("last_publish")) / F.lit(1_000_000.0)
    return agg.select("symbol", "last_event", "last_publish", stale.alias("staleness_s"), "messages")


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per date in the raw, bronze, silver and gold layers."""
    raw = tick_messages(spark, data_dir).select(F.lit("raw").alias("layer"), F.to_date("publish_time").alias("date"))
    bronze = bronze_ticks(spark, data_dir).select(F.lit("bronze").alias("layer"), F.to_date("timestamp").alias("date"))
    silver = silver_ticks(spark, data_dir).select(F.lit("silver").alias("layer"), F.to_date("timestamp").alias("date"))
    gold = prior_gold(spark, data_dir).select(F.lit("gold").alias("layer"), "date")
    return (
        raw.unionByName(bronze).unionByName(silver).unionByName(gold)
        .groupBy("layer", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------- sketches
def approx_distinct_symbols_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and an HLL estimate of distinct symbols per UTC event date."""
    f = _timed_feed(spark, data_dir).where(F.col("symbol").isNotNull())
    # HLL sketch with 2^14 registers: relative standard error about 0.8%.
    return f.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("symbol", 14)).alias("est_symbols"),
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of feed latency per UTC event date."""
    f = _timed_feed(spark, data_dir).withColumn("lat", FD.latency_seconds("publish_time", "timestamp"))
    agg = f.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("lat", [0.5, 0.95, 0.99], 10000).alias("q"),
    )
    return agg.select(
        "date", "messages", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s")
    )


def approx_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per UTC date and symbol from usable silver rows."""
    used = silver_ticks(spark, data_dir).where(B.usable())
    return used.groupBy(B.trade_date().alias("date"), "symbol").agg(
        F.count(F.lit(1)).alias("ticks"), F.percentile_approx("price", 0.5, 10000).alias("median_price")
    )


def heavy_hitter_symbols(spark: SparkSession, data_dir: str, min_share: float = 0.0095) -> DataFrame:
    """Symbols above ``min_share`` of de-duplicated feed messages.

    Counts per symbol come from one hash aggregate whose map-side state is one
    counter per symbol seen by the task, so memory is bounded by the symbol
    universe, not by the message count; the counts are exact.
    """
    f = decoded_feed(tick_messages(spark, data_dir)).where(F.col("symbol").isNotNull())
    counts = computed_once(f.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_messages")))
    # One scalar: the number of messages with a symbol.
    total = counts.agg(F.sum("est_messages")).first()[0] or 0
    return counts.select(
        "symbol", "est_messages", (F.col("est_messages") / F.lit(float(max(total, 1)))).alias("est_share")
    ).where(F.col("est_share") >= min_share)


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and HLL estimates of distinct ids and distinct payloads per publish date."""
    m = tick_messages(spark, data_dir)
    # HLL sketches with 2^16 registers: relative standard error about 0.4%.  The
    # sketches are mergeable, so daily sketches could also be unioned over weeks.
    return m.groupBy(F.to_date("publish_time").alias("date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.hll_sketch_estimate(F.hll_sketch_agg("message_id", 16)).alias("est_ids"),
        F.hll_sketch_estimate(F.hll_sketch_agg("payload", 16)).alias("est_payloads"),
    )


def sampled_ticks(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each silver row kept independently with ``fraction``.

    A row's draw is a hash of the seed, its file's name and its place in the file, so it
    doesn't depend on how the files are split into tasks.
    """
    rows = T.read_table(use_utc(spark), data_dir, "silver_ticks")
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 53)) / F.lit(2.0**53)
    return rows.where(draw < fraction).select(*SILVER_COLUMNS)


# ------------------------------------------------------- further reports
def daily_bars_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per (date, symbol, exchange) from silver, to compare venues day by day."""
    ticks = silver_ticks(spark, data_dir)
    bars = B.ohlc(ticks, [B.trade_date().alias("date"), F.col("symbol"), F.col("exchange")], ticks_name="ticks")
    return bars.select(
        "date", "symbol", "exchange", "open_price", "high_price", "low_price", "close_price", "total_volume", "ticks"
    )


def silver_load_delay(spark: SparkSession, data_dir: str, gap: str = "1 hour") -> DataFrame:
    """Per trading date and load: rows loaded and how long after the trading day the load ran.

    A load is a session of ``processed_at`` values with no pause longer than
    ``gap`` (rows of one load are stamped one by one).  A trading date with
    several loads was loaded more than once, which inflates volumes in the
    daily summary unless reload copies are removed.
    """
    s = silver_ticks(spark, data_dir).where(F.col("timestamp").isNotNull() & F.col("processed_at").isNotNull())
    # Rows are summed up by minute before a date's minutes meet in one task.
    minutes = s.groupBy(B.trade_date().alias("date"), F.date_trunc("minute", "processed_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.min("processed_at").alias("first"), F.max("processed_at").alias("last")
    )
    in_order = Window.partitionBy("date").orderBy("minute")
    starts = F.coalesce(F.col("first") > F.lag("last").over(in_order) + F.expr(f"INTERVAL {gap}"), F.lit(False))
    minutes = minutes.withColumn("starts", starts.cast("int")).withColumn("load", F.sum("starts").over(in_order))
    per_load = minutes.groupBy("date", "load").agg(
        F.sum("n").alias("rows"), F.min("first").alias("load_start"), F.max("last").alias("load_end")
    )
    day_end = F.unix_micros(F.date_add("date", 1).cast("timestamp"))
    loads_per_day = F.count(F.lit(1)).over(Window.partitionBy("date"))
    return per_load.select(
        "date",
        "load_start",
        "load_end",
        "rows",
        ((F.unix_micros("load_start") - day_end) / F.lit(3_600_000_000.0)).alias("delay_hours"),
        loads_per_day.alias("loads_of_date"),
    )


def promote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows the cleansing rules keep out of silver, with the first rule they fail."""
    bronze = bronze_ticks(spark, data_dir)
    tagged = bronze.select("*", Q.promote_reason().alias("reason"))
    return tagged.where(F.col("reason").isNotNull()).select(
        F.lit("promote").alias("stage"),
        "reason",
        F.to_json(F.struct(*bronze.columns), {"ignoreNullFields": "false"}).alias("payload"),
    )


def gold_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (date, symbol) of the existing gold table or a recomputation from silver: what
    a repair should do.

    ``insert`` a recomputed bar with no stored row; ``delete`` stored rows of a
    recomputed date that has no such bar; ``replace`` stored rows that repeat or
    differ from the recomputed bar; ``keep`` a single matching row, or stored rows
    of dates the recomputation does not cover.  NULL symbols match NULL.
    """
    prior = prior_gold(spark, data_dir)
    new = computed_once(silver_bars(spark, data_dir))
    vals = ["open_price", "high_price", "low_price", "close_price", "total_volume"]
    p = prior.groupBy("date", "symbol").agg(
        F.count(F.lit(1)).alias("prior_rows"),
        *[F.min(v).alias(f"p_min_{v}") for v in vals],
        *[F.max(v).alias(f"p_max_{v}") for v in vals],
        *[F.count(v).alias(f"p_n_{v}") for v in vals],
    )
    n = new.select(F.col("date").alias("n_date"), F.col("symbol").alias("n_symbol"), *[F.col(v).alias(f"n_{v}") for v in vals])
    covered = new.select(F.col("date").alias("c_date")).distinct()
    j = p.join(n, (p["date"] == n["n_date"]) & p["symbol"].eqNullSafe(n["n_symbol"]), "full_outer")
    j = j.join(covered, F.coalesce(j["date"], j["n_date"]) == covered["c_date"], "left")
    same = None
    for v in vals:
        # A single stored row equals the new bar when its value matches (NULL = NULL).
        s = F.when(F.col(f"p_n_{v}") == 0, F.col(f"n_{v}").isNull()).otherwise(
            F.col(f"p_min_{v}").eqNullSafe(F.col(f"n_{v}"))
        )
        same = s if same is None else same & s
    action = (
        F.when(F.col("date").isNull(), F.lit("insert"))
        .when(F.col("n_date").isNull() & F.col("c_date").isNotNull(), F.lit("delete"))
        .when(F.col("n_date").isNull(), F.lit("keep"))
        .when((F.col("prior_rows") == 1) & same, F.lit("keep"))
        .otherwise(F.lit("replace"))
    )
    return j.select(
        F.coalesce("date", "n_date").alias("date"),
        F.when(F.col("date").isNull(), F.col("n_symbol")).otherwise(F.col("symbol")).alias("symbol"),
        action.alias("action"),
        F.coalesce(F.col("prior_rows"), F.lit(0)).cast("bigint").alias("prior_rows"),
    )
