"""Screening of historical price files by the live feed's prices of the same hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.bars import usable
from tickforge.operators.csv_lines import rejected_lines, tag_price_lines
from tickforge.operators.messages import decoded_feed
from tickforge.plans.batch import price_lines, tick_messages
from tickforge.plans.jobs import run_time
from tickforge.schemas import TICK_FIELDS
from tickforge.session import computed_once, run_folder, use_utc
from tickforge.sources import tables as T


def screened(lines: DataFrame, feed: DataFrame, least_messages: int = 3, limit: float = 0.02) -> DataFrame:
    """Add feed_messages, feed_price, deviation and verdict to accepted price lines.

    ``feed_price`` is the median of the symbol's prices in the same UTC hour, if there are
    ``least_messages`` of them.  A line is ``off`` if its price deviates by more than ``limit``.
    """
    hour = F.date_trunc("hour", "timestamp")
    prices = feed.where(usable()).groupBy(F.col("symbol").alias("feed_symbol"), hour.alias("hour"))
    prices = prices.agg(F.count("*").alias("messages"), F.median("price").alias("median"))
    found = lines.join(prices, (F.col("symbol") == F.col("feed_symbol")) & (hour == F.col("hour")), "left")
    found = found.withColumn("feed_messages", F.coalesce("messages", F.lit(0)))
    found = found.withColumn("feed_price", F.when(F.col("feed_messages") >= least_messages, F.col("median")))
    found = found.withColumn("deviation", F.col("price") / F.col("feed_price") - 1)
    off = F.when(F.abs("deviation") > limit, "off").otherwise("agrees")
    verdict = F.when(F.col("feed_price").isNull(), "unchecked").otherwise(off)
    return found.withColumn("verdict", verdict).drop("feed_symbol", "hour", "messages", "median")


def screen_files_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price lines that the feed doesn't contradict into silver; returns the verdict on every accepted line.

    Lines that are off go to the table ``off_prices`` of the run's lake.
    """
    lake = T.create_layers(use_utc(spark), T.Lake(run_folder(spark, "screening")), ("silver", "rejects"))
    tagged = tag_price_lines(price_lines(spark, data_dir))
    accepted = tagged.where(~F.col("header") & F.col("reason").isNull())
    found = computed_once(screened(accepted, decoded_feed(tick_messages(spark, data_dir))))
    T.append_layer(found.where("verdict <> 'off'").select(*TICK_FIELDS, run_time().alias("processed_at")), lake, "silver")
    found.where("verdict = 'off'").drop("header", "reason").write.parquet(lake.path("off_prices"))
    T.append_layer(rejected_lines(tagged), lake, "rejects")
    return found.select("source_file", "line_no", "timestamp", "symbol", "price", "feed_messages", "feed_price", "deviation", "verdict")
