"""Promotion of feed ticks under a list of tracked symbols that changes every month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators.bars import daily_bars
from tickforge.operators.messages import decoded_feed
from tickforge.operators.quality import promote_reason
from tickforge.plans.batch import tick_messages
from tickforge.plans.jobs import promoted, run_time
from tickforge.schemas import BRONZE_COLUMNS, TRACKED_SYMBOLS
from tickforge.session import computed_once, run_folder, use_utc
from tickforge.sources import tables as T


def monthly_lists(bars: DataFrame, months: DataFrame, size: int = 50, default: Sequence[str] = TRACKED_SYMBOLS) -> DataFrame:
    """The symbols tracked in each of ``months`` (month: its first day), with the first and last day they are valid.

    A month tracks the ``size`` symbols with the greatest volume in the month before, ties to
    the first in code-point order, and the ``default`` symbols after a month without bars.
    """
    volume = bars.where(F.col("symbol").isNotNull()).groupBy(F.trunc("date", "month").alias("traded"), "symbol").agg(F.sum("total_volume").alias("volume"))
    place = F.row_number().over(Window.partitionBy("traded").orderBy(F.desc("volume"), "symbol"))
    top = volume.withColumn("place", place).where(F.col("place") <= size).select("symbol", F.add_months("traded", 1).alias("valid_from"))
    other = months.select(F.col("month").alias("valid_from")).join(top, "valid_from", "left_anti")
    lists = top.unionByName(other.select(F.explode(F.array(*map(F.lit, default))).alias("symbol"), "valid_from"))
    return lists.withColumn("valid_to", F.last_day("valid_from"))


def promote_tracked(spark: SparkSession, ticks: DataFrame, lake: T.Lake, at: dt.datetime | None = None, size: int = 50) -> DataFrame:
    """Promote decoded, de-duplicated ``ticks`` by the list valid at each tick's event time; returns the promoted rows.

    The lists are written to the table ``tracked_symbols`` of the lake.
    """
    T.create_layers(spark, lake, ("silver", "rejects"))
    ticks = computed_once(ticks)
    months = ticks.select(F.trunc(F.to_date("timestamp"), "month").alias("month")).where("month IS NOT NULL").distinct()
    monthly_lists(daily_bars(ticks), months, size).write.mode("overwrite").parquet(lake.path("tracked_symbols"))
    lists = spark.read.parquet(lake.path("tracked_symbols")).withColumnRenamed("symbol", "listed")
    valid = F.to_date("timestamp").between(F.col("valid_from"), F.col("valid_to"))
    # At most ``size`` rows for each month.
    judged = ticks.join(F.broadcast(lists), (F.col("symbol") == F.col("listed")) & valid, "left")
    reason = promote_reason(tracked=F.col("listed").isNotNull())
    passed, rejected = promoted(judged, run_time(at), "message_id", reason=reason)
    passed = computed_once(passed)
    T.append_layer(passed, lake, "silver")
    T.append_layer(rejected, lake, "rejects")
    return passed.select("message_id", *BRONZE_COLUMNS, "processed_at")


def promote_tracked_by_month(spark: SparkSession, data_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Promote the whole feed into silver, tracking each month the 50 symbols most traded in the month before."""
    ticks = decoded_feed(tick_messages(spark, data_dir))
    return promote_tracked(use_utc(spark), ticks, T.Lake(run_folder(spark, "tracked")), processed_at)
