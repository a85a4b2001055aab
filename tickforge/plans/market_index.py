"""A market index from the live feed, minute by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions.ordering import last_key
from tickforge.operators.bars import usable
from tickforge.operators.messages import decoded_feed
from tickforge.plans.batch import tick_messages
from tickforge.plans.tracked import monthly_lists
from tickforge.session import computed_once


def index_members(bars: DataFrame, size: int) -> DataFrame:
    """The index's symbols on each date of ``bars``, with their latest earlier close as ``base``.

    A date's members are the symbols tracked in its month that have an earlier bar.
    """
    days = bars.select("date").distinct().withColumn("month", F.trunc("date", "month"))
    lists = monthly_lists(bars, days.select("month").distinct(), size)
    listed = days.join(lists, F.col("month") == F.col("valid_from")).select("date", "symbol", F.lit(True).alias("listed"))
    earlier = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    series = bars.select("date", "symbol", "close_price").join(listed, ["date", "symbol"], "full")
    series = series.withColumn("base", F.last("close_price", ignorenulls=True).over(earlier))
    return series.where("listed AND base IS NOT NULL").select("date", "symbol", "base")


def minute_index(ticks: DataFrame, size: int = 50, band: float = 0.2, start: float = 1000.0) -> DataFrame:
    """Level of an index over the ``size`` most traded symbols of the month before, for each minute with a tick of one.

    The level is the mean of all members' prices against their last close, each held within
    ``band`` of it so that one wrong price can't move the index far, times the level at the
    end of the date before.  Returns minute_start, members and level.

    Ticks are reduced to one row per symbol and minute in a single shuffle; daily closes,
    volumes and the index all follow from those rows.
    """
    used = ticks.where(usable() & F.col("symbol").isNotNull())
    price = F.max_by("price", last_key(F.col("timestamp"), F.col("price"))).alias("price")
    minutes = used.groupBy("symbol", F.date_trunc("minute", "timestamp").alias("minute_start")).agg(price, F.sum("volume").alias("volume"))
    minutes = computed_once(minutes.withColumn("date", F.to_date("minute_start")))
    bars = minutes.groupBy("date", "symbol").agg(F.max_by("price", "minute_start").alias("close_price"), F.sum("volume").alias("total_volume"))
    members = computed_once(index_members(bars, size))

    # At most ``size`` members a date.
    own = minutes.join(F.broadcast(members), ["date", "symbol"])
    ratio = F.least(F.greatest(F.col("price") / F.col("base"), F.lit(1 - band)), F.lit(1 + band))
    before = F.lag("ratio", 1, 1.0).over(Window.partitionBy("date", "symbol").orderBy("minute_start"))
    steps = own.withColumn("ratio", ratio).withColumn("step", F.col("ratio") - before)
    steps = steps.groupBy("date", "minute_start").agg(F.sum("step").alias("step"))
    moved = F.sum("step").over(Window.partitionBy("date").orderBy("minute_start"))
    counts = members.groupBy("date").agg(F.count("*").alias("members"))
    means = computed_once(steps.withColumn("moved", moved).join(counts, "date").withColumn("mean", 1 + F.col("moved") / F.col("members")))

    # One row a date, so a single task can link them.
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = means.groupBy("date").agg(F.max_by("mean", "minute_start").alias("last_mean"))
    days = days.select("date", (start * F.coalesce(F.product("last_mean").over(earlier), F.lit(1.0))).alias("opening"))
    return means.join(days, "date").select("minute_start", "members", (F.col("opening") * F.col("mean")).alias("level"))


def market_index_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index over the whole feed, starting at 1000 and linked from day to day."""
    return minute_index(decoded_feed(tick_messages(spark, data_dir)))
