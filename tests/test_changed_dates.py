"""Summaries of changed dates: what is written again, and that gold always equals a full summary."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickforge.operators.bars import daily_bars
from tickforge.plans import batch
from tickforge.plans.changed_dates import daily_summary_changed_dates, summarize_changes
from tickforge.schemas import SILVER
from tickforge.session import run_folder
from tickforge.sources import tables as T


def tick(day, price, symbol="TCS", volume=5, loaded=1):
    at = dt.datetime(2025, 1, day, 5, tzinfo=dt.timezone.utc)
    return {"timestamp": at, "symbol": symbol, "price": price, "volume": volume, "exchange": "NSE",
            "data_source": "test", "processed_at": dt.datetime(2025, 2, loaded, tzinfo=dt.timezone.utc)}


@pytest.fixture()
def lake(spark):
    return T.create_layers(spark, T.Lake(run_folder(spark, "test")))


def load(spark, lake, *ticks):
    T.append_layer(spark.createDataFrame(ticks, SILVER), lake, "silver")


def rewrite(spark, lake, day, change):
    """Put other rows in place of one date's folder."""
    rows = change(T.read_layer(spark, lake, "silver", keep_partition=True).where(F.col("date") == day)).checkpoint()
    rows.drop("date").write.mode("overwrite").parquet(f"{lake.silver}/date={day}")


def sorted_bars(df):
    return sorted(map(tuple, df.collect()), key=str)


def check_gold(spark, lake):
    assert sorted_bars(T.read_layer(spark, lake, "gold")) == sorted_bars(daily_bars(T.read_layer(spark, lake, "silver")))


def test_only_dates_with_other_ticks_are_written_again(spark, lake):
    first, second, third = (dt.date(2025, 1, d) for d in (6, 7, 8))
    assert summarize_changes(spark, lake) == []
    load(spark, lake, tick(6, 10.0), tick(7, 20.0), tick(7, 21.0, symbol=None), tick(8, 30.0))
    assert summarize_changes(spark, lake) == [first, second, third]
    check_gold(spark, lake)
    assert summarize_changes(spark, lake) == []

    # A tick no bar can use, and the same ticks in new files with another load time, change nothing.
    load(spark, lake, tick(6, -1.0))
    rewrite(spark, lake, second, lambda df: df.withColumn("processed_at", F.current_timestamp()).repartition(2))
    assert summarize_changes(spark, lake) == []

    # A repeated tick adds to the volume; a null symbol isn't the same as an empty one.
    load(spark, lake, tick(6, 10.0))
    rewrite(spark, lake, second, lambda df: df.withColumn("symbol", F.coalesce("symbol", F.lit(""))))
    assert summarize_changes(spark, lake) == [first, second]
    check_gold(spark, lake)

    # A date that has lost its usable ticks loses its bars.
    rewrite(spark, lake, third, lambda df: df.withColumn("volume", F.lit(-1).cast("long")))
    assert summarize_changes(spark, lake) == [third]
    check_gold(spark, lake)
    assert summarize_changes(spark, lake) == []


def test_two_runs_equal_one_full_summary(spark, sf001):
    want = sorted_bars(batch.daily_summary_replace_dates(spark, sf001))
    assert sorted_bars(daily_summary_changed_dates(spark, sf001)) == want and want
