"""Layer writes: create-if-missing, append, date replacement, key upsert, one-date runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff
from tickforge.plans import batch, jobs
from tickforge.session import run_folder
from tickforge.sources import tables as T


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture()
def lake(spark):
    return T.Lake(run_folder(spark, "test"))


def test_append_twice_doubles(spark, sf001, lake):
    silver = batch.silver_ticks(spark, sf001)
    jobs.summarize_daily(spark, silver, lake, "append")
    once = T.read_layer(spark, lake, "gold").count()
    jobs.summarize_daily(spark, silver, lake, "append")
    assert T.read_layer(spark, lake, "gold").count() == 2 * once


@pytest.mark.parametrize("mode", ["replace_dates", "upsert"])
def test_rerun_is_unchanged(spark, sf001, lake, mode):
    jobs.seed_gold(spark, batch.prior_gold(spark, sf001), lake)
    silver = batch.silver_ticks(spark, sf001)
    jobs.summarize_daily(spark, silver, lake, mode)
    first = _rows(T.read_layer(spark, lake, "gold"))
    jobs.summarize_daily(spark, silver, lake, mode)
    second = _rows(T.read_layer(spark, lake, "gold"))
    assert diff(second, first, list(first[0].keys())) is None


@pytest.mark.parametrize("day", [dt.date(2025, 1, 20), dt.date(2025, 2, 3), dt.date(2024, 12, 2)])
def test_incremental_replaces_one_date(spark, sf001, lake, day):
    prior = batch.prior_gold(spark, sf001)
    jobs.seed_gold(spark, prior, lake)
    silver = batch.silver_ticks(spark, sf001)
    jobs.summarize_one_day(spark, silver, lake, day)
    got = T.read_layer(spark, lake, "gold")
    new = batch.silver_bars(spark, sf001).where(F.col("date") == F.lit(day))
    want = prior.where(F.col("date") != F.lit(day)).unionByName(new)
    cols = got.columns
    assert diff(_rows(got), _rows(want), cols) is None
    jobs.summarize_one_day(spark, silver, lake, day)
    assert diff(_rows(T.read_layer(spark, lake, "gold")), _rows(want), cols) is None


def test_cleanse_writes_silver_and_rejects(spark, sf001, lake):
    stamp = dt.datetime(2025, 4, 1, 12, 0, tzinfo=dt.timezone.utc)
    lines = batch.price_lines(spark, sf001)
    counts = jobs.cleanse_lines(spark, lines, lake, stamp)
    silver = T.read_layer(spark, lake, "silver")
    rejects = T.read_layer(spark, lake, "rejects")
    headers = lines.where(F.col("line").startswith("timestamp")).count()
    assert silver.count() + rejects.count() + headers == lines.count()
    assert counts["accepted"] == silver.count() and counts["header"] == headers
    assert sum(v for k, v in counts.items() if k not in ("accepted", "header")) == rejects.count()
    assert {r[0] for r in silver.select("processed_at").distinct().collect()} == {stamp.replace(tzinfo=None)}
    assert {r[0] for r in rejects.select("stage").distinct().collect()} == {"csv"}
    assert silver.where(~F.col("symbol").isin("RELIANCE", "INFY", "TCS", "WIPRO", "HDFC")).count() == 0


def test_promote_keeps_rule_order(spark, lake):
    from tickforge.schemas import BRONZE

    T0 = dt.datetime(2025, 3, 3, 9)
    rows = [
        (T0, "TCS", 10.0, 1, "NSE", "feed"),
        (None, "zzz", -1.0, -1, "LSE", "feed"),
        (T0, "TCS", 10.0, 1, "NSE", None),
        (T0, "tcs", -1.0, -1, "LSE", ""),
        (T0, "TCS", 0.0, -1, "LSE", ""),
        (T0, "TCS", 1.0, -1, "LSE", ""),
        (T0, "TCS", 1.0, 0, "LSE", ""),
        (T0, "TCS", 1.0, 0, "BSE", ""),
    ]
    jobs.promote_bronze(spark, spark.createDataFrame(rows, BRONZE), lake, dt.datetime(2025, 3, 4))
    reasons = sorted(r["reason"] for r in T.read_layer(spark, lake, "rejects").collect())
    assert reasons == sorted(
        ["missing_field", "missing_field", "unknown_symbol", "non_positive_price", "negative_volume", "unknown_exchange"]
    )
    assert T.read_layer(spark, lake, "silver").count() == 2


def test_register_layers_with_comments(spark, lake):
    names = T.register_layers(spark, lake, "tickforge_test")
    assert len(names) == 4
    cols = {c.name: c.description for c in spark.catalog.listColumns("tickforge_test.stock_prices_cleaned")}
    assert cols["processed_at"].startswith("When the row was loaded")
    assert spark.table("tickforge_test.stock_prices_cleaned").count() == 0
    jobs.cleanse_lines(spark, spark.createDataFrame([("2025-03-03 09:15:00,TCS,1.5,1,NSE,f",)], "line string"), lake)
    spark.sql("MSCK REPAIR TABLE tickforge_test.stock_prices_cleaned")
    assert spark.table("tickforge_test.stock_prices_cleaned").where("date = DATE'2025-03-03'").count() == 1
    for n in names:
        spark.sql(f"DROP TABLE {n}")
