"""Physical plan shapes that matter at scale."""

import datetime as dt

from pyspark.sql import functions as F

from tickforge.operators.bars import daily_bars
from tickforge.operators.csv_lines import accepted_lines, tag_price_lines
from tickforge.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bars_hash_aggregate_one_exchange(spark, sf001):
    plan = _plan(daily_bars(batch.silver_ticks(spark, sf001)))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "ReadSchema: struct<timestamp:timestamp,symbol:string,price:double,volume:bigint>" in plan


def test_cleanse_has_no_shuffle(spark, sf001):
    tagged = tag_price_lines(batch.price_lines(spark, sf001))
    plan = _plan(accepted_lines(tagged, F.lit(dt.datetime(2025, 1, 1))))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_message_decode_once(spark, sf001):
    plan = _plan(batch.message_rejects(spark, sf001))
    assert plan.count("try_parse_json") + plan.count("parse_json") <= 2
    assert "Exchange" not in plan


def test_day_filter_reaches_scan(spark, sf001):
    s = batch.silver_ticks(spark, sf001)
    day = dt.datetime(2025, 1, 20, tzinfo=dt.timezone.utc)
    rows = s.where((F.col("timestamp") >= F.lit(day)) & (F.col("timestamp") < F.lit(day + dt.timedelta(days=1))))
    df = daily_bars(rows)
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in formatted.split("\n") if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(timestamp," in pushed and "LessThan(timestamp," in pushed


WRITES_OR_ITERATES = {
    "daily_price_summary",
    "cleanse_price_files",
    "cleanse_price_lines",
    "daily_summary_replace_dates",
    "daily_summary_upsert_keys",
    "daily_summary_incremental",
    "csv_to_gold_daily",
    "promote_bronze_to_silver",
    "encode_tick_messages",
    "correlation_groups",
    "symbol_return_clusters",
    "volume_forecast_next_day",
}


def _report_queries():
    import inspect

    from tickforge.plans import analytics

    inputs = {"silver_ticks", "tick_messages", "price_lines", "prior_gold", "silver_bars", "feed_bars", "bronze_ticks", "tick_payloads"}
    for mod in (batch, analytics):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in inputs | WRITES_OR_ITERATES:
                yield name, fn


def test_no_sort_aggregates_or_pair_joins(spark, sf001):
    bad = {}
    for name, fn in _report_queries():
        df = fn(spark, sf001)
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        found = [k for k in ("SortAggregate", "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython") if k in plan]
        if found:
            bad[name] = found
    assert bad == {}


def test_day_run_prunes_silver_partitions(spark, sf001):
    from tickforge.plans import jobs
    from tickforge.session import run_folder
    from tickforge.sources import tables as T

    lake = T.Lake(run_folder(spark, "t-prune"))
    jobs.cleanse_lines(spark, batch.price_lines(spark, sf001), lake, dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc))
    silver = T.read_layer(spark, lake, "silver", keep_partition=True)
    day = dt.date(2025, 1, 20)
    rows = silver.where(F.col("date") == F.lit(day))
    formatted = spark._jvm.PythonSQLUtils.explainString(daily_bars(rows)._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(date" in formatted and "= 2025-01-20" in formatted
