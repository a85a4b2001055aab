"""Scheduled feed runs, audited publishing and the crossover backtest."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import diff
from tickforge.operators.series import crossover_backtest
from tickforge.plans import batch, jobs
from tickforge.session import run_folder
from tickforge.sources import tables as T

BARS = ["date", "symbol", "open_price", "high_price", "low_price", "close_price", "total_volume", "ticks"]


def _rows(df, columns=None):
    return [r.asDict() for r in (df.select(*columns) if columns else df).collect()]


def test_last_revisions_are_the_daily_bars(spark, sf001):
    revisions = batch.feed_bars_daily_runs(spark, sf001)
    want = _rows(batch.feed_bars(spark, sf001), BARS)
    last = {}
    for r in _rows(revisions):
        last[r["date"], r["symbol"]] = max(r, last.get((r["date"], r["symbol"]), r), key=lambda x: x["revision"])
    assert diff(list(last.values()), want, BARS) is None
    by_bar = {}
    for r in revisions.orderBy("run_date").collect():
        by_bar.setdefault((r.date, r.symbol), []).append((r.revision, r.ticks))
    assert max(len(x) for x in by_bar.values()) > 1
    for found in by_bar.values():
        assert [x for x, _ in found] == list(range(1, len(found) + 1))
        assert all(a < b for (_, a), (_, b) in zip(found, found[1:]))


def test_single_runs_equal_all_at_once_and_repeat_safely(spark, data_root):
    # The busiest three run dates of the feed.
    messages = batch.tick_messages(spark, f"{data_root}/sf0.001").withColumn("run_date", jobs.feed_run_date())
    days = [r.run_date for r in messages.groupBy("run_date").count().orderBy(F.desc("count"), "run_date").limit(3).collect()]
    messages = messages.where(F.col("run_date").isin(days)).drop("run_date")
    root = run_folder(spark, "test-feed-runs")
    jobs.take_in_feed(messages, f"{root}/all")
    for day in [*sorted(days), days[0]]:
        jobs.take_in_feed(messages, f"{root}/daily", day, day)
        jobs.update_current_bars(spark, f"{root}/daily", f"{root}/current", day)
    current = spark.read.parquet(f"{root}/current")
    assert diff(_rows(current, BARS), _rows(batch.B.daily_bars(batch.decoded_feed(messages), ticks_name="ticks"), BARS), BARS) is None
    want, got = (jobs.bar_revisions(spark, f"{root}/{x}") for x in ("all", "daily"))
    assert diff(_rows(got), _rows(want), want.columns) is None


def test_run_date_turns_at_the_run_time(spark):
    times = [dt.datetime(2025, 1, 6, 3, 29, 59), dt.datetime(2025, 1, 6, 3, 30)]
    df = spark.createDataFrame([(t.replace(tzinfo=dt.timezone.utc),) for t in times], "publish_time timestamp")
    assert [r[0] for r in df.select(jobs.feed_run_date()).collect()] == [dt.date(2025, 1, 6), dt.date(2025, 1, 7)]


def test_audit_again_changes_nothing(spark, data_root):
    data_dir = f"{data_root}/odd"
    lake = T.Lake(run_folder(spark, "test-audit"))
    jobs.seed_gold(spark, batch.prior_gold(spark, data_dir), lake)
    found = []
    for _ in range(2):
        audit = jobs.publish_audited_bars(spark, batch.silver_ticks(spark, data_dir), lake, max_rejected=0.5)
        found.append((_rows(audit), _rows(T.read_layer(spark, lake, "gold"))))
    assert diff(found[0][0], found[1][0], list(found[0][0][0])) is None
    assert diff(found[0][1], found[1][1], list(found[0][1][0])) is None


def test_crossover_backtest_matches_plain_python(spark):
    # Made-up closes: a wave, a flat line (equal means never hold) and a symbol that is too short.
    closes = {"WAVE": [100 + 10 * math.sin(i / 4) + i % 3 for i in range(45)], "FLAT": [0.1] * 33, "SHORT": [5.0] * 30}
    rows = [(s, dt.date(2025, 1, 1) + dt.timedelta(days=i), c) for s, x in closes.items() for i, c in enumerate(x)]
    got = {(r.symbol, r.short_bars, r.long_bars): r for r in crossover_backtest(
        spark.createDataFrame(rows, "symbol string, date date, close_price double")).collect()}
    assert len(got) == 2 * 9 * 20
    for (symbol, short, long), r in got.items():
        x, held, growth = closes[symbol], [], 1.0
        for i in range(29, len(x) - 1):
            a, b = (sum(x[i + 1 - k : i + 1]) / k for k in (short, long))
            held.append(a > b and not math.isclose(a, b, rel_tol=1e-9))
            growth *= x[i + 1] / x[i] if held[-1] else 1
        trades = sum(now and not before for before, now in zip([False, *held], held))
        assert (r.bars_held, r.trades) == (sum(held), trades)
        assert r.strategy_growth == pytest.approx(growth) and r.hold_growth == pytest.approx(x[-1] / x[29])
