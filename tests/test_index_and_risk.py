"""The market index and portfolio risk against plain-Python versions."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from tickforge.operators.bars import daily_bars
from tickforge.operators.messages import decoded_feed
from tickforge.operators.risk import value_at_risk
from tickforge.plans import batch, market_index, tracked


def test_index_equals_a_replay_of_all_ticks(spark, data_root):
    ticks = decoded_feed(batch.tick_messages(spark, f"{data_root}/sf0.001"))
    got = {r.minute_start: (r.members, r.level) for r in market_index.minute_index(ticks, size=7).collect()}
    bars = daily_bars(ticks)
    months = ticks.selectExpr("trunc(timestamp, 'month') AS month").where("month IS NOT NULL").distinct()
    lists = defaultdict(set)
    for r in tracked.monthly_lists(bars, months, 7).collect():
        lists[r.valid_from].add(r.symbol)
    closes = {(r.date, r.symbol): r.close_price for r in bars.collect() if r.symbol is not None}
    by_day = defaultdict(list)
    for r in ticks.collect():
        if r.timestamp and r.symbol is not None and r.price and 0 < r.price < math.inf and r.volume is not None and r.volume >= 0:
            by_day[r.timestamp.date()].append((r.timestamp, r.price, r.symbol))
    want, opening, base = {}, 1000.0, {}
    for day in sorted(by_day):
        members = {s: base[s] for s in lists[day.replace(day=1)] if s in base}
        now, level = dict(members), opening
        for at, price, symbol in sorted(by_day[day]):
            if symbol in members:
                now[symbol] = price
                level = opening * sum(min(max(now[s] / b, 0.8), 1.2) for s, b in members.items()) / len(members)
                want[at.replace(second=0, microsecond=0)] = (len(members), level)
        opening = level
        base |= {s: p for (d, s), p in closes.items() if d == day}
    assert got.keys() == want.keys() and len(want) > 100
    assert all(got[k][0] == n and got[k][1] == pytest.approx(x, rel=1e-9) for k, (n, x) in want.items())


def risk_by_hand(holdings, bars, one_in=20):
    dates, series = sorted({d for d, _, _ in bars}), defaultdict(dict)
    for d, s, p in bars:
        series[s][d] = p
    shares = defaultdict(lambda: defaultdict(float))
    for client, symbol, n in holdings:
        if client is not None and symbol in series and n is not None and not math.isnan(n):
            shares[client][symbol] += n
    found = {}
    for client, own in shares.items():
        worth = {s: n * series[s][max(series[s])] for s, n in own.items()}
        results = []
        for d in dates[1:]:
            total = 0.0
            for s, w in worth.items():
                earlier = [x for x in series[s] if x < d]
                if d in series[s] and earlier:
                    total += w * (min(max(series[s][d] / series[s][max(earlier)], 0.8), 1.2) - 1)
            results.append(total)
        low = sorted(results)[: -(-len(results) // one_in)]
        found[client] = (sum(worth.values()), -low[-1] if low else None, -sum(low) / len(low) if low else None)
    return found


@pytest.mark.parametrize("days", [0, 1, 2, 21, 45])
@pytest.mark.parametrize("shared", [0, 10**6])
def test_risk_equals_a_replay_of_all_scenarios(spark, monkeypatch, days, shared):
    monkeypatch.setattr("tickforge.operators.risk.MOST_SHARED_BARS", shared)
    rng = random.Random(days)
    # Made-up prices with gaps and jumps, and made-up holdings with nulls, repeated rows and short positions.
    bars = [(dt.date(2025, 1, 1) + dt.timedelta(d), s, rng.uniform(5, 9)) for d in range(days) for s in "abcde" if s == "a" or rng.random() < 0.6]
    holdings = [(rng.choice([1, 2, 3, None]), rng.choice([*"abcde", "unlisted", None]), rng.choice([1.0, 2.5, -3.0, None, math.nan])) for _ in range(90)]
    holdings += [(9, "a", 4.0)] * 2
    bars_df = spark.createDataFrame(bars, "date date, symbol string, close_price double")
    found = value_at_risk(spark.createDataFrame(holdings, "client long, symbol string, shares double"), bars_df)
    got = {r.client: (r.market_value, r.value_at_risk, r.expected_shortfall) for r in found.collect()}
    want = risk_by_hand(holdings, bars)
    assert got.keys() == want.keys()
    for client, row in want.items():
        assert got[client] == tuple(None if x is None else pytest.approx(x, abs=1e-9) for x in row)


def test_risk_tasks_grow_in_number_with_the_clients(spark, monkeypatch):
    monkeypatch.setattr("tickforge.operators.risk.TASK_RESULTS", 10)
    bars = spark.createDataFrame([(dt.date(2025, 1, d), "a", 5.0 + d) for d in (1, 2, 3)], "date date, symbol string, close_price double")
    few, many = (spark.range(n).selectExpr("id AS client", "'a' AS symbol", "1.0D AS shares") for n in (2, 100))
    assert value_at_risk(few, bars).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert value_at_risk(many, bars).rdd.getNumPartitions() >= 25
