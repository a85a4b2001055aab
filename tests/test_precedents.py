"""Similar trading days against plain-Python versions."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from tickforge.operators.messages import decoded_feed
from tickforge.operators.precedents import SLOTS, day_shapes, similar_days
from tickforge.plans import analytics, batch

SCHEMA = "symbol string, date date, shape array<double>"


def nearest_by_hand(shapes, nearest):
    found = {}
    for symbol, date, shape in shapes:
        earlier = [(math.dist(shape, other), d, s) for s, d, other in shapes if d < date]
        for rank, (distance, d, s) in enumerate(sorted(earlier)[:nearest], 1):
            found[symbol, date, rank] = (s, d, pytest.approx(distance, abs=1e-12))
    return found


def rows_of(df):
    return {(r.symbol, r.date, r["rank"]): (r.match_symbol, r.match_date, r.distance) for r in df.collect()}


@pytest.mark.parametrize("cell_size", [8, 4096])
def test_search_finds_the_nearest_earlier_days(spark, cell_size):
    rng, shapes = random.Random(5), []
    for day in range(20):
        for symbol in range(12):
            path, level = [], 0.0
            for _ in range(SLOTS):
                level += rng.gauss(0, 0.01 * (1 + symbol % 3))
                path.append(level)
            # A third of all days don't move, and one path comes back every few days.
            path = [0.0] * SLOTS if symbol % 3 == 0 else [0.01 * i for i in range(SLOTS)] if (day + symbol) % 7 == 0 else path
            shapes.append((f"S{symbol}", dt.date(2025, 1, 1) + dt.timedelta(day), path))
    got = rows_of(similar_days(spark.createDataFrame(shapes, SCHEMA), nearest=3, cell_size=cell_size))
    assert got == nearest_by_hand(shapes, 3)


def test_no_days_and_a_single_date_have_no_precedents(spark):
    one = [("A", dt.date(2025, 1, 1), [0.0] * SLOTS), ("B", dt.date(2025, 1, 1), [0.1] * SLOTS)]
    assert similar_days(spark.createDataFrame([], SCHEMA)).collect() == []
    assert similar_days(spark.createDataFrame(one, SCHEMA)).collect() == []


def test_shapes_equal_a_replay_of_all_ticks(spark, data_root):
    ticks = decoded_feed(batch.tick_messages(spark, f"{data_root}/sf0.001"))
    days = defaultdict(list)
    for r in ticks.collect():
        if r.timestamp and r.symbol is not None and r.price and 0 < r.price < math.inf and r.volume is not None and r.volume >= 0:
            if dt.time(3, 45) <= r.timestamp.time() < dt.time(10):
                days[r.symbol, r.timestamp.date()].append((r.timestamp, r.price))
    want = {}
    for (symbol, date), day in days.items():
        if len(day) >= 3:
            path, first = [], min(day)[1]
            for slot in range(SLOTS):
                end = dt.datetime.combine(date, dt.time(3, 45)) + dt.timedelta(minutes=15 * (slot + 1))
                path.append(math.log(max([x for x in day if x[0] < end], default=(None, first))[1] / first))
            want[symbol, date] = pytest.approx(path, abs=1e-12)
    got = {(r.symbol, r.date): r.shape for r in day_shapes(ticks, least=3).collect()}
    assert got == want and len(want) > 50


def test_precedents_of_the_feed(spark, data_root):
    folder = f"{data_root}/sf0.01"
    shapes = [tuple(r) for r in day_shapes(decoded_feed(batch.tick_messages(spark, folder))).collect()]
    assert rows_of(analytics.similar_trading_days(spark, folder)) == nearest_by_hand(shapes, 5)
