"""Daily bars: ordering of open and close, guards, NULL groups and shuffling."""

import datetime as dt
import random
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickforge.functions.ordering import positive_double_code
from tickforge.operators.bars import daily_bars

T = dt.datetime
ROWS = [
    (T(2025, 3, 3, 12), "TCS", 120.0, 1, "NSE"),
    (T(2025, 3, 3, 23, 59, 59, 999999), "TCS", 105.0, 2, "BSE"),
    (T(2025, 3, 3, 0), "TCS", 100.0, 4, "NSE"),
    (T(2025, 3, 3, 13), "TCS", 90.0, 0, "NSE"),
    (T(2025, 3, 4, 0), "TCS", 107.0, 8, "NSE"),
    (T(2025, 3, 3, 10), "INFY", 51.0, 3000000000, "NSE"),
    (T(2025, 3, 3, 10), "INFY", 50.0, 5, "NSE"),
    (T(2025, 3, 3, 10), "INFY", 50.0, 5, "NSE"),
    (T(2025, 3, 3, 9), "INFY", 0.0, 9, "NSE"),
    (T(2025, 3, 3, 11), "HDFC", 10.0, -1, "NSE"),
    (None, "TCS", 999.0, 1, "NSE"),
    (T(2025, 3, 3, 14), "TCS", float("nan"), 1, "NSE"),
    (T(2025, 3, 3, 14), None, 7.0, 1, "NSE"),
]
EXPECTED = {
    (dt.date(2025, 3, 3), "INFY"): (50.0, 51.0, 50.0, 51.0, 3000000010),
    (dt.date(2025, 3, 3), None): (7.0, 7.0, 7.0, 7.0, 1),
    (dt.date(2025, 3, 3), "TCS"): (100.0, 120.0, 90.0, 105.0, 7),
    (dt.date(2025, 3, 4), "TCS"): (107.0, 107.0, 107.0, 107.0, 8),
}
SCHEMA = "timestamp timestamp, symbol string, price double, volume bigint, exchange string"


def _bars(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    return {
        (r["date"], r["symbol"]): (r["open_price"], r["high_price"], r["low_price"], r["close_price"], r["total_volume"])
        for r in daily_bars(df).collect()
    }


def test_fixture_bars(spark):
    assert _bars(spark, ROWS, 1) == EXPECTED


def test_bars_do_not_depend_on_order(spark):
    rng = random.Random(7)
    for parts in (2, 5):
        rows = ROWS[:]
        rng.shuffle(rows)
        assert _bars(spark, rows, parts) == EXPECTED


def test_laws_on_table(spark, sf001):
    from tickforge.plans.batch import silver_bars

    bad = silver_bars(spark, sf001).where(
        (F.col("low_price") > F.col("open_price"))
        | (F.col("open_price") > F.col("high_price"))
        | (F.col("low_price") > F.col("close_price"))
        | (F.col("close_price") > F.col("high_price"))
    )
    assert bad.count() == 0


def _bits(x: float) -> int:
    return struct.unpack(">q", struct.pack(">d", x))[0]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=5e-324, max_value=1.7e308, allow_nan=False, allow_infinity=False), min_size=1, max_size=30))
def test_price_code_is_the_bit_pattern(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r["c"] for r in df.select(positive_double_code(F.col("p")).alias("c")).collect()]
    assert got == [_bits(v) for v in values]


def test_text_measures_are_coerced(spark):
    text_rows = [
        (None if r[0] is None else r[0].isoformat(sep=" "), r[1], None if r[2] != r[2] else repr(r[2]), str(r[3]), r[4])
        for r in ROWS
    ]
    text_rows.append(("2025-03-03 15:00:00", "TCS", "1.5d", "1", "NSE"))
    text_rows.append(("2025-03-03 15:00:00", "TCS", "130", "1.5", "NSE"))
    df = spark.createDataFrame(text_rows, "timestamp string, symbol string, price string, volume string, exchange string")
    got = {
        (r["date"], r["symbol"]): (r["open_price"], r["high_price"], r["low_price"], r["close_price"], r["total_volume"])
        for r in daily_bars(df).collect()
    }
    assert got == EXPECTED
