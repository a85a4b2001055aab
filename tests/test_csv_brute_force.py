"""CSV cleansing equals a plain-Python reading of the same rules, on stored and generated lines."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from compare import diff
from payload_rules import STAMP, _instant
from tickforge.operators.csv_lines import tag_price_lines
from tickforge.plans.batch import price_lines

# Unicode White_Space characters.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
PRICE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
VOLUME = re.compile(r"[+-]?\d+", re.ASCII)
SYMBOLS = {"RELIANCE", "INFY", "TCS", "WIPRO", "HDFC"}


def judge(line: str):
    """(header, reason, timestamp, symbol, price, volume, exchange, data_source)."""
    if line.startswith("timestamp"):
        return (True, None) + (None,) * 6
    f = line.split(",")
    if len(f) < 6:
        return (False, "too_few_fields") + (None,) * 6
    ts_t, sym, price_t, vol_t, ex, src = (x.strip(WHITE) for x in f[:6])
    price = float(price_t) if PRICE.fullmatch(price_t) else None
    if price is not None and not math.isfinite(price):
        price = None
    volume = int(vol_t) if VOLUME.fullmatch(vol_t) and -(2**63) <= int(vol_t) < 2**63 else None
    ts = _instant(ts_t) if STAMP.fullmatch(ts_t) else None
    reason = (
        "bad_price" if price is None
        else "bad_volume" if volume is None
        else "unknown_symbol" if sym not in SYMBOLS
        else "non_positive_price" if price <= 0
        else "negative_volume" if volume < 0
        else "unknown_exchange" if ex not in ("NSE", "BSE")
        else "bad_timestamp" if ts is None
        else None
    )
    if reason:
        return (False, reason) + (None,) * 6
    return (False, None, ts, sym, price, volume, ex, src)


COLS = ["n", "header", "reason", "timestamp", "symbol", "price", "volume", "exchange", "data_source"]


def _compare(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "n long, line string")
    got = []
    for r in tag_price_lines(df).collect():
        d = r.asDict()
        if d["reason"] is not None or d["header"]:
            d.update({c: None for c in COLS[3:]})
        got.append(d)
    want = [dict(zip(COLS, (i,) + judge(line))) for i, line in enumerate(lines)]
    return diff(got, want, COLS)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stored_lines(spark, data_root, which):
    lines = [r["line"] for r in price_lines(spark, f"{data_root}/{which}").select("line").collect()]
    assert _compare(spark, lines) is None


FRAGMENTS = {
    "ts": ["2025-03-03 09:15:00", "2025-03-03T09:15:00Z", "2025-03-03", "2025-02-30 09:15:00", "09:15:00",
           "2025-03-03T01:00:00+05:30", "2025-03-03T09:15:00.123456789Z", "20250303T091500", "2025-03-03T24:00:00",
           "2025-03-03 09", "2025-03-03T09:15:00-0330", "2025-03-03T09:15Z", "soon", ""],
    "sym": ["TCS", "tcs", '"TCS"', "ＴＣＳ", "INFY", "ZZZ", "", "HDFC "],
    "price": ["101.5", "1e2", ".5", "5.", "-1", "0", "nan", "inf", "1e999", "1.5d", "0x1p3", "1,5", "+7", "", "abc"],
    "vol": ["10", "+7", "-0", "-1", "1.5", "12.0", "1e3", "1_000", "99999999999999999999", "9223372036854775807", ""],
    "ex": ["NSE", "BSE", "nse", "LSE", "XNSE", ""],
    "src": ["feed", "", "x" * 50],
}


@st.composite
def lines(draw):
    pad = st.sampled_from(["", " ", "\t", "\xa0", "\u3000", "\u2009", "\u1680", " \t"])
    parts = [draw(pad) + draw(st.sampled_from(FRAGMENTS[k])) + draw(pad) for k in ("ts", "sym", "price", "vol", "ex", "src")]
    cut = draw(st.integers(min_value=3, max_value=7))
    line = ",".join(parts[:cut]) + ("," + draw(st.sampled_from(["extra", ""])) if cut == 7 else "")
    return line + draw(st.sampled_from(["", "\r"]))


@settings(max_examples=8, deadline=None)
@given(st.lists(lines(), min_size=20, max_size=60))
def test_generated_lines(spark, generated):
    assert _compare(spark, generated) is None


def test_volume_is_conserved_by_minute_bars(spark, sf001):
    from pyspark.sql import functions as F

    from tickforge.plans import batch

    minutes = batch.minute_bars(spark, sf001).groupBy(F.to_date("minute_start").alias("date"), "symbol").agg(
        F.sum("volume").alias("v")
    )
    days = batch.silver_bars(spark, sf001).select("date", "symbol", F.col("total_volume").alias("v"))
    assert minutes.exceptAll(days).count() == 0 and days.exceptAll(minutes).count() == 0


def test_deduped_bars_law(spark, sf001):
    from pyspark.sql import functions as F

    from tickforge.plans import batch

    a = batch.daily_bars_deduped(spark, sf001).alias("a")
    b = batch.silver_bars(spark, sf001).alias("b")
    j = a.join(b, (F.col("a.date") == F.col("b.date")) & F.col("a.symbol").eqNullSafe(F.col("b.symbol")), "full_outer")
    bad = j.where(
        F.col("a.date").isNull() | F.col("b.date").isNull()
        | (F.col("a.open_price") != F.col("b.open_price")) | (F.col("a.close_price") != F.col("b.close_price"))
        | (F.col("a.high_price") != F.col("b.high_price")) | (F.col("a.low_price") != F.col("b.low_price"))
        | (F.col("a.total_volume") > F.col("b.total_volume"))
    )
    assert bad.count() == 0
