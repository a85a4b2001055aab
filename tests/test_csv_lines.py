"""Edge rows of CSV cleansing: header skip, splitting, trimming, typing and rule order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickforge.operators.csv_lines import accepted_lines, rejected_lines, tag_price_lines

# (line, expected outcome): "ok", "skip" (header) or the reject reason.
CASES = [
    ("timestamp,symbol,price,volume,exchange,data_source", "skip"),
    ("2025-03-03 09:15:00,TCS,101.5,10,NSE,feed", "ok"),
    (" 2025-03-03T09:16:00Z ,\tINFY\t, 55 , 0 , BSE , feed ", "ok"),
    ("2025-03-03 09:17:00,TCS,1e2,+7,NSE,feed,extra,extra", "ok"),
    ("2025-03-03,HDFC,9.5,1,NSE,", "ok"),
    ("2025-03-03T01:00:00+05:30,WIPRO,9.5,1,NSE,feed", "ok"),
    ("2025-03-03 09:15:00,TCS,101.5,10,NSE", "too_few_fields"),
    ("", "too_few_fields"),
    ("Timestamp,symbol,price,volume,exchange,data_source", "bad_price"),
    ("2025-03-03 09:15:00,TCS,1.5d,10,NSE,feed", "bad_price"),
    ("2025-03-03 09:15:00,TCS,101.5,10.0,NSE,feed", "bad_volume"),
    ('2025-03-03 09:15:00,"TCS",101.5,10,NSE,feed', "unknown_symbol"),
    ("2025-03-03 09:15:00,tcs,-1,-1,LSE,feed", "unknown_symbol"),
    ("2025-03-03 09:15:00,TCS,0,10,NSE,feed", "non_positive_price"),
    ("2025-03-03 09:15:00,TCS,101.5,-1,NSE,feed", "negative_volume"),
    ("2025-03-03 09:15:00,TCS,101.5,10,LSE,feed", "unknown_exchange"),
    ("2025-02-30 09:15:00,TCS,101.5,10,NSE,feed", "bad_timestamp"),
    ("09:15:00,TCS,101.5,10,NSE,feed", "bad_timestamp"),
    (",TCS,101.5,10,NSE,feed", "bad_timestamp"),
    ("2025-03-03 09:15:00,TCS,nan,10,NSE,feed", "bad_price"),
    ("2025-03-03 09:15:00,TCS,1e999,10,NSE,feed", "bad_price"),
    ("2025-03-03 09:15:00,TCS,101.5,1_000,NSE,feed", "bad_volume"),
    ("20250303T091500,TCS,101.5,10,NSE,feed", "bad_timestamp"),
    ("2025-03-03 09:15:00,TCS,0x1p3,10,NSE,feed", "bad_price"),
    ("2025-03-03 09:15:00,TCS,101.5,99999999999999999999,NSE,feed", "bad_volume"),
    ("2025-03-03 09:15:00, TCS　,101.5,-0,NSE,feed\r", "ok"),
    ("2025-03-03 09:15:00,ＴＣＳ,101.5,1,NSE,feed", "unknown_symbol"),
    ("2025-03-03 09:15:00,TCS,101.5,1,nse,feed", "unknown_exchange"),
    ("2025-03-03T09:15Z,TCS,101.5,1,NSE,feed", "bad_timestamp"),
]


@pytest.fixture(scope="module")
def tagged(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "n int, line string")
    return {r["n"]: r for r in tag_price_lines(df).collect()}


@pytest.mark.parametrize("n", range(len(CASES)))
def test_outcome(tagged, n):
    line, expected = CASES[n]
    row = tagged[n]
    if expected == "skip":
        assert row["header"] and row["reason"] is None
    elif expected == "ok":
        assert not row["header"] and row["reason"] is None, (line, row["reason"])
    else:
        assert row["reason"] == expected, (line, row["reason"])


def test_typed_values(tagged):
    r = tagged[2]
    assert r["symbol"] == "INFY" and r["price"] == 55.0 and r["volume"] == 0 and r["exchange"] == "BSE"
    assert r["timestamp"] == dt.datetime(2025, 3, 3, 9, 16)
    r = tagged[3]
    assert r["price"] == 100.0 and r["volume"] == 7
    assert tagged[4]["data_source"] == "" and tagged[4]["timestamp"] == dt.datetime(2025, 3, 3)
    assert tagged[5]["timestamp"] == dt.datetime(2025, 3, 2, 19, 30)
    assert tagged[25]["symbol"] == "TCS" and tagged[25]["data_source"] == "feed" and tagged[25]["volume"] == 0


def test_views_partition_lines(spark):
    df = spark.createDataFrame([(line,) for line, _ in CASES], "line string")
    tagged = tag_price_lines(df)
    stamp = dt.datetime(2025, 3, 4, 0, 0, tzinfo=dt.timezone.utc)
    acc = accepted_lines(tagged, F.lit(stamp))
    rej = rejected_lines(tagged)
    headers = sum(1 for _, e in CASES if e == "skip")
    assert acc.count() + rej.count() + headers == len(CASES)
    assert {r["processed_at"] for r in acc.collect()} == {stamp.replace(tzinfo=None)}
    payloads = {r["payload"] for r in rej.collect()}
    assert " 2025-03-03T09:16:00Z ,\tINFY\t, 55 , 0 , BSE , feed " not in payloads
    assert "2025-03-03 09:15:00,TCS,1.5d,10,NSE,feed" in payloads
