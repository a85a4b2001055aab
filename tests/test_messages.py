"""Edge payloads of feed message decoding."""

import datetime as dt

import pytest

from tickforge.operators.messages import rejected_messages, tag_messages

# (payload bytes, expected reason or "ok", expected (price, volume) when ok).
CASES = [
    (b'{"timestamp":"2025-03-03T09:15:00.250000Z","symbol":"TCS","price":101.5,"volume":10,"exchange":"NSE","data_source":"feed"}', "ok", (101.5, 10)),
    (b'{"symbol":"TCS","price":101.5}', "ok", (101.5, 0)),
    (b'{"symbol":"TCS","price":"101.5","volume":"10"}', "ok", (101.5, 10)),
    (b'{"symbol":"TCS","price":1,"volume":7.9}', "ok", (1.0, 7)),
    (b'{"symbol":"ZZZ","price":-4,"volume":-2.9,"other":1}', "ok", (-4.0, -2)),
    (b'{"symbol":null,"price":true,"volume":true}', "ok", (1.0, 1)),
    (b'{"symbol":"TCS","volume":10}', "missing_key", None),
    (b'{"price":101.5}', "missing_key", None),
    (b'{"symbol":"TCS","price":null}', "bad_price", None),
    (b'{"symbol":"TCS","price":1,"volume":null}', "bad_volume", None),
    (b'{"symbol":"TCS","price":1,"volume":"7.9"}', "bad_volume", None),
    (b'{"symbol":"TCS"', "bad_json", None),
    (b'[{"symbol":"TCS","price":1}]', "bad_json", None),
    (b"{'symbol':'TCS','price':1}", "bad_json", None),
    (b'{"symbol":"TCS","price":1,"timestamp":"soon"}', "bad_timestamp", None),
    (b'{"symbol":"TCS","price":1,"price":2}', "bad_json", None),
    (b'{"symbol":"TCS","price":NaN}', "bad_json", None),
    (b'{"symbol":"TCS","price":1} x', "ok", (1.0, 0)),
    (b"\xffA", "bad_json", None),
    (b'{"symbol":"TCS","price":1e999}', "bad_price", None),
    (b'{"symbol":"TCS","price":"1.5d"}', "bad_price", None),
    (b'{"symbol":"TCS","price":1,"volume":12345678901234567890}', "bad_volume", None),
    (b'{"symbol":"TCS","price":1,"timestamp":1736150400}', "bad_timestamp", None),
    (b'{"symbol":"TCS","price":1,"timestamp":""}', "bad_timestamp", None),
    (b'{"symbol":"TCS","price":1,"timestamp":null}', "ok", (1.0, 0)),
    (b'{\n  "symbol": " tcs ",\n  "price": 2,\n  "exchange": 5\n}', "ok", (2.0, 0)),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(CASES)], "message_id bigint, payload binary")
    return {r["message_id"]: r for r in tag_messages(df).collect()}


@pytest.mark.parametrize("n", range(len(CASES)))
def test_reason(decoded, n):
    payload, expected, values = CASES[n]
    row = decoded[n]
    if expected == "ok":
        assert row["reason"] is None, (payload, row["reason"])
        assert (row["price"], row["volume"]) == values
    else:
        assert row["reason"] == expected, (payload, row["reason"])


def test_fields(decoded):
    full = decoded[0]
    assert full["timestamp"] == dt.datetime(2025, 3, 3, 9, 15, 0, 250000)
    assert (full["symbol"], full["exchange"], full["data_source"]) == ("TCS", "NSE", "feed")
    absent = decoded[1]
    assert absent["timestamp"] is None and absent["exchange"] is None and absent["data_source"] is None
    assert decoded[5]["symbol"] is None
    assert decoded[25]["symbol"] == " tcs " and decoded[25]["exchange"] == "5"


def test_rejects_show_readable_payload(spark):
    df = spark.createDataFrame([(1, b"\xffA"), (2, b'{"symbol":"TCS"')], "message_id bigint, payload binary")
    rows = {r["payload"]: r["reason"] for r in rejected_messages(tag_messages(df)).collect()}
    assert rows == {"�A": "bad_json", '{"symbol":"TCS"': "bad_json"}
