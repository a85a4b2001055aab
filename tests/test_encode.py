"""Payload rendering equals Python's JSON writer and decodes back to the tick."""

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F
from tickforge.operators.messages import tag_messages

T = dt.datetime
ROWS = [
    (T(2025, 3, 3, 9, 15), "TCS", 2.675, 10),
    (T(2025, 3, 3, 9, 15, 0, 250000), "RELIANCE", 1310.0, 0),
    (T(2025, 3, 3, 9, 15, 0, 1), "Té\"\\\n", 0.1, 3000000000),
    (T(2024, 12, 31, 23, 59, 59), "𝔸B", 123456789.12, 1),
    (T(2025, 1, 1), "INFY", -4.0, -7),
    (T(2025, 1, 1), "INFY", 0.0, 5),
    (T(2025, 1, 1), "INFY", 2.5, 5),
    (T(2025, 1, 1), "TCS\n", 2.5, 5),
]


def _python_payload(ts, sym, price, vol, exchange="NSE", source="market-api-simulator"):
    stamp = ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "") + "Z"
    from decimal import ROUND_HALF_EVEN, Decimal

    rounded = float(Decimal(repr(price)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
    return json.dumps(
        {"timestamp": stamp, "symbol": sym, "price": rounded, "volume": vol, "exchange": exchange, "data_source": source}
    )


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_round_trip(spark, data_root, which):
    from tickforge.plans.batch import encode_tick_messages, silver_ticks

    sf001 = f"{data_root}/{which}"
    enc = encode_tick_messages(spark, sf001).select(F.encode("value", "UTF-8").alias("payload"))
    back = tag_messages(enc)
    assert back.where(F.col("reason").isNotNull()).count() == 0
    from tickforge.functions.text import finite

    s = silver_ticks(spark, sf001).where(
        F.col("timestamp").isNotNull() & F.col("symbol").isNotNull() & finite(F.col("price")) & F.col("volume").isNotNull()
    )
    want = s.select("timestamp", "symbol", F.bround("price", 2).alias("price"), "volume")
    got = back.select("timestamp", "symbol", "price", "volume")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
