"""Broker records become feed messages that the decoders accept."""

import datetime as dt

from tickforge.operators.messages import decoded_feed
from tickforge.schemas import TICK_MESSAGES
from tickforge.streaming.sources import topic_messages

KAFKA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
AT = dt.datetime(2025, 3, 3, 9, 15)
# A made-up tick.
TICK = b'{"timestamp": "2025-03-03T09:15:00Z", "symbol": "TCS", "price": 1.5, "volume": 2, "exchange": "NSE", "data_source": "feed"}'


def test_topic_records_decode(spark):
    places = [(0, 0), (0, 1), (1, 0), (1, 2**44 - 1), (2, 0)]
    records = spark.createDataFrame([(None, TICK, "ticks", p, o, AT, 0) for p, o in places], KAFKA)
    messages = topic_messages(records)
    assert [(f.name, f.dataType) for f in messages.schema] == [(f.name, f.dataType) for f in TICK_MESSAGES]
    assert {r.message_id for r in messages.collect()} == {p * 2**44 + o for p, o in places}
    assert [(r.symbol, r.price) for r in decoded_feed(messages).collect()] == [("TCS", 1.5)] * len(places)


def test_topic_tombstone_stays_a_message(spark):
    records = spark.createDataFrame([(b"k", None, "ticks", 0, 7, AT, 0)], KAFKA)
    assert [tuple(r) for r in topic_messages(records).collect()] == [(7, AT, None)]
