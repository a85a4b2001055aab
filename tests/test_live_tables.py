"""Live venue bars, the market board and topic ingest equal their batch definitions."""

from pyspark.sql import functions as F

from compare import diff
from tickforge.operators import bars as B
from tickforge.operators.messages import decoded_feed
from tickforge.plans import batch, streams
from tickforge.session import run_folder
from tickforge.streaming import jobs as J


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_venue_bars(spark, sf001):
    got = streams.stream_interval_bars_by_exchange(spark, sf001)
    used = decoded_feed(batch.tick_messages(spark, sf001)).where(F.expr("publish_time <= timestamp + INTERVAL 10 minutes"))
    start = F.window("timestamp", "15 minutes").start.alias("window_start")
    want = B.ohlc(used, ["symbol", "exchange", start], volume_name="volume", ticks_name="ticks")
    want = want.withColumn("window_end", F.expr("window_start + INTERVAL 15 minutes"))
    assert diff(_rows(got), _rows(want), got.columns) is None


def test_market_board(spark, sf001):
    got = {r.symbol: r for r in streams.stream_market_board(spark, sf001).collect()}
    last, closes = {}, {}
    for r in batch.feed_bars(spark, sf001).where("symbol is not null").orderBy("date").collect():
        last[r.symbol] = r
    for r in batch.silver_bars(spark, sf001).orderBy("date").collect():
        if r.symbol in last and r.date < last[r.symbol].date:
            closes[r.symbol] = r.close_price
    assert got.keys() == last.keys() and closes
    for symbol, r in got.items():
        bar = last[symbol]
        assert (r.date, r.last_price, r.open_price, r.high_price, r.low_price, r.total_volume) == (
            bar.date, bar.close_price, bar.open_price, bar.high_price, bar.low_price, bar.total_volume)
        assert r.prev_close == closes.get(symbol)
        assert r.change == (r.last_price / r.prev_close - 1 if r.prev_close else None)


def test_topic_records_are_ingested_once_with_their_position(spark):
    # Made-up records of two partitions: a repeated one, one without a value and one that is cut off.
    good = b'{"timestamp": "2025-01-06T04:00:00Z", "symbol": "TCS", "price": 10.5, "volume": 3, "exchange": "NSE", "data_source": "t"}'
    rows = [(0, 5, good), (1, 5, good), (1, 6, None), (0, 7, b'{"symbol"')]
    root = run_folder(spark, "test-topic")
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    for k, part in enumerate((rows, rows[:2])):
        df = spark.createDataFrame([(p, o, None, v) for p, o, v in part], schema).withColumn("timestamp", F.lit("2025-01-06 04:00:01").cast("timestamp"))
        df.coalesce(1).write.parquet(f"{root}/in/part{k}")
    records = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/*")
    J.run_to_end(lambda: J.ingest_topic(records, 2, f"{root}/bronze", f"{root}/rejects", f"{root}/ck"))
    ticks = spark.read.parquet(f"{root}/bronze").select("partition", "offset", "message_id", "symbol", "price").collect()
    assert sorted(map(tuple, ticks)) == [(0, 5, 10, "TCS", 10.5), (1, 5, 11, "TCS", 10.5)]
    rejects = spark.read.parquet(f"{root}/rejects").select("partition", "offset", "reason").collect()
    assert sorted(map(tuple, rejects)) == [(0, 7, "bad_json"), (1, 6, "bad_json")]
