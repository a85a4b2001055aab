"""Streaming jobs over several micro-batches and restarts equal their batch definitions."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff
from tickforge.functions.ordering import last_key
from tickforge.operators import bars as B
from tickforge.operators.messages import decoded_feed, tag_messages
from tickforge.plans.streams import cleanse_landing_folder, stream_price_alerts
from tickforge.schemas import TICK_MESSAGES
from tickforge.session import run_folder
from tickforge.streaming import jobs as J
from tickforge.streaming.sources import close_stream, message_stream

T0 = dt.datetime(2025, 3, 3, 9, 0, tzinfo=dt.timezone.utc)


def _payload(ts, symbol, price, volume):
    stamp = ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return f'{{"timestamp": "{stamp}", "symbol": "{symbol}", "price": {price}, "volume": {volume}, "exchange": "NSE", "data_source": "t"}}'.encode()


def _messages():
    """Made-up feed for the test: in-order ticks, a redelivery, a late tick, rejects."""
    rows = []
    mid = 1
    for i in range(40):
        ts = T0 + dt.timedelta(seconds=20 * i)
        sym = ["TCS", "INFY"][i % 2]
        price = 100.0 + (7.0 if i % 9 == 0 else 0.0) + i * 0.1
        rows.append((mid, ts + dt.timedelta(seconds=1), _payload(ts, sym, price, i)))
        mid += 1
    # A broker redelivery: an exact copy of message 5, arriving again later.
    rows.append(next(r for r in rows if r[0] == 5))
    late_ts = T0 + dt.timedelta(seconds=30)
    rows.append((900, T0 + dt.timedelta(minutes=13, seconds=20), _payload(late_ts, "TCS", 150.0, 9)))
    rows.append((901, T0 + dt.timedelta(minutes=13, seconds=21), b'{"symbol": "TCS"'))
    rows.append((902, T0 + dt.timedelta(minutes=13, seconds=22), b'{"symbol": "TCS", "price": null}'))
    rows.sort(key=lambda r: r[1])
    # Move the redelivered copy to the end of the arrival order.
    copy = rows.pop(next(i for i, r in enumerate(rows) if r[0] == 5))
    rows.append(copy)
    return rows


@pytest.fixture(scope="module")
def feed_dir(spark):
    """The made-up feed written as four files, one per micro-batch."""
    root = run_folder(spark, "test-feed")
    rows = _messages()
    chunk = (len(rows) + 3) // 4
    for k in range(4):
        part = rows[k * chunk : (k + 1) * chunk]
        spark.createDataFrame(part, TICK_MESSAGES).coalesce(1).write.parquet(f"{root}/in/part{k}")
    return f"{root}/in/*"


def _batch_frame(spark):
    return spark.createDataFrame(_messages(), TICK_MESSAGES)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _run(spark, feed_dir, make, restart=True):
    stream = message_stream(spark, feed_dir, max_files_per_trigger=1)
    J.run_to_end(lambda: make(stream))
    if restart:
        J.run_to_end(lambda: make(message_stream(spark, feed_dir, max_files_per_trigger=1)))


def test_ingest(spark, feed_dir):
    root = run_folder(spark, "t-ingest")
    _run(spark, feed_dir, lambda s: J.ingest(s, f"{root}/b", f"{root}/r", f"{root}/ck"))
    t = tag_messages(_batch_frame(spark))
    want = t.where("reason is null").select("timestamp", "symbol", "price", "volume", "exchange", "data_source")
    got = spark.read.parquet(f"{root}/b").drop("batch_id")
    assert diff(_rows(got), _rows(want), want.columns) is None
    assert spark.read.parquet(f"{root}/r").count() == 2
    assert spark.read.parquet(f"{root}/b").select("batch_id").distinct().count() == 4


def test_minute_bars_and_late_ticks(spark, feed_dir):
    root = run_folder(spark, "t-minute")
    control = f"{root}/control"

    def make(_s):
        return J.minute_bars(message_stream(spark, feed_dir, control, 1), f"{root}/o", f"{root}/ck")

    J.run_to_end(lambda: make(None))
    close_stream(spark, control)
    J.run_to_end(lambda: make(None))
    used = decoded_feed(_batch_frame(spark)).where(B.usable())
    on_time = used.where(F.col("publish_time") <= F.col("timestamp") + F.expr("INTERVAL 10 minutes"))
    want = B.ohlc(on_time, [F.col("symbol"), F.window("timestamp", "1 minute").alias("w")], "volume", "ticks").select(
        "symbol", F.col("w.start").alias("window_start"), "open_price", "close_price", "volume", "ticks"
    )
    got = spark.read.parquet(f"{root}/o").select(*want.columns)
    assert diff(_rows(got), _rows(want), want.columns) is None

    root2 = run_folder(spark, "t-late")
    _run(spark, feed_dir, lambda s: J.late_ticks(s, f"{root2}/o", f"{root2}/ck"))
    late = spark.read.parquet(f"{root2}/o").collect()
    assert [r["message_id"] for r in late] == [900]


def test_keyed_tables(spark, feed_dir):
    used = decoded_feed(_batch_frame(spark)).where(B.usable())
    root = run_folder(spark, "t-keyed")
    _run(spark, feed_dir, lambda s: J.latest_price(s, f"{root}/lp", f"{root}/ck1"))
    want = used.groupBy("symbol").agg(
        F.max("timestamp").alias("last_timestamp"),
        F.max_by("price", last_key(F.col("timestamp"), F.col("price"))).alias("last_price"),
        F.count(F.lit(1)).alias("messages"),
    )
    got = J.latest_price_table().read(spark, f"{root}/lp")
    assert diff(_rows(got), _rows(want), want.columns) is None

    _run(spark, feed_dir, lambda s: J.running_volume(s, f"{root}/rv", f"{root}/ck2"))
    want = used.groupBy(F.to_date("timestamp").alias("date"), "symbol").agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("ticks"), F.max("publish_time").alias("last_publish")
    )
    got = J.running_volume_table().read(spark, f"{root}/rv")
    assert diff(_rows(got), _rows(want), want.columns) is None

    _run(spark, feed_dir, lambda s: J.reject_counts(s, f"{root}/rc", f"{root}/ck3"))
    got = {r["reason"]: r["deliveries"] for r in J.reject_count_table().read(spark, f"{root}/rc").collect()}
    assert got == {"bad_json": 1, "bad_price": 1}


def test_alerts_judge_late_messages_in_event_order(spark, feed_dir):
    root = run_folder(spark, "t-alerts")
    _run(spark, feed_dir, lambda s: J.price_alerts(s, f"{root}/h", f"{root}/a", f"{root}/ck"))
    used = decoded_feed(_batch_frame(spark)).where(B.usable() & F.col("symbol").isNotNull())
    w = Window.partitionBy("symbol").orderBy("timestamp", "message_id")
    want = (
        used.select("message_id", "symbol", "timestamp", "price", F.lag("price").over(w).alias("prev_price"))
        .withColumn("change", F.col("price") / F.col("prev_price") - 1)
        .where("prev_price is not null and abs(change) > 0.05")
    )
    got = J.read_alerts(spark, f"{root}/a").select(*want.columns)
    assert diff(_rows(got), _rows(want), want.columns) is None
    assert 900 in {r["message_id"] for r in want.collect()}


def test_streams_do_not_depend_on_arrival_order(spark):
    """A made-up feed in shuffled files, with a far-future tick and a quiet first file, equals the batch result."""
    root, rows = run_folder(spark, "t-shuffled"), _messages()
    rows.append((903, T0 + dt.timedelta(minutes=2), _payload(T0 + dt.timedelta(days=300), "TCS", 101.0, 3)))
    rows.append((904, T0 - dt.timedelta(days=10), _payload(T0 - dt.timedelta(days=10), "INFY", 99.0, 4)))
    quiet = [r for r in rows if r[0] == 902]
    rest = random.Random(7).sample([r for r in rows if r[0] != 902], len(rows) - 1)
    for k, part in enumerate([quiet, rest[::3], rest[1::3], rest[2::3]]):
        spark.createDataFrame(part, TICK_MESSAGES).coalesce(1).write.parquet(f"{root}/in/part{k}")
    feed, control = f"{root}/in/*", f"{root}/control"
    used = decoded_feed(spark.createDataFrame(rows, TICK_MESSAGES)).where(B.usable())

    def on_time(lag):
        return used.where(F.col("publish_time") <= F.col("timestamp") + F.expr(f"INTERVAL {lag}"))

    def same(got, want):
        assert diff(_rows(got), _rows(want.select(*got.columns)), got.columns) is None

    _run(spark, feed, lambda s: J.daily_bars(s, f"{root}/db", f"{root}/ck1"))
    same(J.daily_bar_table().read(spark, f"{root}/db"), B.ohlc(on_time("1 hour"), [B.trade_date().alias("date"), F.col("symbol")], ticks_name="ticks"))
    _run(spark, feed, lambda s: J.running_volume(s, f"{root}/rv", f"{root}/ck2"))
    assert J.running_volume_table().read(spark, f"{root}/rv").agg(F.sum("ticks")).first()[0] == used.count()
    _run(spark, feed, lambda s: J.dedup_messages(s, f"{root}/dd", f"{root}/ck3"))
    assert sorted(r[0] for r in spark.read.parquet(f"{root}/dd").select("message_id").collect()) == sorted({r[0] for r in rows})

    def minutes():
        return J.minute_bars(message_stream(spark, feed, control, 1), f"{root}/mb", f"{root}/ck4")

    J.run_to_end(minutes)
    close_stream(spark, control)
    J.run_to_end(minutes)
    want = B.ohlc(on_time("10 minutes"), [F.date_trunc("minute", "timestamp").alias("window_start"), F.col("symbol")], "volume", "ticks")
    same(spark.read.parquet(f"{root}/mb").drop("batch_id", "window_end"), want)

    _run(spark, feed, lambda s: J.price_alerts(s, f"{root}/h", f"{root}/a", f"{root}/ck5"))
    w = Window.partitionBy("symbol").orderBy("timestamp", "message_id")
    want = used.withColumn("prev_price", F.lag("price").over(w)).withColumn("change", F.col("price") / F.col("prev_price") - 1)
    same(J.read_alerts(spark, f"{root}/a"), want.where("abs(change) > 0.05"))


def test_dedup_stream(spark, feed_dir):
    root = run_folder(spark, "t-dedup")
    _run(spark, feed_dir, lambda s: J.dedup_messages(s, f"{root}/o", f"{root}/ck"))
    got = spark.read.parquet(f"{root}/o")
    assert got.count() == got.select("message_id").distinct().count() == _batch_frame(spark).select("message_id").distinct().count()


def test_landing_stream_restart(spark):
    import os

    from tickforge.session import local_path

    root = run_folder(spark, "t-landing")
    landing = local_path(f"{root}/landing")
    os.makedirs(landing)

    def drop_file(k, n):
        # Made-up export for the test: a header, n ticks and one bad line.
        lines = ["timestamp,symbol,price,volume,exchange,data_source"]
        lines += [f"2025-03-03 09:{k:02d}:{i:02d},TCS,{100 + i}.5,{i},NSE,f{k}\r" for i in range(n)]
        lines.append(f"2025-03-03 09:{k:02d}:59,TCS,abc,1,NSE,f{k}")
        path = os.path.join(landing, f"prices_{k}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines))
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))

    def run():
        J.run_to_end(
            lambda: J.cleanse_landing(
                J.landing_lines(spark, landing, 1), f"{root}/silver", f"{root}/rejects", f"{root}/ck"
            )
        )

    for k in range(3):
        drop_file(k, 5)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run()
    drop_file(3, 4)
    run()
    silver = spark.read.parquet(f"{root}/silver")
    assert silver.count() == 19
    assert silver.select("timestamp", "data_source").distinct().count() == 19
    per_batch = silver.groupBy("batch_id").agg(F.countDistinct("processed_at").alias("n"), F.min("processed_at").alias("t"))
    assert all(r["n"] == 1 and r["t"] >= started for r in per_batch.collect())
    assert per_batch.count() == 4
    assert {r["data_source"] for r in silver.collect()} == {"f0", "f1", "f2", "f3"}
    rejects = spark.read.parquet(f"{root}/rejects")
    assert rejects.count() == 4 and {r["reason"] for r in rejects.collect()} == {"bad_price"}


def test_alerts_decode_each_message_once(spark, monkeypatch, tmp_path):
    # Made-up feed messages for the test, with a jump at the fourth.
    at = dt.datetime(2025, 3, 3, 5, tzinfo=dt.timezone.utc)
    rows = []
    for k, price in enumerate([100, 101, 102, 120, 121]):
        payload = f'{{"timestamp": "2025-03-03T05:00:{k:02d}Z", "symbol": "TCS", "price": {price}, "volume": 1, "exchange": "NSE", "data_source": "x"}}'
        rows.append((k, at, payload.encode()))
    spark.createDataFrame(rows, TICK_MESSAGES).coalesce(1).write.parquet(f"{tmp_path}/tick_messages.parquet")
    decoded, used_messages = spark.sparkContext.accumulator(0), J.used_messages

    def counted(price):
        decoded.add(1)
        return price

    count = F.udf(counted, "double").asNondeterministic()
    monkeypatch.setattr(J, "used_messages", lambda stream: used_messages(stream).withColumn("price", count("price")))
    alerts = stream_price_alerts(spark, str(tmp_path)).collect()
    assert [(r.message_id, r.price, r.prev_price) for r in alerts] == [(3, 120.0, 102.0)]
    assert decoded.value == len(rows)


def test_a_backlog_of_small_landing_files_is_one_batch(spark, tmp_path):
    # Made-up exports for the test, one tick each.
    for k in range(4):
        lines = ["timestamp,symbol,price,volume,exchange,data_source", f"2025-03-03 09:00:{k:02d},TCS,{100 + k}.5,1,NSE,f{k}"]
        (tmp_path / f"prices_{k}.csv").write_text("\n".join(lines))
    silver = cleanse_landing_folder(spark, str(tmp_path)).collect()
    assert sorted(r.data_source for r in silver) == ["f0", "f1", "f2", "f3"]
    assert len({r.processed_at for r in silver}) == 1


def test_merged_parts_bound_what_a_reader_opens(spark):
    """Totals made up for the test, over enough batches for two levels of merging; one batch runs again."""
    from tickforge.streaming.parts import covering_parts

    table, path = J.reject_count_table(), f"{run_folder(spark, 't-merged')}/table"
    assert table.read(spark, path).count() == 0 and covering_parts(spark, path) == []
    for k in [*range(100), 99, *range(100, 113)]:
        table.write(spark.createDataFrame([("bad_json",)] * (k % 3 + 1), "reason string"), path, k)
    assert [f.split("/")[-2].removeprefix("table") for f in covering_parts(spark, path)] == ["-merged-2", "-merged-1", "", "", ""]
    assert table.read(spark, path).first()["deliveries"] == sum(k % 3 + 1 for k in range(113))
