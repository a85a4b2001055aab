"""Repaired rejects, withdrawn files, monthly tracked lists and error alarms."""

import datetime as dt
import unicodedata

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import diff
from tickforge.operators.bars import daily_bars
from tickforge.operators.feed import resent_files
from tickforge.plans import batch, corrections, streams, tracked
from tickforge.plans.layer_run import load_lines, summarize_run
from tickforge.schemas import GOLD_COLUMNS, TICK_MESSAGES
from tickforge.session import run_folder
from tickforge.sources import tables as T
from tickforge.sources.catalog import create_table, own_tables
from tickforge.streaming.alarms import ingest_watched, read_error_hours
from tickforge.streaming.jobs import run_to_end
from tickforge.streaming.sources import message_stream

AT = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_repaired_lines_enter_silver_once(spark, data_root):
    folder, root = f"{data_root}/sf0.001", run_folder(spark, "test-replay")
    lines, layers = batch.price_lines(spark, folder), own_tables(spark, root)
    odd = [("x.csv", k, f"2025-03-03 09:15:0{k},{s},10.5,3,{e},t") for k, (s, e) in enumerate(
        [('" tcs "', "NSE"), ("ＴＣＳ", "ｎｓｅ"), ('"', "NSE"), ("TCS", "LSE"), (" infy", '"bse"'), ("", "NSE")])]  # Made up.
    lines = lines.unionByName(spark.createDataFrame(odd, lines.schema))
    repairs = layers.silver + "_repairs"
    create_table(spark, repairs, corrections.REPAIRS, ("date", "load"), root)
    load_lines(lines, layers, AT)
    loaded = spark.table(layers.silver).count()

    def spelled(x):
        x = x.strip()
        x = x[1:-1] if len(x) > 1 and x[0] == x[-1] == '"' else x
        return unicodedata.normalize("NFKC", x).strip().upper()

    want = {}
    for r in batch.tag_price_lines(lines).where("reason IN ('unknown_symbol', 'unknown_exchange')").collect():
        f = r.line.split(",")
        symbol, exchange = spelled(f[1]), spelled(f[4])
        if symbol in batch.TRACKED_SYMBOLS and exchange in ("NSE", "BSE") and r.price > 0 and r.volume >= 0 and r.timestamp:
            want[r.source_file, r.line_no] = (r.reason, symbol, exchange)
    for _ in range(2):
        corrections.replay_rejects(spark, lines, layers, repairs, AT)
        got = {(r.source_file, r.line_no): (r.first_reason, r.symbol, r.exchange) for r in spark.table(repairs).collect()}
        assert got == want and {("x.csv", 0), ("x.csv", 1), ("x.csv", 4)} <= got.keys()
        assert spark.table(layers.silver).count() == loaded + len(want)
        judged = batch.tag_price_lines(lines).where("reason IN ('unknown_symbol', 'unknown_exchange')").count()
        assert spark.table(layers.rejects).where("stage = 'replay'").count() == judged - len(want)


def test_withdrawn_files_leave_silver_and_gold(spark, data_root):
    folder, root = f"{data_root}/sf0.001", run_folder(spark, "test-withdraw")
    lines, layers = batch.price_lines(spark, folder), own_tables(spark, root)
    # Two files delivered again, made up for the test.
    names = [r[0] for r in lines.select("source_file").distinct().orderBy("source_file").limit(2).collect()]
    lines = lines.unionByName(lines.where(F.col("source_file").isin(names)).withColumn("source_file", F.concat("source_file", F.lit("_resend"))))
    record = layers.silver + "_withdrawals"
    create_table(spark, record, corrections.WITHDRAWALS, ("date", "load"), root)
    load_lines(lines, layers, AT)
    summarize_run(spark, layers, AT)
    resent = resent_files(lines).select("source_file")
    assert resent.count() == len(names) > 0
    kept = lines.join(resent, "source_file", "left_anti")
    other = T.Lake(run_folder(spark, "test-kept"))
    batch.jobs.cleanse_lines(spark, kept, other, AT)
    want = _rows(daily_bars(T.read_layer(spark, other, "silver")))
    for _ in range(2):
        corrections.withdraw_files(spark, resent, layers, record)
        assert diff(_rows(spark.table(layers.gold)), want, GOLD_COLUMNS) is None
        assert spark.table(layers.silver).count() == T.read_layer(spark, other, "silver").count()


def test_tracked_lists_change_by_month(spark):
    """Ticks made up for the test: the list of a month comes from the volume of the month before."""
    def tick(i, when, symbol, volume):
        return (i, dt.datetime(2025, *when), dt.datetime(2025, *when), symbol, 10.0, volume, "NSE", "t")

    rows = [
        tick(1, (1, 10), "AAA", 5), tick(2, (1, 11), "BBB", 9), tick(3, (1, 12), "CCC", 5), tick(4, (1, 13), "TCS", 1),
        tick(5, (2, 3), "AAA", 1), tick(6, (2, 3), "BBB", 1), tick(7, (2, 3), "CCC", 1), tick(8, (2, 28), "TCS", 50),
        tick(9, (3, 31), "TCS", 1), tick(10, (3, 1), "CCC", 1), tick(11, (5, 1), "TCS", 1), tick(12, (5, 1), None, 1),
    ]
    schema = "message_id long, publish_time timestamp, timestamp timestamp, symbol string, price double, volume long, exchange string, data_source string"
    lake = T.Lake(run_folder(spark, "test-tracked"))
    found = tracked.promote_tracked(spark, spark.createDataFrame(rows, schema), lake, AT, size=2)
    # January and May follow months without bars, so they track the default symbols.
    assert sorted(r.message_id for r in found.collect()) == [4, 5, 6, 9, 11]
    assert T.read_layer(spark, lake, "silver").count() == 5
    reasons = [r.reason for r in T.read_layer(spark, lake, "rejects").collect()]
    assert sorted(reasons) == ["missing_field"] + ["unknown_symbol"] * 6


def test_error_alarms_stop_and_resume(spark, data_root):
    folder = f"{data_root}/sf0.001"
    hours = streams.ingest_with_error_alarms(spark, folder)
    tagged = batch.tag_messages(batch.tick_messages(spark, folder))
    want = {r.h: (r.n, r.bad) for r in tagged.groupBy(F.date_trunc("hour", "publish_time").alias("h")).agg(F.count("*").alias("n"), F.count("reason").alias("bad")).collect()}
    rows = hours.collect()
    assert {r.hour_start: (r.deliveries, r.rejected) for r in rows} == want
    assert all(r.alarm == (r.rejected / r.deliveries > 0.05) for r in rows)

    # A feed made up for the test: the second of three files is broken.
    root, raised = run_folder(spark, "test-alarms"), []
    good = b'{"timestamp": "2025-01-06T04:00:00Z", "symbol": "TCS", "price": 10.5, "volume": 3}'
    for k, payload in enumerate((good, b"{", good)):
        spark.createDataFrame([(k, AT + dt.timedelta(hours=k), payload)], TICK_MESSAGES).coalesce(1).write.parquet(f"{root}/in/part{k}")

    def start():
        feed = message_stream(spark, f"{root}/in/*", max_files_per_trigger=1)
        return ingest_watched(feed, f"{root}/b", f"{root}/r", f"{root}/h", f"{root}/ck", stop=True, on_alarm=raised.append)

    with pytest.raises(StreamingQueryException, match="ErrorLimitReached"):
        run_to_end(start)
    assert len(raised) == 1 and read_error_hours(spark, f"{root}/h", 0.05).count() == 2
    run_to_end(start)
    assert spark.read.parquet(f"{root}/b").count() == 2 and read_error_hours(spark, f"{root}/h", 0.05).count() == 3
