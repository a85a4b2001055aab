"""Layers as named tables: whole runs, repeated batches, and merging files beside readers and writers."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from compare import diff
from tickforge.operators.bars import daily_bars
from tickforge.plans import batch, layer_run
from tickforge.schemas import BRONZE, TICK_MESSAGES
from tickforge.session import run_folder
from tickforge.sources import catalog as C
from tickforge.sources.tables import table_path
from tickforge.streaming.jobs import ingest_to_tables, run_to_end
from tickforge.streaming.sources import message_stream

AT = dt.datetime(2025, 4, 1, 12, tzinfo=dt.timezone.utc)


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture()
def layers(spark):
    database = f"layers_{uuid.uuid4().hex[:10]}"
    names = C.LayerNames(*(f"{database}.{x}" for x in ("raw", "cleaned", "summary", "rejected")))
    C.create_tables(spark, names, run_folder(spark, "test-layers"))
    return names


def test_runs_append_and_repeat(spark, data_root, layers):
    folder = f"{data_root}/sf0.001"
    checkpoint, lines = f"{run_folder(spark, 'test-run')}/ck", batch.price_lines(spark, folder)

    def run(lines, at):
        layer_run.run_layers(spark, message_stream(spark, table_path(folder, "tick_messages")), lines, layers, checkpoint, at)

    run(lines, AT)
    silver = batch.promote_bronze_to_silver(spark, folder, AT).unionByName(batch.cleanse_price_lines(spark, folder, AT))
    names = silver.columns
    assert diff(_rows(spark.table(layers.silver).select(*names)), _rows(silver), names) is None
    want = _rows(daily_bars(silver))
    assert diff(_rows(spark.table(layers.gold)), want, list(want[0])) is None
    stages = {r.stage: r["count"] for r in spark.table(layers.rejects).groupBy("stage").count().collect()}
    assert stages["message"] == batch.message_rejects(spark, folder).count() and stages["csv"] == batch.csv_rejects(spark, folder).count()

    run(lines, AT)  # The same run again changes nothing.
    assert diff(_rows(spark.table(layers.gold)), want, list(want[0])) is None
    run(lines.limit(0), AT + dt.timedelta(days=1))  # No new input adds nothing.
    assert spark.table(layers.silver).count() == silver.count()
    run(lines, AT + dt.timedelta(days=2))  # Files loaded again count again, in one bar for each date and symbol.
    both = _rows(daily_bars(silver.unionByName(batch.cleanse_price_lines(spark, folder, AT))))
    assert diff(_rows(spark.table(layers.gold)), both, list(both[0])) is None


def test_merging_keeps_rows_and_later_loads(spark, layers, monkeypatch):
    """Ticks made up for the test, one without a time."""
    def ticks(k):
        times = [None, *(dt.datetime(2025, 3, d, 9, k) for d in (3, 4, 5))]
        return spark.createDataFrame([(t, "TCS", float(k), k, "NSE", None) for t in times for _ in range(2)], BRONZE)

    for k in range(6):
        C.put_once(ticks(k), layers.bronze, f"feed-{k:012d}")
    C.put_once(ticks(5), layers.bronze, "feed-000000000005")  # A batch that runs again.
    columns, move = BRONZE.fieldNames(), C.Partitions.move

    def rows():
        return sorted(map(str, spark.table(layers.bronze).select(*columns).collect()))

    before, seen = rows(), []
    assert len(before) == 48

    def move_late(self, places):
        seen.append(rows())
        C.put_once(ticks(6), layers.bronze, "feed-000000000006")  # Written while the merge runs.
        move(self, places)

    monkeypatch.setattr(C.Partitions, "move", move_late)
    C.merge_files(spark, layers.bronze, ready=lambda load: load != "feed-000000000004")
    assert seen == [before] and rows() == sorted(before + [str(r) for r in ticks(6).collect()])
    assert {r.files for r in C.files_by_date(spark, layers.bronze).collect()} == {3}
    C.put_once(ticks(6), layers.bronze, "feed-000000000006")
    monkeypatch.setattr(C.Partitions, "move", move)
    C.merge_files(spark, layers.bronze)
    files = C.data_files(spark, layers.bronze).select("path").collect()
    assert len(files) == 4 and len(rows()) == 56
    C.put_once(ticks(6), layers.bronze, "feed-000000000006")  # The newest batch may run again after it was merged.
    C.merge_files(spark, layers.bronze)
    assert sorted(C.data_files(spark, layers.bronze).select("path").collect()) == sorted(files) and len(rows()) == 56


def test_stream_restart_repeats_nothing(spark, layers):
    root = run_folder(spark, "test-named-ingest")
    good = b'{"timestamp": "2025-01-06T04:00:00Z", "symbol": "TCS", "price": 10.5, "volume": 3}'
    for k in range(3):
        spark.createDataFrame([(k, AT, good), (k, AT, b"{")], TICK_MESSAGES).coalesce(1).write.parquet(f"{root}/in/part{k}")
    for checkpoint in ("a", "a", "b"):  # The last one starts over: its batches are done.
        run_to_end(lambda: ingest_to_tables(message_stream(spark, f"{root}/in/*", max_files_per_trigger=1), layers, f"{root}/{checkpoint}"))
    assert spark.table(layers.bronze).count() == 3 == spark.table(layers.rejects).where(F.col("reason") == "bad_json").count()
