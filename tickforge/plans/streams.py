"""Runnable streaming queries: replay the feed table through a streaming job to
the end of its input and return the job's output table.

Each run uses a fresh folder (output tables and checkpoints) under the
session's checkpoint folder.  Jobs whose windows only close when event time
moves on are closed with the end-of-stream marker after the replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickforge.plans.batch import silver_bars
from tickforge.schemas import BRONZE, REJECTS
from tickforge.session import run_folder, use_utc
from tickforge.sources.tables import table_path
from tickforge.streaming import jobs as J
from tickforge.streaming.alarms import ingest_watched, read_error_hours
from tickforge.streaming.parts import read_parts
from tickforge.streaming.sources import close_stream, message_stream


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A job's output table with its declared columns; without rows yet it is an empty frame."""
    return read_parts(spark, path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)).drop("batch_id")


def _feed(spark: SparkSession, data_dir: str, control: str | None = None) -> DataFrame:
    return message_stream(use_utc(spark), table_path(data_dir, "tick_messages"), control_dir=control)


def ingest_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed -> bronze (and message rejects), checkpointed; returns bronze."""
    root = run_folder(spark, "ingest-stream")
    J.run_to_end(lambda: J.ingest(_feed(spark, data_dir), f"{root}/bronze", f"{root}/rejects", f"{root}/_checkpoint"))
    return read_output(spark, f"{root}/bronze", BRONZE)


def ingest_with_error_alarms(spark: SparkSession, data_dir: str, limit: float = 0.05, stop: bool = False) -> DataFrame:
    """Ingest the feed into bronze; returns deliveries and rejects for each hour of publishing, with an alarm above ``limit``."""
    root = run_folder(spark, "watched-ingest")
    J.run_to_end(
        lambda: ingest_watched(
            _feed(spark, data_dir), f"{root}/bronze", f"{root}/rejects", f"{root}/hours", f"{root}/_checkpoint", limit, stop
        )
    )
    return read_error_hours(spark, f"{root}/hours", limit)


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected deliveries per reason, kept current by a stream over the feed."""
    root = run_folder(spark, "stream-rejects")
    J.run_to_end(lambda: J.reject_counts(_feed(spark, data_dir), f"{root}/table", f"{root}/_checkpoint"))
    return J.reject_count_table().read(spark, f"{root}/table")


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with each message id passed once, de-duplicated in a stream."""
    root = run_folder(spark, "stream-dedup")
    J.run_to_end(lambda: J.dedup_messages(_feed(spark, data_dir), f"{root}/out", f"{root}/_checkpoint"))
    return read_parts(spark, f"{root}/out", "message_id bigint, publish_time timestamp, payload binary").drop("batch_id")


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final minute bars of a bounded replay.

    The end marker is written before the run: its file is newer than the
    feed's, so it is read with or after the last data, and the watermark it
    sets closes every remaining window in the run's final step.
    """
    root = run_folder(spark, "stream-minute-bars")
    control = f"{root}/control"
    close_stream(spark, control)
    J.run_to_end(lambda: J.minute_bars(_feed(spark, data_dir, control), f"{root}/out", f"{root}/_checkpoint"))
    bars = (
        "symbol string, window_start timestamp, window_end timestamp, open_price double, high_price double, low_price double,"
        " close_price double, volume bigint, ticks bigint"
    )
    return read_parts(spark, f"{root}/out", bars).drop("batch_id")


def stream_interval_bars_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final fifteen-minute bars per symbol and exchange, from messages at most ten minutes late."""
    root = run_folder(spark, "stream-interval-bars")
    control, by = f"{root}/control", "symbol string, exchange string"
    close_stream(spark, control)
    J.run_to_end(
        lambda: J.minute_bars(
            _feed(spark, data_dir, control), f"{root}/out", f"{root}/_checkpoint", minutes=15, by=by
        )
    )
    bars = (
        f"{by}, window_start timestamp, window_end timestamp, open_price double, high_price double, low_price double,"
        " close_price double, volume bigint, ticks bigint"
    )
    return read_parts(spark, f"{root}/out", bars).drop("batch_id")


def stream_market_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest price and day so far, with the change since its previous close in gold."""
    root = run_folder(spark, "stream-board")
    J.run_to_end(lambda: J.market_board(_feed(spark, data_dir), f"{root}/table", f"{root}/_checkpoint"))
    board = J.read_market_board(spark, f"{root}/table", silver_bars(spark, data_dir))
    return board.select(
        "symbol", "date", "last_timestamp", "last_price", "open_price", "high_price", "low_price", "total_volume", "prev_close", "change"
    )


def ingest_topic(spark: SparkSession, records: DataFrame, partitions: int) -> DataFrame:
    """Ingest a stream of topic records to the end of its input; returns the accepted ticks."""
    root = run_folder(use_utc(spark), "topic")
    J.run_to_end(lambda: J.ingest_topic(records, partitions, f"{root}/bronze", f"{root}/rejects", f"{root}/_checkpoint"))
    ticks = "partition int, offset bigint, message_id bigint, publish_time timestamp, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in BRONZE.fields
    )
    return read_parts(spark, f"{root}/bronze", ticks).drop("batch_id")


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used messages published more than ten minutes after their event time, as a side table."""
    root = run_folder(spark, "stream-late")
    J.run_to_end(lambda: J.late_ticks(_feed(spark, data_dir), f"{root}/out", f"{root}/_checkpoint"))
    late = "message_id bigint, symbol string, timestamp timestamp, publish_time timestamp, price double, volume bigint, lag_s double"
    return read_parts(spark, f"{root}/out", late).drop("batch_id")


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars kept current by a stream, from messages at most one hour late."""
    root = run_folder(spark, "stream-daily-bars")
    J.run_to_end(lambda: J.daily_bars(_feed(spark, data_dir), f"{root}/table", f"{root}/_checkpoint"))
    return J.daily_bar_table().read(spark, f"{root}/table")


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest price by event time, upserted by a stream."""
    root = run_folder(spark, "stream-latest")
    J.run_to_end(lambda: J.latest_price(_feed(spark, data_dir), f"{root}/table", f"{root}/_checkpoint"))
    return J.latest_price_table().read(spark, f"{root}/table")


def stream_running_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, ticks and last publish time per date and symbol, upserted by a stream."""
    root = run_folder(spark, "stream-volume")
    J.run_to_end(lambda: J.running_volume(_feed(spark, data_dir), f"{root}/table", f"{root}/_checkpoint"))
    return J.running_volume_table().read(spark, f"{root}/table")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages moving more than 5% from their symbol's previous message in event time."""
    root = run_folder(spark, "stream-alerts")
    J.run_to_end(
        lambda: J.price_alerts(_feed(spark, data_dir), f"{root}/history", f"{root}/alerts", f"{root}/_checkpoint")
    )
    return J.read_alerts(spark, f"{root}/alerts")


def message_stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reject table the stream ingest writes (stage ``message``)."""
    root = run_folder(spark, "ingest-stream-rejects")
    J.run_to_end(lambda: J.ingest(_feed(spark, data_dir), f"{root}/bronze", f"{root}/rejects", f"{root}/_checkpoint"))
    return read_output(spark, f"{root}/rejects", REJECTS)


def cleanse_landing_folder(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleanse CSV files in ``landing_dir`` as a stream into silver; returns silver."""
    from tickforge.schemas import SILVER

    root = run_folder(use_utc(spark), "landing-stream")
    J.run_to_end(
        lambda: J.cleanse_landing(
            J.landing_lines(spark, landing_dir, max_files_per_trigger), f"{root}/silver", f"{root}/rejects", f"{root}/_checkpoint"
        )
    )
    return read_output(spark, f"{root}/silver", SILVER)

