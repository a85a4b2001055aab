"""Ingest that measures its own error rate hour by hour and raises alarms while it runs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.schemas import MESSAGE_REASONS
from tickforge.streaming.jobs import KeyedTable, _start, decoded, write_decoded

log = logging.getLogger(__name__)


class ErrorLimitReached(RuntimeError):
    """The ingest ended because an hour had too many rejected deliveries; it can be started again."""


def error_hours() -> KeyedTable:
    """Deliveries and rejects by reason for each hour of publishing."""
    names = ("deliveries", *MESSAGE_REASONS)
    counts = (F.count("*").alias("deliveries"), *(F.count_if(F.col("reason") == x).alias(x) for x in MESSAGE_REASONS))
    parts = ", ".join(f"{x} bigint" for x in names)
    return KeyedTable("hour_start timestamp", parts, counts, tuple(F.sum(x).alias(x) for x in names))


def read_error_hours(spark: SparkSession, path: str, limit: float) -> DataFrame:
    """The hourly figures so far, with an ``alarm`` where the share of rejects is above ``limit``."""
    rejected = sum((F.col(x) for x in MESSAGE_REASONS), F.lit(0).cast("bigint"))
    hours = error_hours().read(spark, path).withColumn("rejected", rejected)
    return hours.select(
        "hour_start", "deliveries", "rejected", *MESSAGE_REASONS, (F.col("rejected") / F.col("deliveries") > limit).alias("alarm")
    )


def _log_alarm(hour: Row) -> None:
    log.warning("%s of %s deliveries published from %s on are rejected", hour.rejected, hour.deliveries, hour.hour_start)


def ingest_watched(
    stream: DataFrame,
    bronze_path: str,
    rejects_path: str,
    hours_path: str,
    checkpoint: str,
    limit: float = 0.05,
    stop: bool = False,
    on_alarm: Callable[[Row], None] = _log_alarm,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest deliveries into bronze and call ``on_alarm`` for each hour of a batch that is above ``limit``.

    With ``stop`` the query fails with ``ErrorLimitReached`` after the batch that raised an
    alarm is complete, before it takes in another.  Starting it again goes on from there.
    """
    raised: list[Row] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if stop and raised:
            raise ErrorLimitReached(f"{raised[-1].rejected} of {raised[-1].deliveries} deliveries of an hour are rejected")
        tagged = decoded(batch).withColumn("hour_start", F.date_trunc("hour", "publish_time")).persist()
        try:
            write_decoded(tagged, bronze_path, rejects_path, batch_id)
            error_hours().write(tagged, hours_path, batch_id)
            hours = read_error_hours(batch.sparkSession, hours_path, limit).where("alarm")
            for hour in hours.join(tagged.select("hour_start").distinct(), "hour_start", "left_semi").toLocalIterator():
                raised[:] = [hour]
                on_alarm(hour)
        finally:
            tagged.unpersist()

    return _start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now, None)
