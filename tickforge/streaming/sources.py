"""Streaming sources and the end-of-stream marker.

The feed is read with Spark's file source from a folder (or a single Parquet
file).  A second, normally empty *control* folder is unioned in: writing the
end-of-stream marker there lets a bounded replay close every event-time
window, because the marker's far-future time moves the watermark past all
real data.  The marker itself is filtered out after the watermark step.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.schemas import TICK_MESSAGES
from tickforge.session import local_path

# Message id reserved for the end-of-stream marker (the smallest 64-bit value).
END_MARKER_ID = -(2**63)
END_MARKER_TIME = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
END_MARKER_PAYLOAD = (
    b'{"timestamp": "9999-12-31T00:00:00Z", "symbol": "", "price": 1.0, "volume": 0,'
    b' "exchange": "", "data_source": "end-of-stream"}'
)


def source_pattern(path: str) -> str:
    """The file source needs a folder or a glob; a single local file becomes a glob
    matching only itself."""
    p = local_path(path)
    if os.path.isfile(p):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def message_stream(
    spark: SparkSession,
    path: str,
    control_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed deliveries as a stream of ``(message_id, publish_time, payload)``."""
    reader = spark.readStream.schema(TICK_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(source_pattern(path)).select("message_id", "publish_time", "payload")
    if control_dir is None:
        return feed
    if "://" not in control_dir or control_dir.startswith("file:"):
        os.makedirs(local_path(control_dir), exist_ok=True)
    control = spark.readStream.schema(TICK_MESSAGES).parquet(control_dir)
    return feed.unionByName(control.select("message_id", "publish_time", "payload"))


def topic_messages(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Records of one broker topic as ``(message_id, publish_time, payload)``.

    ``records`` has the columns of Spark's Kafka source, as a stream or a batch.  Partition
    and offset name a record for good, so together they make its id (offsets below 2**44):
    a record that is read again after a restart keeps it.  For a topic whose number of
    ``partitions`` is fixed, ids count through the partitions: partitions * offset + partition.
    """
    partition = F.col("partition").cast("long")
    if partitions:
        message_id = F.col("offset") * F.lit(partitions) + partition
    else:
        message_id = F.shiftleft(partition, 44).bitwiseOR(F.col("offset"))
    return records.select(
        message_id.alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").alias("payload"),
    )


def first_deliveries(stream: DataFrame, retention: str) -> DataFrame:
    """Each message id once, with the time it ``arrived`` as the stream's watermark.

    An id is forgotten ``retention`` after its arrival, which is how long the broker may
    deliver a message again.  Nothing depends on publish or event times, so messages may
    come in any order; only the end-of-stream marker moves the watermark beyond the present.
    """
    arrived = F.when(not_marker(), F.current_timestamp()).otherwise(F.col("publish_time")).alias("arrived")
    return stream.select("*", arrived).withWatermark("arrived", retention).dropDuplicatesWithinWatermark(["message_id"])


def not_marker() -> Column:
    """True for every row except the end-of-stream marker."""
    return F.col("message_id") != F.lit(END_MARKER_ID)


def close_stream(spark: SparkSession, control_dir: str) -> None:
    """Write the end-of-stream marker so the next run closes every open window."""
    marker = spark.createDataFrame(
        [(END_MARKER_ID, END_MARKER_TIME, END_MARKER_PAYLOAD)], TICK_MESSAGES
    )
    marker.write.mode("append").parquet(control_dir)
