"""Streaming jobs over the feed.

Every job reads deliveries as a stream, decodes them with the same operators
as the batch jobs, and writes with a checkpoint so a restart neither repeats
nor loses input:

* every output table has one folder per batch id, which a replayed batch
  overwrites;
* keyed tables hold what each batch adds to a key, such as its first and last
  price and its volume; reading the table merges these parts, so the result
  does not depend on the order in which messages arrive.

State expires by the time since a message arrived, never by its publish or event time,
so no late or early message closes a window or drops another message.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions.ordering import first_key, last_key, time_id_key
from tickforge.operators.sequences import previous_by_key
from tickforge.operators import bars as B
from tickforge.operators.csv_lines import accepted_lines, rejected_lines, tag_price_lines
from tickforge.operators.feed import latency_seconds
from tickforge.operators.messages import BRONZE_SELECT, rejected_messages, tag_messages
from tickforge.sources.catalog import LayerNames, put_once, put_rows
from tickforge.sources.tables import with_date_partition
from tickforge.streaming.parts import covering_parts, merge_parts, read_parts, write_part
from tickforge.streaming.sources import first_deliveries, not_marker, topic_messages


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def decoded(stream: DataFrame) -> DataFrame:
    """Tagged deliveries (stateless), keeping id and publish time."""
    return tag_messages(stream)


def used_messages(stream: DataFrame) -> DataFrame:
    """Accepted deliveries that a bar may use (time, finite positive price, volume >= 0)."""
    t = decoded(stream)
    return t.where(F.col("reason").isNull() & B.usable()).select(
        "message_id", "publish_time", *BRONZE_SELECT
    )


# ------------------------------------------------------------------ ingest
def write_decoded(tagged: DataFrame, bronze_path: str, rejects_path: str, batch_id: int) -> None:
    """Write the accepted ticks and the rejects of one micro-batch."""
    bronze = tagged.where(F.col("reason").isNull()).select(*BRONZE_SELECT)
    write_part(with_date_partition(bronze, "bronze"), bronze_path, batch_id, "date")
    write_part(rejected_messages(tagged), rejects_path, batch_id)


def ingest(
    stream: DataFrame,
    bronze_path: str,
    rejects_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Decode deliveries into bronze and write rejects, in one pass per micro-batch.

    Both outputs of batch N go to ``batch_id=N`` folders (bronze further split
    by event date); a replay overwrites them, so every delivery lands exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = decoded(batch).persist()
        try:
            write_decoded(tagged, bronze_path, rejects_path, batch_id)
        finally:
            tagged.unpersist()

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(w, available_now, processing_time)


def ingest_to_tables(
    stream: DataFrame, layers: LayerNames, checkpoint: str, feed: str = "feed", available_now: bool = True
) -> StreamingQuery:
    """Decode deliveries into the named bronze table that batch jobs read, and rejects into theirs.

    Each micro-batch is a load of its own, named after the ``feed`` and its number, so a batch
    that runs again after a stop repeats nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        load, tagged = f"{feed}-{batch_id:012d}", decoded(batch).persist()
        try:
            put_once(tagged.where(F.col("reason").isNull()).select(*BRONZE_SELECT), layers.bronze, load)
            put_rows(rejected_messages(tagged).withColumn("load", F.lit(load)), layers.rejects)
        finally:
            tagged.unpersist()

    return _start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now, None)


def ingest_topic(
    records: DataFrame, partitions: int, bronze_path: str, rejects_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Decode a topic's records into bronze, each (partition, offset) once.

    ``records`` has the columns of Spark's Kafka source.  Accepted ticks and rejects both keep
    partition and offset, so a record can be read again from the topic.
    """

    def write(fresh: DataFrame, batch_id: int) -> None:
        partition = f"pmod(message_id, {partitions})"
        place = [F.expr(f"int({partition}) AS partition"), F.expr(f"(message_id - {partition}) div {partitions} AS offset")]
        tagged = decoded(fresh).persist()
        try:
            ticks = tagged.where(F.col("reason").isNull()).select(*place, "message_id", "publish_time", *BRONZE_SELECT)
            write_part(with_date_partition(ticks, "bronze"), bronze_path, batch_id, "date")
            text = F.make_valid_utf8(F.col("payload").cast("string")).alias("payload")
            write_part(tagged.where(F.col("reason").isNotNull()).select(*place, "reason", text), rejects_path, batch_id)
        finally:
            tagged.unpersist()

    return _per_message(topic_messages(records, partitions), checkpoint, write, available_now)


def cleanse_landing(
    stream_lines: DataFrame,
    silver_path: str,
    rejects_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Cleanse CSV lines as files land; processed_at is each batch's start time."""

    def write(batch: DataFrame, batch_id: int) -> None:
        stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        tagged = tag_price_lines(batch, "value").persist()
        try:
            silver = with_date_partition(accepted_lines(tagged, stamp), "silver")
            write_part(silver, silver_path, batch_id, "date")
            write_part(rejected_lines(tagged, "value"), rejects_path, batch_id)
        finally:
            tagged.unpersist()

    w = stream_lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(w, available_now, processing_time)


def landing_lines(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 256 << 20
) -> DataFrame:
    """Lines of CSV files arriving in a folder, split on line feeds only (a trailing
    carriage return stays part of the line).

    Waiting files are read in the order of their arrival, ``max_bytes_per_trigger`` at a time, so a
    backlog of many small files takes few batches; ``max_files_per_trigger`` counts files instead.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(landing_dir).select("value")


# ------------------------------------------------------- de-duplication
#: How long after a message's first delivery the broker may deliver it again.
RETENTION = "7 days"

Write = Callable[[DataFrame, int], None]


def _per_message(stream: DataFrame, checkpoint: str, write: Write, available_now: bool) -> StreamingQuery:
    """Call ``write`` with each micro-batch's new messages, every message id once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.drop("arrived").persist()
        try:
            fresh.count()  # Updates the state of all partitions once, whatever ``write`` reads.
            write(fresh, batch_id)
        finally:
            fresh.unpersist()

    fresh = first_deliveries(stream, RETENTION)
    return _start(fresh.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), available_now, None)


def dedup_messages(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each message id once downstream, appending to a Parquet table."""

    def write(fresh: DataFrame, batch_id: int) -> None:
        write_part(fresh.where(not_marker()).select("message_id", "publish_time", "payload"), out_path, batch_id)

    return _per_message(stream, checkpoint, write, available_now)


def late_ticks(
    stream: DataFrame, out_path: str, checkpoint: str, max_lag: str = "10 minutes", available_now: bool = True
) -> StreamingQuery:
    """Side output: used messages published more than ``max_lag`` after their event time."""

    def write(fresh: DataFrame, batch_id: int) -> None:
        used = used_messages(fresh).where(not_marker() & ~_on_time(max_lag))
        lag = latency_seconds("publish_time", "timestamp").alias("lag_s")
        write_part(used.select("message_id", "symbol", "timestamp", "publish_time", "price", "volume", lag), out_path, batch_id)

    return _per_message(stream, checkpoint, write, available_now)


def _on_time(max_lag: str) -> Column:
    return F.col("publish_time") <= F.col("timestamp") + F.expr(f"INTERVAL {max_lag}")


# --------------------------------------------------------- keyed tables
@dataclass(frozen=True)
class KeyedTable:
    """Totals by key: how one batch's rows are summed up into ``parts``, and how parts are merged into one."""

    keys: str
    parts: str
    sums: tuple[Column, ...]
    merged: tuple[Column, ...]

    def write(self, rows: DataFrame, path: str, batch_id: int) -> None:
        schema = f"{self.keys}, {self.parts}"
        write_part(rows.groupBy(*self.names).agg(*self.sums), path, batch_id)
        merge_parts(rows.sparkSession, path, schema, batch_id, self.merge)

    @property
    def names(self) -> list[str]:
        return [k.split()[0] for k in self.keys.split(", ")]

    def merge(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(*self.names).agg(*self.merged)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """The table as of the last batch, one row per key."""
        schema, folders = f"{self.keys}, {self.parts}", covering_parts(spark, path)
        parts = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
        return self.merge(parts).drop("first_key", "last_key")


def bar_table(keys: str, volume_name: str) -> KeyedTable:
    """Bars by ``keys``; open and close keep the order keys of their ticks."""
    first, last = (key(F.col("timestamp"), F.col("price")) for key in (first_key, last_key))
    return KeyedTable(
        keys,
        "first_key decimal(38,0), last_key decimal(38,0), open_price double, high_price double, low_price double, "
        f"close_price double, {volume_name} bigint, ticks bigint",
        (F.min(first).alias("first_key"), F.max(last).alias("last_key"), *B.ohlc_columns(volume_name=volume_name, ticks_name="ticks")),
        (
            F.min("first_key").alias("first_key"),
            F.max("last_key").alias("last_key"),
            F.min_by("open_price", "first_key").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "last_key").alias("close_price"),
            F.sum(volume_name).alias(volume_name),
            F.sum("ticks").alias("ticks"),
        ),
    )


def daily_bar_table() -> KeyedTable:
    return bar_table("date date, symbol string", "total_volume")


def latest_price_table() -> KeyedTable:
    last = last_key(F.col("timestamp"), F.col("price"))
    return KeyedTable(
        "symbol string",
        "last_key decimal(38,0), last_timestamp timestamp, last_price double, messages bigint",
        (
            F.max(last).alias("last_key"),
            F.max("timestamp").alias("last_timestamp"),
            F.max_by("price", last).alias("last_price"),
            F.count(F.lit(1)).alias("messages"),
        ),
        (
            F.max("last_key").alias("last_key"),
            F.max("last_timestamp").alias("last_timestamp"),
            F.max_by("last_price", "last_key").alias("last_price"),
            F.sum("messages").alias("messages"),
        ),
    )


def running_volume_table() -> KeyedTable:
    return KeyedTable(
        "date date, symbol string",
        "total_volume bigint, ticks bigint, last_publish timestamp",
        (F.sum("volume").cast("bigint").alias("total_volume"), F.count(F.lit(1)).alias("ticks"), F.max("publish_time").alias("last_publish")),
        (F.sum("total_volume").alias("total_volume"), F.sum("ticks").alias("ticks"), F.max("last_publish").alias("last_publish")),
    )


def reject_count_table() -> KeyedTable:
    return KeyedTable(
        "reason string", "deliveries bigint", (F.count(F.lit(1)).alias("deliveries"),), (F.sum("deliveries").alias("deliveries"),)
    )


def daily_bars(
    stream: DataFrame, table_path: str, checkpoint: str, max_lag: str = "1 hour", available_now: bool = True
) -> StreamingQuery:
    """Daily bars kept current in a keyed table; messages published over ``max_lag`` late are dropped."""

    def write(fresh: DataFrame, batch_id: int) -> None:
        used = used_messages(fresh).where(not_marker() & _on_time(max_lag))
        daily_bar_table().write(used.withColumn("date", B.trade_date()), table_path, batch_id)

    return _per_message(stream, checkpoint, write, available_now)


def latest_price(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each symbol's latest price by event time; late messages count but never overwrite."""

    def write(fresh: DataFrame, batch_id: int) -> None:
        latest_price_table().write(used_messages(fresh).where(not_marker() & F.col("symbol").isNotNull()), table_path, batch_id)

    return _per_message(stream, checkpoint, write, available_now)


def running_volume(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Volume, ticks and last publish time per (date, symbol), with no lateness limit."""

    def write(fresh: DataFrame, batch_id: int) -> None:
        used = used_messages(fresh).where(not_marker()).withColumn("date", B.trade_date())
        running_volume_table().write(used, table_path, batch_id)

    return _per_message(stream, checkpoint, write, available_now)


def reject_counts(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rejected deliveries per reason (every delivery counts)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rejected = decoded(batch.where(not_marker())).where(F.col("reason").isNotNull())
        reject_count_table().write(rejected, table_path, batch_id)

    return _start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now, None)


def market_board_table() -> KeyedTable:
    bars = daily_bar_table()
    return replace(
        bars,
        parts=f"{bars.parts}, last_timestamp timestamp",
        sums=(*bars.sums, F.max("timestamp").alias("last_timestamp")),
        merged=(*bars.merged, F.max("last_timestamp").alias("last_timestamp")),
    )


def market_board(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each symbol's days so far, kept current for ``read_market_board``."""

    def write(fresh: DataFrame, batch_id: int) -> None:
        used = used_messages(fresh).where(not_marker() & F.col("symbol").isNotNull())
        market_board_table().write(used.withColumn("date", B.trade_date()), table_path, batch_id)

    return _per_message(stream, checkpoint, write, available_now)


def read_market_board(spark: SparkSession, table_path: str, gold: DataFrame) -> DataFrame:
    """Each symbol's latest day, with the change since its last close before that day in ``gold``."""
    shown = ["date", "last_timestamp", F.col("close_price").alias("last_price"), "open_price", "high_price", "low_price", "total_volume"]
    days = market_board_table().read(spark, table_path)
    board = days.groupBy("symbol").agg(F.max_by(F.struct(*shown), "date").alias("day")).select("symbol", "day.*")
    closes = gold.select("symbol", F.col("date").alias("gold_date"), "close_price")
    earlier = closes.join(board.select("symbol", "date"), "symbol").where("gold_date < date")
    previous = earlier.groupBy("symbol").agg(F.max_by("close_price", "gold_date").alias("prev_close"))
    return board.join(previous, "symbol", "left").withColumn("change", F.col("last_price") / F.col("prev_close") - 1)


# ------------------------------------------------------------ final bars
def minute_bars(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    max_lag: str = "10 minutes",
    retention: str = RETENTION,
    available_now: bool = True,
    minutes: int = 1,
    by: str = "symbol string",
) -> StreamingQuery:
    """Final bars of ``minutes`` for each group of ``by``, each written once when its window is final.

    A message is on time when published at most ``max_lag`` after its event time, however
    late it arrives.  The broker keeps messages for ``retention``: a window is written, and
    its state dropped, when none has joined it for that long and all repeats are ruled out.
    """
    groups, width = [x.split()[0] for x in by.split(", ")], minutes * 60
    used = decoded(first_deliveries(stream, retention)).where(F.col("reason").isNull() & B.usable() & not_marker() & _on_time(max_lag))
    start = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / width) * width)
    bars = used.withColumn("window_start", start).groupBy(*groups, "window_start", F.session_window("arrived", retention))
    bars = bars.agg(*B.ohlc_columns(volume_name="volume", ticks_name="ticks"))
    end = (F.col("window_start") + F.expr(f"INTERVAL {minutes} minute")).alias("window_end")
    shown = bars.select(*groups, "window_start", end, "open_price", "high_price", "low_price", "close_price", "volume", "ticks")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_part(batch, out_path, batch_id)

    return _start(shown.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now, None)


# --------------------------------------------------------------- alerts
def price_alerts(
    stream: DataFrame,
    history_path: str,
    alerts_path: str,
    checkpoint: str,
    threshold: float = 0.05,
    lookback_days: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Alerts on moves above ``threshold`` from each symbol's previous message in event time.

    Each batch appends its used messages to a history table partitioned by
    event date, then re-judges, for each symbol in the batch, the messages from
    the batch's earliest event time onward (a late message changes its own
    alert and its successor's).  History reads are bounded: the re-judged range
    plus ``lookback_days`` to find each symbol's preceding message; only
    symbols without one there trigger a read of older dates.  The previous
    message is found per (symbol, minute) with a carried value across minutes,
    so a busy symbol is spread over many tasks.  Every judgement is stored,
    and ``read_alerts`` takes the last one, so a late message can clear an alert.
    """

    def write(fresh: DataFrame, batch_id: int) -> None:
        spark = fresh.sparkSession
        used = used_messages(fresh).where(not_marker() & F.col("symbol").isNotNull())
        rows = used.select("message_id", "symbol", "timestamp", "price", F.to_date("timestamp").alias("date"))
        write_part(rows, history_path, batch_id, "date")
        history = read_parts(spark, history_path, "message_id bigint, symbol string, timestamp timestamp, price double, date date")
        # Later steps read the batch from the table, so its messages are decoded only once.
        lows = history.where(F.col("batch_id") == batch_id).groupBy("symbol").agg(F.min("timestamp").alias("lo")).checkpoint()
        history = history.where(F.col("batch_id") <= batch_id).drop("batch_id")
        # One scalar: the earliest event date any symbol is re-judged from.
        first_day = lows.agg(F.min(F.to_date("lo"))).first()[0]
        if first_day is None:
            return
        horizon = first_day - dt.timedelta(days=lookback_days)
        recent = history.where(F.col("date") >= F.lit(horizon)).join(lows, "symbol")
        key = time_id_key(F.col("timestamp"), F.col("message_id"))

        def anchors_of(df: DataFrame) -> DataFrame:
            return df.where(F.col("timestamp") < F.col("lo")).groupBy("symbol").agg(
                *[F.max_by(c, key).alias(c) for c in ("message_id", "timestamp", "price")]
            )

        anchors = anchors_of(recent).checkpoint(eager=True)
        missing = lows.join(anchors, "symbol", "left_anti")
        if not missing.isEmpty():
            older = history.where(F.col("date") < F.lit(horizon)).join(missing, "symbol")
            anchors = anchors.unionByName(anchors_of(older))
        scope = recent.where(F.col("timestamp") >= F.col("lo")).select("message_id", "symbol", "timestamp", "price")
        both = scope.withColumn("_judge", F.lit(True)).unionByName(anchors.withColumn("_judge", F.lit(False)))
        judged = previous_by_key(
            both, ["symbol"], time_id_key(F.col("timestamp"), F.col("message_id")), "price", out="prev_price"
        ).where("_judge")
        change = F.col("price") / F.col("prev_price") - 1
        verdict = judged.select(
            "message_id",
            "symbol",
            "timestamp",
            "price",
            "prev_price",
            change.alias("change"),
            F.coalesce(F.col("prev_price").isNotNull() & (F.abs(change) > threshold), F.lit(False)).alias("alert"),
        )
        write_part(verdict, alerts_path, batch_id)

    return _per_message(stream, checkpoint, write, available_now)


ALERTS = "message_id bigint, symbol string, timestamp timestamp, price double, prev_price double, change double"


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts that stand: each message's last judgement counts."""
    judged = read_parts(spark, alerts_path, f"{ALERTS}, alert boolean")
    names = [x.split()[0] for x in ALERTS.split(", ")]
    last = judged.groupBy("message_id").agg(F.max_by(F.struct(*names, "alert"), "batch_id").alias("last"))
    return last.where("last.alert").select(*[f"last.{x}" for x in names])


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query and wait until it has consumed all available input."""
    q = start()
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(str(q.exception()))
