"""Daily bars for just those dates whose cleaned ticks changed since the last summary.

Late loads, repairs and withdrawals touch a few dates of a silver layer that holds years.
Each run first compares the names, sizes and times of the files of every date, for which it
reads no column.  Only dates with other files are read, and only those whose ticks really
differ are summarised again, so merging files or loading the same ticks anew costs no rewrite.

What a run saw of each date goes to the lake's table ``summarized`` after gold is written.
A run that stopped in between is simply repeated, with the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.bars import daily_bars, usable
from tickforge.plans.batch import prior_gold, silver_ticks
from tickforge.plans.jobs import seed_gold
from tickforge.schemas import SILVER_COLUMNS
from tickforge.session import computed_once, path_exists, run_folder, use_utc
from tickforge.sources import tables as T

SEEN = "date date, files decimal(38,0), ticks long, content array<decimal(38,0)>, run long"


def total(*values: Column | str) -> Column:
    """A checksum of rows in any order; repeated rows count each time."""
    return F.sum(F.xxhash64(*values).cast("decimal(20,0)")).cast("decimal(38,0)")


def files_of_dates(silver: DataFrame) -> DataFrame:
    """date and a checksum of its files' names, sizes and times."""
    file = [F.col(f"_metadata.{name}").alias(name) for name in ("file_path", "file_size", "file_modification_time")]
    files = silver.where("date IS NOT NULL").groupBy("date", *file).agg(F.count("*").alias("rows"))
    return files.groupBy("date").agg(total("file_path", "file_size", "file_modification_time").alias("files"))


def content_of_dates(silver: DataFrame) -> DataFrame:
    """date, the number of ticks that its bars use, and checksums of what the bars read of them."""
    read = ["timestamp", "symbol", "price", "volume", F.col("symbol").isNull()]
    content = F.array(total(*read), total(F.lit("second"), *read)).alias("content")
    return silver.where(usable()).groupBy("date").agg(F.count("*").alias("ticks"), content)


def last_seen(spark: SparkSession, path: str) -> DataFrame:
    """What the latest run that looked at each date saw of it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SEEN)
    latest = F.max_by(F.struct("files", "ticks", "content", "run"), "run").alias("seen")
    return spark.read.schema(SEEN).parquet(path).groupBy("date").agg(latest).select("date", "seen.*")


def summarize_changes(spark: SparkSession, lake: T.Lake) -> list[dt.date]:
    """Bring gold up to date with the lake's silver; returns the dates that were written or cleared."""
    T.create_layers(spark, lake, ("silver", "gold"))
    path = lake.path("summarized")
    silver = T.read_layer(spark, lake, "silver", keep_partition=True)
    before = computed_once(last_seen(spark, path))
    run = (before.agg(F.max("run")).first()[0] or 0) + 1

    # One row a date from here on, so the lists below stay as short as the calendar.
    old = before.select("date", F.col("files").alias("old_files"), F.col("ticks").alias("old_ticks"), F.col("content").alias("old_content"))
    marks = files_of_dates(silver).join(old, "date", "full")
    marks = computed_once(marks.where(~F.col("files").eqNullSafe(F.col("old_files"))))
    touched = [r.date for r in marks.select("date").collect()]
    if not touched:
        return []
    seen = marks.join(content_of_dates(silver.where(F.col("date").isin(touched))), "date", "left")
    seen = computed_once(seen.withColumn("ticks", F.coalesce("ticks", F.lit(0))))
    # A date seen for the first time may have bars in gold that other jobs wrote, so it always counts as changed.
    same = F.col("ticks").eqNullSafe(F.col("old_ticks")) & F.col("content").eqNullSafe(F.col("old_content"))
    changed = {r.date: r.ticks for r in seen.where(~same).select("date", "ticks").collect()}

    filled = [date for date, ticks in changed.items() if ticks]
    if filled:
        T.replace_gold_dates(spark, daily_bars(silver.where(F.col("date").isin(filled)).select(*SILVER_COLUMNS)), lake)
    for date in changed.keys() - set(filled):
        T.clear_gold_date(spark, lake, date.isoformat())
    seen.select("date", "files", "ticks", "content", F.lit(run).cast("long").alias("run")).coalesce(1).write.mode("append").parquet(path)
    return sorted(changed)


def daily_summary_changed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after two runs: one before the latest day of loads came in, and one after it.

    The second run summarises only the trading dates that the last loads brought or changed.
    """
    lake = T.Lake(run_folder(use_utc(spark), "changed-dates"))
    seed_gold(spark, prior_gold(spark, data_dir), lake)
    ticks = silver_ticks(spark, data_dir)
    last = F.to_date("processed_at") == F.lit(ticks.agg(F.to_date(F.max("processed_at"))).first()[0])
    for load in (ticks.where(~last), ticks.where(last)):
        T.append_layer(load, lake, "silver")
        summarize_changes(spark, lake)
    return T.read_layer(spark, lake, "gold")
