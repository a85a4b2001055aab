"""Corrections of loaded price files: repaired lines that enter silver late, and files that leave it again.

Each correction first writes down what it is about to do, in a table of its own.  What silver
and gold lack of that record is then made up, so a run after a stop finishes the work and a
repeated run changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickforge.operators.bars import daily_bars, trade_date
from tickforge.operators.feed import resent_files
from tickforge.operators.repair import repaired_lines
from tickforge.plans.batch import price_lines
from tickforge.plans.jobs import run_time
from tickforge.plans.layer_run import load_lines, summarize_run
from tickforge.schemas import GOLD_COLUMNS, SILVER, SILVER_COLUMNS, TICK_FIELDS
from tickforge.session import computed_once, run_folder, use_utc
from tickforge.sources.catalog import NO_DATE, LayerNames, create_table, loads_of, own_tables, put_rows, rewrite_partitions

_TEXTS = [StructField(x, StringType()) for x in ("first_reason", "raw_symbol", "raw_exchange")]
REPAIRS = StructType([StructField("source_file", StringType()), StructField("line_no", LongType()), *_TEXTS, *SILVER.fields])
WITHDRAWALS = StructType([StructField("source_file", StringType()), StructField("symbol", StringType()), StructField("ticks", LongType())])


def replay_rejects(spark: SparkSession, lines: DataFrame, layers: LayerNames, repairs: str, at: dt.datetime) -> None:
    """Load rejected lines that another spelling of symbol or exchange mends, each once.

    The table ``repairs`` keeps every line loaded this way with its original and repaired
    values.  Repairable lines that still fail are listed as rejects of the stage ``replay``,
    with their new reason.
    """
    judged = computed_once(repaired_lines(lines))
    seen = spark.table(repairs).select("source_file", "line_no")
    new = judged.where(F.col("reason").isNull()).join(seen, ["source_file", "line_no"], "left_anti")
    put_rows(new.withColumns({"processed_at": run_time(at), "load": F.lit(f"repair-{uuid.uuid4().hex}")}), repairs)
    missing = sorted(loads_of(spark, repairs) - loads_of(spark, layers.silver))
    put_rows(spark.table(repairs).where(F.col("load").isin(missing)), layers.silver)
    failing = judged.where(F.col("reason").isNotNull())
    put_rows(failing.select(F.lit("replay").alias("stage"), "reason", F.col("line").alias("payload"), F.lit("latest").alias("load")), layers.rejects)


def replay_repaired_rejects(spark: SparkSession, data_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Load all price files, then their repairable rejects; returns the record of the repaired lines."""
    root, at = run_folder(use_utc(spark), "replay"), processed_at or dt.datetime.now(dt.timezone.utc)
    layers, lines = own_tables(spark, root), price_lines(spark, data_dir)
    repairs = layers.silver + "_repairs"
    create_table(spark, repairs, REPAIRS, ("date", "load"), root)
    load_lines(lines, layers, at)
    replay_rejects(spark, lines, layers, repairs, at)
    return spark.table(repairs).select("source_file", "line_no", "first_reason", *TICK_FIELDS, "processed_at")


def withdraw_files(spark: SparkSession, files: DataFrame, layers: LayerNames, withdrawals: str) -> None:
    """Take the ticks of ``files`` (source_file) out of silver and correct the gold bars that they were part of.

    The table ``withdrawals`` keeps how many ticks of each date and symbol a file had.
    """
    silver, record = spark.table(layers.silver), spark.table(withdrawals)
    new = files.select("source_file").distinct().join(record.select("source_file"), "source_file", "left_anti")
    counts = silver.join(new, "source_file").groupBy("source_file", "date", "symbol").agg(F.count("*").alias("ticks"))
    put_rows(counts.withColumn("load", F.lit(f"withdrawal-{uuid.uuid4().hex}")), withdrawals)

    gone = spark.table(withdrawals).select("source_file").distinct()
    # One row for each partition, as in the catalog.
    touched = silver.join(gone, "source_file", "left_semi").select("date", "load").distinct().collect()
    if touched:
        dates, loads = {r.date for r in touched}, {r.load for r in touched}
        dated = F.col("date").isin([d for d in dates if d]) | (F.col("date").isNull() & F.lit(None in dates))
        # Dates and loads are named so that other partitions are never read.
        chosen = silver.where(dated & F.col("load").isin(sorted(loads)))
        keys = [(d.isoformat() if d else NO_DATE, load) for d in dates for load in loads]
        held = {(r.date.isoformat() if r.date else NO_DATE, r.load) for r in chosen.select("date", "load").distinct().collect()}
        rewrite_partitions(chosen.join(gone, "source_file", "left_anti"), layers.silver, [k for k in keys if k in held])

    dates = spark.table(withdrawals).select("date").distinct()
    bars = computed_once(daily_bars(spark.table(layers.silver).join(dates, "date", "left_semi").select(*SILVER_COLUMNS)))
    stale = bars.exceptAll(spark.table(layers.gold).select(*GOLD_COLUMNS)).select("date").distinct()
    put_rows(bars.join(stale, "date", "left_semi"), layers.gold)


def withdraw_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all price files, then take back those that repeat another one; returns gold with the ticks withdrawn."""
    root, at = run_folder(use_utc(spark), "withdraw"), dt.datetime.now(dt.timezone.utc)
    layers, lines = own_tables(spark, root), price_lines(spark, data_dir)
    withdrawals = layers.silver + "_withdrawals"
    create_table(spark, withdrawals, WITHDRAWALS, ("date", "load"), root)
    load_lines(lines, layers, at)
    summarize_run(spark, layers, at)
    withdraw_files(spark, resent_files(lines), layers, withdrawals)
    counts = spark.table(withdrawals).groupBy("date", "symbol").agg(F.sum("ticks").alias("withdrawn_ticks"))
    return spark.table(layers.gold).select(*GOLD_COLUMNS).join(counts, ["date", "symbol"], "left").fillna(0, ["withdrawn_ticks"])
