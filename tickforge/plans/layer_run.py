"""The whole flow over named tables: feed into bronze, bronze and price files into silver, silver into gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.bars import daily_bars
from tickforge.operators.csv_lines import accepted_lines, rejected_lines, tag_price_lines
from tickforge.plans.batch import price_lines
from tickforge.plans.jobs import promoted, run_time
from tickforge.schemas import GOLD_COLUMNS, SILVER_COLUMNS
from tickforge.session import run_folder, use_utc
from tickforge.sources.catalog import LayerNames, create_tables, loads_of, own_tables, put_rows
from tickforge.sources.tables import table_path
from tickforge.streaming.jobs import ingest_to_tables, run_to_end
from tickforge.streaming.sources import message_stream


def promote_new_loads(spark: SparkSession, layers: LayerNames, at: dt.datetime) -> None:
    """Cleanse the bronze loads that silver hasn't had yet; each keeps its name there."""
    done = loads_of(spark, layers.silver) | loads_of(spark, layers.rejects, stage="promote")
    new = sorted(loads_of(spark, layers.bronze) - done)
    passed, rejected = promoted(spark.table(layers.bronze).where(F.col("load").isin(new)), run_time(at), "load")
    # Silver comes last: a load that it holds is done.
    put_rows(rejected, layers.rejects)
    put_rows(passed, layers.silver)


def load_lines(lines: DataFrame, layers: LayerNames, at: dt.datetime) -> None:
    """Cleanse price lines (source_file, line) into silver as the load of the run that takes place ``at`` a time."""
    load, tagged = F.lit(f"files-{at:%Y%m%dT%H%M%S%f}").alias("load"), tag_price_lines(lines)
    put_rows(rejected_lines(tagged).select("*", load), layers.rejects)
    put_rows(accepted_lines(tagged, run_time(at), "source_file").select("*", load), layers.silver)


def summarize_run(spark: SparkSession, layers: LayerNames, at: dt.datetime) -> None:
    """Replace in gold the dates that the run ``at`` a time added ticks to."""
    silver = spark.table(layers.silver)
    touched = silver.where(F.col("processed_at") == run_time(at)).select("date").distinct()
    bars = daily_bars(silver.join(touched, "date", "left_semi").select(*SILVER_COLUMNS))
    put_rows(bars.select(*GOLD_COLUMNS), layers.gold)


def run_layers(spark: SparkSession, feed: DataFrame, lines: DataFrame, layers: LayerNames, checkpoint: str, at: dt.datetime) -> None:
    """One run of the flow ``at`` a time: new feed messages and the given price lines, through to gold.

    A run that stopped is repeated with the same time and then leaves what one run would have.
    """
    run_to_end(lambda: ingest_to_tables(feed, layers, checkpoint))
    promote_new_loads(spark, layers, at)
    load_lines(lines, layers, at)
    summarize_run(spark, layers, at)


def layer_tables_run(
    spark: SparkSession, data_dir: str, layers: LayerNames | None = None, processed_at: dt.datetime | None = None
) -> DataFrame:
    """Run the flow over the whole feed and all price files; returns the gold table, read by name.

    Without ``layers`` the run fills tables of its own, whose databases end in the run's id.
    """
    root = run_folder(use_utc(spark), "layers")
    if layers:
        create_tables(spark, layers)
    else:
        layers = own_tables(spark, root)
    feed = message_stream(spark, table_path(data_dir, "tick_messages"))
    run_layers(spark, feed, price_lines(spark, data_dir), layers, f"{root}/_checkpoint", processed_at or dt.datetime.now(dt.timezone.utc))
    return spark.table(layers.gold).select(*GOLD_COLUMNS)
