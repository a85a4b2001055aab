"""The pipelines: CSV lines -> silver, silver -> gold, bronze -> silver.

Each job takes input DataFrames and a ``Lake`` and writes its layers; the
same operators back the read-only reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators.bars import daily_bars, trade_date, usable
from tickforge.operators.csv_lines import accepted_lines, rejected_lines, tag_price_lines
from tickforge.operators.messages import bronze_rows, decoded_feed, rejected_messages, tag_messages
from tickforge.operators.quality import promote_reason, tag_bar_inputs
from tickforge.schemas import BRONZE_COLUMNS, CSV_REASONS, GOLD_COLUMNS, SILVER_COLUMNS, TRACKED_SYMBOLS
from tickforge.session import computed_once
from tickforge.sources import tables as T
from tickforge.streaming.jobs import bar_table


def run_time(at: dt.datetime | None = None) -> Column:
    """One processing time for a whole run, fixed on the driver."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def cleanse_lines(
    spark: SparkSession,
    lines: DataFrame,
    lake: T.Lake,
    processed_at: dt.datetime | None = None,
    line_col: str = "line",
) -> dict[str, int]:
    """Cleanse CSV lines into silver and write their rejects (stage ``csv``).

    Both outputs come from one tagging definition.  They are written in two
    narrow passes over the lines rather than caching the tagged rows: parsing
    is cheaper than spilling a copy of the input.  Line counts per outcome are
    observed during the write of the rejects, without a pass of their own, and
    returned as ``{"header": n, "accepted": n, <reason>: n, ...}``.
    """
    T.create_layers(spark, lake, ("silver", "rejects"))
    stamp = run_time(processed_at)
    tagged = tag_price_lines(lines, line_col)
    observation = Observation("csv_cleanse")
    outcome = F.when(F.col("header"), F.lit("header")).otherwise(F.coalesce(F.col("reason"), F.lit("accepted")))
    names = ("header", "accepted") + CSV_REASONS
    observed = tagged.observe(
        observation, *[F.sum((outcome == F.lit(n)).cast("long")).alias(n) for n in names]
    )
    T.append_layer(accepted_lines(tagged, stamp), lake, "silver")
    # This write has no shuffle, so no empty stage can drop the observation from its plan.
    T.append_layer(rejected_lines(observed, line_col), lake, "rejects")
    return {k: int(v or 0) for k, v in observation.get.items()}


def ingest_messages_batch(spark: SparkSession, messages: DataFrame, lake: T.Lake) -> None:
    """Decode deliveries into bronze and write their rejects (stage ``message``)."""
    T.create_layers(spark, lake, ("bronze", "rejects"))
    tagged = tag_messages(messages)
    T.append_layer(bronze_rows(tagged), lake, "bronze")
    T.append_layer(rejected_messages(tagged), lake, "rejects")


def promoted(bronze: DataFrame, stamp: Column, *kept: str, reason: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Bronze rows that pass the cleansing rules as silver rows, and the others as rejects; both keep the columns ``kept``."""
    tagged = bronze.select(*BRONZE_COLUMNS, *kept, (promote_reason() if reason is None else reason).alias("reason"))
    payload = F.to_json(F.struct(*BRONZE_COLUMNS), {"ignoreNullFields": "false"}).alias("payload")
    return (
        tagged.where(F.col("reason").isNull()).select(*BRONZE_COLUMNS, stamp.alias("processed_at"), *kept),
        tagged.where(F.col("reason").isNotNull()).select(F.lit("promote").alias("stage"), "reason", payload, *kept),
    )


def promote_bronze(
    spark: SparkSession, bronze: DataFrame, lake: T.Lake, processed_at: dt.datetime | None = None
) -> None:
    """Apply the cleansing rules to bronze rows; passing rows go to silver."""
    T.create_layers(spark, lake, ("silver", "rejects"))
    passed, rejected = promoted(bronze, run_time(processed_at))
    T.append_layer(passed, lake, "silver")
    T.append_layer(rejected, lake, "rejects")


def summarize_daily(spark: SparkSession, silver: DataFrame, lake: T.Lake, mode: str = "append") -> None:
    """Roll silver up into gold bars.

    ``append`` adds the bars (a rerun duplicates them, as the original job
    did); ``replace_dates`` overwrites each date the new bars cover;
    ``upsert`` merges by (date, symbol).
    """
    T.create_layers(spark, lake, ("gold",))
    bars = daily_bars(silver.select(*SILVER_COLUMNS))
    if mode == "append":
        T.append_gold(bars, lake)
    elif mode == "replace_dates":
        T.replace_gold_dates(spark, bars, lake)
    elif mode == "upsert":
        T.upsert_gold(spark, bars, lake)
    else:
        raise ValueError(f"unknown mode {mode!r}")


def summarize_one_day(spark: SparkSession, silver: DataFrame, lake: T.Lake, day: dt.date) -> None:
    """Scheduled run for one date: replace that date in gold with fresh bars.

    The date filter is a timestamp range, so it reaches the Parquet scan; a
    silver layer read with its ``date`` partition column is also pruned to
    that one folder.  With no usable row on that date, the date is removed
    from gold.
    """
    T.create_layers(spark, lake, ("gold",))
    start = dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    rows = silver.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    if "date" in silver.columns:
        rows = rows.where(F.col("date") == F.lit(day))
    bars = daily_bars(rows.select(*SILVER_COLUMNS)).checkpoint(eager=True)
    if bars.isEmpty():
        T.clear_gold_date(spark, lake, day.isoformat())
    else:
        T.replace_gold_dates(spark, bars, lake)


def seed_gold(spark: SparkSession, gold: DataFrame, lake: T.Lake) -> None:
    """Load an existing gold table (such as a previous run's output) into the lake."""
    T.create_layers(spark, lake, ("gold",))
    T.append_gold(gold, lake)


def publish_audited_bars(spark: SparkSession, silver: DataFrame, lake: T.Lake, max_rejected: float = 0.01) -> DataFrame:
    """Replace in gold only the dates whose silver data passes an audit; returns the audit.

    A date passes when every tracked symbol has a bar and at most ``max_rejected`` of its rows
    are unusable.  Bars of the other dates go to the table ``held_bars`` of the lake, for repair,
    and gold keeps what it has of them.
    """
    T.create_layers(spark, lake, ("gold",))
    bars = computed_once(daily_bars(silver.select(*SILVER_COLUMNS)))
    rows = tag_bar_inputs(silver).where(F.col("timestamp").isNotNull()).groupBy(trade_date().alias("date"))
    rows = rows.agg(F.count("*").alias("silver_rows"), F.count("reason").alias("rejected_rows"))
    found = bars.where(F.col("symbol").isin(*TRACKED_SYMBOLS)).groupBy("date").agg(F.count("*").alias("found"))
    missing = F.lit(len(TRACKED_SYMBOLS)) - F.coalesce("found", F.lit(0))
    audit = rows.join(found, "date", "left").select("date", "silver_rows", "rejected_rows", missing.cast("long").alias("missing_symbols"))
    passed = (F.col("missing_symbols") == 0) & (F.col("rejected_rows") / F.col("silver_rows") <= max_rejected)
    audit = computed_once(audit.withColumn("published", passed))
    good = audit.where("published").select("date")
    bars.join(good, "date", "left_anti").select(*GOLD_COLUMNS).write.mode("overwrite").parquet(lake.path("held_bars"))
    T.replace_gold_dates(spark, bars.join(good, "date", "left_semi"), lake)
    return audit


# A scheduled feed run takes place at this time of day (UTC).
FEED_RUN_TIME = dt.time(3, 30)


def feed_run_date() -> Column:
    """Date of the first scheduled run after a message was published."""
    since_midnight = F.make_dt_interval(hours=F.lit(FEED_RUN_TIME.hour), mins=F.lit(FEED_RUN_TIME.minute))
    return F.date_add(F.to_date(F.col("publish_time") - since_midnight), 1)


def take_in_feed(
    messages: DataFrame, path: str, first_run: dt.date | None = None, last_run: dt.date | None = None
) -> None:
    """Add what the runs from ``first_run`` to ``last_run`` take in to the table of bar parts at ``path``.

    A run takes in the messages published since the run before and stores their share of each
    daily bar under its own run date, so a repeated run replaces its share and nothing else.
    Without dates, all runs that the messages call for are made up at once.
    """
    if first_run:
        run_before = dt.datetime.combine(first_run - dt.timedelta(days=1), FEED_RUN_TIME, tzinfo=dt.timezone.utc)
        messages = messages.where(F.col("publish_time") >= F.lit(run_before))
    if last_run:
        messages = messages.where(F.col("publish_time") < F.lit(dt.datetime.combine(last_run, FEED_RUN_TIME, tzinfo=dt.timezone.utc)))
    table = bar_table("run_date date, date date, symbol string", "total_volume")
    used = decoded_feed(messages).where(usable()).withColumns({"run_date": feed_run_date(), "date": trade_date()})
    parts = used.groupBy("run_date", "date", "symbol").agg(*table.sums).hint("rebalance", "run_date")
    parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)


def bar_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Every revision of every daily bar: what it was after each run that added to it."""
    table = bar_table("run_date date, date date, symbol string", "total_volume")
    parts = spark.read.schema(f"{table.keys}, {table.parts}").parquet(path)
    runs = Window.partitionBy("date", "symbol").orderBy("run_date")
    so_far = runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.select(
        "run_date", "date", "symbol",
        F.row_number().over(runs).cast("long").alias("revision"),
        F.min_by("open_price", "first_key").over(so_far).alias("open_price"),
        F.max("high_price").over(so_far).alias("high_price"),
        F.min("low_price").over(so_far).alias("low_price"),
        F.max_by("close_price", "last_key").over(so_far).alias("close_price"),
        F.sum("total_volume").over(so_far).alias("total_volume"),
        F.sum("ticks").over(so_far).alias("ticks"),
    )


def update_current_bars(spark: SparkSession, path: str, current: str, first_run: dt.date | None = None) -> None:
    """Keep the last revision of each daily bar in the table at ``current``.

    Only the dates that runs from ``first_run`` on added to are replaced.
    """
    table = bar_table("run_date date, date date, symbol string", "total_volume")
    parts = spark.read.schema(f"{table.keys}, {table.parts}").parquet(path)
    touched = parts.where(F.col("run_date") >= F.lit(first_run)) if first_run else parts
    parts = parts.join(touched.select("date").distinct(), "date", "left_semi")
    # A run leaves one row for each bar that it adds to.
    bars = parts.groupBy("date", "symbol").agg(F.max("run_date").alias("run_date"), F.count("*").alias("revision"), *table.merged)
    writer = bars.drop("first_key", "last_key").hint("rebalance", "date").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(current)
