"""Raw tables and the layered Parquet lake.

A ``Lake`` is a folder holding one Parquet table per layer:

* ``bronze``  typed ticks decoded from feed messages (append only);
* ``silver``  cleansed ticks with their load time (append only);
* ``gold``    daily bars; a rerun can replace whole dates with Spark's dynamic
              partition overwrite;
* ``rejects`` dropped rows with their stage and first failing rule.

Bronze, silver and gold are partitioned by (event or trading) ``date``, so
date-scoped jobs prune whole folders instead of reading every file footer.
Tables are created typed and empty when missing, then appended to, so the
jobs can run against a fresh folder or one that earlier runs filled.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickforge.schemas import BRONZE, GOLD, GOLD_COLUMNS, REJECTS, SILVER
from tickforge.session import computed_once


def table_path(data_dir: str, name: str) -> str:
    """Path of a raw table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw Parquet table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of the CSV files in a folder and its subfolders as ``value`` (no header or quote handling).

    Only a line feed ends a line; a carriage return before it stays, as white space.
    """
    return spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n")


@dataclass(frozen=True)
class Lake:
    """The four layer tables under one root folder."""

    root: str

    def path(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")

    @property
    def rejects(self) -> str:
        return self.path("rejects")


LAYER_SCHEMAS: dict[str, StructType] = {
    "bronze": BRONZE,
    "silver": SILVER,
    "gold": GOLD,
    "rejects": REJECTS,
}


# Layers partitioned by date; bronze and silver take it from the event time.
DATE_PARTITIONED = ("bronze", "silver", "gold")


def with_date_partition(df: DataFrame, layer: str) -> DataFrame:
    """Add the ``date`` partition column a layer is stored by (gold already has it)."""
    if layer in ("bronze", "silver"):
        return df.withColumn("date", F.to_date("timestamp"))
    return df


def create_layers(spark: SparkSession, lake: Lake, layers: tuple[str, ...] | None = None) -> Lake:
    """Create the missing layer tables (all, or those named), typed and empty; existing ones are kept."""
    for layer, schema in LAYER_SCHEMAS.items():
        if layers is not None and layer not in layers:
            continue
        empty = with_date_partition(spark.createDataFrame([], schema), layer)
        writer = empty.write.mode("ignore")
        if layer in DATE_PARTITIONED:
            writer = writer.partitionBy("date")
        writer.parquet(lake.path(layer))
    return lake


def append_layer(df: DataFrame, lake: Lake, layer: str) -> None:
    """Append rows with the layer's columns, in its partition layout."""
    rows = with_date_partition(df.select(*[f.name for f in LAYER_SCHEMAS[layer].fields]), layer)
    append(rows, lake.path(layer), partition_by="date" if layer in DATE_PARTITIONED else None)


# Column descriptions stored as catalog comments when layers are registered.
COLUMN_COMMENTS = {
    "timestamp": "Event time of the tick (UTC)",
    "symbol": "Instrument symbol",
    "price": "Trade price in INR",
    "volume": "Shares traded",
    "exchange": "Exchange the tick came from (NSE or BSE)",
    "data_source": "Feed or export the tick came from",
    "processed_at": "When the row was loaded into the cleaned layer (UTC)",
    "date": "Trading date (UTC calendar date)",
    "open_price": "First price of the day",
    "high_price": "Highest price of the day",
    "low_price": "Lowest price of the day",
    "close_price": "Last price of the day",
    "total_volume": "Volume traded that day",
    "stage": "Job stage that dropped the row",
    "reason": "First rule the row failed",
    "payload": "The dropped row or message as text",
}

LAYER_TABLES = {"bronze": "stock_prices_raw", "silver": "stock_prices_cleaned", "gold": "daily_price_summary", "rejects": "rejected_rows"}


def register_layers(spark: SparkSession, lake: Lake, database: str) -> list[str]:
    """Create the layers (if missing) and register them as catalog tables with column comments.

    Jobs write the layers by path, so after a write adds new dates, run
    ``MSCK REPAIR TABLE`` (or ``ALTER TABLE ... RECOVER PARTITIONS``) for the
    catalog to see them.
    """
    create_layers(spark, lake)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for layer, schema in LAYER_SCHEMAS.items():
        cols = ", ".join(
            f"{f.name} {f.dataType.simpleString()} COMMENT '{COLUMN_COMMENTS.get(f.name, '')}'" for f in schema.fields
        )
        if layer in ("bronze", "silver"):
            cols += ", date date COMMENT 'UTC date of the event time (partition)'"
        part = " PARTITIONED BY (date)" if layer in DATE_PARTITIONED else ""
        name = f"{database}.{LAYER_TABLES[layer]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{part} LOCATION '{lake.path(layer)}'")
        if part:
            spark.sql(f"MSCK REPAIR TABLE {name}")
        names.append(name)
    return names


def read_layer(spark: SparkSession, lake: Lake, layer: str, keep_partition: bool = False) -> DataFrame:
    """A layer table with its declared columns, in order.

    With ``keep_partition`` the ``date`` partition column of bronze and silver
    is kept too, so callers can filter on it and prune whole folders.
    """
    names = [f.name for f in LAYER_SCHEMAS[layer].fields]
    schema = LAYER_SCHEMAS[layer]
    if layer in ("bronze", "silver"):
        schema = StructType([*schema.fields, StructField("date", DateType())])
    df = spark.read.schema(schema).parquet(lake.path(layer))
    if keep_partition and layer in ("bronze", "silver"):
        names = names + ["date"]
    return df.select(*names)


def append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows to a Parquet table (a rerun appends again, as in the source jobs)."""
    if partition_by:
        # Rows of a partition meet first, so it gets few files; large ones are split again.
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def append_gold(bars: DataFrame, lake: Lake) -> None:
    """Append bars to gold, partitioned by date."""
    append_layer(bars, lake, "gold")


def replace_gold_dates(spark: SparkSession, bars: DataFrame, lake: Lake) -> None:
    """Overwrite exactly the dates present in ``bars``; other dates stay.

    Uses dynamic partition overwrite, so a rerun with the same bars leaves the
    table unchanged.  The input must hold every bar of each date it touches.
    """
    (
        bars.select(*GOLD_COLUMNS)
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(lake.gold)
    )


def clear_gold_date(spark: SparkSession, lake: Lake, day: str) -> None:
    """Remove every bar of one date through a static partition overwrite with no rows."""
    name = f"gold_{uuid.uuid4().hex[:10]}"
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GOLD.fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (date) LOCATION '{lake.gold}'"
    )
    empty = f"{name}_none"
    spark.createDataFrame([], GOLD).drop("date").createOrReplaceTempView(empty)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (date = DATE'{day}') SELECT * FROM {empty}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(empty)


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition matching ``keys`` with NULL equal to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_gold(spark: SparkSession, bars: DataFrame, lake: Lake) -> None:
    """Merge bars into gold by (date, symbol): matching bars are replaced, new ones added.

    Only the dates the new bars touch are rewritten.  The merged dates are
    checkpointed to the shared folder first, because the overwrite replaces
    the files the merge reads.
    """
    new = computed_once(bars.select(*GOLD_COLUMNS))
    current = read_layer(spark, lake, "gold")
    touched = new.select("date").distinct()
    prior = current.join(touched, "date", "left_semi")
    kept = prior.join(
        new.select("date", "symbol"),
        on=null_safe_keys(prior, new, ["date", "symbol"]),
        how="left_anti",
    )
    merged = kept.unionByName(new).checkpoint(eager=True)
    replace_gold_dates(spark, merged, lake)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows in ascending order of every column, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
