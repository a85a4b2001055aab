"""The layers as tables of the session's catalog, read and written by name.

Bronze and silver are partitioned by UTC date and ``load``, the batch or run that wrote a
row; rejects by stage and load; gold by date.  A write registers its partitions, so a table
can be read by name at once.  A load that is written again replaces its own partitions and
nothing else, so a stop at any moment neither loses nor repeats rows.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickforge.schemas import BRONZE, GOLD, REJECTS, SILVER
from tickforge.session import make_folder, path_exists
from tickforge.sources.tables import COLUMN_COMMENTS

#: Columns and partition columns of each layer.
LAYOUTS = {
    "bronze": (BRONZE, ("date", "load")),
    # Ticks that came from a file keep its name, so that the file can be taken back.
    "silver": (StructType([*SILVER.fields, StructField("source_file", StringType())]), ("date", "load")),
    "gold": (GOLD, ("date",)),
    "rejects": (REJECTS, ("stage", "load")),
}
#: How a catalog writes the partition of rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class LayerNames:
    """The tables of the layers."""

    bronze: str = "raw_layer.stock_prices_raw"
    silver: str = "processed_layer.stock_prices_cleaned"
    gold: str = "analytics_layer.daily_price_summary"
    rejects: str = "raw_layer.rejected_rows"


def create_table(spark: SparkSession, name: str, schema: StructType, partitions: tuple[str, ...], root: str | None = None) -> None:
    """Create a table and its database if they are missing, in the warehouse or below the folder ``root``."""
    database, table = name.split(".")
    types = {"date": "date", "load": "string"} | {f.name: f.dataType.simpleString() for f in schema.fields}
    columns = [*(f.name for f in schema.fields if f.name not in partitions), *partitions]
    listed = ", ".join(f"{x} {types[x]} COMMENT '{COLUMN_COMMENTS.get(x, '')}'" for x in columns)
    folder = f"{root.rstrip('/')}/{database}" if root else None
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}" + (f" LOCATION '{folder}'" if folder else ""))
    place = f" LOCATION '{folder}/{table}'" if folder else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({listed}) USING parquet PARTITIONED BY ({', '.join(partitions)}){place}")


def create_tables(spark: SparkSession, layers: LayerNames, root: str | None = None) -> None:
    """Create the missing tables of the layers."""
    for layer in fields(layers):
        create_table(spark, getattr(layers, layer.name), *LAYOUTS[layer.name], root)


def own_tables(spark: SparkSession, root: str) -> LayerNames:
    """New, empty tables for one run below the folder ``root``, in databases that no other run uses."""
    run = uuid.uuid4().hex[:12]
    layers = LayerNames(*(getattr(LayerNames(), f.name).replace(".", f"_{run}.") for f in fields(LayerNames)))
    create_tables(spark, layers, root)
    return layers


@contextmanager
def replacing_partitions(spark: SparkSession) -> Iterator[None]:
    """Inserts that overwrite replace only the partitions that they have rows for."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def put_rows(rows: DataFrame, table: str) -> None:
    """Write rows into a named table, replacing the partitions that they belong to; missing columns are null."""
    spark = rows.sparkSession
    columns = spark.table(table).columns
    if "date" in columns and "date" not in rows.columns:
        rows = rows.withColumn("date", F.to_date("timestamp"))
    partitions = [x for x in ("date", "stage", "load") if x in columns]
    with replacing_partitions(spark):
        rows.select(*[x if x in rows.columns else F.lit(None).alias(x) for x in columns]).hint("rebalance", *partitions).write.insertInto(table, overwrite=True)


def loads_of(spark: SparkSession, table: str, **partition: str) -> set[str]:
    """The loads registered in a table, from the catalog alone."""
    chosen = ", ".join(f"{k} = '{v}'" for k, v in partition.items())
    listed = spark.sql(f"SHOW PARTITIONS {table}" + (f" PARTITION ({chosen})" if chosen else ""))
    return {r.partition.rsplit("load=", 1)[1] for r in listed.toLocalIterator()}


def put_once(rows: DataFrame, table: str, load: str) -> None:
    """Write a batch's share of ``table``; dates that an earlier attempt at the batch finished are left alone.

    A partition is registered after all of its rows are written, and may since have been merged.
    """
    listed = rows.sparkSession.sql(f"SHOW PARTITIONS {table} PARTITION (load = '{load}')").collect()
    finished = [r.partition.split("/")[0].removeprefix("date=") for r in listed]
    date = F.coalesce(F.to_date("timestamp").cast("string"), F.lit(NO_DATE))
    put_rows(rows.withColumn("load", F.lit(load)).where(~date.isin(finished)), table)


# ---- merging files --------------------------------------------------------------


class Partitions:
    """The partitions of one table in the catalog, which several statements can't change together."""

    def __init__(self, spark: SparkSession, table: str):
        self.jvm, state = spark.sparkContext._jvm, spark._jsparkSession.sessionState()
        self.catalog, self.name = state.catalog(), state.sqlParser().parseTableIdentifier(table)
        self.location = self.catalog.getTableMetadata(self.name).location().toString()
        listed = self.catalog.listPartitions(self.name, self.jvm.scala.Option.empty())
        parts = (listed.apply(k) for k in range(listed.size()))
        self.found = {(p.spec().apply("date"), p.spec().apply("load")): p for p in parts}

    def place(self, key: tuple[str, str]) -> str:
        return self.found[key].location().toString()

    def _sequence(self, items: list):
        found = self.jvm.java.util.ArrayList()
        for x in items:
            found.add(x)
        return self.jvm.scala.jdk.javaapi.CollectionConverters.asScala(found).toSeq()

    def move(self, places: dict[tuple[str, str], str]) -> None:
        """Point partitions at other folders in one call, so that a reader sees all moves or none."""
        moved = []
        for key, place in places.items():
            part, uri = self.found[key], self.jvm.org.apache.hadoop.fs.Path(place).toUri()
            old = part.storage()
            storage = old.copy(
                self.jvm.scala.Option.apply(uri), old.inputFormat(), old.outputFormat(), old.serde(), old.compressed(), old.properties()
            )
            moved.append(part.copy(part.spec(), storage, part.parameters(), part.createTime(), part.lastAccessTime(), self.jvm.scala.Option.empty()))
        self.catalog.alterPartitions(self.name, self._sequence(moved))

    def forget(self, keys: list[tuple[str, str]]) -> None:
        """Take partitions off the catalog; their files stay."""
        self.catalog.dropPartitions(self.name, self._sequence([self.found[k].spec() for k in keys]), True, False, True)


def rewrite_partitions(rows: DataFrame, table: str, keys: list[tuple[str, str]]) -> None:
    """Let the partitions ``keys`` (date, load) hold exactly ``rows``, which may be read from them.

    All partitions change at once; those without rows are taken off the catalog.
    """
    spark = rows.sparkSession
    parts = Partitions(spark, table)
    folder, empty = f"{parts.location}/rewritten-{uuid.uuid4().hex}", f"{parts.location}/empty"
    rows.hint("rebalance", "date", "load").write.partitionBy("date", "load").parquet(folder)
    make_folder(spark, empty)
    places = {key: f"{folder}/date={key[0]}/load={key[1]}" for key in keys}
    places = {key: place if path_exists(spark, place) else empty for key, place in places.items()}
    parts.move(places)
    parts.forget([key for key, place in places.items() if place == empty])
    spark.catalog.refreshTable(table)


def data_files(spark: SparkSession, table: str) -> DataFrame:
    """The files of a table that hold rows: date, load, path, bytes and rows."""
    file = F.col("_metadata.file_path").alias("path")
    return spark.table(table).groupBy("date", "load", file).agg(F.max("_metadata.file_size").alias("bytes"), F.count("*").alias("rows"))


def files_by_date(spark: SparkSession, table: str) -> DataFrame:
    return data_files(spark, table).groupBy("date").agg(F.sum("rows").alias("ticks"), F.count("*").alias("files"))


def _to_merge(loads: list[Row], target_bytes: int, merged: Callable[[Row], bool]) -> tuple[list[Row], int]:
    """The loads of one date that are worth merging, and into how many files."""
    if sum(x.bytes for x in loads) > target_bytes:
        loads = [x for x in loads if not (merged(x) and x.bytes >= x.files * target_bytes / 2)]
    files = max(1, math.ceil(sum(x.bytes for x in loads) / target_bytes))
    done = all(merged(x) for x in loads) and len(loads) < 2
    return ([], 0) if done or sum(x.files for x in loads) <= files else (loads, files)


def merge_files(spark: SparkSession, table: str, target_bytes: int = 128 << 20, ready: Callable[[str], bool] = lambda load: True) -> None:
    """Merge the small files of each date into files of about ``target_bytes``, while readers and writers go on.

    The merged rows are written beside the old files, then the first merged load of each date
    gets them and the others an empty folder, in one change of the catalog.  Loads written
    meanwhile are partitions of their own and stay as they are.  A stop before the change
    leaves the table as it was.  Old files stay for readers that have started; the newest
    load of each stream stays registered, so that a batch that runs again finds it done.
    Loads that are not ``ready`` are left alone.  One merge of a table may run at a time.
    """
    parts, dates = Partitions(spark, table), {}
    # One row for each partition, as in the catalog.
    loads = data_files(spark, table).groupBy("date", "load").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
    for x in loads.collect():
        key = (x.date.isoformat() if x.date else NO_DATE, x.load)
        if key in parts.found and ready(x.load):
            dates.setdefault(key[0], []).append(x)

    chosen = {}
    for date, found in dates.items():
        found, files = _to_merge(sorted(found, key=lambda x: x.load), target_bytes, lambda x: "/merged-" in parts.place((date, x.load)))
        if found:
            chosen[date] = (found, files)
    empty = f"{parts.location}/empty"
    if chosen:
        folder = f"{parts.location}/merged-{uuid.uuid4().hex}"
        plan = [(x.date, x.load, files) for found, files in chosen.values() for x in found]
        rows = spark.table(table).where(F.col("load").isin(sorted({load for _, load, _ in plan})))
        plan = spark.createDataFrame(plan, "its_date date, its_load string, files int")
        rows = rows.join(F.broadcast(plan), (F.col("load") == F.col("its_load")) & F.col("date").eqNullSafe(F.col("its_date")))
        values = [c for c in spark.table(table).columns if c not in ("date", "load")]
        share = F.pmod(F.xxhash64(*values), F.col("files"))
        tasks = sum(files for _, files in chosen.values())
        rows.repartition(tasks, "date", share).select(*values, "date").write.partitionBy("date").parquet(folder)

        make_folder(spark, empty)
        moves = {(date, x.load): empty for date, (found, _) in chosen.items() for x in found}
        parts.move(moves | {(date, found[0].load): f"{folder}/date={date}" for date, (found, _) in chosen.items()})
        parts = Partitions(spark, table)

    newest: dict[str, str] = {}
    for _, load in parts.found:
        stream = load.rsplit("-", 1)[0]
        newest[stream] = max(load, newest.get(stream, ""))
    gone = [key for key in parts.found if parts.place(key) == parts.jvm.org.apache.hadoop.fs.Path(empty).toUri().toString()]
    parts.forget([key for key in gone if key[1] != newest[key[1].rsplit("-", 1)[0]]])
    spark.catalog.refreshTable(table)
