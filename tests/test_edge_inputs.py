"""Empty layers, line feeds in text fields, large prices and file counts."""

import datetime as dt

from pyspark.sql import functions as F

from tickforge.functions import text
from tickforge.operators.components import connected_components
from tickforge.plans import batch, jobs
from tickforge.schemas import SILVER
from tickforge.session import run_folder
from tickforge.sources.tables import Lake, append_layer, create_layers, read_layer


def test_text_ending_in_a_line_feed_is_refused(spark):
    row = spark.range(1).select(
        text.parse_price_text(F.lit("1.5\n")), text.parse_volume_text(F.lit("12\n")), text.parse_timestamp_text(F.lit("2025-01-02T03:04:05Z\n"))
    )
    assert tuple(row.first()) == (None, None, None)


def test_new_layers_can_be_read_and_upserted(spark):
    lake = create_layers(spark, Lake(run_folder(spark, "t-empty")))
    assert all(read_layer(spark, lake, layer).count() == 0 for layer in ("bronze", "silver", "gold", "rejects"))
    at = dt.datetime(2025, 3, 3, 9)
    silver = spark.createDataFrame([(at, "TCS", 10.0, 5, "NSE", "x", at)], SILVER)
    for _ in range(2):
        jobs.summarize_daily(spark, silver, lake, "upsert")
    assert read_layer(spark, lake, "gold").count() == 1


def test_many_tasks_write_few_files(spark):
    at = dt.datetime(2025, 3, 3, 9)
    rows = [(at + dt.timedelta(days=k % 4), "TCS", 1.0 + k, k, "NSE", "x", at) for k in range(400)]
    lake = Lake(run_folder(spark, "t-files"))
    append_layer(spark.createDataFrame(rows, SILVER).repartition(40), lake, "silver")
    files = spark.read.parquet(lake.silver).select("date", F.input_file_name().alias("f")).distinct()
    assert files.count() <= 8


def test_samples_do_not_depend_on_splits(spark, sf001):
    def sample(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            return sorted(map(str, batch.sampled_ticks(spark, sf001).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert sample("128m") == sample("64k") != []


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([((k * 11) % 301, ((k + 1) * 11) % 301) for k in range(300)] + [(500, 500)], "src long, dst long")
    groups = {r.v: r.label for r in connected_components(edges).collect()}
    assert groups == {**dict.fromkeys(range(301), 0), 500: 500}
