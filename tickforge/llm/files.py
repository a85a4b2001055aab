"""Files and tables that tasks share through the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tickforge.session import run_folder


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` that the driver and all executors can reach."""
    return run_folder(spark, job)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it; usable inside tasks."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a shared folder and read it from there.

    Later steps then read the table instead of repeating the work, and a lost
    executor costs only the tasks that it was running.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
