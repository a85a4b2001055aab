"""Tables that a stream writes in parts, one folder per micro-batch.

A batch that runs again after a failure overwrites its own folder and nothing else, so a
stop at any moment neither loses nor repeats rows.  Readers declare the schema, so a table
without rows, or without a first batch, is an empty frame.

Tables of totals are merged as they grow: ten parts become one, ten of those one more, so
a reader opens a few folders for each digit of the last batch's number.  Merged parts stay
where they are, for readers that have started.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickforge.session import path_exists


def part_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_part(rows: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write what one micro-batch adds to the table."""
    if partition_by:
        rows.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(part_folder(path, batch_id))
    else:
        rows.write.mode("overwrite").parquet(part_folder(path, batch_id))


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All parts of a table with the columns of ``schema`` and ``batch_id``."""
    schema = f"{schema}, batch_id bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*spark.createDataFrame([], schema).columns)


#: Parts of one level that are merged into a part of the next.
MERGED_PARTS = 10


def merged_folder(path: str, level: int, batch_id: int) -> str:
    """The part that holds the ``MERGED_PARTS ** level`` batches from ``batch_id`` on."""
    return part_folder(path if level == 0 else f"{path.rstrip('/')}-merged-{level}", batch_id)


def merge_parts(spark: SparkSession, path: str, schema: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the parts that batch ``batch_id`` completes: every tenth batch ten parts, every hundredth ten merged ones, and so on.

    A batch that runs again merges the same parts again.
    """
    level, size = 1, MERGED_PARTS
    while (batch_id + 1) % size == 0:
        first, step = batch_id + 1 - size, size // MERGED_PARTS
        below = [merged_folder(path, level - 1, k) for k in range(first, batch_id + 1, step)]
        merge(spark.read.schema(schema).parquet(*below)).write.mode("overwrite").parquet(merged_folder(path, level, first))
        level, size = level + 1, size * MERGED_PARTS


def covering_parts(spark: SparkSession, path: str) -> list[str]:
    """The fewest complete folders that hold all batches; their number grows with the digits of the batch id."""

    def complete(level: int, batch_id: int) -> bool:
        return path_exists(spark, f"{merged_folder(path, level, batch_id)}/_SUCCESS")

    written, beyond = 0, 1
    while complete(0, beyond - 1):
        written, beyond = beyond, 2 * beyond
    while beyond - written > 1:
        middle = (written + beyond) // 2
        written, beyond = (middle, beyond) if complete(0, middle - 1) else (written, middle)
    found, at, level = [], 0, len(str(written))
    while at < written:
        size = MERGED_PARTS**level
        if at + size <= written and (level == 0 or complete(level, at)):
            found.append(merged_folder(path, level, at))
            at += size
            level = len(str(written))
        else:
            level -= 1
    return found
