"""A projection barrier for expensive row tagging.

Catalyst pushes a filter below the projection that defines its columns by
substituting their expressions, so ``where(reason IS NULL)`` over a tagged
frame would re-evaluate the whole decode inside the filter, once for every
use of a tagged column.  Passing the tagged row through ``explode(array(struct(...)))``
makes the columns generator output: filters stay above it and read the
computed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once before any later filter."""
    return df.select(F.explode(F.array(F.struct(*[F.col(c) for c in df.columns]))).alias("_row")).select("_row.*")
