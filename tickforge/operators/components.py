"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex ``v`` of ``edges`` (src, dst) with the smallest vertex of its component.

    Alternates two steps until the edges stay the same: every vertex links its larger
    neighbours, then its smaller ones, to the smallest vertex it knows.  Paths shrink
    in every round, so a chain of n vertices takes about log(n) rounds.  Only a count
    and a checksum of the edges reach the driver.
    """
    checkpoint_root(edges.sparkSession)
    flat = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("w")).distinct()
    alone = flat.where("u = w").select(F.col("u").alias("v"))
    links = flat.where("u <> w").checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("w").alias("u"), F.col("u").alias("w")))
        least = both.groupBy("u").agg(F.min("w").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("w > u").select(F.col("w").alias("u"), F.col("m").alias("w")).distinct()
        least = large.groupBy("u").agg(F.min("w").alias("m"))
        small = large.join(least, "u").where("w <> m").select(F.col("w").alias("u"), F.col("m").alias("w"))
        links = small.unionByName(least.withColumnRenamed("m", "w")).distinct().checkpoint()
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "w").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = links.select(F.col("w").alias("v")).unionByName(alone).distinct()
    labels = links.select(F.col("u").alias("v"), F.col("w").alias("label"))
    return labels.unionByName(roots.join(labels, "v", "left_anti").select("v", F.col("v").alias("label")))
