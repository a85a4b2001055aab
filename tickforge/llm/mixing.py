"""Mixing the sources of a corpus to target weights.

A source whose target exceeds its size is repeated: whole epochs come first, and the rest
of the target is a weighted sample without replacement by Efraimidis and Spirakis.  Each
document draws an exponential key with its quality weight as rate; documents are taken in
key order until the words they add up to reach the rest of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.files import shared_folder, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one window of the prefix sums holds on average.
BAND_ROWS = 5000


def quality_weight(text: Column, words: Column) -> Column:
    """A weight from 0.1 to 1 for how much a text reads like prose.

    Prose has about 4 to 9 characters to a word, white space included; the weight falls
    with the distance from that range.  Texts without words weigh 0.1.
    """
    per_word = F.length(text) / F.nullif(words, F.lit(0))
    off = F.greatest(F.lit(4) - per_word, per_word - F.lit(9), F.lit(0))
    return F.coalesce(F.greatest(F.lit(0.1), F.lit(1.0) / (F.lit(1.0) + off)), F.lit(0.1))


def key_bands(rows: DataFrame) -> DataFrame:
    """For each source ``n``, its rows, and ``rates``, how many rows have each quality weight, to an eighth of an octave."""
    rate = F.pow(F.lit(2.0), F.round(F.log2("quality") * 8) / 8).alias("rate")
    rates = rows.groupBy("source", rate).agg(F.count("*").alias("rows"))
    return rates.groupBy("source").agg(F.sum("rows").alias("n"), F.collect_list(F.struct("rate", "rows")).alias("rates"))


def band_of(key: Column, rates: Column, n: Column) -> Column:
    """The band of a key, so that bands of neighbouring keys hold about ``BAND_ROWS`` rows each.

    A key of rate r stays below x with the chance 1 - exp(-r x); summed over a source's
    rates, that is the number of its rows with smaller keys.
    """
    smaller = F.aggregate(rates, F.lit(0.0), lambda total, r: total + r["rows"] * (F.lit(1.0) - F.exp(-r["rate"] * key)))
    return F.floor(smaller / n * F.ceil(n / F.lit(BAND_ROWS)))


def measured(docs: DataFrame, quality: Column | None) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words of the whole text), ``quality`` and a hash of the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    given = F.lit(None) if quality is None else quality
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), text.alias("text"), given.cast("double").alias("given"))
    rows = rows.withColumn("size", F.regexp_count("text", F.lit(WORD)).cast("long"))
    return rows.select("doc_id", "source", "size", F.coalesce("given", quality_weight(F.col("text"), F.col("size"))).alias("quality"), F.xxhash64("text").alias("text_hash"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share``
    times all words.  No target exceeds ``max_epochs`` times its source; what is cut off is
    shared again by weight until no target is too high.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sources.withColumn("weight", F.get(cycle, (turn % len(weights)).cast("int")))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    # A source is capped if, at the level where its own cap is reached, all targets
    # together still fit into the total; sorted by that level, sums over the sources
    # before and after a row answer this without repeated passes.
    rows = rows.withColumn("level", F.col("most") / F.col("weight"))
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    capped = F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, 0))
    open_weight = F.coalesce(F.sum("weight").over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    rows = rows.withColumns({"capped": capped, "open_weight": open_weight, "total": total})
    rows = rows.withColumn("is_capped", F.col("capped") + F.col("level") * F.col("open_weight") <= F.col("total"))
    everyone = Window.partitionBy()
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("is_capped"), F.col("most"))).over(everyone), F.lit(0.0))
    sharing = F.sum(F.when(~F.col("is_capped"), F.col("weight"))).over(everyone)
    target = F.when(F.col("is_capped"), F.col("most")).otherwise(F.least("most", left * F.col("weight") / sharing))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 17,
    quality: Column | None = None,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, source, size, source_size, target (of the document's source), taken and
    text_hash.  ``taken`` counts repeats: size times the whole epochs, plus what the sample
    takes; the document at the end of the sample is cut so that the source's words meet its
    target.  Keys depend on doc_id, text and ``seed`` only, so reruns agree; equal rows are
    interchangeable.  ``quality`` is a positive weight for each document, by default one for
    how much its text reads like prose.  Null texts have size 0; rows without a source form one of their own.
    """
    folder = shared_folder(spark, "mixing")
    rows = measured(docs, quality)
    # A uniform number in (0, 1) from the hash, then an exponential key with rate ``quality``.
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    rows = stored(rows.withColumn("key", -F.log(uniform) / F.col("quality")), folder, "sizes")

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, max_epochs)
    targets = targets.join(key_bands(rows).withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    epochs = F.floor(F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0)))
    targets = stored(targets.withColumn("epochs", epochs), folder, "targets")

    # Prefix sums in two steps, so no task orders a whole source: bands of neighbouring keys,
    # then documents within a band.
    t = targets.withColumnsRenamed({"source": "s"})
    placed = rows.join(t, rows.source.eqNullSafe(t.s)).drop("s")
    placed = placed.withColumn("band", band_of(F.col("key"), F.col("rates"), F.col("n"))).drop("rates")
    band_sums = placed.groupBy("source", "band").agg(F.sum("size").alias("band_size"))
    earlier = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    band_sums = band_sums.select(
        F.col("source").alias("s"), F.col("band").alias("b"), F.coalesce(F.sum("band_size").over(earlier), F.lit(0)).alias("before_band")
    )
    placed = placed.join(band_sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b"))).drop("s", "b")
    in_band = Window.partitionBy("source", "band").orderBy("key", "doc_id", "text_hash")
    before = F.col("before_band") + F.sum("size").over(in_band.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    sampled = F.least(F.col("size"), F.greatest(F.lit(0), rest - before))
    taken = (F.col("epochs") * F.col("size") + sampled).cast("long")
    return placed.withColumn("taken", taken).select("doc_id", "source", "size", "source_size", "target", "taken", "text_hash")
