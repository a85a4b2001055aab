"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with
the columns of ``documents``; the last one returns what its token files hold.  Rows with
equal doc_ids and texts are treated alike, and a null doc_id is an id like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm import decontaminate, language, mixing, simhash, token_files
from tickforge.llm.files import shared_folder, stored
from tickforge.llm.queries import END_ID, tokenizer_path
from tickforge.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Below this mean probability no language stands out.
LEAST_LANGUAGE_SCORE = 0.3


def row_key() -> Column:
    """Tells rows apart by doc_id and text, also where ids are null or repeated."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.coalesce("text", F.lit("")))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with each row's key as its doc_id."""
    return docs.withColumn("doc_id", row_key())


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is a doc_id of ``ids``.

    The ids are stored first, so Spark knows their size and, if they are few, doesn't
    have to move any text.
    """
    ids = stored(ids.select(F.col("doc_id").alias("dropped")).distinct(), shared_folder(docs.sparkSession, "dropped"), "ids")
    return docs.select(*COLUMNS).join(ids, row_key() == F.col("dropped"), "left_anti").select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language stands out.

    Without any labelled text no language is known, and only documents without letters go.
    """
    model = language.fit(*language.training_sample(docs, ~language.held_out()))
    found = stored(language.identify(spark, keyed(docs), model), shared_folder(spark, "languages"), "found")
    if not model.languages:
        return docs.select(*COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    return without(docs, found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    folder = shared_folder(spark, "near-duplicates")
    found = stored(simhash.near_duplicates(spark, keyed(docs), shingle_words=3, max_distance=3), folder, "components")
    rows = docs.groupBy(row_key().alias("doc_id")).agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    rows = stored(rows.join(found.select("doc_id", "component_id").distinct(), "doc_id"), folder, "rows")
    first = rows.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id"))["doc_id"].alias("first"))
    single = without(docs, rows.join(first, "component_id").where("doc_id <> first"))
    # A row that was delivered several times is in a group with itself.
    repeated = stored(rows.where("n > 1").select("doc_id"), folder, "repeated")
    again = single.join(repeated.withColumnRenamed("doc_id", "key"), row_key() == F.col("key"), "left_semi")
    again = again.withColumn("key", row_key()).dropDuplicates(["key"])
    return without(single, repeated).unionByName(again.select(*COLUMNS))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without(docs, decontaminate.contaminated(spark, keyed(docs), read_table(spark, data_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that each source has its share of the words.

    A document comes once for each epoch that takes it.  The one at the end of a source's
    budget comes whole or not at all, whichever brings the source nearer to its share.
    """
    folder = shared_folder(spark, "mix")
    mix = mixing.mix_sources(spark, docs).where("size > 0")
    # Equal rows share the copies that the mix takes of them; some may get one more than others.
    copies = F.sum(F.round(F.col("taken") / F.col("size"))).cast("long").alias("copies")
    mix = mix.groupBy(F.col("doc_id").alias("mixed_id"), F.col("text_hash").alias("mixed_hash")).agg(copies, F.count("*").alias("n"))
    mix = stored(mix.where("copies > 0").selectExpr("mixed_id", "mixed_hash", "copies div n as each", "copies % n as more"), folder, "copies")
    uneven = stored(mix.where("more > 0").drop("each"), folder, "uneven")
    same = F.col("doc_id").eqNullSafe(F.col("mixed_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("mixed_hash"))
    rows = docs.select(*COLUMNS)
    copy = F.explode(F.array_repeat(F.lit(1), F.col("each").cast("int")))
    place = F.row_number().over(Window.partitionBy("mixed_id", "mixed_hash").orderBy("source", "lang", "n_chars"))
    more = rows.join(uneven, same).withColumn("place", place).where("place <= more")
    return rows.join(mix, same).select(*COLUMNS, copy.alias("copy")).select(*COLUMNS).unionByName(more.select(*COLUMNS))


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as packed token ids; returns each document's place in the files."""
    return token_files.token_file_round_trip(spark, docs, tokenizer_path(), END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mixing", mix_to_weights),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages; each one's result is stored for the next."""
    folder, docs = shared_folder(spark, "pipeline"), read_table(spark, data_dir, "documents").select(*COLUMNS)
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), folder, f"stage-{k}")
    return docs
