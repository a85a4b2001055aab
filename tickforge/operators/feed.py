"""Feed and landing-file health: redeliveries, retries, re-sent files, latency.

All of these are aggregations with map-side partial aggregation; none gathers
a message id, payload or file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions import payload as P
from tickforge.operators.csv_lines import tag_price_lines


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """One row per message id with its delivery count (copies share time and bytes)."""
    return messages.groupBy("message_id", "publish_time", "payload").agg(
        F.count(F.lit(1)).alias("deliveries")
    )


def silver_reload_copies(silver: DataFrame) -> DataFrame:
    """One row per distinct tick (NULL = NULL, NaN = NaN) with first load time and copies."""
    keys = ["timestamp", "symbol", "price", "volume", "exchange", "data_source"]
    return silver.groupBy(*keys).agg(
        F.min("processed_at").alias("first_processed_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def publisher_retries(messages: DataFrame) -> DataFrame:
    """Payloads published under two or more distinct ids.

    Payloads are grouped by their SHA-256 digest, so the shuffles carry 32-byte
    keys instead of the payload bytes; the bytes of the (few) retried payloads
    are attached afterwards by a semi-join that AQE can broadcast.  Copies of
    one id are collapsed with their count first (a partial aggregate).
    """
    keyed = messages.select("message_id", "publish_time", F.sha2("payload", 256).alias("digest"))
    per_id = keyed.groupBy("digest", "message_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("publish_time").alias("first"),
        F.max("publish_time").alias("last"),
    )
    retried = (
        per_id.groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("message_ids"),
            F.sum("n").cast("bigint").alias("deliveries"),
            F.min("first").alias("first_publish"),
            F.max("last").alias("last_publish"),
        )
        .where(F.col("message_ids") >= 2)
    )
    payloads = (
        messages.select("payload", F.sha2("payload", 256).alias("digest"))
        .join(retried.select("digest"), "digest", "left_semi")
        .distinct()
    )
    return retried.join(payloads, "digest").select(
        "payload", "message_ids", "deliveries", "first_publish", "last_publish"
    )


def redelivery_rate(messages: DataFrame) -> DataFrame:
    """Per UTC publish date: deliveries, distinct ids, redeliveries and their rate.

    Ids are first collapsed per (date, id), so the distinct count is a plain
    count after one shuffle on (date, id).
    """
    per_id = messages.groupBy(F.to_date("publish_time").alias("date"), "message_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_id.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_ids"),
    ).select(
        "date",
        "deliveries",
        "distinct_ids",
        (F.col("deliveries") - F.col("distinct_ids")).alias("redeliveries"),
        ((F.col("deliveries") - F.col("distinct_ids")) / F.col("deliveries")).alias("redelivery_rate"),
    )


def latency_seconds(later: str, earlier: str):
    """Difference of two instants in fractional seconds (microsecond exact)."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landing file: lines, headers, accepted, rejected and the top reject reason."""
    tagged = tag_price_lines(lines.select("source_file", "line_no", "line"))
    counts = tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.sum(F.col("header").cast("int")).cast("bigint").alias("header_lines"),
        F.sum((~F.col("header") & F.col("reason").isNull()).cast("int")).cast("bigint").alias("accepted_lines"),
        F.sum(F.col("reason").isNotNull().cast("int")).cast("bigint").alias("rejected_lines"),
    )
    reasons = tagged.where(F.col("reason").isNotNull()).groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("source_file").orderBy(F.desc("n"), F.asc("reason"))
    top = reasons.withColumn("r", F.row_number().over(w)).where("r = 1").select(
        "source_file", F.col("reason").alias("top_reason")
    )
    return counts.join(top, "source_file", "left")


def resent_files(lines: DataFrame) -> DataFrame:
    """Files whose line sequence equals that of a file with a smaller name.

    Each file gets an order-sensitive fingerprint (line count and two sums of
    per-line hashes of (line_no, text)); files sharing a fingerprint are then
    compared line by line against the smallest name of their group, so the
    result is exact without gathering any file into one task.
    """
    prints = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("line", "line_no").cast("decimal(38,0)")).alias("h2"),
        F.max("line_no").alias("max_no"),
    )
    w = Window.partitionBy("lines", "h1", "h2", "max_no")
    grouped = prints.withColumn("original", F.min("source_file").over(w)).where(
        F.col("source_file") != F.col("original")
    )
    cand = grouped.select("source_file", "original", "lines")
    a = lines.join(cand, "source_file").select(
        "source_file", "original", "lines", "line_no", F.col("line").alias("text")
    )
    b = lines.select(
        F.col("source_file").alias("original"), "line_no", F.col("line").alias("orig_text")
    )
    matched = (
        a.join(b, ["original", "line_no"], "left")
        .groupBy("source_file", "original", "lines")
        .agg(F.sum(F.col("text").eqNullSafe(F.col("orig_text")).cast("int")).alias("same"))
        .where(F.col("same") == F.col("lines"))
    )
    # Each file has one candidate (the smallest name sharing its fingerprint), and
    # the line-by-line check removes any candidate whose content differs.
    return matched.select("source_file", "original", F.col("lines").cast("bigint").alias("lines"))


def schema_profile(decoded_objects: DataFrame) -> DataFrame:
    """Per top-level key: messages carrying it and the kinds of its values.

    ``decoded_objects`` holds one parsed VARIANT object per message in ``_v``.
    """
    entries = decoded_objects.select(
        F.explode(F.try_variant_get(F.col("_v"), "$", "map<string,variant>")).alias("key_name", "value")
    )
    k = F.schema_of_variant(F.col("value"))
    is_num = k.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | k.startswith("DECIMAL")
    def flag(c):
        return F.sum(c.cast("int")).cast("bigint")

    return entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        flag(k == "VOID").alias("null_values"),
        flag(k == "STRING").alias("string_values"),
        flag(is_num).alias("number_values"),
        flag(k == "BOOLEAN").alias("boolean_values"),
        flag(k.startswith("OBJECT") | k.startswith("ARRAY")).alias("other_values"),
    )


def parsed_objects(messages: DataFrame) -> DataFrame:
    """Payloads that parse to a JSON object, one per message id, as VARIANT ``_v``."""
    # Copies of an id carry identical bytes, so distinct (id, payload) is one row per id.
    unique = messages.select("message_id", "payload").distinct()
    parsed = unique.select(
        "message_id", F.explode(F.array(P.parse_object(P.payload_text(F.col("payload"))))).alias("_v")
    )
    return parsed.where(P.is_object(F.col("_v")))
