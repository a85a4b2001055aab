"""Decoding of feed messages into typed bronze ticks.

Each delivery is judged on its own: it is tagged with the first failing rule
(``bad_json``, ``missing_key``, ``bad_price``, ``bad_volume``,
``bad_timestamp``) or accepted with its six typed fields.  The JSON text is
parsed once; the ``explode(array(...))`` step keeps Catalyst from copying the
parse into every predicate that is pushed below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions import payload as P
from tickforge.operators import rules as R
from tickforge.operators.barrier import materialize


def decode_json(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``_text`` (the payload as UTF-8 text, NULL if invalid) and ``_v`` (its JSON
    as VARIANT, NULL if malformed), parsing each payload once."""
    text = df.select("*", P.payload_text(F.col(payload_col)).alias("_text"))
    return text.select("*", F.explode(F.array(P.parse_object(F.col("_text")))).alias("_v"))


def require_keys(symbol: Column, price: Column) -> Column:
    """Both keys are present; a JSON null value still counts as present."""
    return symbol.isNotNull() & price.isNotNull()


def project_ticks(decoded: DataFrame, own: list[str]) -> DataFrame:
    """The six tick fields as typed columns, beside the raw field variants."""
    v = F.col("_v")
    fields = decoded.select(
        *own,
        P.is_object(v, F.col("_text")).alias("_obj"),
        *[P.field(v, k).alias(f"_j_{k}") for k in BRONZE_SELECT],
    )
    jv = F.col("_j_volume")
    return fields.select(
        "*",
        P.timestamp_value(F.col("_j_timestamp")).alias("_ts"),
        P.price_value(F.col("_j_price")).alias("_price"),
        F.when(jv.isNull(), F.lit(0).cast("bigint")).otherwise(P.volume_value(jv)).alias("_volume"),
    )


def tag_messages(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``reason`` and the bronze columns to each delivery; other columns stay."""
    own = list(df.columns)
    typed = project_ticks(decode_json(df, payload_col), own)
    jt = F.col("_j_timestamp")
    timestamp_ok = jt.isNull() | P.is_json_null(jt) | R.timestamp_is_iso(F.col("_ts"))
    reason = R.first_failure(
        [
            (F.col("_obj"), "bad_json"),
            (require_keys(F.col("_j_symbol"), F.col("_j_price")), "missing_key"),
            (R.price_is_number(F.col("_price")), "bad_price"),
            (R.volume_is_integer(F.col("_volume")), "bad_volume"),
            (timestamp_ok, "bad_timestamp"),
        ]
    )
    return materialize(
        typed.select(
            *own,
            reason.alias("reason"),
            F.col("_ts").alias("timestamp"),
            P.text_value(F.col("_j_symbol")).alias("symbol"),
            F.col("_price").alias("price"),
            F.col("_volume").alias("volume"),
            P.text_value(F.col("_j_exchange")).alias("exchange"),
            P.text_value(F.col("_j_data_source")).alias("data_source"),
        )
    )


BRONZE_SELECT = ["timestamp", "symbol", "price", "volume", "exchange", "data_source"]


def bronze_rows(tagged: DataFrame) -> DataFrame:
    """Accepted deliveries as bronze ticks (redeliveries kept)."""
    return tagged.where(F.col("reason").isNull()).select(*BRONZE_SELECT)


def rejected_messages(tagged: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Reject rows ``(stage, reason, payload)`` with the payload as readable text."""
    return tagged.where(F.col("reason").isNotNull()).select(
        F.lit("message").alias("stage"),
        "reason",
        P.readable_payload(F.col(payload_col)).alias("payload"),
    )


def unique_deliveries(messages: DataFrame) -> DataFrame:
    """One delivery per message id.

    All deliveries of an id are byte-identical copies (same id, time and
    payload), so a plain ``distinct`` keeps exactly one per id.  Unlike
    ``dropDuplicates(["message_id"])``, which keeps ``first()`` of the other
    columns and therefore sorts, ``distinct`` is a hash aggregate with map-side
    partial de-duplication.
    """
    return messages.distinct()


def decoded_feed(messages: DataFrame) -> DataFrame:
    """Accepted, de-duplicated feed messages with their id and publish time.

    Payloads are decoded before the de-duplication shuffle so only the small
    typed columns cross the network, not the raw payload bytes.  Copies of an
    id decode to identical rows, so ``distinct`` leaves one row per id.
    """
    tagged = tag_messages(messages.select("message_id", "publish_time", "payload"))
    accepted = tagged.where(F.col("reason").isNull()).select(
        "message_id", "publish_time", *BRONZE_SELECT
    )
    return accepted.distinct()
