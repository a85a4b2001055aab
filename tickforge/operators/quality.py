"""Rules that judge rows of the later layers and the gold table itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.text import finite
from tickforge.operators import rules as R
from tickforge.operators.bars import bar_input_reason
from tickforge.schemas import BRONZE_COLUMNS, EXCHANGES, GOLD_COLUMNS, TRACKED_SYMBOLS


def tag_bar_inputs(silver: DataFrame) -> DataFrame:
    """Add ``reason``: why the daily summary ignores the row (NULL when used)."""
    return silver.withColumn("reason", bar_input_reason())


def rejected_bar_inputs(silver: DataFrame) -> DataFrame:
    """Reject rows of silver with a text rendering of the whole row as payload."""
    tagged = tag_bar_inputs(silver)
    rendered = F.to_json(F.struct(*[F.col(c) for c in silver.columns]), {"ignoreNullFields": "false"})
    return tagged.where(F.col("reason").isNotNull()).select(
        F.lit("bars").alias("stage"), "reason", rendered.alias("payload")
    )


def reject_counts(*rejects: DataFrame) -> DataFrame:
    """Rows per (stage, reason) over any number of reject lists."""
    union = rejects[0].select("stage", "reason")
    for r in rejects[1:]:
        union = union.unionByName(r.select("stage", "reason"))
    return union.groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("n"))


def promote_reason(
    symbols: Sequence[str] = TRACKED_SYMBOLS, exchanges: Sequence[str] = EXCHANGES, tracked: Column | None = None
) -> Column:
    """First cleansing rule a bronze row fails on its way to silver (NULL = promoted).

    ``tracked`` says whether a row's symbol is allowed, in place of the list of ``symbols``.
    """
    return R.first_failure(
        [
            (R.require_fields(BRONZE_COLUMNS), "missing_field"),
            (R.allow_symbols(F.col("symbol"), symbols) if tracked is None else tracked, "unknown_symbol"),
            (R.price_positive(F.col("price")), "non_positive_price"),
            (R.volume_non_negative(F.col("volume")), "negative_volume"),
            (R.allow_exchanges(F.col("exchange"), exchanges), "unknown_exchange"),
        ]
    )


def gold_checks(gold: DataFrame) -> DataFrame:
    """One row per (gold row, failed check); a row may fail several checks."""
    w = Window.partitionBy("date", "symbol")
    prices = ["open_price", "high_price", "low_price", "close_price"]
    bad_price = None
    for p in prices:
        b = ~finite(F.col(p)) | (F.col(p) <= 0)
        bad_price = b if bad_price is None else bad_price | b
    hi, lo = F.col("high_price"), F.col("low_price")

    def outside(c: str) -> Column:
        return F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))

    gold = gold.select(*GOLD_COLUMNS, F.count(F.lit(1)).over(w).alias("_key_rows"))
    checks = [
        ("duplicate_key", F.col("_key_rows") > 1),
        ("missing_symbol", F.col("symbol").isNull() | F.col("symbol").isin("", "None")),
        ("high_below_low", F.coalesce(hi < lo, F.lit(False))),
        ("open_outside_range", outside("open_price")),
        ("close_outside_range", outside("close_price")),
        ("bad_price", bad_price),
        ("bad_volume", F.col("total_volume").isNull() | (F.col("total_volume") < 0)),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return gold.select(*GOLD_COLUMNS, F.explode(failed).alias("check"))
