"""Repair of rejected price lines whose symbol or exchange is only written differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickforge.functions.text import unicode_trim
from tickforge.operators.csv_lines import split_fields, tag_fields, tag_price_lines

#: Reasons that another spelling of a field can mend.
REPAIRABLE = ("unknown_symbol", "unknown_exchange")


@F.pandas_udf(StringType())
def plain_characters(texts: pd.Series) -> pd.Series:
    """Full-width and other compatibility characters as their plain ones (Unicode NFKC)."""
    return texts.map(lambda x: unicodedata.normalize("NFKC", x), na_action="ignore")


def respelled(field: Column) -> Column:
    """A field without white space and quotes around it, in plain upper-case characters."""
    unquoted = F.regexp_replace(unicode_trim(field), r'(?s)^"(.*)"\z', "$1")
    return F.upper(unicode_trim(plain_characters(unquoted)))


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with another spelling, judged again by all rules.

    Returns source_file, line_no, first_reason, raw_symbol, raw_exchange, the tick columns
    and ``reason`` (null if the line is now accepted).  A comma inside quotes still
    separates fields.
    """
    rejected = tag_price_lines(lines).where(F.col("reason").isin(*REPAIRABLE))
    split = split_fields(rejected.select("source_file", "line_no", "line", F.col("reason").alias("first_reason")))
    raw = split.withColumns({"raw_symbol": F.get("_fields", F.lit(1)), "raw_exchange": F.get("_fields", F.lit(4))})
    fixed = raw.withColumns({"_symbol": respelled(F.col("raw_symbol")), "_exchange": respelled(F.col("raw_exchange"))})
    spelled = F.transform("_fields", lambda x, i: F.when(i == 1, F.col("_symbol")).when(i == 4, F.col("_exchange")).otherwise(x))
    own = ["source_file", "line_no", "line", "first_reason", "raw_symbol", "raw_exchange"]
    return tag_fields(fixed.withColumn("_fields", spelled), own, F.lit(False)).drop("header")
