"""Parsing of text fields into typed values, strict enough to refuse what a bare
Spark cast would accept (``1.5d``, ``0x1p3``, time-only stamps, ``1_000``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickforge.schemas import PRICE_PATTERN, TIMESTAMP_PATTERN, VOLUME_PATTERN

# Unicode White_Space at either end of the text (tabs, no-break and ideographic spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def unicode_trim(c: Column) -> Column:
    """Remove Unicode white space from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def finite(c: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def parse_price_text(c: Column) -> Column:
    """Decimal or exponent text to a finite double, else NULL."""
    value = F.when(c.rlike(PRICE_PATTERN), c.try_cast("double"))
    return F.when(finite(value), value)


def parse_volume_text(c: Column) -> Column:
    """Signed ASCII integer text within 64 bits to a bigint, else NULL."""
    return F.when(c.rlike(VOLUME_PATTERN), c.try_cast("bigint"))


def parse_timestamp_text(c: Column) -> Column:
    """ISO-8601 text to an instant, else NULL.

    The grammar check comes first because a bare cast also accepts a lone year
    or a time of day.  Text without a zone is read in the session zone, which
    the jobs pin to UTC.  Impossible dates such as February 30 give NULL.
    """
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp"))
