"""Order keys that make open and close prices deterministic.

Open is the price at the earliest timestamp, ties going to the lowest price;
close is the price at the latest timestamp, ties going to the highest price.
Both are "the price at the lexicographic minimum (maximum) of (timestamp,
price)".  A struct key would express that but forces a sort-based aggregate;
packing both parts into one DECIMAL(38,0) keeps Spark's hash aggregate with
map-side partial aggregation, so a hot symbol never lands whole on one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = 4503599627370496  # 2**52, the mantissa scale of a double
_SMALLEST_NORMAL = 2.2250738585072014e-308  # 2**-1022
_PRICE_CODE_SPAN = 10**19  # every price code is below this


def positive_double_code(p: Column) -> Column:
    """Exact order-preserving integer code of a positive finite double.

    The code is the double's IEEE-754 bit pattern, rebuilt from its binary
    exponent and mantissa with exact arithmetic (scaling by powers of two is
    exact).  Codes lie in ``[0, 2**63)``.
    """
    e0 = F.floor(F.log2(p))
    scaled0 = p / F.pow(F.lit(2.0), e0)
    e = (
        F.when(scaled0 >= 2.0, e0 + 1)
        .when(scaled0 < 1.0, e0 - 1)
        .otherwise(e0)
    )
    mantissa = p / F.pow(F.lit(2.0), e)
    normal = (e + 1023).cast("bigint") * F.lit(_TWO_52) + (
        (mantissa - 1.0) * F.lit(float(_TWO_52))
    ).cast("bigint")
    subnormal = (p * F.lit(2.0**1022) * F.lit(float(_TWO_52))).cast("bigint")
    return F.when(p >= F.lit(_SMALLEST_NORMAL), normal).otherwise(subnormal)


def price_code_span() -> Column:
    """The factor separating the time part of a packed key from its price part."""
    return F.lit(Decimal(_PRICE_CODE_SPAN)).cast("decimal(38,0)")


def key_micros(key: Column) -> Column:
    """The time part (epoch microseconds) of a packed key."""
    return F.floor(key / price_code_span()).cast("bigint")


def time_price_key(ts: Column, price: Column) -> Column:
    """One DECIMAL(38,0) whose order is the order of (timestamp, price)."""
    micros = F.unix_micros(ts).cast("decimal(38,0)")
    return micros * price_code_span() + positive_double_code(
        price
    ).cast("decimal(38,0)")


_ID_SPAN = 10**20  # every shifted 64-bit id is below this


def time_id_key(ts: Column, ident: Column) -> Column:
    """One DECIMAL(38,0) whose order is the order of (timestamp, 64-bit id)."""
    micros = F.unix_micros(ts).cast("decimal(38,0)")
    shifted = ident.cast("decimal(38,0)") + F.lit(Decimal(2**63)).cast("decimal(38,0)")
    return micros * F.lit(Decimal(_ID_SPAN)).cast("decimal(38,0)") + shifted


def first_key(ts: Column, price: Column) -> Column:
    """Key whose minimum marks the open: earliest time, then lowest price."""
    return time_price_key(ts, price)


def last_key(ts: Column, price: Column) -> Column:
    """Key whose maximum marks the close: latest time, then highest price."""
    return time_price_key(ts, price)
