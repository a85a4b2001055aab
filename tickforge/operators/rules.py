"""Named row rules and the first-failure combinator.

Each rule is a boolean column that is true when a row passes.  ``first_failure``
turns an ordered list of (rule, reason) pairs into one ``CASE WHEN`` giving the
reason of the first rule a row fails, or NULL when it passes them all, so the
checks short-circuit in order exactly like a chain of early returns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickforge.functions.text import finite


def first_failure(rules: Iterable[tuple[Column, str]]) -> Column:
    """Reason of the first rule that is not true (NULL counts as failing), else NULL."""
    chain = None
    for passes, reason in rules:
        fails = ~F.coalesce(passes, F.lit(False))
        chain = F.when(fails, F.lit(reason)) if chain is None else chain.when(fails, F.lit(reason))
    return chain


def require_fields(cols: Sequence[str]) -> Column:
    """Every listed column is non-null (an empty string passes)."""
    ok = None
    for c in cols:
        present = F.col(c).isNotNull()
        ok = present if ok is None else ok & present
    return ok


def allow_symbols(symbol: Column, symbols: Sequence[str]) -> Column:
    """The symbol is one of the allowed ones (exact, case-sensitive)."""
    return symbol.isin(*symbols)


def allow_exchanges(exchange: Column, exchanges: Sequence[str]) -> Column:
    """The exchange is one of the allowed ones (exact, case-sensitive)."""
    return exchange.isin(*exchanges)


def price_is_number(price: Column) -> Column:
    """The price parsed to a finite number."""
    return finite(price)


def price_positive(price: Column) -> Column:
    """The price is above zero."""
    return price > 0


def volume_is_integer(volume: Column) -> Column:
    """The volume parsed to a 64-bit integer."""
    return volume.isNotNull()


def volume_non_negative(volume: Column) -> Column:
    """The volume is zero or more."""
    return volume >= 0


def timestamp_is_iso(ts: Column) -> Column:
    """The timestamp parsed as an ISO-8601 instant."""
    return ts.isNotNull()


def has_timestamp(ts: Column) -> Column:
    """The row has an event time."""
    return ts.isNotNull()
