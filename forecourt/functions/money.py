"""Exact decimal money arithmetic.

Prices are ``decimal(18,2)`` and discounts ``decimal(18,6)`` percents.  Spark's
``avg`` of a decimal keeps a fixed number of places, so rounding an average to
cents can round twice and land on the wrong cent.  The helpers here keep sums
exact and do the final division as integer arithmetic with an explicit
half-away-from-zero rule, so every mean is the exact mean rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(20,0)"
WIDE_INT = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def net_price(price: Column | str, discount_pct: Column | str) -> Column:
    """Paid price ``price * (1 - discount / 100)``, exact (decimal(38,11)).

    Null when either input is null.  Valid discounts are below 1e8 in
    absolute value, which the intermediate type holds.
    """
    factor = (F.lit(100) - _c(discount_pct)).cast("decimal(16,6)")
    return (_c(price) * factor) / F.lit(100)


def price_cents(price: Column | str) -> Column:
    """A decimal(18,2) amount as a whole number of cents."""
    return (_c(price) * F.lit(100)).cast(CENTS)


def net_units(price: Column | str, discount_pct: Column | str) -> Column:
    """Net price times 10^10 as an exact integer (decimal(38,0))."""
    factor = ((F.lit(100) - _c(discount_pct)) * F.lit(1000000)).cast("decimal(17,0)")
    return (price_cents(price) * factor).cast(WIDE_INT)


NET_UNIT_SCALE = 10


def round_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to an integer.

    ``numerator`` is an integral decimal of any sign and ``denominator`` a
    positive integer.  Works on remainders, so it is exact for any size.
    """
    a = F.abs(numerator).cast(WIDE_INT)
    den = denominator.cast(WIDE_INT)
    rem = a % den
    quotient = ((a - rem) / den).cast(WIDE_INT)
    rounded = quotient + F.when(rem * 2 >= den, F.lit(1)).otherwise(F.lit(0))
    return F.when(numerator < 0, -rounded).otherwise(rounded).cast(WIDE_INT)


def cents_to_amount(cents: Column, type_: str = "decimal(18,2)") -> Column:
    """Whole cents back to a two-place decimal."""
    return (cents.cast(WIDE_INT) / F.lit(100)).cast(type_)


def mean_2dp(col: Column | str) -> Column:
    """Aggregate: exact mean of a two-place decimal, rounded to 2 places.

    Nulls are skipped; the result is null when every value is null.
    """
    c = _c(col)
    total = F.sum(price_cents(c))
    n = F.count(c)
    return F.when(n > 0, cents_to_amount(round_div(total, n)))


def mean_net_2dp(price: Column | str, discount_pct: Column | str) -> Column:
    """Aggregate: exact mean of the net price, rounded to 2 places."""
    units = net_units(price, discount_pct)
    total = F.sum(units)
    n = F.count(units)
    scale = F.lit(10 ** (NET_UNIT_SCALE - 2)).cast(WIDE_INT)
    return F.when(n > 0, cents_to_amount(round_div(total, n * scale)))


def sum_2dp(col: Column | str, type_: str = "decimal(38,2)") -> Column:
    """Aggregate: exact sum rounded half away from zero to 2 places."""
    return F.round(F.sum(_c(col)), 2).cast(type_)


def round_2dp(col: Column | str, type_: str = "decimal(10,2)") -> Column:
    """Round half away from zero to 2 places and store in ``type_``."""
    return F.round(_c(col), 2).cast(type_)


def percent_to_fraction(discount_pct: Column | str) -> Column:
    """A percent discount as a two-place fraction (10 -> 0.10)."""
    return F.round(_c(discount_pct) / F.lit(100), 2).cast("decimal(10,2)")


def list_from_paid(paid: Column | str, fraction: Column | str) -> Column:
    """Undo a fractional discount: ``paid / (1 - d)`` when ``d < 1``, else null."""
    d = _c(fraction)
    return F.when(d < 1, _c(paid) / (F.lit(1) - d))


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; null when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double; null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
