"""Exact rate and mean expressions.

Rates are reported as percentages with two decimals, rounded half away from
zero. Doubles cannot do that reliably (``23 / 160 * 100`` is 14.374999... in
binary), so every rate is computed in whole hundredths with integer
arithmetic and only then scaled into a ``decimal(5,2)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewscope import NEGATIVE_MAX

RATE_TYPE = "decimal(5,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(num: Column, den: Column) -> Column:
    """Integer floor division of two non-negative longs, exact for any size.

    ``num - pmod(num, den)`` is an exact multiple of ``den``; the quotient is
    small, so the double division that follows is exact after rounding.
    """
    return F.round((num - F.pmod(num, den)) / den).cast("long")


def round_mean(total, count, scale: int = 2, result_type: str = "decimal(12,2)") -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` and ``count`` are integer columns; the result is NULL when
    ``count`` is zero or NULL. A negative mean is rounded on its absolute value
    and the sign restored, so -0.335 becomes -0.34.
    """
    total = _col(total).cast("long")
    count = _col(count).cast("long")
    factor = 10 ** scale
    units = _floor_div(F.abs(total) * (2 * factor) + count, count * 2)
    signed = F.when(total < 0, -units).otherwise(units)
    value = signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(count > 0, value.cast(result_type))


def pct(k, n) -> Column:
    """``100 * k / n`` as ``decimal(5,2)``, rounded half away from zero.

    NULL when ``n`` is zero or NULL; ``k`` is expected within ``0..n``.
    """
    k = _col(k).cast("long")
    n = _col(n).cast("long")
    hundredths = _floor_div(k * 20000 + n, n * 2)
    value = hundredths.cast("decimal(7,0)") * F.lit(Decimal("0.01"))
    return F.when(n > 0, value.cast(RATE_TYPE))


def ratio(numerator, denominator, result_type: str = "decimal(12,2)") -> Column:
    """Exact ``numerator / denominator`` of two decimals, rounded half away from zero to two places.

    NULL when the denominator is zero. Decimal division in Spark keeps enough
    digits for two-decimal inputs, and ``round`` is half-up on magnitudes.
    """
    num = _col(numerator).cast("decimal(12,2)")
    den = _col(denominator).cast("decimal(12,2)")
    return F.when(den != 0, F.round(num / den, 2).cast(result_type))


def is_negative(score="review_score", negative_max: int = NEGATIVE_MAX) -> Column:
    """True for a negative review; a NULL score counts as not negative."""
    return F.coalesce(_col(score) <= F.lit(negative_max), F.lit(False))


def expectation_gap(delivered="order_delivered_customer_date",
                    promised="order_estimated_delivery_date") -> Column:
    """Calendar days from the promised date to the delivery date; times of day are ignored."""
    return F.datediff(_col(delivered).cast("date"), _col(promised).cast("date"))


def delivery_duration(delivered="order_delivered_customer_date",
                      purchased="order_purchase_timestamp") -> Column:
    """Calendar days from the purchase date to the delivery date (may be negative)."""
    return F.datediff(_col(delivered).cast("date"), _col(purchased).cast("date"))


def purchase_month(ts="order_purchase_timestamp") -> Column:
    """First day of the month of a zoneless timestamp, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")
