"""Exact decimal arithmetic for report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type of every two-decimal report value.
REPORT_DECIMAL = "decimal(18,2)"

# Type holding exact sums of six-place measures.
_EXACT = "decimal(38,6)"


def _report_value(c: Column) -> Column:
    """``c`` as a report value; beyond the type's range, its largest or smallest value."""
    largest = F.lit("9999999999999999.99").cast(REPORT_DECIMAL)
    bound = F.when(c < 0, -largest).otherwise(largest).cast(REPORT_DECIMAL)
    return F.when(c.isNotNull(), F.coalesce(c.try_cast(REPORT_DECIMAL), bound))


def half_up_mean(total: Column, count: Column) -> Column:
    """Mean ``total / count`` rounded half-up (away from zero) to two places.

    ``total`` is an exact decimal sum and ``count`` a positive integer count;
    the result is null when ``count`` is zero or null. Spark's decimal average
    rounds its quotient to a fixed scale before the final rounding, which can
    move a value sitting within that scale of a half cent. The candidate is
    therefore corrected by comparing the exact sum with the half-cent bounds
    around it, both computed without rounding. Sums that fit in a long, nearly
    all of them, need only whole-number arithmetic, which is much faster.
    """
    millionths = (F.abs(total).cast("decimal(18,6)") * 1_000_000).cast("bigint")
    cent = count.cast("bigint") * 10_000
    cents = F.call_function("div", 2 * millionths + cent, 2 * cent).cast("decimal(16,0)")
    short = (cents * F.lit(0.01).cast("decimal(2,2)") * F.when(total < 0, -1).otherwise(1)).cast(REPORT_DECIMAL)
    fits = (F.abs(total) < 100_000_000_000) & (count > 0) & (count < 100_000_000_000)
    return F.when(fits, short).otherwise(_half_up_mean_of_any(total, count))


def _half_up_mean_of_any(total: Column, count: Column) -> Column:
    """``half_up_mean`` in decimals of full length."""
    n = count.cast("decimal(20,0)")
    a = F.abs(total).cast(_EXACT)
    candidate = F.round(a / n, 2)
    # Bounds and sum are compared in one explicit type: Spark would otherwise
    # cast the six-place sum down to the bounds' three places.
    lower = ((candidate - F.lit(0.005).cast("decimal(4,3)")) * n).cast(_EXACT)
    upper = ((candidate + F.lit(0.005).cast("decimal(4,3)")) * n).cast(_EXACT)
    exact = (
        F.when(a < lower, candidate - F.lit(0.01).cast("decimal(3,2)"))
        .when(a >= upper, candidate + F.lit(0.01).cast("decimal(3,2)"))
        .otherwise(candidate)
    )
    signed = F.when(total < 0, -exact).otherwise(exact)
    return F.when(count > 0, _report_value(signed))


def to_cents(c: Column) -> Column:
    """An exact value rounded half-up to two places, as ``decimal(18,2)``; its largest value on overflow."""
    return _report_value(F.round(c, 2))
