"""Shared report measures: exact percentages, means and status counts.

Reports round half away from zero to two places on exact decimals, so a
percentage is computed in decimal arithmetic and only the rounded result is
turned into a double. Division goes through ``try_divide``, which gives null
for a zero denominator instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col

APPROVED = "Approved"
DENIED = "Denied"
PENDING = "Pending"
REVERSED = "Reversed"

# Counts and money both fit decimal(20,2); keeping operands this narrow lets
# Spark keep 14 fraction digits in the quotient, so the final rounding to two
# places sees the exact value for denominators up to about 10**12.
_OPERAND = "decimal(20,2)"


def rounded_ratio(n: Column, d: Column, places: int = 2, scale: int = 1) -> Column:
    """round(scale * n / d, places) in exact decimal arithmetic, as a double; null when d is 0."""
    num = n.cast(_OPERAND) * F.lit(scale).cast("decimal(3,0)")
    return F.round(F.try_divide(num, d.cast(_OPERAND)), places).cast("double")


def pct(n: str | Column, d: str | Column, places: int = 2) -> Column:
    """100 * n / d rounded half away from zero; null when d is 0."""
    return rounded_ratio(col(n), col(d), places, 100)


def exact_mean(x: str | Column, places: int = 2) -> Column:
    """sum / count of the non-null values, exact, rounded half away from zero."""
    x = col(x)
    return F.round(F.try_divide(F.sum(x).cast(_OPERAND), F.count(x).cast("decimal(20,0)")), places).cast("double")


def status_is(status: str) -> Column:
    return F.col("claim_status") == F.lit(status)


def when_status(status: str, x: str | Column) -> Column:
    return F.when(status_is(status), col(x))


def count_status(status: str) -> Column:
    return F.count_if(status_is(status))


def share_pct(count: str | Column, total: str | Column) -> Column:
    """Unrounded 100 * count / total as a double, as charts work out their shares."""
    return F.try_divide(col(count).cast("double") * F.lit(100.0), col(total).cast("double"))
