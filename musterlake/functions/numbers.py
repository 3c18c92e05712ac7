"""Fixed-point numeric helpers that round half up and do not raise in ANSI mode."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def from_hundredths(hundredths: Column, precision: int) -> Column:
    """Convert an integer number of hundredths to a decimal with scale 2."""
    return (hundredths.cast(f"decimal({precision},0)") * F.lit(Decimal("0.01"))).cast(
        f"decimal({precision},2)"
    )


def to_decimal(value: Column, precision: int) -> Column:
    """Cast ``value`` to a decimal with scale 2. Return null if it is not finite or overflows."""
    return value.try_cast(f"decimal({precision},2)")


def to_money(amount: Column) -> Column:
    return to_decimal(amount.cast("double"), 15)


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` rounded exactly to two decimal places, or null if ``total`` is 0."""
    return from_hundredths(
        int_divide(count * 20_000 + total, F.when(total != 0, total * 2)), 5
    )


def is_positive_finite(value: Column) -> Column:
    """Check that ``value`` is positive and finite. NaN fails because Spark orders it above infinity."""
    return (value > 0) & (value < float("inf"))


def explode_range(start: Column | int, end: Column | int) -> Column:
    """Generate one row per integer from ``start`` to ``end`` inclusive, or no rows if ``start > end``."""
    start, end = F.lit(start), F.lit(end)
    return F.explode(F.when(start <= end, F.sequence(start, end)))
