"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterlake.functions.numbers import int_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        int_divide(micros - F.pmod(micros, MICROS_PER_DAY), MICROS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column) -> Column:
    return F.timestamp_micros(F.unix_date(date_col).cast("long") * MICROS_PER_DAY)


def utc_period(timestamp: Column | str, unit: str) -> Column:
    """Truncate ``timestamp`` to the first day of its UTC ``week`` (Monday), ``month`` or ``quarter``."""
    return F.trunc(utc_date(timestamp), unit)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, to simplify month ranges and differences."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def utc_month(timestamp: Column | str) -> Column:
    return month_number(utc_date(timestamp))


def date_to_month_number(value: date) -> int:
    return (value.year - 1970) * 12 + value.month - 1


def month_start(epoch_month: Column | str) -> Column:
    return F.add_months(F.date_from_unix_date(F.lit(0)), epoch_month)
