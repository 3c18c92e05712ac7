"""String normalization and strict parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, TimestampType

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text`` and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def looks_like_email(text: Column) -> Column:
    """Check that ``text`` contains an ``@`` with a dot somewhere after it."""
    return F.position(F.lit("."), text, F.instr(text, "@")) > 0


def parse_strict_number(text: Column) -> Column:
    """Parse a plain, optionally signed decimal number. Return null for anything else, such as ``1e5`` or ``NaN``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_strict_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format. Return null for anything else."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in input order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Convert values to strings that match exactly when the values do, so columns of any type can be unpivoted.

    Adding zero normalizes -0.0 to 0.0. Timestamps use epoch microseconds because local time is ambiguous when DST ends.
    """
    if isinstance(data_type, (DoubleType, FloatType)):
        value = value + 0.0
    elif isinstance(data_type, TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")
