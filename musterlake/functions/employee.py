"""Column expressions for cleaned and derived employee attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterlake.functions.numbers import from_hundredths, or_zero
from musterlake.functions.scales import bucket_label
from musterlake.functions.text import normalize_text
from musterlake.policy import (
    DAYS_PER_YEAR,
    DEFAULT_LABELS,
    NOT_SPECIFIED,
    SALARY_BANDS,
    TENURE_CATEGORIES,
    UNKNOWN,
    Scale,
)


def has_id() -> Column:
    """Check that the employee ID is neither null nor empty. Whitespace-only IDs are accepted."""
    employee_id = F.col("employee_id")
    return employee_id.isNotNull() & (employee_id != "")


def has_department() -> Column:
    """Check that the department is not null, blank or the ``UNKNOWN`` placeholder after normalization."""
    return F.isnotnull("department") & ~normalize_text("department").isin(
        "", UNKNOWN.lower()
    )


def label_or_default(col_name: str) -> Column:
    """Replace nulls in ``col_name`` with its default label. Empty strings are preserved."""
    return F.coalesce(col_name, F.lit(DEFAULT_LABELS[col_name])).alias(col_name)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space. Return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def stored_salary(salary: Column | str) -> Column:
    """Cast salary to the 32-bit float stored in silver, replacing null with 0."""
    return or_zero(salary).cast("float")


def salary_band(salary: Column, bands: Scale = SALARY_BANDS) -> Column:
    """Return the salary band. Pass the raw salary: 399,999.99 is in the lowest band but is stored as 400,000."""
    return F.when(salary != 0, bucket_label(bands, salary)).otherwise(NOT_SPECIFIED)


def tenure_years(days: Column) -> Column:
    """Return years of service to two decimal places, or 0.00 for a missing or future hire date.

    No integer day count falls halfway between two hundredths of a year, so rounding with doubles is exact.
    """
    return from_hundredths(
        F.floor(F.greatest(days, F.lit(0)) * (100 / DAYS_PER_YEAR) + 0.5), 10
    )


def tenure_category(days: Column, categories: Scale = TENURE_CATEGORIES) -> Column:
    """Bucket tenure by days: 729 days rounds to 2.00 years but is still in the first category."""
    return bucket_label(categories, days)


def status_is(expected: str) -> Column:
    """Check that the lowercased status equals ``expected``. Spaces are not trimmed, and null returns false."""
    return F.lower("status").eqNullSafe(expected)
