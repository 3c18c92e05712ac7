"""Additive totals (partial aggregates) used to build the reports.

Counts, sums, minimums and maximums can be merged across sets of employees, unlike averages and percentages.
This lets a refresh scan silver once for all five reports, and a stream merge each micro-batch into the stored totals
instead of rescanning the full table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.functions.numbers import to_decimal, to_money, or_zero, percentage

# All grouping keys used by the reports. Their cardinality depends on the distinct labels, not on the row count.
REPORT_KEYS = (
    "department",
    "location",
    "status",
    "is_active",
    "salary_band",
    "tenure_category",
)

_COUNTS = (
    "employee_count",
    "active_count",
    "inactive_count",
    "salary_count",
    "tenure_count",
)


def to_row_totals(silver_df: DataFrame) -> DataFrame:
    """Add single-employee totals to each silver row. A null ``is_active`` counts as neither active nor inactive."""
    return silver_df.withColumns(_row_total_columns())


def merge_totals(
    totals: DataFrame, keys: Sequence[Column | str] = REPORT_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``totals`` to one row per combination of ``keys``, including any ``extra_aggs``."""
    return totals.groupBy(*keys).agg(*_merge_aggregates(), *extra_aggs)


# Cached because building an expression takes many JVM calls, and a stream needs these in every micro-batch.
@cache
def _row_total_columns() -> dict[str, Column]:
    is_active = F.col("is_active")
    salary = F.col("salary").cast("double")
    return {
        "employee_count": F.lit(1),
        "active_count": is_active.eqNullSafe(True).cast("int"),
        "inactive_count": is_active.eqNullSafe(False).cast("int"),
        "salary_count": salary.isNotNull().cast("int"),
        "tenure_count": F.isnotnull("tenure_years").cast("int"),
        "salary_sum": salary,
        "salary_min": salary,
        "salary_max": salary,
        "tenure_sum": F.col("tenure_years"),
    }


@cache
def _merge_aggregates() -> tuple[Column, ...]:
    return (
        *[or_zero(F.sum(name)).alias(name) for name in _COUNTS],
        F.sum("salary_sum").alias("salary_sum"),
        F.min("salary_min").alias("salary_min"),
        F.max("salary_max").alias("salary_max"),
        F.sum("tenure_sum").cast("decimal(20,2)").alias("tenure_sum"),
    )


@cache
def active_share() -> Column:
    """Return the percentage of employees who are active, or null if there are no employees."""
    return percentage(F.col("active_count"), F.col("employee_count")).alias(
        "retention_rate_pct"
    )


@cache
def mean_salary() -> Column:
    """Return the average salary: 0 if there are no employees, null if any salary is not finite."""
    return to_money(or_zero(F.try_divide("salary_sum", "salary_count"))).alias(
        "avg_salary_zar"
    )


@cache
def mean_tenure() -> Column:
    """Return average tenure, or 0 with no employees. Rounds to scale 6 first, like SQL ``avg`` on a scale-2 decimal."""
    return to_decimal(
        or_zero(F.round(F.try_divide("tenure_sum", "tenure_count"), 6)), 10
    ).alias("avg_tenure_years")
