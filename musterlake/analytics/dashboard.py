"""Precomputed dashboard aggregates and trends over the silver table.

Each job pre-aggregates silver to one row per dimension value or day before expanding to subtotals or months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK
from musterlake.functions.dates import month_number, date_to_month_number, month_start
from musterlake.functions.employee import status_is, tenure_category
from musterlake.functions.numbers import explode_range, or_zero, percentage
from musterlake.operators.expectations import drop_violations
from musterlake.operators.shaping import grand_total, build_month_spine, union_all
from musterlake.plans.silver import (
    clean_employees,
    build_employee_rules,
    read_silver,
    tenure_columns,
    filter_finite_pay,
)
from musterlake.plans.totals import (
    active_share,
    mean_salary,
    mean_tenure,
    merge_totals,
    to_row_totals,
)
from musterlake.policy import SALARY_BANDS, TENURE_CATEGORIES
from musterlake.session import materialize
from musterlake.sources.inputs import read_input

TREND_START = date(2020, 1, 1)
CUBE_DIMENSIONS = ("department", "location", "status")

_TENURE_COUNT_COLUMNS = dict(
    zip(
        ("entry_count", "mid_count", "senior_count"),
        TENURE_CATEGORIES.labels,
        strict=True,
    )
)


def build_dashboard_cube(silver_df: DataFrame) -> DataFrame:
    """Build a cube of unrounded metrics by department, location and status. Null dimensions mark subtotals."""
    totals_df = materialize(
        merge_totals(to_row_totals(filter_finite_pay(silver_df)), CUBE_DIMENSIONS),
        "cube_cells",
    )
    headcount = F.sum("employee_count")
    cube_df = totals_df.cube(*CUBE_DIMENSIONS).agg(
        headcount.alias("headcount"),
        F.sum("active_count").alias("active_count"),
        (F.sum("salary_sum") / headcount).alias("avg_salary_zar"),
        (F.sum("tenure_sum").cast("double") / headcount).alias("avg_tenure_years"),
    )
    return cube_df.select(
        *CUBE_DIMENSIONS,
        F.col("headcount").alias("employee_count"),
        "active_count",
        (F.col("headcount") * 100 / grand_total(totals_df, "employee_count")).alias(
            "percentage_of_workforce"
        ),
        "avg_salary_zar",
        "avg_tenure_years",
    )


def count_by_salary_band_and_tenure(silver_df: DataFrame) -> DataFrame:
    """Return each department's headcount by salary band and tenure category, including empty bands."""
    counts_df = silver_df.groupBy(
        "department", F.col("salary_band").alias("own_band"), "tenure_category"
    ).count()
    in_band = F.col("own_band") == F.col("salary_band")
    return (
        counts_df.withColumn("salary_band", F.explode(F.lit(list(SALARY_BANDS.labels))))
        .groupBy("department", "salary_band")
        .agg(
            *[
                _sum_where(
                    in_band & (F.col("tenure_category") == label), "count"
                ).alias(name)
                for name, label in _TENURE_COUNT_COLUMNS.items()
            ],
            percentage(_sum_where(in_band, "count"), F.sum("count")).alias(
                "percentage_of_department"
            ),
        )
    )


def build_month_end_summaries(silver_df: DataFrame, months: range) -> DataFrame:
    """Backfill the summary as of each month end from current records, in a single scan.

    A department or location is counted from its earliest hire date.
    """
    facts_df = (
        filter_finite_pay(silver_df)
        .withColumn("hired_on", F.col("hire_date"))
        .groupingSets(
            [["hire_date"], ["department"], ["location"]],
            "hire_date",
            "department",
            "location",
        )
        .agg(
            F.min("hired_on").alias("since"),
            F.count("*").alias("hires"),
            F.count_if("is_active").alias("active_hires"),
            F.sum("salary").alias("pay"),
        )
        .withColumn(
            "month",
            explode_range(
                F.greatest(month_number("since"), F.lit(months[0])), months[-1]
            ),
        )
    )
    is_daily_row = F.isnotnull("hire_date")
    category = tenure_category(F.datediff("as_of_date", "hire_date"))
    return (
        union_all([facts_df, build_month_spine(silver_df.sparkSession, months)])
        .withColumn("as_of_date", F.last_day(month_start("month")))
        .groupBy("as_of_date")
        .agg(
            _sum_where(is_daily_row, "hires").alias("total_employees"),
            _sum_where(is_daily_row, "active_hires").alias("active_employees"),
            *[
                _sum_where(is_daily_row & (category == label), "hires").alias(name)
                for name, label in _TENURE_COUNT_COLUMNS.items()
            ],
            or_zero(
                F.try_divide(
                    _sum_where(is_daily_row, "pay"), _sum_where(is_daily_row, "hires")
                )
            ).alias("avg_salary_zar"),
            F.count("department").alias("total_departments"),
            F.count("location").alias("total_locations"),
        )
    )


def count_monthly_hires(silver_df: DataFrame, months: range) -> DataFrame:
    """Return zero-filled ``hires`` per ``department`` and ``month``, with the department's ``first_hired`` date."""
    hire_month = month_number("hire_date")
    is_in_range = F.col("month").isNotNull()
    return (
        silver_df.groupBy(
            "department",
            F.when(hire_month.between(months[0], months[-1]), hire_month).alias(
                "month"
            ),
        )
        .agg(F.count("*").alias("hires"), F.min("hire_date").alias("first_hired"))
        .groupBy("department")
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(is_in_range, F.struct("month", "hires")))
            ).alias("by_month"),
            F.min("first_hired").alias("first_hired"),
        )
        .withColumn("month", explode_range(months[0], months[-1]))
        .select(
            "department",
            "first_hired",
            "month",
            or_zero(F.try_element_at("by_month", "month")).alias("hires"),
        )
    )


def compute_hiring_trend(silver_df: DataFrame, months: range) -> DataFrame:
    """Compute monthly hires per department, with a rolling 12-month total and year-over-year growth."""
    department_window = Window.partitionBy("department").orderBy("month")
    hires = F.col("hires")
    hires_year_ago = F.col("hires_year_ago")
    return (
        count_monthly_hires(silver_df, range(months.start - 12, months.stop))
        .withColumn(
            "hires_12m", F.sum(hires).over(department_window.rowsBetween(-11, 0))
        )
        .withColumn("hires_year_ago", F.lag(hires, 12).over(department_window))
        .where(F.col("month") >= months.start)
        .select(
            "department",
            month_start("month").alias("month_start"),
            hires,
            "hires_12m",
            hires_year_ago,
            F.try_divide((hires - hires_year_ago) * 100, hires_year_ago).alias(
                "growth_pct"
            ),
        )
    )


def summarize_departments_by_export(exports_df: DataFrame) -> DataFrame:
    """Recompute the department report's main metrics as of each export date, in a single scan."""
    as_of = F.col("export_date")
    silver_df = drop_violations(
        clean_employees(exports_df), build_employee_rules(as_of)
    )
    silver_df = silver_df.withColumns(
        tenure_columns(as_of) | {"is_active": status_is("active")}
    )
    return merge_totals(to_row_totals(silver_df), ["export_date", "department"]).select(
        "export_date",
        "department",
        "employee_count",
        "active_count",
        active_share(),
        mean_salary(),
        mean_tenure(),
    )


def _sum_where(condition: Column, value_col: str) -> Column:
    return or_zero(F.sum(F.when(condition, F.col(value_col))))


def _get_trend_months() -> range:
    return range(
        date_to_month_number(TREND_START), date_to_month_number(REPORTING_CLOCK.as_of)
    )


def workforce_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for every combination of the dashboard's three filters, from the current export."""
    return build_dashboard_cube(read_silver(spark, data_dir))


def band_tenure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate salary band and tenure for each department in the current export."""
    return count_by_salary_band_and_tenure(read_silver(spark, data_dir))


def summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the summary and tenure distribution for each month end since 2020, from the current export."""
    return build_month_end_summaries(read_silver(spark, data_dir), _get_trend_months())


def hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hires per department for each complete month since 2020, from the current export."""
    return compute_hiring_trend(read_silver(spark, data_dir), _get_trend_months())


def department_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the department report's history from past exports, since each refresh overwrites the report."""
    return summarize_departments_by_export(
        read_input(spark, data_dir, "employee_exports")
    )
