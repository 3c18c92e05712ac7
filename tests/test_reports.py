from __future__ import annotations

import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from musterlake.plans.gold import DEPARTMENTS, SALARIES, STATUSES, SUMMARY, TENURES
from musterlake.plans.silver import build_silver
from musterlake.policy import SALARY_BANDS, TENURE_CATEGORIES
from musterlake.session import run_concurrently
from tests.helpers import CLOCK, days_ago, employee, create_df

GROUPED_REPORTS = (DEPARTMENTS, SALARIES, TENURES, STATUSES)


def collect_report(spark, report, rows):
    return report.of(build_silver(create_df(spark, rows), CLOCK), CLOCK).collect()


def test_summary_of_empty_silver_has_zeros_and_null_rate(spark):
    (summary,) = collect_report(spark, SUMMARY, [employee(salary=None)])
    assert tuple(summary)[:-1] == (0, 0, 0, None, 0, 0, 0, 0)


def test_rates_round_half_up(spark):
    (summary,) = collect_report(
        spark, SUMMARY, [employee()] + [employee(status="On Leave")] * 31
    )
    assert summary.retention_rate_pct == Decimal("3.13")


def test_percentages_are_rounded_independently_and_salary_bands_are_ordered(spark):
    report_rows = collect_report(
        spark,
        SALARIES,
        [employee(salary=pay) for pay in (1_400_000.0, 300_000.0, 500_000.0)],
    )
    assert [row.salary_band for row in report_rows] == [
        SALARY_BANDS.labels[index] for index in (0, 1, 4)
    ]
    assert [row.percentage_of_workforce for row in report_rows] == [
        Decimal("33.33")
    ] * 3


def test_tenure_categories_are_ordered(spark):
    report_rows = collect_report(
        spark,
        TENURES,
        [employee(hire_date=days_ago(days)) for days in (3000, 3000, 1, 1000)],
    )
    assert tuple(row.tenure_category for row in report_rows) == TENURE_CATEGORIES.labels


def test_departments_are_sorted_by_headcount_descending_then_name(spark):
    report_rows = collect_report(
        spark,
        DEPARTMENTS,
        [employee(department=name) for name in ("B", None, "A", "Unknown")],
    )
    assert [(row.department, row.employee_count) for row in report_rows] == [
        ("Unknown", 2),
        ("A", 1),
        ("B", 1),
    ]


def test_status_grouping_is_case_sensitive_but_active_flag_is_not(spark):
    report_rows = collect_report(
        spark, STATUSES, [employee(), employee(), employee(status="ACTIVE")]
    )
    assert [(row.status, row.is_active) for row in report_rows] == [
        ("Active", True),
        ("ACTIVE", True),
    ]


def test_non_finite_amounts_become_null(spark):
    (row,) = collect_report(
        spark, DEPARTMENTS, [employee(salary=math.nan), employee(salary=1_234_567.89)]
    )
    assert (row.avg_salary_zar, row.min_salary_zar, row.max_salary_zar) == (
        None,
        Decimal("1234567.88"),
        None,
    )


def test_reports_handle_nulls_in_caller_supplied_table(spark):
    silver_df = build_silver(create_df(spark, [employee()]), CLOCK)
    null_columns = {
        name: F.lit(None)
        for name in (
            "is_active",
            "tenure_category",
            "salary",
            "tenure_years",
            "location",
        )
    }
    custom_df = silver_df.withColumn("tenure_category", F.lit("Unknown")).unionByName(
        silver_df.withColumns(null_columns)
    )

    (summary,), (department,) = (
        SUMMARY.of(custom_df, CLOCK).collect(),
        DEPARTMENTS.of(custom_df, CLOCK).collect(),
    )
    assert (summary.inactive_employees, department.inactive_count) == (1, 0)
    assert (
        summary.avg_salary_zar,
        summary.avg_tenure_years,
        summary.total_locations,
    ) == (500_000, Decimal("2.74"), 1)
    assert [row.tenure_category for row in TENURES.of(custom_df, CLOCK).collect()] == [
        "Unknown",
        "Unknown",
    ]


EMPLOYEE_STRATEGY = st.builds(
    employee,
    department=st.sampled_from([None, "", "A", "a"]),
    status=st.sampled_from([None, "Active", "ACTIVE", "On Leave"]),
    salary=st.none() | st.floats(),
    hire_date=st.none() | st.dates(),
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(EMPLOYEE_STRATEGY, min_size=10, max_size=40))
def test_headcount_is_consistent_across_reports(spark, rows):
    silver_df = build_silver(create_df(spark, rows), CLOCK)
    (summary,), *grouped_results = run_concurrently(
        spark,
        [report.of(silver_df, CLOCK).collect for report in (SUMMARY, *GROUPED_REPORTS)],
    )
    assert (
        summary.active_employees + summary.inactive_employees == summary.total_employees
    )
    for report_rows in grouped_results:
        assert sum(row.employee_count for row in report_rows) == summary.total_employees
    for report_rows in filter(None, grouped_results[1:]):
        assert abs(
            sum(row.percentage_of_workforce for row in report_rows) - 100
        ) <= Decimal("0.005") * len(report_rows)
