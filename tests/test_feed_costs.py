"""Test the memory, shuffle and write costs of the change feed jobs."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from musterlake.analytics.rosters import compute_accrued_payroll
from tests.helpers import (
    make_change_event,
    create_feed_df,
    get_executed_plan,
    utc_datetime,
)


def test_payroll_counts_returning_employee_once_without_distinct_aggregation(spark):
    assignments = [
        ((1, 1), "Billing"),
        ((1, 10), "Sales"),
        ((1, 20), "Billing"),
        ((2, 5), "Billing"),
        ((3, 1), "Sales"),
    ]
    events = [
        make_change_event(i, "A", utc_datetime(2026, *month_day), department=department)
        for i, (month_day, department) in enumerate(assignments)
    ]
    payroll_df = compute_accrued_payroll(
        create_feed_df(
            spark, [*events, make_change_event(9, "B", utc_datetime(2026, 2, 28))]
        ),
        F.lit(date(2026, 3, 3)),
    )
    assert not re.search(
        r"keys?=\[[^\]]*department[^\]]*employee_id", get_executed_plan(payroll_df)
    )
    assert sorted(
        payroll_df.select(
            F.month("month_start"), "department", "employees", "employee_days"
        ).collect()
    ) == [
        (1, "Billing", 1, 21),
        (1, "Sales", 1, 10),
        (2, "Billing", 2, 29),
        (3, "Billing", 1, 2),
        (3, "Sales", 1, 2),
    ]
