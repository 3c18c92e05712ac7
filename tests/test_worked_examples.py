"""Test jobs on a small synthetic company dataset, with expected results calculated by hand rather than by SQL."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from musterlake.analytics import careers, dashboard, headcount, pay, rosters
from musterlake.policy import SALARY_BANDS
from musterlake.quality import drift, identity, mending, profile, reconcile, rules
from musterlake.streaming import monitors
from tests.awkward import write_tables
from tests.helpers import make_change_event, employee, arrow_to_rows, utc_datetime

LOW, MIDDLE, SENIOR, EXECUTIVE, TOP = SALARY_BANDS.labels
SPRING = date(2025, 4, 30)
SUMMER = date(2025, 7, 31)
JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2026, month, 1) for month in range(1, 6))

# Employee defaults: active clerk in Billing at Northtown, salary 500,000, hire date 2023-08-07.
EMPLOYEES = [
    employee("A", salary=300_000.0, hire_date=date(2020, 3, 15)),
    employee("B", salary=400_000.0, hire_date=date(2025, 3, 10), email=None),
    employee("C"),
    employee("C"),
    employee(
        "D",
        salary=600_000.0,
        hire_date=date(2026, 3, 31),
        department=" billing",
        status="On Leave",
    ),
    employee("E", salary=3_000_000.0, hire_date=date(2026, 3, 1)),
    employee("E", salary=None, first_name=None),
    employee("F", salary=0.0, department=None, last_name=" "),
    employee("G", hire_date=date(2026, 5, 4)),
]
EXPORTS = [
    *[
        employee(employee_id, export_date=SPRING, hire_date=date(2024, 4, 30))
        for employee_id in "ABC"
    ],
    employee("D", export_date=SPRING, department="Sales", hire_date=date(2025, 5, 1)),
    employee("A", export_date=SUMMER, salary=0.0),
    employee(
        "D",
        export_date=SUMMER,
        department="Stores",
        hire_date=date(2025, 5, 1),
        status="On Leave",
    ),
]
CHANGE_FEED = [
    make_change_event(1, "A", utc_datetime(2025, 4, 10), "insert"),
    make_change_event(
        2,
        "B",
        utc_datetime(2025, 4, 10),
        "insert",
        ingestion_timestamp=utc_datetime(2025, 4, 10, 0, 0, 30),
    ),
    make_change_event(3, "A", utc_datetime(2026, 1, 10), status="On Leave"),
    *[
        make_change_event(
            4,
            "A",
            utc_datetime(2026, 2, 20),
            department="Sales",
            salary=750_000.0,
            job_title="Lead",
        )
    ]
    * 2,
    make_change_event(
        5,
        "B",
        utc_datetime(2026, 3, 30),
        "delete",
        ingestion_timestamp=utc_datetime(2026, 4, 2),
    ),
    make_change_event(6, "C", utc_datetime(2026, 3, 5), "insert"),
    make_change_event(
        7,
        "H",
        utc_datetime(2026, 4, 28),
        "insert",
        status="on leave",
        salary=None,
        ingestion_timestamp=utc_datetime(2026, 5, 1),
    ),
]
JSON_TEXT = '{"salary":1,"tags":{"a":1,"a":2}}\r\n{"salary":"1"}\n\n{"salary":2} cut\n{"salary":3}'
UPLOADS = [
    {
        "file_name": "first",
        "landed_at": utc_datetime(2026, 1, 1),
        "file_text": JSON_TEXT,
    },
    {
        "file_name": "again",
        "landed_at": utc_datetime(2026, 1, 2),
        "file_text": JSON_TEXT,
    },
    {
        "file_name": "other",
        "landed_at": utc_datetime(2026, 1, 3),
        "file_text": '{"Salary":null}',
    },
]

# Maps each job to its expected row count and expected rows (all of them or a representative subset).
EXPECTED = {
    profile.bronze_column_profile: (
        11,
        [
            ("employee_id", 0, 7, 2, 0, 1),
            ("last_name", 0, 2, 8, 1, 5),
            ("department", 1, 2, 7, 0, 8),
            ("salary", 1, 6, 3, None, None),
        ],
    ),
    profile.label_variants: (1, [("department", " billing", 1, "Billing", 7)]),
    identity.duplicate_employee_ids: (
        2,
        [("C", 2, 1, ""), ("E", 2, 2, "first_name,salary,hire_date")],
    ),
    identity.resent_uploads: (
        1,
        [
            (
                "json",
                "again",
                utc_datetime(2026, 1, 2),
                "first",
                utc_datetime(2026, 1, 1),
                4,
            )
        ],
    ),
    reconcile.layer_reconciliation: (
        3,
        [
            ("Billing", 7, 1, 0, 1, 5, 2, 5),
            (" billing", 1, 0, 0, 0, 1, 0, 1),
            ("Unknown", 1, 0, 1, 0, 0, 0, 0),
        ],
    ),
    reconcile.feed_export_reconciliation: (
        7,
        [
            ("A", "differs", 1, 4),
            ("B", "only_export", 1, 5),
            ("E", "only_export", 2, None),
            ("H", "only_feed", 0, 7),
        ],
    ),
    mending.mended_department_report: (
        1,
        [
            (
                "Billing",
                5,
                4,
                1,
                80,
                960_000,
                300_000,
                3_000_000,
                Decimal("2.06"),
                utc_datetime(2026, 5, 3),
            )
        ],
    ),
    rules.export_rule_trend: (
        16,
        [
            (SPRING, "valid_hire_date", "drop", 3, 1, 25, None),
            (SUMMER, "valid_hire_date", "drop", 2, 0, 0, 25),
            (SUMMER, "valid_salary", "drop", 1, 1, 50, 0),
        ],
    ),
    drift.export_drift: (
        5,
        [
            (SUMMER, "department", 0.5, 1, 1),
            (SUMMER, "job_title", 0, 0, 0),
            (SUMMER, "salary_band", 0.5, 1, 0),
        ],
    ),
    drift.json_schema_drift: (
        4,
        [
            (
                "salary",
                "number",
                4,
                2,
                utc_datetime(2026, 1, 1),
                utc_datetime(2026, 1, 2),
                True,
            ),
            (
                "salary",
                "string",
                2,
                2,
                utc_datetime(2026, 1, 1),
                utc_datetime(2026, 1, 2),
                True,
            ),
            (
                "tags",
                "object",
                2,
                2,
                utc_datetime(2026, 1, 1),
                utc_datetime(2026, 1, 2),
                False,
            ),
            (
                "Salary",
                "null",
                1,
                1,
                utc_datetime(2026, 1, 3),
                utc_datetime(2026, 1, 3),
                False,
            ),
        ],
    ),
    drift.feed_freshness: (
        387,
        [
            (date(2025, 4, 10), 2, 2, 15, 30, None, "none"),
            (date(2025, 5, 8), 0, 0, None, None, 0, "none"),
            (date(2026, 2, 20), 2, 1, 0, 0, 0, "high"),
        ],
    ),
    monitors.stream_quality_metrics: (
        40,
        [
            (date(2026, 2, 20), "valid_salary", "drop", 2, 0),
            (MAY, "reasonable_salary_range", "warn", 0, 1),
        ],
    ),
    dashboard.workforce_cube: (
        14,
        [
            (None, None, None, 6, 5, 100, 5_300_000 / 6, 2.17),
            ("Billing", None, "Active", 5, 5, 500 / 6, 940_000, 2.586),
            (None, "Northtown", "On Leave", 1, 0, 100 / 6, 600_000, 0.09),
        ],
    ),
    dashboard.band_tenure_matrix: (
        10,
        [
            ("Billing", LOW, 0, 0, 1, 20),
            ("Billing", MIDDLE, 1, 2, 0, 60),
            ("Billing", SENIOR, 0, 0, 0, 0),
        ],
    ),
    dashboard.summary_backfill: (
        76,
        [
            (date(2020, 2, 29), 0, 0, 0, 0, 0, 0, 0, 0),
            (date(2025, 2, 28), 3, 3, 2, 1, 0, 1_300_000 / 3, 1, 1),
            (date(2026, 3, 31), 6, 5, 3, 2, 1, 5_300_000 / 6, 2, 1),
        ],
    ),
    dashboard.hiring_trend: (
        152,
        [
            ("Billing", date(2023, 8, 1), 2, 2, 0, None),
            ("Billing", date(2024, 8, 1), 0, 0, 2, -100),
            ("Billing", MARCH, 1, 1, 1, 0),
        ],
    ),
    dashboard.department_trend: (
        2,
        [
            (SPRING, "Billing", 3, 3, 100, 500_000, 1),
            (SUMMER, "Stores", 1, 0, 0, 500_000, 0.25),
        ],
    ),
    pay.salary_outliers: (1, [("E", "Clerk", 3_000_000, 500_000, 100_000, 25)]),
    pay.pay_position: (
        6,
        [
            ("A", "Clerk", 300_000, 0.6, 100 / 6),
            ("C", "Clerk", 500_000, 1, 400 / 6),
            ("E", "Clerk", 3_000_000, 6, 100),
        ],
    ),
    pay.top_earners: (
        4,
        [
            ("Billing", "E", 3_000_000, 1, 3000 / 42),
            ("Billing", "B", 400_000, 3, 400 / 42),
        ],
    ),
    headcount.monthly_turnover: (
        16,
        [
            (FEBRUARY, "Billing", 2, 0, 0, 0, 1, 1, 0),
            (FEBRUARY, "Sales", 0, 0, 1, 0, 0, 1, 0),
            (MARCH, "Billing", 1, 1, 0, 1, 0, 1, 100),
        ],
    ),
    headcount.cohort_retention: (
        16,
        [
            (date(2025, 4, 1), 10, 2, 2, 100),
            (date(2025, 4, 1), 11, 2, 1, 50),
            (MARCH, 1, 1, 1, 100),
        ],
    ),
    headcount.headcount_restatements: (
        24,
        [(FEBRUARY, 2, 2, 0, 0), (MARCH, 3, 2, 0, 1), (APRIL, 2, 3, 1, 0)],
    ),
    headcount.headcount_projection: (
        22,
        [("Billing", 10, 2), ("Sales", 0, 1), ("Sales", 10, 11)],
    ),
    careers.leave_spells: (
        2,
        [
            (
                "A",
                3,
                "Billing",
                utc_datetime(2026, 1, 10),
                utc_datetime(2026, 2, 20),
                "Active",
                41,
            ),
            ("H", 7, "Billing", utc_datetime(2026, 4, 28), None, None, 5),
        ],
    ),
    careers.department_transfers: (
        1,
        [("billing", "sales", 1, 1, utc_datetime(2026, 2, 20))],
    ),
    careers.salary_changes: (
        1,
        [("A", 4, utc_datetime(2026, 2, 20), 500_000, 750_000, 50, 1, True)],
    ),
    rosters.employees_as_of: (
        7,
        [
            (
                SUMMER,
                "A",
                utc_datetime(2025, 4, 10),
                "Billing",
                "Clerk",
                500_000,
                "Northtown",
                "Active",
                1,
                "differs",
                "salary",
            ),
            (SUMMER, "D", None, None, None, None, None, None, 1, "only_export", None),
        ],
    ),
    rosters.payroll_accrual: (
        18,
        [
            (
                JANUARY,
                "Billing",
                2,
                62,
                0,
                62 * 500_000 / 365.25,
                22 * 500_000 / 365.25,
            ),
            (FEBRUARY, "Sales", 1, 9, 0, 9 * 750_000 / 365.25, 0),
            (MAY, "Billing", 2, 4, 2, 2 * 500_000 / 365.25, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def company(tmp_path_factory) -> str:
    tables = {
        "bronze_employees": EMPLOYEES,
        "employee_exports": EXPORTS,
        "employee_feed": CHANGE_FEED,
        "json_drops": UPLOADS,
    }
    return write_tables(tmp_path_factory.mktemp("company"), **tables)


def rounded(row: tuple) -> tuple:
    return tuple(
        round(value, 6) if isinstance(value, float) else value for value in row
    )


@pytest.mark.parametrize("example", EXPECTED)
def test_job_output_matches_hand_calculated_results(spark, company, example):
    expected_count, expected_rows = EXPECTED[example]
    actual_rows = [
        rounded(row) for row in arrow_to_rows(example(spark, company).toArrow())
    ]
    assert len(actual_rows) == expected_count
    assert [row for row in map(rounded, expected_rows) if row not in actual_rows] == []
