"""Boundary tests for the silver layer, with hand-computed expected values on both sides of each threshold."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from musterlake.functions.employee import tenure_years
from musterlake.operators.expectations import broken_rules
from musterlake.plans.silver import (
    build_employee_rules,
    enrich_employees,
    read_silver,
    build_silver,
)
from musterlake.policy import SALARY_BANDS
from musterlake.schemas import BRONZE_SCHEMA, SchemaMismatch, conform_to_schema
from tests.helpers import (
    CLOCK,
    days_ago,
    employee,
    create_df,
    get_executed_plan,
    collect_records,
    utc_datetime,
)

ENTRY, MID, SENIOR, EXECUTIVE, TOP = SALARY_BANDS.labels
SALARY_RANGE_FAILURE = "reasonable_salary_range"
INVALID_SALARY_FAILURES = "valid_salary,reasonable_salary_range"

# Each case is (overrides applied to a valid row, expected silver values, expected rule violations).
CASES = [
    (
        {},
        {"full_name": "Ada Quill", "tenure_years": Decimal("2.74"), "is_active": True},
        "",
    ),
    ({"first_name": None}, {"full_name": None}, "valid_name"),
    ({"last_name": None}, {"full_name": None}, "valid_name"),
    ({"first_name": ""}, {"full_name": " Quill"}, ""),
    (
        {"department": None, "location": None},
        {"department": "Unknown", "location": "Unknown"},
        "",
    ),
    ({"department": ""}, {"department": ""}, ""),
    ({"job_title": None}, {"job_title": "Not Specified"}, ""),
    (
        {"salary": None},
        {"salary": 0.0, "salary_band": "Not Specified"},
        INVALID_SALARY_FAILURES,
    ),
    ({"salary": 0.0}, {"salary_band": "Not Specified"}, INVALID_SALARY_FAILURES),
    ({"salary": -1.0}, {"salary_band": ENTRY}, INVALID_SALARY_FAILURES),
    ({"salary": 249_999.0}, {}, SALARY_RANGE_FAILURE),
    ({"salary": 250_000.0}, {}, ""),
    ({"salary": 399_999.99}, {"salary": 400_000.0, "salary_band": ENTRY}, ""),
    ({"salary": 400_000.0}, {"salary_band": MID}, ""),
    ({"salary": 699_999.0}, {"salary_band": MID}, ""),
    ({"salary": 700_000.0}, {"salary_band": SENIOR}, ""),
    ({"salary": 999_999.0}, {"salary_band": SENIOR}, ""),
    ({"salary": 1_000_000.0}, {"salary_band": EXECUTIVE}, ""),
    ({"salary": 1_234_567.89}, {"salary": 1_234_567.875}, ""),
    ({"salary": 1_299_999.0}, {"salary_band": EXECUTIVE}, ""),
    ({"salary": 1_300_000.0}, {"salary_band": TOP}, ""),
    ({"salary": 2_000_000.05}, {}, ""),
    ({"salary": 2_000_001.0}, {}, SALARY_RANGE_FAILURE),
    ({"salary": math.nan}, {"salary_band": TOP}, SALARY_RANGE_FAILURE),
    (
        {"hire_date": days_ago(0)},
        {"tenure_years": 0, "tenure_category": "Entry Level"},
        "",
    ),
    (
        {"hire_date": days_ago(-30)},
        {"tenure_years": 0, "tenure_category": "Entry Level"},
        "valid_hire_date",
    ),
    (
        {"hire_date": None},
        {"tenure_years": 0, "tenure_category": "Senior Level"},
        "valid_hire_date",
    ),
    (
        {"hire_date": days_ago(729)},
        {"tenure_years": Decimal("2.00"), "tenure_category": "Entry Level"},
        "",
    ),
    (
        {"hire_date": days_ago(730)},
        {"tenure_years": Decimal("2.00"), "tenure_category": "Mid Level"},
        "",
    ),
    (
        {"hire_date": days_ago(1824)},
        {"tenure_years": Decimal("4.99"), "tenure_category": "Mid Level"},
        "",
    ),
    (
        {"hire_date": days_ago(1825)},
        {"tenure_years": Decimal("5.00"), "tenure_category": "Senior Level"},
        "",
    ),
    ({"email": "  A@B.COM "}, {"email": "a@b.com"}, ""),
    ({"email": "\tA@B.COM"}, {"email": "\ta@b.com"}, ""),
    ({"email": "@."}, {}, ""),
    ({"email": "a.b@c"}, {}, "valid_email_format"),
    ({"email": ""}, {}, "valid_email_format"),
    ({"email": None}, {"email": None}, "valid_email_format"),
    ({"status": "ACTIVE"}, {"status": "ACTIVE", "is_active": True}, ""),
    ({"status": " Active"}, {"is_active": False}, ""),
    ({"status": None}, {"status": "Unknown", "is_active": False}, ""),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return create_df(
        spark,
        [
            employee(str(number), **overrides)
            for number, (overrides, _, _) in enumerate(CASES)
        ],
    )


@pytest.fixture(scope="module")
def judged(bronze) -> dict[int, dict]:
    enriched_df = enrich_employees(bronze, CLOCK).withColumn(
        "broken", broken_rules(build_employee_rules(CLOCK.today))
    )
    return {int(row["employee_id"]): row for row in collect_records(enriched_df)}


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[str(overrides) for overrides, _, _ in CASES]
)
def test_boundary_row(judged, number):
    _, expected_values, expected_violations = CASES[number]
    assert {name: judged[number][name] for name in expected_values} == expected_values
    assert judged[number]["broken"] == expected_violations


def test_only_drop_rules_remove_rows(bronze):
    retained_ids = {
        int(row.employee_id) for row in build_silver(bronze, CLOCK).collect()
    }
    assert retained_ids == {
        n
        for n, (_, _, violations) in enumerate(CASES)
        if violations in ("", SALARY_RANGE_FAILURE, "valid_email_format")
    }


def test_rules_flag_null_department_and_location_in_bronze(spark):
    bronze_df = create_df(spark, [employee(department=None, location=None)])
    assert (
        bronze_df.select(broken_rules(build_employee_rules(CLOCK.today))).first()[0]
        == "valid_department,valid_location"
    )


def test_tenure_years_matches_decimal_half_up_rounding(spark):
    for days, years in (
        spark.range(50_000).select("id", tenure_years(F.col("id"))).collect()
    ):
        assert years == (days / Decimal("365.25")).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_silver_plan_has_no_shuffle_and_pushes_down_filters(spark, sample_dir):
    plan = get_executed_plan(read_silver(spark, sample_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_integer_salary_is_widened_and_extra_columns_are_preserved(spark):
    source_df = (
        create_df(spark, [employee()])
        .withColumn("salary", F.lit(7))
        .select(F.lit("x").alias("site.code"), "*")
    )
    assert conform_to_schema(source_df, BRONZE_SCHEMA).dtypes == [
        *create_df(spark, []).dtypes,
        ("site.code", "string"),
    ]


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    timestamp_ntz = F.lit("2026-03-08 02:30:00.000001").cast("timestamp_ntz")
    (row,) = collect_records(
        conform_to_schema(
            create_df(spark, [employee()]).withColumn(
                "ingestion_timestamp", timestamp_ntz
            ),
            BRONZE_SCHEMA,
        )
    )
    assert row["ingestion_timestamp"] == utc_datetime(2026, 3, 8, 2, 30, 0, 1)


def test_schema_mismatch_reports_all_errors(spark):
    source_df = (
        create_df(spark, [employee()]).drop("email").withColumn("salary", F.lit("7"))
    )
    with pytest.raises(
        SchemaMismatch, match="email is missing; salary is string, not double"
    ):
        conform_to_schema(source_df, BRONZE_SCHEMA)
