from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from musterlake.functions.draws import hash_bucket
from musterlake.operators.expectations import count_rule_outcomes
from musterlake.plans.gold import SALARIES
from musterlake.plans.silver import build_employee_rules, enrich_employees, build_silver
from musterlake.schemas import BRONZE_SCHEMA
from musterlake.sources.generator import Vocabulary, generate_employees
from tests.helpers import CLOCK, assert_same_rows, get_executed_plan


def test_generated_rows_match_bronze_schema_without_shuffle(spark):
    employees_df = generate_employees(spark, 10, CLOCK)
    assert employees_df.schema.simpleString() == BRONZE_SCHEMA.simpleString()
    assert "Exchange" not in get_executed_plan(employees_df)


def test_hash_bucket_uses_absolute_hash_of_salt_and_key(spark):
    buckets = (
        spark.range(1)
        .select(
            hash_bucket(F.lit(0), "probe", 2**31 - 1),
            hash_bucket(F.lit(123), "probe", 2**31 - 1),
        )
        .first()
    )
    assert tuple(buckets) == (123_757_385, 1_068_665_262)


def test_ids_remain_unique_beyond_five_digits(spark):
    ids_df = generate_employees(spark, 100_001, CLOCK).select("employee_id")
    assert ids_df.distinct().count() == 100_001
    assert (
        ids_df.where(
            F.col("employee_id").isin("EMP00001", "EMP10000", "EMP100001")
        ).count()
        == 3
    )


def test_generated_rows_are_independent_of_row_count_and_partitioning(spark):
    large_df = generate_employees(spark, 200_000, CLOCK)
    subset_df = large_df.where(F.col("employee_id").between("EMP00001", "EMP00050"))
    assert_same_rows(subset_df, generate_employees(spark, 50, CLOCK))


def test_generated_rows_pass_all_validation_rules(spark):
    enriched_df = enrich_employees(generate_employees(spark, 5_000, CLOCK), CLOCK)
    assert {
        row.failed
        for row in count_rule_outcomes(
            enriched_df, build_employee_rules(CLOCK.today)
        ).collect()
    } == {0}


def test_demo_dataset_has_51_of_200_employees_in_mid_level_salary_band(spark):
    report = SALARIES.of(
        build_silver(generate_employees(spark, 200, CLOCK), CLOCK), CLOCK
    ).collect()
    assert (report[1].salary_band, report[1].employee_count) == (
        "Mid Level (R400k-R700k)",
        51,
    )


def test_supports_custom_vocabulary(spark):
    vocabulary = Vocabulary(
        departments=("Stores",),
        statuses=(("Away", 1),),
        first_hire_date=date(2001, 2, 3),
        hiring_days=1,
    )
    distinct_df = (
        generate_employees(spark, 20, CLOCK, vocabulary)
        .select("department", "status", "hire_date")
        .distinct()
    )
    assert [tuple(row) for row in distinct_df.collect()] == [
        ("Stores", "Away", date(2001, 2, 3))
    ]


def test_rejects_negative_row_count(spark):
    with pytest.raises(ValueError, match="negative"):
        generate_employees(spark, -1, CLOCK)
