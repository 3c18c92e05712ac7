from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from musterlake.operators.shaping import union_all
from musterlake.plans.exports import diff_exports
from musterlake.quality.identity import resolve_identities
from musterlake.quality.sampling import audit_sample, sample_departments
from musterlake.schemas import EXPORT_SCHEMA
from tests.helpers import (
    assert_same_rows,
    employee,
    create_df,
    query,
    arrow_to_rows,
    runs,
)

APRIL, JULY = date(2026, 4, 30), date(2026, 7, 31)


def test_detects_changes_when_export_count_exceeds_bitmask_width(spark):
    dates = [APRIL + timedelta(days) for days in range(130)]
    rows = [employee("steady", export_date=day) for day in dates]
    rows += [
        employee("rising", salary=float(index), export_date=day)
        for index, day in enumerate(dates)
    ]
    rows += [employee("visiting", export_date=dates[index]) for index in (60, 121, 129)]
    expected = [(day, "rising", "changed", "salary") for day in dates[1:]]
    expected += [(dates[index], "visiting", "added", None) for index in (60, 121, 129)]
    expected += [(dates[index], "visiting", "removed", None) for index in (61, 122)]
    assert sorted(
        diff_exports(create_df(spark, rows, EXPORT_SCHEMA)).collect()
    ) == sorted(expected)


def test_identity_resolution_ignores_emails_shared_by_more_than_five_ids(spark):
    rows = [employee(f"five {index}", email="five@staff.example") for index in range(5)]
    rows += [employee(f"six {index}", email="six@staff.example") for index in range(6)]
    rows += [
        employee("five 4", email="old@staff.example"),
        employee("earlier", email=" OLD@staff.example"),
    ]
    cluster_sizes = Counter(
        (row.person_id, row.id_count)
        for row in resolve_identities(create_df(spark, rows * 2)).collect()
    )
    assert cluster_sizes == {("earlier", 6): 6} | {
        (f"six {index}", 1): 1 for index in range(6)
    }


@runs(audit_sample)
def test_audit_sample_has_exact_size_per_department(result, data_dir):
    sql = "SELECT ifnull(department, 'Unknown'), list(DISTINCT employee_id) FROM bronze_employees GROUP BY 1"
    strata = dict(arrow_to_rows(query(data_dir, sql)))
    sampled_ids = defaultdict(list)
    for department, employee_id, *sizes in arrow_to_rows(result):
        sampled_ids[department].append(employee_id)
        assert sizes == [
            len(strata[department]),
            math.ceil(len(strata[department]) / 50),
        ]
    for department, ids in strata.items():
        assert (
            len(sampled_ids[department])
            == len(set(sampled_ids[department]) & set(ids))
            == math.ceil(len(ids) / 50)
        )


def test_audit_sample_ignores_row_order_and_duplicates_and_varies_uniformly_with_seed(
    spark,
):
    df = spark.range(20_000).select(
        F.col("id").cast("string").alias("employee_id"), F.lit("A").alias("department")
    )
    shuffled_df = union_all([df, df.limit(5_000)]).orderBy(F.rand(1))
    assert_same_rows(
        sample_departments(shuffled_df, seed=1), sample_departments(df, seed=1)
    )

    samples = [sample_departments(df, seed, one_in=4).collect() for seed in (1, 2)]
    first_ids, second_ids = (
        {int(row.employee_id) for row in sample} for sample in samples
    )
    assert len(first_ids) == len(second_ids) == 5_000
    assert len(first_ids & second_ids) == pytest.approx(1_250, abs=120)
    assert list(
        Counter(employee_id // 4_000 for employee_id in first_ids).values()
    ) == pytest.approx([1_000] * 5, abs=110)
