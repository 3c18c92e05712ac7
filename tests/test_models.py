"""Evaluate models on held-out rows and check their behavior on very small inputs."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from musterlake.functions.dates import date_to_month_number
from musterlake.models.attrition import attrition_model, predict_attrition_risk
from musterlake.models.departments import department_suggestion, predict_departments
from musterlake.models.hiring import forecast_hires, hiring_forecast
from musterlake.models.pay import (
    PAY_FACTORS,
    predict_salaries,
    pay_factor_effects,
    salary_model,
)
from musterlake.models.segments import segment_workforce, workforce_segments
from musterlake.plans.silver import read_silver, build_silver
from musterlake.schemas import EXPORT_SCHEMA
from musterlake.statements import statement
from tests.helpers import (
    CLOCK,
    assert_same_rows,
    employee,
    create_df,
    query,
    arrow_to_rows,
    runs,
)

NON_EMPTY_FIXTURES = ["sample_dir", "awkward_dir"]


@runs(pay_factor_effects, salary_model, department_suggestion, on=["empty_dir"])
def test_empty_training_data_returns_no_rows(result):
    assert result.num_rows == 0


@runs(attrition_model, workforce_segments, hiring_forecast, on=["empty_dir"])
def test_empty_scoring_data_returns_no_rows(result):
    assert result.num_rows == 0


@runs(pay_factor_effects, on=NON_EMPTY_FIXTURES)
def test_pay_effects_match_dense_ridge_regression(result, data_dir):
    paid_pdf = query(data_dir, statement("paid_rows")).to_pandas()
    design = pd.get_dummies(paid_pdf[list(PAY_FACTORS)], prefix_sep="=").astype(float)
    log_pay = np.log(paid_pdf.pay) - np.log(paid_pdf.pay).mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ log_pay
    )
    rows_by_term = {f"{row.factor}={row.label}": row for row in arrow_to_rows(result)}
    assert {
        term: row.employee_count for term, row in rows_by_term.items()
    } == design.sum().to_dict()
    assert [rows_by_term[term].pay_multiplier for term in design] == pytest.approx(
        np.exp(effects), rel=1e-5
    )


@runs(salary_model, on=NON_EMPTY_FIXTURES)
def test_predicted_salaries_are_in_range_and_beat_median_baseline(
    result, data_dir, sample_dir
):
    sql = """SELECT employee_id, job_title, salary, (salary BETWEEN 250000 AND 2000000) IS true AS is_training
             FROM bronze_employees"""
    assert_same_rows(result.drop_columns("expected_salary"), query(data_dir, sql))
    pdf = result.to_pandas()
    assert pdf.expected_salary.between(250_000, 2_000_000).all()
    if data_dir == sample_dir:
        training_pdf = pdf[pdf.is_training]
        mae = (training_pdf.salary - training_pdf.expected_salary).abs().mean()
        assert (
            mae
            <= 0.6 * (training_pdf.salary - training_pdf.salary.median()).abs().mean()
        )


@runs(department_suggestion, on=NON_EMPTY_FIXTURES)
def test_predicted_departments_are_known_labels_and_beat_majority_baseline(
    result, data_dir, sample_dir
):
    sql = """SELECT employee_id, department,
                    (lower(trim(department, ' ')) NOT IN ('', 'unknown')) IS true AS is_labelled
             FROM bronze_employees"""
    assert_same_rows(result.drop_columns("suggested_department"), query(data_dir, sql))
    pdf = result.to_pandas()
    labelled_pdf = pdf[pdf.is_labelled]
    assert pdf.suggested_department.isin(labelled_pdf.department).all()
    if data_dir == sample_dir:
        assert (
            labelled_pdf.department == labelled_pdf.suggested_department
        ).sum() >= 2 * labelled_pdf.department.value_counts().max()


def test_predictions_do_not_leak_employees_own_labels(spark):
    first = employee("A", salary=300_000.0, department="X")
    second = employee("B", salary=900_000.0, department="Y")
    df = create_df(spark, [first, first, second])
    salaries = {
        row.employee_id: row.expected_salary for row in predict_salaries(df).collect()
    }
    assert salaries == pytest.approx({"A": 900_000, "B": 300_000})
    suggestions = {
        row.employee_id: row.suggested_department
        for row in predict_departments(df).collect()
    }
    assert suggestions == {"A": "Y", "B": "X"}


def test_prediction_is_null_only_for_sole_training_employee(spark):
    unlabelled = employee(
        "B",
        salary=None,
        department=None,
        job_title=None,
        location="Elsewhere",
        hire_date=None,
    )
    df = create_df(spark, [employee("A"), unlabelled])
    salaries = {
        row.employee_id: row.expected_salary for row in predict_salaries(df).collect()
    }
    assert salaries == {"A": None, "B": pytest.approx(500_000)}
    suggestions = {
        row.employee_id: row.suggested_department
        for row in predict_departments(df).collect()
    }
    assert suggestions == {"A": None, "B": "Billing"}


@runs(attrition_model, on=NON_EMPTY_FIXTURES)
def test_attrition_risk_ranks_leavers_above_stayers(result, data_dir, sample_dir):
    is_staff = "employee_id <> '' AND lower(status) IS DISTINCT FROM 'terminated'"
    sql = f"""SELECT DISTINCT employee_id,
                     employee_id NOT IN (SELECT employee_id FROM bronze_employees WHERE {is_staff}) AS has_left
              FROM employee_exports
              WHERE {is_staff} AND export_date = (SELECT max(export_date) FROM employee_exports)"""
    assert_same_rows(result.drop_columns("leave_risk"), query(data_dir, sql))
    pdf = result.to_pandas()
    assert pdf.leave_risk.between(0, 1).all()
    if data_dir == sample_dir:
        leaver_risks, stayer_risks = (
            pdf.leave_risk[pdf.has_left == has_left].to_numpy()
            for has_left in (True, False)
        )
        assert (np.sign(leaver_risks[:, None] - stayer_risks).mean() + 1) / 2 >= 0.6


def test_single_export_yields_uniform_attrition_risk(spark):
    export_df = create_df(
        spark,
        [employee(name, export_date=date(2026, 1, 31)) for name in "AAB"],
        EXPORT_SCHEMA,
    )
    assert sorted(predict_attrition_risk(export_df).collect()) == [
        ("A", 0.5),
        ("B", 0.5),
    ]


@runs(workforce_segments, on=NON_EMPTY_FIXTURES)
def test_segments_are_compact_converged_and_ordered_by_salary(result, data_dir):
    sql = f"""SELECT employee_id, salary, (DATE '2026-05-03' - hire_date)::INT AS tenure_days
              FROM ({statement("paid_rows")})"""
    assert_same_rows(result.drop_columns("segment"), query(data_dir, sql))
    pdf = result.to_pandas()
    points = np.column_stack(
        [np.log(pdf.salary.astype(float)), np.log1p(pdf.tenure_days)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.segment) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert ((points - centroids[pdf.segment - 1]) ** 2).sum() <= 0.45 * (
        points**2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == pdf.segment - 1
    ).mean() >= 0.95


@pytest.mark.parametrize(
    "salaries, segments",
    [
        ([5e5, 5e5], [1, 1]),
        ([3e5, 3e5, 9e5], [1, 1, 2]),
        ([1.0, 500_000.0, 500_001.0, 500_002.0, 500_003.0], [1, 2, 3, 4, 5]),
    ],
)
def test_small_input_yields_one_segment_per_distinct_point(spark, salaries, segments):
    silver_df = build_silver(
        create_df(spark, [employee(salary=salary) for salary in salaries]), CLOCK
    )
    assert [
        row.segment
        for row in segment_workforce(silver_df, CLOCK).orderBy("salary").collect()
    ] == segments


@runs(hiring_forecast, on=NON_EMPTY_FIXTURES)
def test_forecast_beats_seasonal_naive_baseline(result, data_dir, sample_dir):
    sql = f"""SELECT department, month_start, hires AS actual_hires, hires_year_ago FROM ({statement("hiring_trend")})
              WHERE month_start >= DATE '2025-05-01' AND department IN (
                  SELECT department FROM ({statement("silver_employees")}) WHERE hire_date < DATE '2025-05-01')"""
    observed = query(data_dir, sql)
    assert_same_rows(
        result.drop_columns("forecast_hires"), observed.drop_columns("hires_year_ago")
    )
    pdf = result.to_pandas().merge(observed.to_pandas())
    assert all(0 <= forecast < math.inf for forecast in pdf.forecast_hires)
    if data_dir == sample_dir:
        forecast_sse = ((pdf.forecast_hires - pdf.actual_hires) ** 2).sum()
        baseline_sse = ((pdf.hires_year_ago - pdf.actual_hires) ** 2).sum()
        assert forecast_sse <= 0.8 * baseline_sse


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    silver_df = read_silver(spark, awkward_dir)
    first_month = date_to_month_number(date(2025, 5, 1))
    history_df = silver_df.where(F.col("hire_date") < "2025-05-01")
    assert_same_rows(
        *(
            forecast_hires(df, first_month).drop("actual_hires")
            for df in (silver_df, history_df)
        )
    )


def test_forecast_gives_older_hires_lower_nonzero_weight(spark):
    def forecast_november_hires(*years: int) -> float:
        hires = [employee(hire_date=date(2024, 6, 1))] * 10 + [
            employee(hire_date=date(year, 11, 1)) for year in years
        ]
        forecast_df = forecast_hires(
            build_silver(create_df(spark, hires), CLOCK),
            date_to_month_number(date(2025, 5, 1)),
        )
        return forecast_df.where("month(month_start) = 11").first().forecast_hires

    assert (
        forecast_november_hires()
        < forecast_november_hires(*[1995] * 9)
        < forecast_november_hires(*[2015] * 9)
    )
