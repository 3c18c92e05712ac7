"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from musterlake.analytics.careers import approx_distinct_employees
from musterlake.analytics.pay import TREND_QUANTILES, approx_salary_quantiles
from musterlake.quality.profile import approx_frequent_values, find_frequent_values
from tests.helpers import query, arrow_to_rows, runs


def query_rows_by_key(data_dir: str, sql: str) -> dict[tuple, tuple]:
    """Run a query and return its rows keyed by the first two columns."""
    return {row[:2]: row[2:] for row in arrow_to_rows(query(data_dir, sql))}


def assert_frequency_estimates(estimates: dict, values: list) -> None:
    exact_counts = Counter(str(value) for value in values if value is not None)
    assert {
        value for value, count in exact_counts.items() if count >= len(values) / 1_000
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert exact_counts[value] >= len(values) / 2_000
        assert abs(estimate - exact_counts[value]) <= len(values) / 2_000


@runs(approx_frequent_values)
def test_frequent_values_in_employee_feed(result, data_dir):
    actual = arrow_to_rows(result)
    for field, values in (
        query(data_dir, "SELECT employee_id, email, hire_date FROM employee_feed")
        .to_pydict()
        .items()
    ):
        assert_frequency_estimates(
            {
                row.field_value: row.approx_rows
                for row in actual
                if row.field_name == field
            },
            values,
        )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col % 3 == 0, -1)
        .when(id_col % 1_000 < 200, -2 - id_col % 1_000)
        .when(id_col < 900, -999)
    )
    columns = {"value": value_col.otherwise(id_col), "none": F.lit(None)}
    df = spark.range(0, 300_000, numPartitions=7).withColumns(columns)
    actual = find_frequent_values(df, ["value", "none"]).collect()
    assert_frequency_estimates(
        {row.field_value: row.approx_rows for row in actual},
        df.toArrow()["value"].to_pylist(),
    )


@runs(approx_salary_quantiles)
def test_salary_quantile_rank_error_is_within_one_percent(result, data_dir):
    expected = query_rows_by_key(
        data_dir,
        """SELECT export_date, label, list(salary)
           FROM (SELECT *, ifnull(department, 'Unknown') AS label FROM employee_exports)
           WHERE isfinite(salary) AND salary > 0
           GROUP BY export_date, ROLLUP (label)""",
    )
    actual = arrow_to_rows(result)
    assert Counter(row[:2] for row in actual) == Counter(expected.keys())
    for row in actual:
        salaries = np.array(expected[row[:2]][0])
        estimates = list(row[3:])
        assert row.employee_count == len(salaries) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, TREND_QUANTILES.values()):
            assert estimate in salaries
            assert (salaries < estimate).sum() <= (quantile + 0.01) * len(salaries) + 1
            assert (salaries <= estimate).sum() >= (quantile - 0.01) * len(salaries) - 1


@runs(approx_distinct_employees)
def test_distinct_employee_count_error_is_within_four_percent(result, data_dir):
    expected = query_rows_by_key(
        data_dir,
        """SELECT month, label, count(*), count(DISTINCT employee_id)
           FROM (
               SELECT *, date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS month,
                      ifnull(department, 'Unknown') AS label
               FROM employee_feed
           )
           WHERE employee_id <> ''
           GROUP BY CUBE (month, label)
           HAVING count(*) > 0""",
    )
    actual = arrow_to_rows(result)
    assert Counter(row[:2] for row in actual) == Counter(expected.keys())
    for row in actual:
        row_count, employee_count = expected[row[:2]]
        assert row.row_count == row_count
        assert abs(row.approx_employees - employee_count) <= max(
            1, 0.04 * employee_count
        )
