"""Helpers for building test inputs and comparing results. All people in these tests are fictional."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from itertools import product

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from musterlake.clock import REPORTING_CLOCK
from musterlake.schemas import BRONZE_SCHEMA, FEED_SCHEMA, RECORD_FIELDS
from musterlake.session import create_small_dataframe
from musterlake.sources.inputs import INPUT_SCHEMAS

CLOCK = REPORTING_CLOCK


def runs(
    *jobs: Callable, on: Sequence[str] = ("sample_dir", "awkward_dir", "empty_dir")
) -> pytest.MarkDecorator:
    """Parametrize a test over each job and dataset, for use with the ``result`` and ``data_dir`` fixtures."""
    return pytest.mark.parametrize("job, tables", list(product(jobs, on)))


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def days_ago(days: int) -> date:
    return CLOCK.as_of - timedelta(days)


def employee(employee_id: str | None = "EMP00001", **changed) -> dict:
    """Build a bronze row with valid defaults, overriding the fields in ``changed``."""
    return {
        "employee_id": employee_id,
        "first_name": "Ada",
        "last_name": "Quill",
        "email": "ada@staff.example",
        "department": "Billing",
        "job_title": "Clerk",
        "salary": 500_000.0,
        "hire_date": days_ago(1000),
        "location": "Northtown",
        "status": "Active",
        "ingestion_timestamp": utc_datetime(2026, 5, 2),
    } | changed


def make_change_event(
    change_id: int,
    employee_id: str | None,
    changed_at: datetime,
    kind: str = "update",
    **changed,
) -> dict:
    """Build a change feed row. ``ingestion_timestamp`` defaults to ``changed_at``."""
    null_fields = dict.fromkeys(RECORD_FIELDS) if kind == "delete" else {}
    record = employee(
        employee_id, **{"ingestion_timestamp": changed_at, **null_fields, **changed}
    )
    return {
        "change_id": change_id,
        "change_type": kind,
        "changed_at": changed_at,
    } | record


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = BRONZE_SCHEMA
) -> DataFrame:
    return create_small_dataframe(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    ).coalesce(2)


def create_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, FEED_SCHEMA)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def arrow_to_rows(table: pa.Table) -> list[Row]:
    return [Row(**record) for record in table.to_pylist()]


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(wanted)
        )
    return value == wanted


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
