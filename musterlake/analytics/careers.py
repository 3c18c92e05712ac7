"""Career events derived by comparing consecutive records in the employee change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK, RunClock
from musterlake.functions.dates import utc_date, utc_period
from musterlake.functions.employee import (
    label_or_default,
    has_department,
    has_id,
    status_is,
)
from musterlake.functions.numbers import is_positive_finite
from musterlake.functions.scales import bucket_index
from musterlake.functions.text import normalize_text
from musterlake.plans.feed import order_changes, is_delete
from musterlake.policy import SALARY_BANDS
from musterlake.sources.inputs import read_input

# HyperLogLog with 2^14 registers has a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def compute_leave_periods(feed_df: DataFrame, clock: RunClock) -> DataFrame:
    """Collapse each employee's consecutive ``on leave`` changes into periods, with duration in days and next status.

    Open periods are measured up to the as-of date.
    """
    on_leave = F.col("on_leave")
    transitions_df = (
        order_changes(
            feed_df,
            "department",
            "status",
            (~is_delete() & status_is("on leave")).alias("on_leave"),
        )
        .with_previous("before", on_leave)
        .where(on_leave != F.col("before.on_leave").eqNullSafe(True))
        .with_next("end", "changed_at", "status")
        .rows
    )
    leave_days = F.datediff(
        F.coalesce(utc_date("end.changed_at"), clock.today), utc_date("changed_at")
    )
    return transitions_df.where(on_leave).select(
        "employee_id",
        F.col("change_id").alias("start_change_id"),
        "department",
        F.col("changed_at").alias("started_at"),
        F.col("end.changed_at").alias("ended_at"),
        F.col("end.status").alias("next_status"),
        F.greatest(leave_days, F.lit(0)).alias("leave_days"),
    )


def count_department_transfers(feed_df: DataFrame) -> DataFrame:
    """Count transfers per department pair, comparing normalized names and skipping records with no department."""
    assigned_df = feed_df.where(~is_delete() & has_department()).withColumn(
        "department", normalize_text("department")
    )
    return (
        order_changes(assigned_df, "department")
        .with_previous("before", "department")
        .rows.where(F.col("department") != F.col("before.department"))
        .groupBy(
            F.col("before.department").alias("from_department"),
            F.col("department").alias("to_department"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("employee_id").alias("employees"),
            F.max("changed_at").alias("last_moved_at"),
        )
    )


def compute_salary_changes(feed_df: DataFrame) -> DataFrame:
    """Return changes between positive, finite salaries with the percent change, band delta and a title-change flag."""
    old_salary = F.col("before.salary")
    new_salary = F.col("salary")
    return (
        order_changes(
            feed_df.where(~is_delete() & is_positive_finite(new_salary)),
            "salary",
            "job_title",
        )
        .with_previous("before", "salary", "job_title")
        .rows.where(new_salary != old_salary)
        .select(
            "employee_id",
            "change_id",
            "changed_at",
            old_salary.alias("old_salary"),
            new_salary.alias("new_salary"),
            ((new_salary - old_salary) * 100 / old_salary).alias("change_pct"),
            (
                bucket_index(SALARY_BANDS, new_salary)
                - bucket_index(SALARY_BANDS, old_salary)
            ).alias("band_step"),
            (~F.col("job_title").eqNullSafe(F.col("before.job_title"))).alias(
                "title_changed"
            ),
        )
    )


def approx_count_changed_employees(feed_df: DataFrame) -> DataFrame:
    """Estimate distinct employees with changes over a month and department cube. Null dimensions mark subtotals.

    Each row is added to one HLL sketch. Subtotals merge the sketches instead of rescanning the rows.
    """
    return (
        feed_df.where(has_id())
        .groupBy(
            utc_period("changed_at", "month").alias("month_start"),
            label_or_default("department"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("employee_id", _HLL_LG_CONFIG_K).alias("ids"),
        )
        .cube("month_start", "department")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_employees"),
        )
    )


def leave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all leave periods in the change feed."""
    return compute_leave_periods(
        read_input(spark, data_dir, "employee_feed"), REPORTING_CLOCK
    )


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between departments in the change feed."""
    return count_department_transfers(read_input(spark, data_dir, "employee_feed"))


def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all salary changes in the change feed."""
    return compute_salary_changes(read_input(spark, data_dir, "employee_feed"))


def approx_distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employees in the change feed by month and department."""
    return approx_count_changed_employees(read_input(spark, data_dir, "employee_feed"))
