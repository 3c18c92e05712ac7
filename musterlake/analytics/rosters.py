"""Point-in-time rosters and payroll accruals derived from employee history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK
from musterlake.functions.dates import month_number, month_start, utc_date
from musterlake.functions.employee import label_or_default, has_id, status_is
from musterlake.functions.numbers import explode_range, is_positive_finite, or_zero
from musterlake.functions.text import concat_matching_names
from musterlake.operators.shaping import get_latest_per_key
from musterlake.plans.exports import list_export_dates
from musterlake.plans.feed import CHANGE_ORDER, is_delete
from musterlake.plans.history import TRACKED_FIELDS, employee_history
from musterlake.policy import DAYS_PER_YEAR
from musterlake.sources.inputs import read_input


def get_rosters_as_of(history_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the record versions effective at the end of each UTC date, with that date as ``roster_date``."""
    start = utc_date("valid_from")
    end = utc_date("valid_to")
    roster_dates = F.lit([str(day) for day in dates]).cast("array<date>")
    effective_dates = F.filter(
        roster_dates, lambda day: (start <= day) & (end.isNull() | (day < end))
    )
    # Unlike the explode, this filter is pushed down below the shuffle that resolves the stored history's revisions.
    effective_df = history_df.where(F.size(effective_dates) > 0)
    return effective_df.select(
        F.explode(effective_dates).alias("roster_date"),
        "employee_id",
        "valid_from",
        *TRACKED_FIELDS,
    )


def reconcile_exports_with_history(
    history_df: DataFrame, exports_df: DataFrame
) -> DataFrame:
    """Full outer join each export to the roster as of its date and report mismatched fields per employee.

    Export rows are pre-aggregated to a min, max and null flag per field. An employee's rows all match a non-null value
    if and only if none is null and both min and max equal it. They all match null if and only if the min is null.
    """
    join_keys = ["export_date", "employee_id"]

    def summarize_field(name: str) -> Column:
        return F.struct(
            F.min(name).alias("low"),
            F.max(name).alias("high"),
            F.bool_or(F.isnull(name)).alias("gaps"),
        )

    def has_mismatch(name: str) -> Column:
        value, stats = F.col(name), F.col(f"ends.{name}")
        return (
            ~value.eqNullSafe(stats["low"])
            | ~value.eqNullSafe(stats["high"])
            | (value.isNotNull() & stats["gaps"])
        )

    field_stats = [summarize_field(name).alias(name) for name in TRACKED_FIELDS]
    export_stats_df = (
        exports_df.where(has_id())
        .groupBy(join_keys)
        .agg(F.count("*").alias("rows"), F.struct(*field_stats).alias("ends"))
    )
    roster_df = get_rosters_as_of(
        history_df, list_export_dates(exports_df)
    ).withColumnRenamed("roster_date", "export_date")

    mismatched_names = concat_matching_names(
        {name: has_mismatch(name) for name in TRACKED_FIELDS}
    )
    unmatched_label = F.when(F.isnull("rows"), "only_history").when(
        F.isnull("valid_from"), "only_export"
    )
    differing_fields = F.when(
        unmatched_label.isNull(), F.nullif(mismatched_names, F.lit(""))
    )
    return roster_df.join(export_stats_df, join_keys, "full").select(
        *join_keys,
        "valid_from",
        *TRACKED_FIELDS,
        or_zero("rows").alias("export_rows"),
        unmatched_label.when(differing_fields.isNull(), "agrees")
        .otherwise("differs")
        .alias("finding"),
        differing_fields.alias("differing_fields"),
    )


def compute_accrued_payroll(feed_df: DataFrame, end_date: Column) -> DataFrame:
    """Compute employee days and accrued payroll per department and month, for UTC days before ``end_date``.

    Each day uses the employee's latest change as of the end of that day. Changes are converted to date intervals and
    split at month boundaries rather than exploded into days. Deduplicating to one change per id and day bounds each
    window partition by the number of days, even for an id shared by many employees.

    Each employee is counted on their first interval in a department and month, so the aggregation does not need to
    track distinct ids.
    """
    is_employed = ~is_delete() & ~status_is("terminated")
    salary = F.col("salary")
    changes_df = feed_df.where(has_id()).select(
        "employee_id",
        utc_date("changed_at").alias("day"),
        *CHANGE_ORDER,
        label_or_default("department"),
        "hire_date",
        is_employed.alias("is_employed"),
        status_is("on leave").alias("is_on_leave"),
        F.when(is_positive_finite(salary), salary / DAYS_PER_YEAR).alias("daily_cost"),
    )
    daily_df = get_latest_per_key(
        changes_df.where(F.col("day") < end_date), ["employee_id", "day"], CHANGE_ORDER
    )
    next_change_date = F.lead("day").over(
        Window.partitionBy("employee_id").orderBy("day")
    )
    intervals_df = daily_df.withColumns(
        {
            "start": F.greatest("day", "hire_date"),
            "end": F.coalesce(next_change_date, end_date),
        }
    )

    month, days = F.col("month"), F.col("days")
    cost = F.col("daily_cost") * days
    last_month = month_number(F.date_sub("end", 1))
    employee_department_window = Window.partitionBy(
        "employee_id", "department"
    ).orderBy("start")
    return (
        intervals_df.where(F.col("is_employed") & (F.col("start") < F.col("end")))
        .withColumn("counted_month", F.lag(last_month).over(employee_department_window))
        .withColumn("month", explode_range(month_number("start"), last_month))
        .withColumn(
            "days",
            F.datediff(
                F.least("end", month_start(month + 1)),
                F.greatest("start", month_start(month)),
            ),
        )
        .groupBy(month_start(month).alias("month_start"), "department")
        .agg(
            F.count_if(~month.eqNullSafe(F.col("counted_month"))).alias("employees"),
            F.sum(days).alias("employee_days"),
            or_zero(F.sum(F.when(cost.isNull(), days))).alias("unpriced_days"),
            or_zero(F.sum(cost)).alias("payroll_zar"),
            or_zero(F.sum(F.when(F.col("is_on_leave"), cost))).alias(
                "leave_payroll_zar"
            ),
        )
    )


def employees_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster from stored history as of each export date, reconciled against that export."""
    return reconcile_exports_with_history(
        employee_history(spark, data_dir),
        read_input(spark, data_dir, "employee_exports"),
    )


def payroll_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's monthly salary cost, accrued daily up to the reporting date."""
    return compute_accrued_payroll(
        read_input(spark, data_dir, "employee_feed"), REPORTING_CLOCK.today
    )
