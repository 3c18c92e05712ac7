"""Reconciliation checks between medallion layers, and between the change feed and the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK, RunClock
from musterlake.functions.employee import has_id
from musterlake.functions.numbers import or_zero
from musterlake.operators.expectations import WARN, passes_all
from musterlake.operators.shaping import union_all
from musterlake.plans.feed import CHANGE_ORDER, is_delete, get_latest_changes
from musterlake.plans.gold import DEPARTMENTS, publish_report
from musterlake.plans.silver import SILVER, clean_employees, build_employee_rules
from musterlake.schemas import EMPLOYEE_FIELDS
from musterlake.sources.inputs import read_input
from musterlake.sources.warehouse import Release, Warehouse

# Rules that can drop an enriched row. A row that violates several is attributed to the first.
_DROP_REASONS = {
    "valid_name": "dropped_name",
    "valid_salary": "dropped_salary",
    "valid_hire_date": "dropped_hire_date",
}


def reconcile_layers(
    bronze_df: DataFrame, release: Release, clock: RunClock
) -> DataFrame:
    """Return per-department row counts for bronze, each drop reason, and the published silver and gold tables.

    The three layers are counted independently, so missing or duplicated rows show up as a count mismatch.
    """
    rules = build_employee_rules(clock.today)
    drop_reason = F.coalesce(
        *[
            F.when(~rule.passes, rule.name)
            for rule in rules
            if rule.name in _DROP_REASONS
        ]
    )
    has_warning = ~passes_all(rules, WARN).eqNullSafe(True)
    counts_df = union_all(
        [
            clean_employees(bronze_df)
            .groupBy("department")
            .agg(
                F.count("*").alias("bronze_rows"),
                *[
                    F.count_if(drop_reason == rule).alias(column)
                    for rule, column in _DROP_REASONS.items()
                ],
            ),
            release.read(SILVER)
            .groupBy("department")
            .agg(
                F.count("*").alias("silver_rows"),
                F.count_if(has_warning).alias("warned_rows"),
            ),
            release.read(DEPARTMENTS.table).select(
                "department", F.col("employee_count").alias("reported_rows")
            ),
        ]
    )
    return counts_df.groupBy("department").agg(
        *[or_zero(F.sum(name)).alias(name) for name in counts_df.columns[1:]]
    )


def reconcile_feed(feed_df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Return the IDs that exist in only one source, or whose latest change matches none of their export rows.

    Both sources are grouped by the full record instead of joined on ID, to avoid skew from IDs with many rows.
    """
    latest_df = get_latest_changes(
        feed_df.select(*EMPLOYEE_FIELDS, *CHANGE_ORDER, (~is_delete()).alias("in_feed"))
    )
    export_records_df = export_df.where(has_id()).select(
        *EMPLOYEE_FIELDS, F.lit(False).alias("in_feed")
    )
    in_feed = F.col("in_feed")
    in_export = F.col("export_rows") > 0
    per_id_df = (
        union_all([latest_df, export_records_df])
        .groupBy(*EMPLOYEE_FIELDS)
        .agg(
            F.bool_or(in_feed).alias("in_feed"),
            F.count_if(F.isnull("change_id")).alias("export_rows"),
            F.max("change_id").alias("change_id"),
        )
        .groupBy("employee_id")
        .agg(
            F.bool_or(in_feed & in_export).alias("agrees"),
            F.bool_or(in_feed).alias("in_feed"),
            F.sum("export_rows").alias("export_rows"),
            F.max("change_id").alias("last_change_id"),
        )
    )
    mismatch_type = (
        F.when(~in_export, "only_feed")
        .when(~in_feed, "only_export")
        .otherwise("differs")
    )
    return per_id_df.where((in_feed | in_export) & ~F.col("agrees")).select(
        "employee_id", mismatch_type.alias("finding"), "export_rows", "last_change_id"
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and the department report from the current export, then reconcile row counts across layers."""
    bronze_df = read_input(spark, data_dir, "bronze_employees")
    release = publish_report(
        Warehouse.scratch(spark, "reconciled"), bronze_df, REPORTING_CLOCK, DEPARTMENTS
    )
    return reconcile_layers(bronze_df, release, REPORTING_CLOCK)


def feed_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees whose records differ between the change feed and the current export."""
    return reconcile_feed(
        read_input(spark, data_dir, "employee_feed"),
        read_input(spark, data_dir, "bronze_employees"),
    )
