"""Row-level flags, per-rule metrics and quarantine for the eight built-in data quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK
from musterlake.functions.numbers import percentage
from musterlake.operators.expectations import (
    DROP,
    FAIL,
    broken_rules,
    flag_rows,
    passes_all,
    count_rule_outcomes,
)
from musterlake.plans.silver import (
    clean_employees,
    build_employee_rules,
    record_counts,
    silver_enrich,
)
from musterlake.sources.inputs import read_input
from musterlake.sources.warehouse import Route, Table, Warehouse

QUARANTINE = Table(
    "quarantined_exports",
    "Export rows that break a fail or drop rule",
    {"quality": "quarantine"},
)
PASSED = Table(
    "passed_exports",
    "Export rows that break no fail or drop rule",
    {"quality": "bronze"},
)

# Silver fills in a missing department or location, so those two rules do not trigger quarantine.
_QUARANTINE_RULES = (
    "valid_employee_id",
    "valid_name",
    "valid_salary",
    "valid_hire_date",
)


def quarantine_exports(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """Route each export row, unchanged, to the quarantine or passed table, and return the quarantine table.

    Rows are validated as of their own ``export_date``. Both tables are partitioned by that date, so reprocessing
    a corrected export overwrites only its own partition.
    """
    rules = [
        rule
        for rule in build_employee_rules(F.col("export_date"))
        if rule.name in _QUARANTINE_RULES
    ]
    flagged_df = exports.withColumns(
        {
            "failed_rules": broken_rules(rules),
            "action": F.when(passes_all(rules, FAIL), DROP).otherwise(FAIL),
        }
    )
    draft = warehouse.draft()
    draft.split(
        flagged_df,
        [
            Route(PASSED, exports.columns, F.col("failed_rules") == ""),
            Route(QUARANTINE, flagged_df.columns),
        ],
        part=F.col("export_date"),
        replacing=True,
    )
    return draft.commit().read(QUARANTINE)


def compute_rule_trend(exports: DataFrame) -> DataFrame:
    """Return each rule's metrics per export, evaluated as of the export date, with the previous failure rate."""
    failed_pct = percentage(F.col("failed"), F.col("passed") + F.col("failed"))
    previous_failed_pct = F.lag(failed_pct).over(
        Window.partitionBy("rule").orderBy("export_date")
    )
    counts_df = count_rule_outcomes(
        clean_employees(exports),
        build_employee_rules(F.col("export_date")),
        by=["export_date"],
    )
    return counts_df.withColumns(
        {"failed_pct": failed_pct, "previous_failed_pct": previous_failed_pct}
    )


def export_rule_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate trend of each rule across the historical exports."""
    return compute_rule_trend(read_input(spark, data_dir, "employee_exports"))


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee ID and one pass flag per rule for every row of the current export."""
    rules = build_employee_rules(REPORTING_CLOCK.today)
    return flag_rows(silver_enrich(spark, data_dir), rules).select(
        "employee_id", *[rule.name for rule in rules]
    )


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return per-rule pass and fail counts for the current export."""
    counts_df = count_rule_outcomes(
        silver_enrich(spark, data_dir), build_employee_rules(REPORTING_CLOCK.today)
    )
    draft = Warehouse.scratch(spark, "rule_counts").draft()
    stored_df = record_counts(draft, counts_df, REPORTING_CLOCK)
    draft.commit()
    return stored_df.select(*counts_df.columns)


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows of the historical exports, with their raw values and failed rules."""
    return quarantine_exports(
        Warehouse.scratch(spark, "quarantine"),
        read_input(spark, data_dir, "employee_exports"),
    )
