"""Gold layer: the five standard workforce reports.

Headcounts count rows, not distinct IDs. ``retention_rate_pct`` is the percentage of rows that are active;
see ``musterlake.analytics.headcount`` for turnover and retention over time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK, RunClock
from musterlake.functions.employee import label_or_default
from musterlake.functions.numbers import to_money, or_zero, percentage
from musterlake.functions.scales import label_rank
from musterlake.operators.expectations import downgrade_fail_rules
from musterlake.operators.shaping import grand_total
from musterlake.plans.silver import (
    SILVER,
    build_employee_rules,
    read_silver,
    stage_silver,
)
from musterlake.plans.totals import (
    active_share,
    mean_salary,
    mean_tenure,
    merge_totals,
    to_row_totals,
)
from musterlake.policy import NOT_SPECIFIED, SALARY_BANDS, TENURE_CATEGORIES, UNKNOWN
from musterlake.session import run_concurrently
from musterlake.sources.inputs import read_input
from musterlake.sources.warehouse import INTERNAL, Draft, Release, Table, Warehouse

TOTALS = Table(
    "report_totals", "Additive totals from which the reports are made", INTERNAL
)


@dataclass(frozen=True)
class Report:
    """A report definition: its target table, a function that computes its metrics from totals, and its sort order."""

    table: Table
    figures: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column | str]] = list
    headcount_column: str = "employee_count"

    def of(self, silver_df: DataFrame, clock: RunClock) -> DataFrame:
        """Build the sorted report from any DataFrame with the silver schema."""
        return self._in_order(self.from_totals(to_row_totals(silver_df), clock))

    def from_totals(self, totals: DataFrame, clock: RunClock) -> DataFrame:
        """Build the report for writing. It normally fits in one file, so sorting within partitions is enough."""
        report_df = self.figures(totals).withColumn("report_generated_at", clock.stamp)
        sort_cols = self.order()
        return report_df.sortWithinPartitions(*sort_cols) if sort_cols else report_df

    def read(self, release: Release) -> DataFrame:
        """Read the published report and apply its sort order."""
        return self._in_order(release.read(self.table))

    def _in_order(self, df: DataFrame) -> DataFrame:
        sort_cols = self.order()
        return df.orderBy(*sort_cols) if sort_cols else df


def _build_summary_report(totals: DataFrame) -> DataFrame:
    overall_df = merge_totals(
        merge_totals(totals, ["department", "location"]),
        [],
        F.count_distinct("department").alias("total_departments"),
        F.count_distinct("location").alias("total_locations"),
    )
    return overall_df.select(
        F.col("employee_count").alias("total_employees"),
        F.col("active_count").alias("active_employees"),
        (F.col("employee_count") - F.col("active_count")).alias("inactive_employees"),
        active_share(),
        mean_salary(),
        mean_tenure(),
        "total_departments",
        "total_locations",
    )


def _build_department_report(totals: DataFrame) -> DataFrame:
    return merge_totals(totals, [label_or_default("department")]).select(
        "department",
        "employee_count",
        "active_count",
        "inactive_count",
        active_share(),
        mean_salary(),
        to_money(or_zero("salary_min")).alias("min_salary_zar"),
        to_money(or_zero("salary_max")).alias("max_salary_zar"),
        mean_tenure(),
    )


def _build_distribution_report(
    totals: DataFrame, stand_ins: dict[str, object], counts: Sequence[str]
) -> DataFrame:
    """Group the workforce by the keys of ``stand_ins``. Nulls remain a separate group, shown as the key's default."""
    return merge_totals(totals, list(stand_ins)).select(
        *[
            F.coalesce(key, F.lit(default)).alias(key)
            for key, default in stand_ins.items()
        ],
        *counts,
        workforce_share(totals),
        mean_salary(),
        mean_tenure(),
    )


def workforce_share(totals: DataFrame) -> Column:
    """Return headcount as a percentage of the overall headcount in ``totals``. Rounded values may not sum to 100."""
    return percentage(
        F.col("employee_count"), grand_total(totals, "employee_count")
    ).alias("percentage_of_workforce")


def _define_gold_table(name: str, report_type: str, description: str) -> Table:
    return Table(name, description, {"quality": "gold", "report_type": report_type})


SUMMARY = Report(
    _define_gold_table(
        "quality_summary_report",
        "executive_summary",
        "Headcount, active share, mean pay and mean tenure overall",
    ),
    _build_summary_report,
    headcount_column="total_employees",
)
DEPARTMENTS = Report(
    _define_gold_table(
        "quality_by_department",
        "department_analysis",
        "Headcount, active share, pay and tenure per department",
    ),
    _build_department_report,
    lambda: [F.desc("employee_count"), "department"],
)
SALARIES = Report(
    _define_gold_table(
        "quality_salary_distribution",
        "compensation_analysis",
        "Share of the workforce in each salary band",
    ),
    partial(
        _build_distribution_report,
        stand_ins={"salary_band": NOT_SPECIFIED},
        counts=["employee_count", "active_count"],
    ),
    lambda: [label_rank(SALARY_BANDS, F.col("salary_band")), "salary_band"],
)
TENURES = Report(
    _define_gold_table(
        "quality_tenure_distribution",
        "tenure_analysis",
        "Share of the workforce in each tenure category",
    ),
    partial(
        _build_distribution_report,
        stand_ins={"tenure_category": UNKNOWN},
        counts=["employee_count", "active_count"],
    ),
    lambda: [
        label_rank(TENURE_CATEGORIES, F.col("tenure_category")),
        "tenure_category",
    ],
)
STATUSES = Report(
    _define_gold_table(
        "quality_employment_status",
        "status_monitoring",
        "Share of the workforce in each employment status",
    ),
    partial(
        _build_distribution_report,
        stand_ins={"status": UNKNOWN, "is_active": False},
        counts=["employee_count"],
    ),
    lambda: [F.desc("employee_count"), "status"],
)
REPORTS = {
    "summary": SUMMARY,
    "department": DEPARTMENTS,
    "salary": SALARIES,
    "tenure": TENURES,
    "status": STATUSES,
}
ALL_REPORTS = tuple(REPORTS.values())


def totals_are_current(release: Release) -> bool:
    """Return whether the stored totals cover exactly the rows currently in silver."""
    return release.has(TOTALS) and release.tag(TOTALS, "covers") == release.fingerprint(
        SILVER
    )


def stage_reports(
    draft: Draft,
    clock: RunClock,
    reports: Sequence[Report] = ALL_REPORTS,
    *,
    added: DataFrame | None = None,
    whole: DataFrame | None = None,
) -> None:
    """Write reports to the draft using a single scan of its silver table.

    To update incrementally, pass only the new silver rows as ``added``; the stored totals must cover all earlier rows.
    If the full silver dataset is available in a form that is cheaper to read than the table, pass it as ``whole``.
    """
    if added is None:
        totals = to_row_totals(draft.read(SILVER) if whole is None else whole)
    else:
        stored_totals = draft.read(TOTALS)
        totals = (
            to_row_totals(added)
            .select(*stored_totals.columns)
            .unionByName(stored_totals)
        )
    totals = draft.replace(
        TOTALS.tagged(covers=draft.fingerprint(SILVER)), merge_totals(totals)
    )

    def write_report(report: Report) -> None:
        draft.replace(report.table, report.from_totals(totals, clock))

    run_concurrently(
        draft.warehouse.spark, [partial(write_report, report) for report in reports]
    )


def publish_report(
    warehouse: Warehouse, bronze_df: DataFrame, clock: RunClock, report: Report
) -> Release:
    """Publish silver and one report derived from it. Invalid IDs are counted but do not fail the run."""
    draft = warehouse.draft()
    silver_df = stage_silver(
        draft, bronze_df, clock, downgrade_fail_rules(build_employee_rules(clock.today))
    )
    draft.replace(report.table, report.from_totals(to_row_totals(silver_df), clock))
    return draft.commit()


def _build_scratch_report(
    spark: SparkSession, data_dir: str, report: Report
) -> DataFrame:
    bronze_df = read_input(spark, data_dir, "bronze_employees")
    return report.read(
        publish_report(
            Warehouse.scratch(spark, "report"), bronze_df, REPORTING_CLOCK, report
        )
    )


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the executive summary of the current export: always exactly one row."""
    return _build_scratch_report(spark, data_dir, SUMMARY)


def gold_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the department report of the current export, largest department first."""
    return _build_scratch_report(spark, data_dir, DEPARTMENTS)


def gold_salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the salary band report of the current export, lowest band first."""
    return _build_scratch_report(spark, data_dir, SALARIES)


def gold_tenure_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the tenure report of the current export, shortest tenure first."""
    return _build_scratch_report(spark, data_dir, TENURES)


def gold_employment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the status report of the current export, most common status first."""
    return _build_scratch_report(spark, data_dir, STATUSES)


def preview_department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department report of the current export without publishing anything."""
    return DEPARTMENTS.of(read_silver(spark, data_dir), REPORTING_CLOCK)
