"""Full refresh: rebuild bronze, silver and the five reports, and publish them atomically."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK, RunClock
from musterlake.functions.numbers import or_zero
from musterlake.operators.expectations import Expectation, RuleViolation
from musterlake.operators.shaping import union_all
from musterlake.plans.bronze import BRONZE
from musterlake.plans.gold import DEPARTMENTS, REPORTS, SALARIES, stage_reports
from musterlake.plans.silver import RULE_COUNTS, SILVER, record_counts, stage_silver
from musterlake.schemas import BRONZE_SCHEMA, conform_to_schema
from musterlake.session import run_concurrently
from musterlake.sources.generator import generate_employees
from musterlake.sources.inputs import read_archives, read_input
from musterlake.sources.replay import ArchiveReplay
from musterlake.sources.warehouse import Draft, Release, Table, Warehouse
from musterlake.streaming.drops import load_landed_files

REFRESH_LOG = Table(
    "refresh_log",
    "The outcome of each refresh and the rules that stopped it",
    {"quality": "audit"},
)


def refresh(
    warehouse: Warehouse,
    source_df: DataFrame | None,
    clock: RunClock,
    *,
    rules: Sequence[Expectation] | None = None,
    run_id: str | None = None,
    on_layer_built: Callable[[str], object] = lambda layer: None,
) -> Release:
    """Rebuild all tables from ``source_df``, or silver and the reports from published bronze if it is None.

    Readers see the previous tables until all new ones are committed. If a ``FAIL`` rule is violated, only the
    refresh log and rule counts are updated, and ``RuleViolation`` is raised.

    ``run_id`` identifies one input. A retry with the same ID and clock as an interrupted run reuses the
    layers that run completed, provided nothing was published in between.
    """
    draft = warehouse.draft(
        run_id and f"{run_id} {clock.as_of} {clock.run_time.timestamp()}"
    )
    if source_df is not None and not draft.recall(BRONZE):
        draft.replace(BRONZE, conform_to_schema(source_df, BRONZE_SCHEMA))
        draft.remember(BRONZE)
        on_layer_built("bronze")

    if not draft.recall(SILVER, RULE_COUNTS):
        try:
            stage_silver(draft, draft.read(BRONZE), clock, rules)
        except RuleViolation as violation:
            _publish_failure(warehouse, clock, violation)
            raise
        draft.remember(SILVER, RULE_COUNTS)
        on_layer_built("silver")

    run_concurrently(
        warehouse.spark,
        [
            lambda: stage_reports(draft, clock),
            lambda: _log_refresh(draft, clock, "published"),
        ],
    )
    on_layer_built("gold")
    return draft.commit()


def refresh_generated(
    warehouse: Warehouse, employee_count: int, clock: RunClock
) -> Release:
    """Refresh all tables from ``employee_count`` synthetic employees."""
    return refresh(
        warehouse, generate_employees(warehouse.spark, employee_count, clock), clock
    )


def refresh_from_files(
    warehouse: Warehouse, landing_dirs: Mapping[str, str], clock: RunClock
) -> Release:
    """Ingest new files from ``landing_dirs`` into bronze, then refresh silver and the reports."""
    load_landed_files(warehouse, landing_dirs)
    return refresh(warehouse, None, clock)


def build_inventory(release: Release) -> DataFrame:
    """Return the tags, row count and headcount of bronze, silver and each report, read directly from the tables."""
    datasets = {"bronze": (BRONZE, F.lit(1)), "silver": (SILVER, F.lit(1))} | {
        name: (report.table, F.col(report.headcount_column))
        for name, report in REPORTS.items()
    }
    return union_all(
        release.read(table).agg(
            F.lit(dataset).alias("dataset"),
            F.lit(table.name).alias("table_name"),
            F.lit(release.tag(table, "quality")).alias("layer"),
            F.lit(release.tag(table, "report_type"))
            .cast("string")
            .alias("report_type"),
            F.count("*").alias("row_count"),
            or_zero(F.sum(headcount)).alias("employees_covered"),
        )
        for dataset, (table, headcount) in datasets.items()
        if release.has(table)
    )


def _publish_failure(
    warehouse: Warehouse, clock: RunClock, violation: RuleViolation
) -> None:
    audit_draft = warehouse.draft()
    record_counts(audit_draft, violation.counts, clock)
    _log_refresh(audit_draft, clock, "failed", ",".join(violation.broken))
    audit_draft.commit()


def _log_refresh(
    draft: Draft, clock: RunClock, outcome: str, violated_rules: str | None = None
) -> None:
    log_entry_df = draft.warehouse.spark.range(0, 1, numPartitions=1).select(
        clock.today.alias("as_of"),
        clock.stamp.alias("run_time"),
        F.lit(outcome).alias("outcome"),
        F.lit(violated_rules).cast("string").alias("broken_rules"),
    )
    draft.append(REFRESH_LOG, log_entry_df)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all seven tables from the current export, and return an inventory of the published tables."""
    source_df = read_input(spark, data_dir, "bronze_employees")
    return build_inventory(
        refresh(Warehouse.scratch(spark, "refresh"), source_df, REPORTING_CLOCK)
    ).drop("dataset")


def generated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a demo refresh on synthetic data with the current export's row count, and return the salary report."""
    employee_count = read_input(spark, data_dir, "bronze_employees").count()
    return SALARIES.read(
        refresh_generated(
            Warehouse.scratch(spark, "demonstration"), employee_count, REPORTING_CLOCK
        )
    )


def files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the archived CSV and JSON uploads through every layer, and return the department report."""
    landing_dirs = ArchiveReplay(
        read_archives(spark, data_dir, "csv", "json")
    ).land_all()
    return DEPARTMENTS.read(
        refresh_from_files(
            Warehouse.scratch(spark, "uploads"), landing_dirs, REPORTING_CLOCK
        )
    )
