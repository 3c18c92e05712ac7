"""Simulate refresh failures on real exports and report what readers would have seen."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK, RunClock
from musterlake.operators.expectations import RuleViolation
from musterlake.operators.shaping import union_all
from musterlake.plans.bronze import publish_bronze
from musterlake.plans.exports import list_export_dates, select_export
from musterlake.plans.gold import DEPARTMENTS, SUMMARY
from musterlake.plans.refresh import build_inventory, refresh
from musterlake.plans.silver import SILVER
from musterlake.session import materialize, create_small_dataframe
from musterlake.sources.inputs import read_input
from musterlake.sources.warehouse import Release, Warehouse

_RUN_SCHEMA = (
    "export_date date, input_rows bigint, bad_id_rows bigint, outcome string, "
    "served_export_date date, silver_rows bigint, active_employees bigint"
)


class SimulatedInterruption(Exception):
    """Raised deliberately to interrupt a refresh partway through."""


def replay_exports(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """Overwrite bronze with each export in turn, refresh as of its date, and return one row per run.

    If an export fails id validation, the last good silver table and reports continue to be served.
    """
    runs = []
    for export_date in list_export_dates(exports):
        input_rows = publish_bronze(
            warehouse, select_export(exports, export_date)
        ).count()
        try:
            refresh(warehouse, None, RunClock.on(export_date))
            bad_id_rows, outcome = 0, "published"
        except RuleViolation as violation:
            bad_id_rows, outcome = violation.broken["valid_employee_id"], "failed"
        runs.append(
            (
                export_date,
                input_rows,
                bad_id_rows,
                outcome,
                *_get_served_stats(warehouse.latest()),
            )
        )
    return create_small_dataframe(warehouse.spark, runs, _RUN_SCHEMA)


def _get_served_stats(release: Release) -> tuple[date | None, int | None, int | None]:
    if not release.has(SILVER):
        return None, None, None
    served_date = date.fromisoformat(release.tag(SILVER, "as_of"))
    return (
        served_date,
        release.read(SILVER).count(),
        SUMMARY.read(release).first().active_employees,
    )


def refresh_keeps_last_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical exports and report what was served after each successful or failed refresh."""
    return replay_exports(
        Warehouse.scratch(spark, "export_replay"),
        read_input(spark, data_dir, "employee_exports"),
    )


def refresh_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh between silver and the reports, resume it, then rerun it.

    Returns each table's employee coverage after each of the three stages. The earliest export is published
    beforehand and must still be served until the resumed run completes.
    """
    exports = read_input(spark, data_dir, "employee_exports")
    current_export = read_input(spark, data_dir, "bronze_employees")
    warehouse = Warehouse.scratch(spark, "interrupted")
    earliest_date = min(list_export_dates(exports), default=REPORTING_CLOCK.as_of)
    refresh(
        warehouse, select_export(exports, earliest_date), RunClock.on(earliest_date)
    )

    def stop_after_silver(layer: str) -> None:
        if layer == "silver":
            raise SimulatedInterruption

    def snapshot_coverage(stage: str) -> DataFrame:
        tables = build_inventory(warehouse.latest()).where(F.col("dataset") != "bronze")
        return materialize(
            tables.select(F.lit(stage).alias("moment"), "dataset", "employees_covered"),
            "seen",
        )

    with suppress(SimulatedInterruption):
        refresh(
            warehouse,
            current_export,
            REPORTING_CLOCK,
            run_id="current",
            on_layer_built=stop_after_silver,
        )
    snapshots = [snapshot_coverage("stopped")]
    for stage in ("resumed", "rerun"):
        reopened_warehouse = Warehouse(spark, warehouse.folder.path, warehouse.database)
        refresh(reopened_warehouse, current_export, REPORTING_CLOCK, run_id="current")
        snapshots.append(snapshot_coverage(stage))
    return union_all(snapshots)


def refresh_all_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh normally, then as of the day before the first hire. The tables must end up empty, not stale."""
    bronze = read_input(spark, data_dir, "bronze_employees")
    first_hire_date = F.coalesce(F.min("hire_date"), REPORTING_CLOCK.today)
    pre_hire_date = bronze.agg(F.date_sub(first_hire_date, 1).cast("string")).first()[0]
    warehouse = Warehouse.scratch(spark, "emptied")

    def run_refresh(
        run_no: int, source_df: DataFrame | None, clock: RunClock
    ) -> DataFrame:
        refresh(warehouse, source_df, clock)
        metrics = warehouse.read(SUMMARY.table).select(
            F.lit(run_no).alias("run_no"),
            warehouse.read(SILVER).agg(F.count("*")).scalar().alias("silver_rows"),
            "total_employees",
            "retention_rate_pct",
            "avg_salary_zar",
            "avg_tenure_years",
            warehouse.read(DEPARTMENTS.table)
            .agg(F.count("*"))
            .scalar()
            .alias("department_rows"),
        )
        return materialize(metrics, "seen")

    return union_all(
        [
            run_refresh(1, bronze, REPORTING_CLOCK),
            run_refresh(2, None, RunClock(pre_hire_date, REPORTING_CLOCK.run_time)),
        ]
    )
