"""Table maintenance between full refreshes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK, RunClock
from musterlake.operators.expectations import (
    Expectation,
    drop_violations,
    downgrade_fail_rules,
)
from musterlake.operators.shaping import union_all
from musterlake.plans.bronze import BRONZE
from musterlake.plans.gold import ALL_REPORTS, Report, stage_reports, totals_are_current
from musterlake.plans.silver import (
    CLUSTER_COLUMNS,
    SILVER,
    build_employee_rules,
    enrich_employees,
    in_clusters,
    read_silver,
    stage_silver,
    tenure_columns,
)
from musterlake.session import run_concurrently
from musterlake.sources.compaction import (
    Layout,
    merge_folders,
    compact_fragmented_partitions,
    well_sized,
)
from musterlake.sources.inputs import read_input
from musterlake.sources.warehouse import UNNAMED, Draft, Table, Warehouse

TENURE_TRANSITIONS = Table(
    "tenure_moves",
    "Who entered silver or a new tenure category at the latest rollover",
    {"quality": "silver"},
)

_APPENDS = 4


def recluster(warehouse: Warehouse) -> DataFrame:
    """Compact silver into files clustered by department and status, and return it.

    Rows, description and tags are unchanged. If rows are appended concurrently, the rewrite fails
    with ``PublishConflict`` rather than losing them.
    """
    return compact(warehouse, SILVER.name, in_clusters)


def compact(
    warehouse: Warehouse, table_name: str, layout: Layout = well_sized
) -> DataFrame:
    """Compact the small files left by appends to a table, such as bronze or a log, into well-sized files."""
    draft = warehouse.draft()
    for partition, folders in draft.listing(table_name).parts.items():
        if partition == UNNAMED or len(folders) > 1:
            merge_folders(draft, table_name, partition, folders, layout)
    return draft.commit().read(table_name)


def count_files_per_cluster(stored_silver_df: DataFrame) -> DataFrame:
    """Count the files that must be opened to read each department and status combination."""
    file_path = (
        F.col("_metadata.file_path") if stored_silver_df.inputFiles() else F.lit("")
    )
    return stored_silver_df.groupBy(*CLUSTER_COLUMNS).agg(
        F.count("*").alias("employee_count"),
        F.min("hire_date").alias("first_hire_date"),
        F.max("hire_date").alias("last_hire_date"),
        F.count_distinct(file_path).alias("file_count"),
    )


def roll_over(warehouse: Warehouse, bronze_df: DataFrame, clock: RunClock) -> DataFrame:
    """Advance silver and any published reports to a later as-of date; return new hires and tenure category changes.

    ``bronze_df`` is the source that silver was built from. Only employees hired between the two dates are read from it.
    Existing rows get recomputed tenure columns and keep their clustering, so they are not shuffled.
    """
    draft = warehouse.draft()
    _stage_rollover(draft, bronze_df, clock)
    return draft.commit().read(TENURE_TRANSITIONS)


def _stage_rollover(draft: Draft, bronze_df: DataFrame, clock: RunClock) -> None:
    _stage_tenure(draft, bronze_df, clock)
    if published_reports := [
        report for report in ALL_REPORTS if draft.has(report.table)
    ]:
        stage_reports(draft, clock, published_reports)


def stage_batch(
    draft: Draft,
    batch_df: DataFrame,
    batch_id: int,
    clock: RunClock,
    reports: Sequence[Report] = ALL_REPORTS,
    rules: Sequence[Expectation] | None = None,
) -> None:
    """Apply a batch of bronze rows to silver and ``reports``, after advancing them to the clock's as-of date.

    For a given as-of date, batch cost is independent of silver's size because reports are built from stored totals.
    """
    if _is_stale(draft, clock):
        _stage_tenure(draft, draft.base.read(BRONZE), clock)
    is_incremental = totals_are_current(draft)
    appended_df = stage_silver(draft, batch_df, clock, rules, batch_id)
    compact_fragmented_partitions(draft, SILVER.name, in_clusters)
    if reports:
        stage_reports(
            draft, clock, reports, added=appended_df if is_incremental else None
        )


def follow_date(draft: Draft, clock: RunClock) -> None:
    """Advance silver and the reports to the clock's as-of date if they are stale, using the published bronze table."""
    if _is_stale(draft, clock):
        _stage_rollover(draft, draft.read(BRONZE), clock)


def _is_stale(draft: Draft, clock: RunClock) -> bool:
    return draft.tag(SILVER, "as_of") not in (None, str(clock.as_of))


def _stage_tenure(draft: Draft, bronze_df: DataFrame, clock: RunClock) -> None:
    silver_df = draft.read(SILVER)
    previous_as_of = draft.tag(SILVER, "as_of")
    if str(clock.as_of) < previous_as_of:
        raise ValueError(
            f"silver is as of {previous_as_of}; going back to {clock.as_of} needs a full refresh"
        )

    updated_cols = tenure_columns(clock.today) | {
        "silver_processed_timestamp": clock.stamp
    }
    updated_df = silver_df.withColumn(
        "old_category", F.col("tenure_category")
    ).withColumns(updated_cols)
    new_hires_df = enrich_employees(
        bronze_df.where(F.col("hire_date") > F.lit(previous_as_of).cast("date")), clock
    )
    valid_hires_df = drop_violations(new_hires_df, build_employee_rules(clock.today))
    combined_df = union_all(
        [
            updated_df.drop("old_category"),
            valid_hires_df.hint("rebalance", *CLUSTER_COLUMNS),
        ]
    )
    transitions_df = union_all(
        [
            updated_df.where(F.col("old_category") != F.col("tenure_category")),
            valid_hires_df,
        ]
    ).select(
        "employee_id",
        "hire_date",
        "old_category",
        F.col("tenure_category").alias("new_category"),
        "tenure_years",
    )
    run_concurrently(
        draft.warehouse.spark,
        [
            lambda: draft.replace(
                SILVER.tagged(as_of=clock.as_of),
                combined_df.sortWithinPartitions(*CLUSTER_COLUMNS),
            ),
            lambda: draft.replace(TENURE_TRANSITIONS, transitions_df),
        ],
    )


def silver_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from unclustered appends, recluster it, and return file counts per department and status."""
    silver_df = read_silver(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "recluster")
    for bucket in range(_APPENDS):
        draft = warehouse.draft()
        batch_df = silver_df.where(
            F.pmod(F.xxhash64("employee_id", "full_name"), _APPENDS) == bucket
        )
        draft.append(SILVER.tagged(as_of=REPORTING_CLOCK.as_of), batch_df)
        draft.commit()
    return count_files_per_cluster(recluster(warehouse))


def silver_tenure_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver as of the reporting date, advance it one month, and return new hires and category changes."""
    bronze_df = read_input(spark, data_dir, "bronze_employees")
    warehouse = Warehouse.scratch(spark, "rollover")
    draft = warehouse.draft()
    stage_silver(
        draft,
        bronze_df,
        REPORTING_CLOCK,
        downgrade_fail_rules(build_employee_rules(REPORTING_CLOCK.today)),
    )
    draft.commit()
    return roll_over(warehouse, bronze_df, REPORTING_CLOCK.months_later(1))
