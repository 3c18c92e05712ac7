"""Erasure of employees' personal data from all warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK, RunClock
from musterlake.functions.numbers import or_zero
from musterlake.functions.text import normalize_text
from musterlake.operators.expectations import downgrade_fail_rules
from musterlake.operators.shaping import union_all
from musterlake.operators.skew import join_lookup
from musterlake.plans.bronze import BRONZE, publish_bronze
from musterlake.plans.gold import ALL_REPORTS, stage_reports
from musterlake.plans.history import HISTORY, merge_history
from musterlake.plans.silver import (
    SILVER,
    build_employee_rules,
    in_clusters,
    stage_silver,
)
from musterlake.quality.rules import QUARANTINE, quarantine_exports
from musterlake.session import (
    materialize,
    materialize_result,
    run_concurrently,
    short_lived_intermediates,
)
from musterlake.sources.inputs import read_input
from musterlake.sources.warehouse import (
    UNNAMED,
    Draft,
    Release,
    Route,
    Table,
    Warehouse,
)
from musterlake.streaming.current import PLACEMENTS, recount_departments

AUDITED_TABLES = {
    "bronze": BRONZE,
    "silver": SILVER,
    "history": HISTORY,
    "quarantine": QUARANTINE,
}

_NORMALIZED_ID = "_person"


def erase_employees(
    warehouse: Warehouse, requests: DataFrame, clock: RunClock
) -> list[str]:
    """Delete the ``employee_id`` values in ``requests`` from every table with that column, and rebuild the reports.

    Matching ignores case and surrounding spaces; a blank id matches nothing. Change logs and superseded rows are
    erased too. All tables are committed atomically and the call is idempotent. No other job may run concurrently.

    Obsolete files written by this run are deleted. Paths from earlier runs are returned, and erasure is complete only
    once they are deleted too. Malformed upload lines have no id and are not searched.
    """
    draft = warehouse.draft()
    with short_lived_intermediates(warehouse.spark):
        requested_ids = _materialize_requested_ids(requests)
        tables_with_id = [
            name
            for name, listing in draft.listings.items()
            if "employee_id" in listing.schema.names
        ]
        no_match_flags = run_concurrently(
            warehouse.spark,
            [
                _join_requested_ids(draft.stored(name), requested_ids).isEmpty
                for name in tables_with_id
            ],
        )
        affected_tables = _include_colocated_tables(
            draft,
            {
                name
                for name, no_match in zip(tables_with_id, no_match_flags)
                if not no_match
            },
        )
        run_concurrently(
            warehouse.spark,
            [
                partial(_rewrite_table, draft, name, requested_ids)
                for name in affected_tables
            ],
        )

    if SILVER.name in affected_tables and (
        reports := [report for report in ALL_REPORTS if draft.has(report.table)]
    ):
        stage_reports(draft, clock, reports)
    if PLACEMENTS.table.name in affected_tables:
        recount_departments(draft)
    draft.commit()
    warehouse.remove_own_unused_folders()
    return warehouse.unused_folders(releases_kept=1)


def count_rows_per_request(
    release: Release, requests: DataFrame, tables: Mapping[str, Table]
) -> DataFrame:
    """Count matching rows as ``dataset, request_id, rows``. A null ``request_id`` marks the dataset total."""
    return materialize_result(
        requests.sparkSession,
        partial(_count_rows, release, requests, tables),
        "request_rows",
    )


def _count_rows(
    release: Release, requests: DataFrame, tables: Mapping[str, Table]
) -> DataFrame:
    requested_ids = _materialize_requested_ids(requests)
    counts = []
    normalized_requests = requests.select(
        "request_id", normalize_text("employee_id").alias(_NORMALIZED_ID)
    )
    for dataset, table in tables.items():
        stored_ids = release.read(table).select("employee_id")
        counts_by_id = materialize(
            _join_requested_ids(stored_ids, requested_ids)
            .groupBy(_NORMALIZED_ID)
            .count(),
            "rows_per_person",
        )
        counts_with_total = union_all(
            [
                join_lookup(
                    normalized_requests, counts_by_id, [_NORMALIZED_ID], "left"
                ),
                stored_ids.groupBy().count(),
            ]
        )
        counts.append(
            counts_with_total.select(
                F.lit(dataset).alias("dataset"),
                "request_id",
                or_zero("count").alias("rows"),
            )
        )
    return union_all(counts)


def _materialize_requested_ids(requests: DataFrame) -> DataFrame:
    non_blank_ids = requests.select(
        normalize_text("employee_id").alias(_NORMALIZED_ID)
    ).where(F.col(_NORMALIZED_ID) != "")
    return materialize(non_blank_ids.distinct(), "people_to_erase")


def _join_requested_ids(
    df: DataFrame, people: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return join_lookup(
        df.withColumn(_NORMALIZED_ID, normalize_text("employee_id")),
        people,
        [_NORMALIZED_ID],
        how,
    )


def _include_colocated_tables(release: Release, table_names: set[str]) -> set[str]:
    """Add tables that share a folder with ``table_names``, since folders can only be deleted as a whole."""
    folders_by_table = {
        name: {path.split("/")[1] for path in listing.folders()}
        for name, listing in release.listings.items()
    }
    folders_to_delete = {
        folder for name in table_names for folder in folders_by_table[name]
    }
    return {
        name for name in folders_by_table if folders_by_table[name] & folders_to_delete
    }


def _rewrite_table(draft: Draft, name: str, people: DataFrame) -> None:
    table = draft.table(name)
    listing = draft.listing(name)

    def exclude_requested_ids(df: DataFrame) -> DataFrame:
        return (
            _join_requested_ids(df, people, "left_anti").drop(_NORMALIZED_ID)
            if "employee_id" in df.columns
            else df
        )

    partitions = {
        partition: draft.stored(name, folders)
        for partition, folders in listing.parts.items()
    }
    if UNNAMED in partitions:
        df = exclude_requested_ids(partitions.pop(UNNAMED))
        draft.append(table, in_clusters(df) if "clustered_by" in table.tags else df)
    if partitions:
        labelled_df = union_all(
            df.withColumn("_part", F.lit(partition))
            for partition, df in partitions.items()
        )
        draft.split(
            exclude_requested_ids(labelled_df),
            [Route(table, listing.schema.names)],
            part=F.col("_part"),
        )
    draft.unlist(table, listing.folders())


def employee_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, silver, history and quarantine, apply all erasure requests, and count the erased rows."""
    warehouse = Warehouse.scratch(spark, "erasure")
    requests = read_input(spark, data_dir, "erasure_requests")

    def write_bronze_and_silver() -> None:
        bronze = publish_bronze(
            warehouse, read_input(spark, data_dir, "bronze_employees")
        )
        draft = warehouse.draft()
        stage_silver(
            draft,
            bronze,
            REPORTING_CLOCK,
            downgrade_fail_rules(build_employee_rules(REPORTING_CLOCK.today)),
        )
        draft.commit()

    write_history = partial(
        merge_history, warehouse, read_input(spark, data_dir, "employee_feed")
    )
    write_quarantine = partial(
        quarantine_exports, warehouse, read_input(spark, data_dir, "employee_exports")
    )
    run_concurrently(spark, [write_bronze_and_silver, write_history, write_quarantine])

    counts_before = count_rows_per_request(
        warehouse.latest(), requests, AUDITED_TABLES
    ).withColumnRenamed("rows", "before")
    erase_employees(warehouse, requests, REPORTING_CLOCK)
    counts_after = count_rows_per_request(
        warehouse.latest(), requests, AUDITED_TABLES
    ).withColumnRenamed("rows", "after")
    return (
        union_all([counts_before, counts_after])
        .groupBy("dataset", "request_id")
        .agg(
            F.sum("before").alias("rows_before"),
            (F.sum("before") - F.sum("after")).alias("rows_erased"),
            F.sum("after").alias("rows_after"),
        )
    )
