"""Streaming data quality and activity metrics for the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterlake.functions.dates import (
    MICROS_PER_DAY,
    micros_between,
    month_number,
    date_to_month_number,
    utc_date,
    utc_period,
)
from musterlake.functions.employee import label_or_default
from musterlake.operators.expectations import count_rule_outcomes
from musterlake.plans.feed import is_delete
from musterlake.plans.silver import clean_employees, build_employee_rules
from musterlake.session import materialize, run_concurrently, short_lived_intermediates
from musterlake.sources.inputs import read_input
from musterlake.sources.replay import TableReplay
from musterlake.sources.warehouse import INTERNAL, Draft, Route, Table, Warehouse
from musterlake.streaming.runner import run_after_each_delivery, start_stream

DAILY_RULE_COUNTS = Table(
    "daily_rule_counts",
    "Rule outcomes per arrival day of the feed",
    {"quality": "audit"},
)
WEEKLY_CHANGES = Table(
    "weekly_changes",
    "HR changes per week and department",
    {"quality": "gold", "report_type": "change_activity"},
)
COUNTED_CHANGES = Table(
    "counted_changes", "The changes that the weekly counts include", INTERNAL
)
LATE_CHANGES = Table(
    "late_changes",
    "Changes that arrived over a week after they were made",
    {"quality": "quarantine"},
)

LATE_AFTER_DAYS = 7

_CHANGE_COUNTS = {"inserts": "insert", "updates": "update", "deletes": "delete"}

# The state store holds one row per day, so more shuffle partitions would only add checkpoint files.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": 2}


def stream_rule_counts(
    changes: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Count the outcomes of the eight quality rules per UTC arrival date. Hire dates are validated as of that date.

    Deletes have no payload and are excluded. Rule violations never fail this stream.
    """
    records = clean_employees(changes.where(~is_delete())).withColumn(
        "load_date", utc_date("ingestion_timestamp")
    )
    counts = count_rule_outcomes(
        records, build_employee_rules(F.col("load_date")), by=["load_date"]
    )

    def process_batch(draft: Draft, daily_counts: DataFrame, batch_id: int) -> None:
        draft.replace(DAILY_RULE_COUNTS, daily_counts)

    return start_stream(
        counts,
        warehouse,
        "rule_counts",
        process_batch,
        every=every,
        output_mode="complete",
        options=_SMALL_STATE_SETTINGS,
    )


def stream_weekly_changes(
    changes: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Count deduplicated changes by event-time week, and copy late arrivals to a side table.

    A watermark would drop out-of-order changes, and without one Spark's deduplication state would grow without
    bound. Counted IDs are therefore stored in a table, partitioned by month and sorted by arrival date. Redeliveries
    keep their original ingestion timestamp, so each batch is deduplicated only against its own arrival dates.
    """
    is_late = (
        micros_between("changed_at", "ingestion_timestamp")
        > LATE_AFTER_DAYS * MICROS_PER_DAY
    )
    classified_changes = changes.select(
        "change_id",
        utc_date("ingestion_timestamp").alias("arrived"),
        utc_period("changed_at", "week").alias("week_start"),
        label_or_default("department"),
        F.when(~is_late, F.col("change_type")).alias("timely_type"),
        F.when(is_late, F.struct("*")).alias("late_change"),
    )

    def process_batch(draft: Draft, batch: DataFrame, batch_id: int) -> None:
        with short_lived_intermediates(warehouse.spark):
            new_changes = materialize(
                _filter_uncounted_changes(draft, batch), "new_changes"
            )
            late_changes = new_changes.where(F.isnotnull("late_change")).select(
                "late_change.*"
            )
            writes = [
                lambda: _record_counted_ids(draft, new_changes),
                lambda: _update_weekly_counts(draft, new_changes),
            ]
            run_concurrently(
                warehouse.spark,
                [*writes, lambda: draft.append(LATE_CHANGES, late_changes)],
            )

    return start_stream(
        classified_changes, warehouse, "weekly_changes", process_batch, every=every
    )


def _filter_uncounted_changes(draft: Draft, batch: DataFrame) -> DataFrame:
    deduplicated = batch.dropDuplicates(["change_id"])
    if not draft.has(COUNTED_CHANGES):
        return deduplicated
    arrival_dates = batch.agg(F.collect_set("arrived")).first()[0]
    counted_ids = draft.read(
        COUNTED_CHANGES, {str(date_to_month_number(day)) for day in arrival_dates}
    )
    return deduplicated.join(
        counted_ids.where(F.col("arrived").isin(arrival_dates)),
        "change_id",
        "left_anti",
    )


def _record_counted_ids(draft: Draft, new_changes: DataFrame) -> None:
    ids = new_changes.select(
        "change_id", "arrived", month_number("arrived").alias("month")
    ).hint("rebalance", "month")
    route = Route(COUNTED_CHANGES, ["change_id", "arrived"])
    draft.split(
        ids.sortWithinPartitions("month", "arrived"), [route], part=F.col("month")
    )


def _update_weekly_counts(draft: Draft, new_changes: DataFrame) -> None:
    flags = {
        name: F.col("timely_type").eqNullSafe(change_type)
        for name, change_type in _CHANGE_COUNTS.items()
    }
    flags["late_changes"] = F.isnull("timely_type")
    counts = new_changes.select(
        "week_start",
        "department",
        *[flag.cast("long").alias(name) for name, flag in flags.items()],
    )
    if draft.has(WEEKLY_CHANGES):
        counts = counts.unionByName(draft.read(WEEKLY_CHANGES))
    draft.replace(
        WEEKLY_CHANGES,
        counts.groupBy("week_start", "department").sum(*flags).toDF(*counts.columns),
    )


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed across restarts, and return the rule outcomes per arrival date."""
    replay = TableReplay(read_input(spark, data_dir, "employee_feed"))
    warehouse = Warehouse.scratch(spark, "rule_monitor")
    run_after_each_delivery(
        replay.deliveries(), lambda: stream_rule_counts(replay.stream, warehouse)
    )
    return warehouse.read(DAILY_RULE_COUNTS)


def stream_change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed out of order and across restarts, and return change counts per week and department."""
    replay = TableReplay(read_input(spark, data_dir, "employee_feed"))
    warehouse = Warehouse.scratch(spark, "change_monitor")
    run_after_each_delivery(
        replay.deliveries(), lambda: stream_weekly_changes(replay.stream, warehouse)
    )
    return warehouse.read(WEEKLY_CHANGES)
