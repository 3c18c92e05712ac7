"""Stream the change feed into the silver table and the five reports, keeping them current across date rollovers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK, Clock, RunClock
from musterlake.functions.dates import utc_date
from musterlake.functions.employee import full_name
from musterlake.functions.numbers import or_zero
from musterlake.operators.shaping import union_all
from musterlake.plans.current import CurrentTable
from musterlake.plans.feed import arrival_quarter
from musterlake.plans.gold import SUMMARY, TENURES, stage_reports
from musterlake.plans.silver import SILVER, enrich_employees, tenure_columns
from musterlake.policy import TENURE_CATEGORIES
from musterlake.session import create_small_dataframe
from musterlake.sources.inputs import read_input
from musterlake.sources.replay import TableReplay
from musterlake.sources.warehouse import Draft, Table, Warehouse
from musterlake.streaming.current import stage_valid_changes
from musterlake.streaming.runner import DatedStream

DAILY_METRICS = Table(
    "daily_figures",
    "The main figures of the reports on each date",
    {"quality": "audit"},
)

_METRICS_SCHEMA = (
    "as_of_date date, total_employees long, active_employees long, "
    "entry_count long, mid_count long, senior_count long, avg_tenure_years decimal(10, 2)"
)


def stream_workforce(
    changes_df: DataFrame,
    warehouse: Warehouse,
    clock: Clock = RunClock.now,
    *,
    every: str | None = None,
) -> DatedStream:
    """Merge each employee's latest valid change into silver, refresh the reports, and log daily metrics.

    On date rollover, tenure is recomputed and future-dated hires that are now due are added, even without new input.
    This silver table has one row per employee, so it must not share a warehouse with a batch refresh.
    """
    table_def = Table(SILVER.name, SILVER.description, {"quality": "silver"})
    silver_table = CurrentTable(
        table_def, enrich_employees(changes_df, REPORTING_CLOCK).columns
    )
    setup_draft = warehouse.draft()
    setup_draft.declare(
        DAILY_METRICS,
        create_small_dataframe(warehouse.spark, [], _METRICS_SCHEMA).schema,
    )
    setup_draft.commit()

    def is_stale(draft: Draft, now: RunClock) -> bool:
        return draft.tag(SILVER, "as_of") not in (None, str(now.as_of))

    def process_batch(
        draft: Draft, batch_df: DataFrame | None, batch_id: int | None, now: RunClock
    ) -> None:
        if is_stale(draft, now):
            # full_name does not depend on the date, but is cheaper to recompute than to shuffle.
            recomputed_cols = {
                "silver_processed_timestamp": now.stamp,
                "full_name": full_name("first_name", "last_name"),
            }
            stage_valid_changes(
                draft,
                silver_table,
                batch_df,
                now,
                tenure_columns(now.today) | recomputed_cols,
            )
            stage_reports(
                draft, now, whole=draft.stored(SILVER).where(~F.col("is_deleted"))
            )
        else:
            stage_valid_changes(draft, silver_table, batch_df, now)
            stage_reports(draft, now)
        _log_daily_metrics(draft, now)

    def on_date_change(draft: Draft, now: RunClock) -> None:
        if is_stale(draft, now):
            process_batch(draft, None, None, now)

    return DatedStream(
        changes_df, warehouse, "workforce", clock, process_batch, on_date_change, every
    )


def _log_daily_metrics(draft: Draft, now: RunClock) -> None:
    category = F.col("tenure_category")
    category_counts = [
        F.when(category == label, F.col("employee_count"))
        for label in TENURE_CATEGORIES.labels
    ]
    reports_df = union_all(
        [draft.read(SUMMARY.table), draft.read(TENURES.table).drop("avg_tenure_years")]
    )
    metrics_df = reports_df.agg(
        now.today,
        F.max("total_employees"),
        F.max("active_employees"),
        *[or_zero(F.sum(headcount)) for headcount in category_counts],
        F.max("avg_tenure_years"),
    )
    other_dates_df = draft.read(DAILY_METRICS).where(F.col("as_of_date") != now.today)
    draft.replace(DAILY_METRICS, other_dates_df.union(metrics_df).coalesce(1))


def stream_advancing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed by arrival quarter on a simulated clock, advance one idle day, and return the daily metrics."""
    feed_df = read_input(spark, data_dir, "employee_feed")
    max_date_by_quarter = dict(
        feed_df.groupBy(arrival_quarter())
        .agg(F.max(utc_date("ingestion_timestamp")))
        .collect()
    )
    if not max_date_by_quarter:
        return create_small_dataframe(spark, [], _METRICS_SCHEMA)

    replay = TableReplay(feed_df, arrival_quarter())
    warehouse = Warehouse.scratch(spark, "advancing")
    today = min(max_date_by_quarter.values())
    stream = stream_workforce(
        replay.stream, warehouse, lambda: RunClock.on(today), every="200 milliseconds"
    )
    try:
        deliveries = replay.deliveries()
        for batch_id, today in enumerate(sorted(max_date_by_quarter.values())):
            next(deliveries)
            while warehouse.latest().progress.get("workforce") != batch_id:
                stream.query.processAllAvailable()
        today += timedelta(days=1)
        stream.processAllAvailable()
    finally:
        stream.stop()
    return warehouse.read(DAILY_METRICS)
