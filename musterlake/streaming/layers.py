"""Incremental refresh of bronze, silver and the gold reports from append-only input.

Once all input is processed, every table equals the batch result for the same rows and clock.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterlake.clock import REPORTING_CLOCK, Clock, RunClock
from musterlake.functions.dates import month_number, utc_period
from musterlake.functions.employee import has_id
from musterlake.operators.expectations import Expectation, downgrade_fail_rules
from musterlake.operators.shaping import union_all
from musterlake.plans.bronze import BRONZE
from musterlake.plans.feed import arrival_quarter
from musterlake.plans.gold import (
    ALL_REPORTS,
    REPORTS,
    STATUSES,
    SUMMARY,
    Report,
    workforce_share,
)
from musterlake.plans.maintenance import follow_date, stage_batch
from musterlake.plans.silver import SILVER, build_employee_rules
from musterlake.schemas import BRONZE_SCHEMA, conform_to_schema
from musterlake.sources.inputs import read_input
from musterlake.sources.replay import TableReplay
from musterlake.sources.warehouse import Draft, Release, Warehouse
from musterlake.streaming.runner import (
    DatedStream,
    await_streams,
    run_after_each_delivery,
    start_stream,
    is_rule_violation,
)


def append_to_bronze(
    records: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Append a stream of employee records to bronze, unchanged and exactly once."""

    def process_batch(draft: Draft, batch: DataFrame, batch_id: int) -> None:
        draft.append(BRONZE, batch)

    return start_stream(records, warehouse, "bronze", process_batch, every=every)


def refresh_continuously(
    records: DataFrame,
    warehouse: Warehouse,
    clock: Clock = RunClock.now,
    *,
    reports: Sequence[Report] = ALL_REPORTS,
    rules: Sequence[Expectation] | None = None,
    keep_bronze: bool = True,
    every: str | None = None,
) -> DatedStream:
    """Append each batch to bronze and silver, and publish it with its rule counts and ``reports``.

    When the clock's date advances, tenure is recomputed and future-dated hires that are now due are loaded from
    bronze. Custom ``rules`` or ``keep_bronze=False`` therefore require a fixed clock. A batch that violates a fail
    rule stops the stream and is not published.
    """
    if callable(clock) and (rules is not None or not keep_bronze):
        raise ValueError("a running clock needs bronze and the standing rules")

    def process_batch(
        draft: Draft, batch: DataFrame, batch_id: int, now: RunClock
    ) -> None:
        stage_batch(
            draft,
            draft.append(BRONZE, batch) if keep_bronze else batch,
            batch_id,
            now,
            reports,
            rules,
        )

    return DatedStream(
        conform_to_schema(records, BRONZE_SCHEMA),
        warehouse,
        "silver",
        clock,
        process_batch,
        follow_date,
        every,
    )


def _start_replay_refresh(
    replay: TableReplay,
    warehouse: Warehouse,
    reports: Sequence[Report],
    rules: Sequence[Expectation] | None = None,
) -> DatedStream:
    """Start a refresh as of the reporting date. The replayed table is already bronze, so skip the bronze write."""
    records = replay.stream
    return refresh_continuously(
        records,
        warehouse,
        REPORTING_CLOCK,
        reports=reports,
        rules=rules,
        keep_bronze=False,
    )


def _replay_export(
    spark: SparkSession,
    data_dir: str,
    reports: Sequence[Report],
    rules: Sequence[Expectation] | None = None,
) -> Release:
    replay = TableReplay(read_input(spark, data_dir, "bronze_employees"))
    warehouse = Warehouse.scratch(spark, "continuous")
    run_after_each_delivery(
        replay.deliveries(),
        lambda: _start_replay_refresh(replay, warehouse, reports, rules),
    )
    return warehouse.latest()


def _replay_reports(
    spark: SparkSession, data_dir: str, reports: Sequence[Report]
) -> Release:
    return _replay_export(
        spark,
        data_dir,
        reports,
        downgrade_fail_rules(build_employee_rules(REPORTING_CLOCK.today)),
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into bronze across restarts, including a final restart with no new data, and return the table."""
    replay = TableReplay(read_input(spark, data_dir, "employee_feed"))
    warehouse = Warehouse.scratch(spark, "ingest")
    run_after_each_delivery(
        replay.deliveries(), lambda: append_to_bronze(replay.stream, warehouse)
    )
    await_streams(append_to_bronze(replay.stream, warehouse))
    return warehouse.read(BRONZE)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current export into silver across restarts, and return the table."""
    return _replay_export(spark, data_dir, reports=()).read(SILVER)


def stream_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current export across restarts, refreshing the summary each batch, and return its final version."""
    return SUMMARY.read(_replay_reports(spark, data_dir, [SUMMARY]))


def stream_gold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current export across restarts, refreshing the four grouped reports, and return their union."""
    grouped_reports = {
        name: report for name, report in REPORTS.items() if report is not SUMMARY
    }
    release = _replay_reports(spark, data_dir, list(grouped_reports.values()))

    def normalize_report(name: str, report: Report) -> DataFrame:
        df = release.read(report.table)
        if report is STATUSES:
            df = df.withColumn(
                "active_count",
                F.when(F.col("is_active"), F.col("employee_count")).otherwise(0),
            )
        if "percentage_of_workforce" not in df.columns:
            df = df.select("*", workforce_share(df))
        return df.select(
            F.lit(name).alias("report"),
            F.col(df.columns[0]).alias("label"),
            "employee_count",
            "active_count",
            "percentage_of_workforce",
            "avg_salary_zar",
            "avg_tenure_years",
        )

    return union_all(
        normalize_report(name, report) for name, report in grouped_reports.items()
    )


def stream_fail_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into silver by arrival quarter until an invalid ID fails it, and return one row per quarter.

    Later quarters are still delivered, and a restart verifies that the stream does not skip the failed batch.
    """
    feed = read_input(spark, data_dir, "employee_feed")
    replay = TableReplay(feed, arrival_quarter())
    warehouse = Warehouse.scratch(spark, "fail_stop")

    def try_refresh() -> bool:
        try:
            await_streams(_start_replay_refresh(replay, warehouse, reports=()))
        except StreamingQueryException as error:
            if not is_rule_violation(error):
                raise
            return False
        return True

    failed_quarter = None
    for quarter in replay.deliveries():
        if failed_quarter is None and not try_refresh():
            failed_quarter = quarter
    if failed_quarter is not None and try_refresh():
        raise RuntimeError(
            "the restart passed over the batch that had stopped the stream"
        )
    return _summarize_quarterly_outcomes(feed, warehouse.latest(), failed_quarter)


def _summarize_quarterly_outcomes(
    feed: DataFrame, release: Release, failed_quarter: int | None
) -> DataFrame:
    datasets = [
        feed.select(
            "ingestion_timestamp",
            has_id().alias("has_id"),
            F.lit(False).alias("in_silver"),
        )
    ]
    if release.has(SILVER):
        ingested_at = F.col("bronze_ingestion_timestamp").alias("ingestion_timestamp")
        datasets.append(
            release.read(SILVER).select(ingested_at, F.lit(True).alias("in_silver"))
        )
    quarter = month_number("quarter_start")
    cutoff = F.lit(failed_quarter).cast("int")
    outcome = (
        F.when(quarter == cutoff, "failed")
        .when(quarter > cutoff, "not_reached")
        .otherwise("published")
    )
    return (
        union_all(datasets)
        .groupBy(utc_period("ingestion_timestamp", "quarter").alias("quarter_start"))
        .agg(
            F.count_if(~F.col("in_silver")).alias("input_rows"),
            F.count_if(~F.col("has_id")).alias("bad_id_rows"),
            F.count_if("in_silver").alias("silver_rows"),
        )
        .select(
            "quarter_start",
            "input_rows",
            "bad_id_rows",
            outcome.alias("outcome"),
            "silver_rows",
        )
    )
