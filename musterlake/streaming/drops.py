"""Exactly-once ingestion of uploaded CSV and JSON files into bronze."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampType

from musterlake.clock import REPORTING_CLOCK, Clock, RunClock, resolve_clock
from musterlake.operators.shaping import union_all
from musterlake.plans.bronze import BRONZE
from musterlake.plans.gold import REPORTS, SUMMARY, stage_reports
from musterlake.plans.maintenance import follow_date, stage_batch
from musterlake.plans.silver import SILVER, stage_silver
from musterlake.schemas import LANDED_SCHEMA, build_schema
from musterlake.session import short_lived_intermediates
from musterlake.sources.inputs import read_archives
from musterlake.sources.landing import (
    PARSERS,
    read_line_stream,
    bulk_listing,
    parse_lines,
    extract_uploaded_lines,
)
from musterlake.sources.replay import ArchiveReplay
from musterlake.sources.warehouse import Draft, Route, Table, Warehouse
from musterlake.streaming.runner import (
    DatedStream,
    await_streams,
    run_after_each_delivery,
    start_stream,
)

REJECTED_LINES = Table(
    "rejected_lines", "Uploaded lines that could not be read", {"quality": "quarantine"}
)
FILE_LEDGER = Table(
    "file_ledger",
    "Accepted and rejected lines of each uploaded file",
    {"quality": "audit"},
)

REJECTED_SCHEMA = build_schema(
    file_format=StringType(),
    source_file=StringType(),
    ingestion_timestamp=TimestampType(),
    line=StringType(),
)
LEDGER_SCHEMA = build_schema(
    file_format=StringType(),
    file_name=StringType(),
    accepted_rows=LongType(),
    rejected_rows=LongType(),
)

_STREAM = "uploads"

# Set on bronze while all of its rows have been processed for silver. Any other write to bronze clears the tag.
_IN_SILVER = "passed_to_silver"


def watch_landing_folders(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    *,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Append parsed lines from new files to bronze, quarantine malformed lines, and record per-file counts in the ledger.

    ``folders`` maps ``csv``, ``json`` or both to a folder. No business rules are applied, and a file re-uploaded
    under a different name is treated as a new file.
    """
    lines = _init_line_stream(warehouse, folders, batch_bytes)

    def process_batch(draft: Draft, batch: DataFrame, batch_id: int) -> None:
        _stage_uploads(draft, batch, folders, BRONZE)

    return start_stream(lines, warehouse, _STREAM, process_batch, every=every)


def publish_landed_files(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    clock: Clock = RunClock.now,
    *,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> DatedStream:
    """Process new files end to end, updating bronze, silver and all five reports in each batch.

    A batch with a missing ID fails the stream and is not published. If another writer has appended to bronze
    since the last batch, silver is fully rebuilt from bronze.
    """
    lines = _init_line_stream(warehouse, folders, batch_bytes)

    def stage_full_refresh(draft: Draft, now: RunClock) -> None:
        stage_silver(draft, draft.read(BRONZE), now)
        stage_reports(draft, now)

    def process_batch(
        draft: Draft, batch: DataFrame, batch_id: int, now: RunClock
    ) -> None:
        is_silver_in_sync = (
            draft.tag(BRONZE, _IN_SILVER) or not draft.listing(BRONZE).parts
        )
        accepted = _stage_uploads(
            draft, batch, folders, BRONZE.tagged(**{_IN_SILVER: "true"})
        )
        if is_silver_in_sync:
            stage_batch(draft, accepted, batch_id, now)
        else:
            stage_full_refresh(draft, now)

    if not (initial_draft := warehouse.draft()).has(SILVER):
        stage_full_refresh(initial_draft, resolve_clock(clock))
        initial_draft.commit()
    return DatedStream(
        lines, warehouse, _STREAM, clock, process_batch, follow_date, every
    )


def _init_line_stream(
    warehouse: Warehouse, folders: Mapping[str, str], batch_bytes: int | None
) -> DataFrame:
    """Declare the target tables so they are immediately readable, and return the stream of lines in ``folders``."""
    if not folders or not folders.keys() <= PARSERS.keys():
        raise ValueError(
            f"expected a folder for csv, json or both, got {sorted(folders)}"
        )
    draft = warehouse.draft()
    for table, schema in (
        (BRONZE, LANDED_SCHEMA),
        (REJECTED_LINES, REJECTED_SCHEMA),
        (FILE_LEDGER, LEDGER_SCHEMA),
    ):
        draft.declare(table, schema)
    draft.commit()

    # The number of sources cannot change once checkpointed. Unused formats watch an empty folder so they can be
    # enabled later.
    warehouse.folder.make("no_uploads")
    source_folders = dict.fromkeys(PARSERS, warehouse.folder / "no_uploads") | dict(
        folders
    )
    return read_line_stream(warehouse.spark, source_folders, batch_bytes)


def _stage_uploads(
    draft: Draft, batch: DataFrame, folders: Mapping[str, str], bronze: Table
) -> DataFrame:
    routes = [
        Route(bronze, LANDED_SCHEMA.names, F.col("is_accepted")),
        Route(REJECTED_LINES, REJECTED_SCHEMA.names),
    ]
    with short_lived_intermediates(draft.warehouse.spark):
        accepted, rejected = draft.split(
            parse_lines(extract_uploaded_lines(batch, folders)), routes
        )
    draft.append(FILE_LEDGER, _build_ledger(accepted, rejected))
    return accepted


def load_landed_files(
    warehouse: Warehouse, folders: Mapping[str, str], batch_bytes: int | None = None
) -> None:
    """Load the files added since the last call, blocking until done. Previously loaded files are not reread."""
    with bulk_listing(warehouse.spark):
        await_streams(
            watch_landing_folders(warehouse, folders, batch_bytes=batch_bytes)
        )


def _build_ledger(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    return (
        union_all(
            [
                accepted.withColumn("is_accepted", F.lit(True)),
                rejected.withColumn("is_accepted", F.lit(False)),
            ]
        )
        .groupBy("file_format", F.col("source_file").alias("file_name"))
        .agg(
            F.count_if("is_accepted").alias("accepted_rows"),
            F.count_if(~F.col("is_accepted")).alias("rejected_rows"),
        )
    )


def _ingest_archive(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark, "uploads")
    folders = ArchiveReplay(read_archives(spark, data_dir, file_format)).land_all()
    load_landed_files(warehouse, folders)
    return warehouse.read(BRONZE).drop("file_format")


def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV uploads as files, ingest them, and return the bronze table."""
    return _ingest_archive(spark, data_dir, "csv")


def bronze_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived JSON uploads as files, ingest them, and return the bronze table."""
    return _ingest_archive(spark, data_dir, "json")


def stream_ingest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV and JSON uploads incrementally across restarts, and return the file ledger."""
    replay = ArchiveReplay(read_archives(spark, data_dir, "csv", "json"))
    warehouse = Warehouse.scratch(spark, "uploads")
    for _ in replay.deliveries():
        load_landed_files(warehouse, replay.folders)
    return warehouse.read(FILE_LEDGER)


def stream_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uploads through the full pipeline, and return row counts and report metrics queried through SQL."""
    replay = ArchiveReplay(read_archives(spark, data_dir, "csv", "json"))
    warehouse = Warehouse.scratch(spark, "continuous_uploads")
    with bulk_listing(spark):
        run_after_each_delivery(
            replay.deliveries(),
            lambda: publish_landed_files(warehouse, replay.folders, REPORTING_CLOCK),
        )

    def query_table(table: Table) -> DataFrame:
        return spark.sql(f"SELECT * FROM {warehouse.database}.{table.name}")

    total_label = F.lit("all")
    datasets = [
        query_table(table).agg(
            F.lit(name).alias("dataset"),
            total_label.alias("label"),
            F.count("*").alias("employee_count"),
        )
        for name, table in (("bronze", BRONZE), ("silver", SILVER))
    ]
    for name, report in REPORTS.items():
        report_df = query_table(report.table).withColumnRenamed(
            report.headcount_column, "employee_count"
        )
        label = total_label if report is SUMMARY else report_df[0]
        metric_cols = "employee_count", "avg_salary_zar", "avg_tenure_years"
        datasets.append(
            report_df.select(
                F.lit(name).alias("dataset"), label.alias("label"), *metric_cols
            )
        )
    return union_all(datasets)
