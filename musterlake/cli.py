"""Command line entry points for schedulers and ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from musterlake.clock import Clock, RunClock
from musterlake.operators.expectations import RuleViolation
from musterlake.plans.bronze import BRONZE
from musterlake.plans.current import merge_batch
from musterlake.plans.history import merge_history
from musterlake.plans.maintenance import compact, recluster, roll_over
from musterlake.plans.refresh import build_inventory, refresh, refresh_generated
from musterlake.privacy.erasure import erase_employees
from musterlake.quality.corrections import replay_corrections
from musterlake.quality.rules import quarantine_exports
from musterlake.schemas import (
    BRONZE_SCHEMA,
    EXPORT_SCHEMA,
    FEED_SCHEMA,
    SchemaMismatch,
    conform_to_schema,
)
from musterlake.session import session_builder
from musterlake.sources.landing import bulk_listing, create_file_stream_reader
from musterlake.sources.warehouse import Release, Table, Warehouse
from musterlake.streaming.current import follow_clean_employees, follow_departments
from musterlake.streaming.drops import publish_landed_files
from musterlake.streaming.layers import refresh_continuously
from musterlake.streaming.monitors import stream_rule_counts, stream_weekly_changes
from musterlake.streaming.runner import await_streams, is_rule_violation
from musterlake.streaming.workforce import stream_workforce

Options = argparse.Namespace

# The exit status when the input is refused. Retrying cannot help until somebody mends it.
EXIT_BAD_INPUT = 3

DEFAULT_BATCH_BYTES = 16 << 30


def _refresh(warehouse: Warehouse, options: Options) -> None:
    """Refresh bronze, silver and the reports from a Parquet export."""
    source = warehouse.spark.read.parquet(options.source)
    _list(refresh(warehouse, source, _clock(options), run_id=options.run_id))


def _generate(warehouse: Warehouse, options: Options) -> None:
    """Refresh all tables from synthetic employees."""
    _list(refresh_generated(warehouse, options.rows, _clock(options)))


def _load(warehouse: Warehouse, options: Options) -> None:
    """Keep bronze, silver and the reports current from landing CSV and JSON files."""
    folders = {
        name: folder
        for name, folder in (("csv", options.csv), ("json", options.json))
        if folder
    }
    if not folders:
        raise SystemExit("load needs --csv, --json or both")
    pace = {"every": options.every, "batch_bytes": options.batch_bytes}
    with bulk_listing(warehouse.spark):
        await_streams(
            publish_landed_files(
                warehouse, folders, _build_streaming_clock(options), **pace
            )
        )
    _list(warehouse.latest())


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Keep bronze, silver and the reports current from a folder of arriving Parquet files."""
    arriving = (
        create_file_stream_reader(warehouse.spark, options.batch_bytes)
        .schema(BRONZE_SCHEMA)
        .parquet(options.source)
    )
    await_streams(
        refresh_continuously(
            arriving, warehouse, _build_streaming_clock(options), every=options.every
        )
    )


def _follow(warehouse: Warehouse, options: Options) -> None:
    """Keep the clean current table, live departments and feed monitors current from arriving feed files."""
    changes = _read_change_stream(warehouse, options)
    every = options.every
    await_streams(
        follow_clean_employees(
            changes, warehouse, _build_streaming_clock(options), every=every
        ),
        follow_departments(changes, warehouse, every=every),
        stream_rule_counts(changes, warehouse, every=every),
        stream_weekly_changes(changes, warehouse, every=every),
    )


def _workforce(warehouse: Warehouse, options: Options) -> None:
    """Keep silver, with one row per employee, and the reports current from arriving feed files."""
    changes = _read_change_stream(warehouse, options)
    await_streams(
        stream_workforce(
            changes, warehouse, _build_streaming_clock(options), every=options.every
        )
    )


def _quarantine(warehouse: Warehouse, options: Options) -> None:
    """Sort dated exports into passing and quarantined rows."""
    quarantine_exports(
        warehouse,
        conform_to_schema(warehouse.spark.read.parquet(options.source), EXPORT_SCHEMA),
    )


def _mend(warehouse: Warehouse, options: Options) -> None:
    """Release the quarantined export rows that a Parquet batch of feed changes corrects."""
    tried = replay_corrections(
        warehouse,
        conform_to_schema(warehouse.spark.read.parquet(options.source), FEED_SCHEMA),
    )
    tried.groupBy("released").count().show()


def _erase(warehouse: Warehouse, options: Options) -> None:
    """Erase the employees in a Parquet list from all tables, and print the folders that are left to delete."""
    for folder in erase_employees(
        warehouse, warehouse.spark.read.parquet(options.source), _clock(options)
    ):
        print(folder)


def _job(warehouse: Warehouse, options: Options) -> None:
    """Run a ready-made job on a data folder, and publish its result under the job's name."""
    job = options.name
    table = Table(
        job.__name__, inspect.getdoc(job).splitlines()[0], {"made_by": job.__module__}
    )
    warehouse.replace(table, job(warehouse.spark, options.data))


def _merge(warehouse: Warehouse, options: Options) -> None:
    """Merge a Parquet batch of feed changes into the current table and the history."""
    changes = conform_to_schema(
        warehouse.spark.read.parquet(options.source), FEED_SCHEMA
    )
    merge_batch(warehouse, changes, options.source)
    merge_history(warehouse, changes)


def _recluster(warehouse: Warehouse, options: Options) -> None:
    """Rewrite silver into few files, clustered by department and status."""
    recluster(warehouse)


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Merge a table's small appends into well-sized files."""
    compact(warehouse, options.table)


def _rollover(warehouse: Warehouse, options: Options) -> None:
    """Move silver and the reports to a later as-of date."""
    bronze = (
        warehouse.spark.read.parquet(options.source)
        if options.source
        else warehouse.read(BRONZE)
    )
    moves = roll_over(warehouse, bronze, _clock(options))
    moves.groupBy("old_category", "new_category").count().show(truncate=False)


def _show(warehouse: Warehouse, options: Options) -> None:
    """Print the first rows of a published table."""
    warehouse.read(options.table).show(options.rows, truncate=False)


def _unused(warehouse: Warehouse, options: Options) -> None:
    """Print the data folders that the newest releases no longer need."""
    for folder in warehouse.unused_folders(options.keep):
        print(folder)


def _list(release: Release) -> None:
    build_inventory(release).drop("dataset").show(truncate=False)


def _read_change_stream(warehouse: Warehouse, options: Options) -> DataFrame:
    return (
        create_file_stream_reader(warehouse.spark, options.batch_bytes)
        .schema(FEED_SCHEMA)
        .parquet(options.source)
    )


def _build_streaming_clock(options: Options) -> Clock:
    """Whatever the options do not pin is read anew each time."""
    return lambda: _clock(options)


def _clock(options: Options) -> RunClock:
    run_time = options.run_time or datetime.now(timezone.utc)
    run_time = (
        run_time.astimezone(timezone.utc)
        if run_time.tzinfo
        else run_time.replace(tzinfo=timezone.utc)
    )
    return RunClock(options.as_of or run_time.date(), run_time)


def _ready_made_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        job = pkgutil.resolve_name(f"{__package__}.{name}")
    except (ImportError, AttributeError, ValueError):
        job = None
    if not inspect.isfunction(job) or list(inspect.signature(job).parameters)[:2] != [
        "spark",
        "data_dir",
    ]:
        raise argparse.ArgumentTypeError(f"{name} is not a ready-made job")
    return job


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="musterlake", description="Workforce analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Warehouse, Options], None],
        *,
        dated: bool = False,
        streams: bool = False,
    ) -> Callable:
        own = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        own.add_argument(
            "--target", required=True, help="the folder of the published tables"
        )
        own.add_argument(
            "--database",
            help="a database, or catalog.database, in which to name the tables",
        )
        if dated or streams:
            own.add_argument(
                "--as-of",
                type=date.fromisoformat,
                help="default: the UTC date of the run time",
            )
            own.add_argument(
                "--run-time",
                type=datetime.fromisoformat,
                help="UTC unless it names a zone; default: now",
            )
        if streams:
            own.add_argument(
                "--every",
                help="keep running at this interval, such as '5 minutes'; default: drain, stop",
            )
            own.add_argument(
                "--batch-bytes",
                type=int,
                default=DEFAULT_BATCH_BYTES,
                help="the input of one batch",
            )
        return own.add_argument

    option = command(_refresh, dated=True)
    option("--source", required=True)
    option(
        "--run-id",
        help="repeat it, with the same run time, to resume a run that stopped",
    )
    option = command(_generate, dated=True)
    option("--rows", type=int, default=200)
    option = command(_load, streams=True)
    option("--csv", help="the landing folder of CSV files")
    option("--json", help="the landing folder of JSON-lines files")
    for run in (_stream, _follow, _workforce):
        command(run, streams=True)("--source", required=True)
    for run in (_merge, _quarantine, _mend):
        command(run)("--source", required=True)
    option = command(_erase, dated=True)
    option("--source", required=True, help="the requests, with a column employee_id")
    option = command(_job)
    option(
        "name",
        type=_ready_made_job,
        help="module and job, such as analytics.pay.salary_percentiles",
    )
    option("--data", required=True, help="the folder of the raw tables")
    command(_recluster)
    option = command(_compact)
    option("table")
    option = command(_rollover, dated=True)
    option(
        "--source",
        help="the rows that silver was built from; default: published bronze",
    )
    option = command(_show)
    option("table")
    option("--rows", type=int, default=20)
    option = command(_unused)
    option("--keep", type=int, default=2, help="how many releases must stay readable")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        options.run(Warehouse(spark, options.target, options.database), options)
    except (RuleViolation, SchemaMismatch, StreamingQueryException) as error:
        if isinstance(error, StreamingQueryException) and not is_rule_violation(error):
            raise
        print(f"input refused: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    return 0
