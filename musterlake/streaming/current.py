"""Change data capture (CDC) streams that maintain the latest state of each employee.

State is stored in the published tables and no watermark is used, so changes are never dropped for arriving late.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterlake.clock import REPORTING_CLOCK, Clock, RunClock
from musterlake.functions.employee import label_or_default, has_id, status_is
from musterlake.functions.numbers import is_positive_finite, or_zero
from musterlake.operators.expectations import (
    DROP,
    FAIL,
    Expectation,
    broken_rules,
    passes_all,
)
from musterlake.operators.shaping import union_all
from musterlake.plans.current import REJECTED_CHANGES, CurrentTable
from musterlake.plans.feed import CHANGE_ORDER, is_delete
from musterlake.plans.silver import build_employee_rules, enrich_employees
from musterlake.session import run_concurrently
from musterlake.sources.inputs import read_input
from musterlake.sources.replay import TableReplay
from musterlake.sources.warehouse import INTERNAL, Draft, Table, Warehouse
from musterlake.streaming.runner import (
    DatedStream,
    run_after_each_delivery,
    start_stream,
)

_CLEAN_FIELDS = (
    "full_name",
    "email",
    "department",
    "salary",
    "hire_date",
    "status",
    "is_active",
)

CLEAN_EMPLOYEES = CurrentTable(
    Table(
        "clean_employees",
        "The latest valid record of each employee, cleaned",
        {"quality": "silver"},
    ),
    ("employee_id", *_CLEAN_FIELDS),
)
PLACEMENTS = CurrentTable(
    Table("placements", "The department and active pay of each employee", INTERNAL),
    ("employee_id", "department", "is_active", "active_pay"),
)
PLACEMENT_TOTALS = Table(
    "placement_totals",
    "Headcount and payroll per department, in whole numbers",
    INTERNAL,
)
LIVE_DEPARTMENTS = Table(
    "live_departments",
    "Live headcount and payroll per department",
    {"quality": "gold", "report_type": "live_headcount"},
)

_PAY_MANTISSA_SCALE = 1e15


def follow_clean_employees(
    changes: DataFrame,
    warehouse: Warehouse,
    clock: Clock = RunClock.now,
    *,
    every: str | None = None,
) -> DatedStream:
    """Merge valid changes and all deletes into ``clean_employees``, and quarantine the rest unmodified.

    An invalid update leaves the employee's existing record in place. Future-dated hires are applied on their hire date.
    """

    def process_batch(
        draft: Draft, batch: DataFrame, batch_id: int, now: RunClock
    ) -> None:
        stage_valid_changes(draft, CLEAN_EMPLOYEES, batch, now)

    def on_date_change(draft: Draft, now: RunClock) -> None:
        if draft.tag(CLEAN_EMPLOYEES.table, "as_of") != str(now.as_of):
            stage_valid_changes(draft, CLEAN_EMPLOYEES, None, now)

    return DatedStream(
        changes,
        warehouse,
        "clean_employees",
        clock,
        process_batch,
        on_date_change,
        every,
    )


def stage_valid_changes(
    draft: Draft,
    target: CurrentTable,
    batch: DataFrame | None,
    now: RunClock,
    recomputed_cols: Mapping[str, Column] | None = None,
) -> None:
    """Merge the changes that are valid as of the clock's date into ``target``, enriched with the silver columns.

    Invalid changes are quarantined. Those rejected only for a future hire date are also stored in a pending table
    and revalidated when the date advances. Columns in ``recomputed_cols`` are recomputed for every stored row.
    """
    pending_table = Table(
        f"{target.table.name}_waiting",
        "Valid changes whose hire date has yet to come",
        INTERNAL,
    )
    previous_as_of = draft.tag(target.table, "as_of") or str(now.as_of)
    if str(now.as_of) < previous_as_of:
        raise ValueError(
            f"{target.table.name} is as of {previous_as_of} and cannot go back to {now.as_of}"
        )
    is_new_day = str(now.as_of) > previous_as_of

    rules = [Expectation("valid_employee_id", has_id(), FAIL)] + [
        Expectation(rule.name, is_delete() | rule.predicate, DROP)
        for rule in build_employee_rules(now.today)
        if rule.action == DROP
    ]
    is_valid = passes_all(rules, FAIL, DROP)
    is_valid_except_hire_date = passes_all(
        [rule for rule in rules if rule.name != "valid_hire_date"], FAIL, DROP
    )
    is_future_hire = (
        is_valid_except_hire_date & ~is_delete() & (F.col("hire_date") > now.today)
    )

    def enrich_changes(df: DataFrame) -> DataFrame:
        return enrich_employees(
            df,
            now,
            keep=[*CHANGE_ORDER, "change_type", F.struct("*").alias("delivered")],
        )

    incoming = [] if batch is None else [batch]
    candidates = enrich_changes(
        union_all([*incoming, draft.read(pending_table)] if is_new_day else incoming)
    )
    write_pending = draft.replace if is_new_day else draft.append
    writes = [
        lambda: target.merge(
            draft, candidates.where(is_valid), recomputed_cols, as_of=now.as_of
        ),
        lambda: write_pending(
            pending_table, candidates.where(is_future_hire).select("delivered.*")
        ),
    ]
    if batch is not None:
        rejected = enrich_changes(batch).where(~is_valid.eqNullSafe(True))
        failed_rules = broken_rules(rules).alias("failed_rules")
        writes.append(
            lambda: draft.append(
                REJECTED_CHANGES, rejected.select("delivered.*", failed_rules)
            )
        )
    run_concurrently(draft.warehouse.spark, writes)


def follow_departments(
    changes: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Update ``live_departments`` incrementally, accounting for department transfers and deletes.

    For each employee in a batch, the previous state is retracted from the totals and the new state is added.
    """
    is_active = status_is("active")
    salary = F.col("salary")
    placements = changes.select(
        "employee_id",
        *CHANGE_ORDER,
        "change_type",
        label_or_default("department"),
        is_active.alias("is_active"),
        F.when(is_active & is_positive_finite(salary), salary)
        .otherwise(0.0)
        .alias("active_pay"),
    )

    def process_batch(draft: Draft, batch: DataFrame, batch_id: int) -> None:
        incoming = PLACEMENTS.merge(draft, batch)
        if not draft.has(PLACEMENT_TOTALS):
            recount_departments(draft)
            return
        before = PLACEMENTS.winners_of(draft.base, incoming.select("employee_id"))
        after = PLACEMENTS.winners(before.unionByName(incoming))
        _stage_totals(
            draft,
            union_all(
                [
                    draft.read(PLACEMENT_TOTALS),
                    _to_signed_totals(before, -1),
                    _to_signed_totals(after, 1),
                ]
            ),
        )

    return start_stream(
        placements, warehouse, "live_departments", process_batch, every=every
    )


def recount_departments(draft: Draft) -> None:
    """Fully recompute the live department report from all placements."""
    _stage_totals(
        draft, _to_signed_totals(PLACEMENTS.winners(draft.stored(PLACEMENTS.table)), 1)
    )


def _stage_totals(draft: Draft, partial_totals: DataFrame) -> None:
    count_aggs = [
        F.sum(name).alias(name) for name in ("employee_count", "active_count")
    ]
    sums = partial_totals.groupBy("department", "magnitude").agg(
        *count_aggs, F.sum("pay_digits").alias("pay_digits")
    )
    totals = draft.replace(PLACEMENT_TOTALS, sums.where("employee_count > 0"))
    payroll = F.sum(
        F.col("pay_digits").cast("double")
        / _PAY_MANTISSA_SCALE
        * F.pow(10.0, "magnitude")
    )
    draft.replace(
        LIVE_DEPARTMENTS,
        totals.groupBy("department").agg(
            *count_aggs, payroll.alias("active_payroll_zar")
        ),
    )


def _to_signed_totals(placements: DataFrame, sign: int) -> DataFrame:
    """Convert non-deleted placements to signed headcount and payroll deltas.

    Pay is split into a base-10 exponent and an integer mantissa, so retracting even an extreme salary leaves no
    floating-point error in the totals.
    """
    exponent = F.greatest(F.floor(or_zero(F.log10("active_pay"))), F.lit(-300))
    mantissa = F.floor(
        F.col("active_pay") / F.pow(10.0, exponent) * _PAY_MANTISSA_SCALE + 0.5
    )
    return placements.where(~F.col("is_deleted")).select(
        "department",
        exponent.alias("magnitude"),
        F.lit(sign).alias("employee_count"),
        (F.col("is_active").cast("int") * sign).alias("active_count"),
        (mantissa * sign).cast("decimal(38, 0)").alias("pay_digits"),
    )


def _replay_feed(
    spark: SparkSession, data_dir: str, start_query: Callable, *args
) -> Warehouse:
    replay = TableReplay(read_input(spark, data_dir, "employee_feed"))
    warehouse = Warehouse.scratch(spark, "followed")
    run_after_each_delivery(
        replay.deliveries(), lambda: start_query(replay.stream, warehouse, *args)
    )
    return warehouse


def stream_current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed out of order and across restarts, and return the resulting ``clean_employees`` table."""
    employees = _replay_feed(
        spark, data_dir, follow_clean_employees, REPORTING_CLOCK
    ).read(CLEAN_EMPLOYEES.table)
    return employees.select("employee_id", "change_id", *_CLEAN_FIELDS)


def stream_live_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed out of order and across restarts, and return the live department report."""
    return _replay_feed(spark, data_dir, follow_departments).read(LIVE_DEPARTMENTS)
