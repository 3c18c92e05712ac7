"""Maintain one current row per employee by upserting batches of changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.functions.employee import has_id
from musterlake.plans.feed import (
    CHANGE_ORDER,
    arrival_quarter,
    is_delete,
    get_latest_changes,
)
from musterlake.plans.latest import LatestRows
from musterlake.schemas import EMPLOYEE_FIELDS
from musterlake.session import run_concurrently
from musterlake.sources.inputs import read_input
from musterlake.sources.replay import TableReplay
from musterlake.sources.warehouse import Draft, Table, Warehouse

REJECTED_CHANGES = Table(
    "rejected_changes",
    "Changes that were not applied, and why",
    {"quality": "quarantine"},
)


class CurrentTable(LatestRows):
    """A table of each employee's latest ``fields``, with the id and timestamp of the change that set them."""

    def __init__(self, table: Table, fields: Sequence[str]) -> None:
        super().__init__(
            table, ["employee_id"], CHANGE_ORDER, [*fields, "change_id", "changed_at"]
        )

    def merge(
        self,
        draft: Draft,
        changes: DataFrame,
        recomputed_columns: Mapping[str, Column] | None = None,
        **tags: object,
    ) -> DataFrame:
        """Append the latest change per id, ignoring rows without an id, and return the written rows.

        The batch is pre-aggregated before the shuffle, which handles skewed ids. Existing rows are not read unless
        ``recomputed_columns`` must be updated on every row. In that case existing and new rows share one shuffle,
        without those columns, and the whole table is rewritten and returned with one row per id.
        """
        table = self.table.tagged(**tags)
        updates = changes.select(*self.columns, is_delete().alias("is_deleted"))
        if recomputed_columns:
            latest = get_latest_changes(
                draft.stored(table).unionByName(updates).drop(*recomputed_columns)
            )
            return draft.replace(
                table,
                latest.withColumns(dict(recomputed_columns)).select(updates.columns),
            )
        appended = draft.append(table, get_latest_changes(updates))
        self.fold(draft)
        return appended


CURRENT_EMPLOYEES = CurrentTable(
    Table(
        "current_employees",
        "The latest delivered record of each employee",
        {"quality": "bronze"},
    ),
    EMPLOYEE_FIELDS,
)


def merge_batch(warehouse: Warehouse, changes: DataFrame, batch_name: str) -> None:
    """Merge one batch into ``current_employees`` and quarantine rows without an id.

    Idempotent when the same batch is merged again under the same name.
    """
    draft = warehouse.draft()
    rejected = changes.where(~has_id()).withColumn(
        "failed_rules", F.lit("valid_employee_id")
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: CURRENT_EMPLOYEES.merge(draft, changes),
            lambda: draft.append(
                REJECTED_CHANGES, rejected, part=f"batch {batch_name}"
            ),
        ],
    )
    draft.commit()


def employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into an empty table, one batch per ingestion quarter, and return the table."""
    replay = TableReplay(
        read_input(spark, data_dir, "employee_feed"), arrival_quarter()
    )
    warehouse = Warehouse.scratch(spark, "current")
    for quarter in replay.deliveries():
        merge_batch(warehouse, replay.batch(quarter), f"quarter {quarter}")
    return warehouse.read(CURRENT_EMPLOYEES.table)
