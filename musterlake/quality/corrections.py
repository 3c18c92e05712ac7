"""Reprocessing of quarantined export rows using corrections from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.functions.dates import utc_date
from musterlake.functions.employee import has_id
from musterlake.functions.text import concat_matching_names
from musterlake.operators.skew import join_lookup
from musterlake.plans.feed import CHANGE_ORDER, is_delete
from musterlake.quality.rules import PASSED, QUARANTINE, quarantine_exports
from musterlake.session import materialize, materialize_result
from musterlake.sources.inputs import read_input
from musterlake.sources.warehouse import Route, Warehouse

CORRECTABLE_FIELDS = ("first_name", "last_name", "salary", "hire_date")


def replay_corrections(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Move quarantined rows that ``changes`` can correct to the passed table, and return every row's outcome.

    Each invalid field takes the first valid value in the feed for that id after the export date. Valid fields never
    change. Rows that are still invalid stay in quarantine with their original values, so replaying the same
    corrections is idempotent. Rows that had already passed are not rewritten.
    """
    draft = warehouse.draft()
    quarantined = draft.read(QUARANTINE)
    results = materialize_result(
        warehouse.spark, lambda: _apply_corrections(quarantined, changes), "mended_rows"
    )
    released = results.where("released")
    if not released.isEmpty():
        partition_col = F.col("export_date")
        stale_folders = draft.listing(QUARANTINE).folders()
        draft.split(
            released,
            [Route(PASSED, draft.listing(PASSED).schema.names)],
            part=partition_col,
        )
        still_quarantined = results.where("NOT released").withColumns(
            {name: F.col(f"was.{name}") for name in CORRECTABLE_FIELDS}
        )
        draft.split(
            still_quarantined,
            [Route(QUARANTINE, quarantined.columns)],
            part=partition_col,
        )
        draft.unlist(QUARANTINE, stale_folders)
        draft.commit()
    return results.select(
        "export_date", "employee_id", *CORRECTABLE_FIELDS, "mended_fields", "released"
    )


def _is_valid_field(name: str) -> Column:
    value = F.col(name)
    checks = {"salary": value > 0, "hire_date": value <= F.col("export_date")}
    return checks.get(name, value.isNotNull()).eqNullSafe(True)


def _apply_corrections(quarantined: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply corrections, first aggregating them per id and export so that duplicate ids do not fan out the join."""
    join_keys = ["employee_id", "export_date"]
    quarantined_keys = materialize(
        quarantined.where(has_id()).select(join_keys).distinct(), "quarantined_ids"
    )
    upserts = changes.where(~is_delete()).select(
        "employee_id", *CHANGE_ORDER, *CORRECTABLE_FIELDS
    )
    later_changes = join_lookup(upserts, quarantined_keys, ["employee_id"]).where(
        utc_date("changed_at") > F.col("export_date")
    )
    first_valid_values = [
        F.min_by(name, F.when(_is_valid_field(name), F.struct(*CHANGE_ORDER))).alias(
            name
        )
        for name in CORRECTABLE_FIELDS
    ]
    corrections = materialize(
        later_changes.groupBy(join_keys).agg(
            F.struct(*first_valid_values).alias("offer")
        ),
        "corrections",
    )
    joined = join_lookup(quarantined, corrections, join_keys, "left")

    is_corrected = {
        name: ~_is_valid_field(name) & F.isnotnull(f"offer.{name}")
        for name in CORRECTABLE_FIELDS
    }
    corrected = joined.withColumns(
        {
            name: F.when(is_corrected[name], F.col(f"offer.{name}")).otherwise(
                F.col(name)
            )
            for name in CORRECTABLE_FIELDS
        }
        | {
            "was": F.struct(*CORRECTABLE_FIELDS),
            "mended_fields": concat_matching_names(is_corrected),
        }
    )
    return corrected.withColumn(
        "released", F.least(has_id(), *map(_is_valid_field, CORRECTABLE_FIELDS))
    ).drop("offer")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows from past exports, apply feed corrections, and report whether each row was released."""
    warehouse = Warehouse.scratch(spark, "quarantine")
    quarantine_exports(warehouse, read_input(spark, data_dir, "employee_exports"))
    return replay_corrections(warehouse, read_input(spark, data_dir, "employee_feed"))
