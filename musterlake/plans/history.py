"""Employment history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK
from musterlake.functions.dates import utc_midnight, utc_month
from musterlake.functions.employee import has_id
from musterlake.operators.shaping import union_all
from musterlake.operators.skew import join_lookup
from musterlake.plans.feed import CHANGE_ORDER, order_changes, is_delete
from musterlake.plans.latest import LatestRows
from musterlake.session import fits_broadcast, materialize, short_lived_intermediates
from musterlake.sources.compaction import compact_fragmented_partitions
from musterlake.sources.inputs import read_input
from musterlake.sources.warehouse import INTERNAL, Draft, Route, Table, Warehouse

TRACKED_FIELDS = ("department", "job_title", "salary", "location", "status")

VERSIONS = LatestRows(
    Table(
        "employee_history",
        "Dated versions of each employee's post, pay and status",
        {"quality": "silver"},
    ),
    keys=("employee_id", "valid_from", "valid_to"),
    order=("revision",),
    columns=("employee_id", "valid_from", "valid_to", "is_current", *TRACKED_FIELDS),
)
HISTORY = VERSIONS.table
HISTORY_CHANGES = Table(
    "employee_history_changes", "Every change behind the history", INTERNAL
)

_OPEN_PARTITION = "open"

# Caps the size of the ID filter that a merge broadcasts, regardless of the number of IDs.
_ID_BUCKETS = 262_144


def build_versions(changes: DataFrame) -> DataFrame:
    """Build SCD2 versions from a complete set of changes. ``valid_to`` is exclusive, and null for current versions.

    A version starts when a tracked field changes and ends at the next version or delete. If an ID has several
    changes with the same timestamp, only the last applies. ``changes`` is read several times, so materialize it first.
    """
    state = F.when(~is_delete(), F.struct(*TRACKED_FIELDS)).alias("state")
    transitions_df = (
        order_changes(changes, state)
        .with_next("following", "changed_at")
        .where(~F.col("following").eqNullSafe(F.struct("changed_at")))
        .with_previous("before", "state")
        .where(~F.col("state").eqNullSafe(F.col("before.state")))
        .with_next("after", "changed_at")
        .rows
    )
    return transitions_df.where(F.isnotnull("state")).select(
        "employee_id",
        F.col("changed_at").alias("valid_from"),
        F.col("after.changed_at").alias("valid_to"),
        F.isnull("after").alias("is_current"),
        "state.*",
    )


def merge_history(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge new changes into the stored history and return the updated table.

    Only the IDs in ``changes`` are rebuilt, starting from the version in effect before their earliest new
    change. This requires the change log as well as the versions: a no-op change can start a new
    version once a late-arriving change is inserted just before it.

    Changes are partitioned by the month of ``changed_at``, and versions by the month of ``valid_to``. Partitions
    before the earliest new change are pruned. Only the rebuilt versions are written, plus a tombstone for each
    version that is no longer valid.
    """
    draft = warehouse.draft()
    incoming_df = changes.where(has_id()).select(
        "employee_id", *CHANGE_ORDER, "change_type", *TRACKED_FIELDS
    )
    # Each task writes its own changes by month. Repartitioning by month first would shuffle every change again.
    (incoming_df,) = draft.split(
        incoming_df,
        [Route(HISTORY_CHANGES, incoming_df.columns)],
        part=utc_month("changed_at"),
    )

    def add_revision(df: DataFrame, is_deleted: bool) -> DataFrame:
        revision = F.lit(2 * draft.number - is_deleted).cast("long")
        return df.select(
            *VERSIONS.columns,
            revision.alias("revision"),
            F.lit(is_deleted).alias("is_deleted"),
        )

    with short_lived_intermediates(warehouse.spark):
        if draft.has(HISTORY):
            affected_df, replay_df = _find_affected_history(draft, incoming_df)
            updates_df = VERSIONS.winners(
                add_revision(affected_df, True).unionByName(
                    add_revision(build_versions(replay_df), False)
                )
            )
        else:
            updates_df = add_revision(build_versions(incoming_df), False)
        _append_by_month(
            draft,
            HISTORY,
            updates_df,
            F.coalesce(utc_month("valid_to").cast("string"), F.lit(_OPEN_PARTITION)),
        )
    VERSIONS.fold(draft)
    compact_fragmented_partitions(draft, HISTORY_CHANGES.name)
    return draft.commit().read(HISTORY)


def _append_by_month(
    draft: Draft, table: Table, df: DataFrame, month: Column
) -> DataFrame:
    rebalanced_df = df.withColumn("month", month).hint("rebalance", "month")
    return draft.split(rebalanced_df, [Route(table, df.columns)], part=F.col("month"))[
        0
    ]


def _find_affected_history(
    draft: Draft, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored versions that incoming changes may affect, and the changes to replay to rebuild them."""
    earliest_df = materialize(
        incoming_df.groupBy("employee_id").agg(F.min("changed_at").alias("earliest")),
        "earliest",
    )
    first_month = earliest_df.agg(F.min(utc_month("earliest"))).first()[0]

    def get_partitions_to_scan(table: Table) -> list[str]:
        partitions = draft.listing(table).parts if first_month is not None else ()
        return [
            partition
            for partition in partitions
            if partition == _OPEN_PARTITION or int(partition) >= first_month
        ]

    bounds_df = (
        None
        if fits_broadcast(earliest_df)
        else materialize(_earliest_change_per_bucket(earliest_df), "bounds")
    )

    def read_affected_rows(
        table: Table, time_filter: Callable[[Column], Column]
    ) -> DataFrame:
        df = draft.stored(
            table, draft.listing(table).folders(get_partitions_to_scan(table))
        )
        if bounds_df is not None:
            is_candidate = (_id_bucket() == F.col("bucket")) & time_filter(
                F.col("bound")
            )
            df = df.join(F.broadcast(bounds_df), is_candidate, "left_semi")
        return join_lookup(df, earliest_df, ["employee_id"]).where(
            time_filter(F.col("earliest"))
        )

    stored_df = read_affected_rows(
        HISTORY, lambda cutoff: F.isnull("valid_to") | (F.col("valid_to") >= cutoff)
    )
    affected_df = materialize(
        VERSIONS.winners(stored_df).where("NOT is_deleted"), "outdated"
    )
    change_log_df = read_affected_rows(
        HISTORY_CHANGES, lambda cutoff: F.col("changed_at") >= cutoff
    )

    # Seed the replay with the version in effect just before the earliest new change, in place of all prior changes.
    seed_df = affected_df.where("valid_from < earliest").select(
        "employee_id",
        F.col("valid_from").alias("changed_at"),
        F.lit(0).alias("change_id"),
        F.lit("update").alias("change_type"),
        *TRACKED_FIELDS,
    )
    return affected_df, materialize(
        union_all([change_log_df.drop("earliest"), seed_df]), "replayed"
    )


def _earliest_change_per_bucket(earliest_df: DataFrame) -> DataFrame:
    """Return the earliest new change time per ID bucket, used to filter out older rows before the shuffle join."""
    return earliest_df.groupBy(_id_bucket().alias("bucket")).agg(
        F.min("earliest").alias("bound")
    )


def _id_bucket() -> Column:
    return F.pmod(F.xxhash64("employee_id"), F.lit(_ID_BUCKETS))


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from changes ingested before the reporting year, merge in the rest, and return it."""
    feed_df = read_input(spark, data_dir, "employee_feed")
    is_backfill = F.col("ingestion_timestamp") < utc_midnight(
        F.trunc(REPORTING_CLOCK.today, "year")
    )
    warehouse = Warehouse.scratch(spark, "history")
    merge_history(warehouse, feed_df.where(is_backfill))
    return merge_history(warehouse, feed_df.where(~is_backfill))
