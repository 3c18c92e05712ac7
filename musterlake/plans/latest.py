"""Append-only, merge-on-read tables that expose the latest row per key.

Write cost and task count scale with the changed rows. Readers deduplicate by key with a single aggregation, and
superseded rows are removed when a partition has accumulated enough directories to be fully compacted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from musterlake.operators.shaping import get_latest_per_key
from musterlake.operators.skew import join_lookup
from musterlake.sources.compaction import compact_fragmented_partitions
from musterlake.sources.warehouse import Draft, Release, Table


@dataclass(frozen=True)
class LatestRows:
    """A merge-on-read table that exposes ``columns`` from the latest row per ``keys``, ordered by ``order``.

    A row with ``is_deleted`` is a tombstone that hides its key. Tombstones are retained so that an older, late-arriving
    row cannot restore the key, and the result does not depend on batch boundaries or batch order.
    """

    described: Table
    keys: Sequence[str]
    order: Sequence[str]
    columns: Sequence[str]

    @property
    def table(self) -> Table:
        keys_sql = ", ".join(self.keys)
        value_cols = [name for name in self.columns if name not in self.keys]
        latest_sql = f"max_by(struct({', '.join(value_cols)}, is_deleted), struct({', '.join(self.order)})) AS latest"
        select_list = ", ".join(
            f"latest.{name}" if name in value_cols else name for name in self.columns
        )
        dedup_sql = f"SELECT {keys_sql}, {latest_sql} FROM {{rows}} GROUP BY {keys_sql}"
        return replace(
            self.described,
            shown_as=f"SELECT {select_list} FROM ({dedup_sql}) WHERE NOT latest.is_deleted",
        )

    def winners(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key from stored or incoming rows, including tombstones."""
        return get_latest_per_key(df, self.keys, self.order)

    def winners_of(
        self,
        release: Release,
        employees_df: DataFrame,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Return the latest stored row per key for the employees in ``employees_df``, joined with its other columns."""
        stored_df = release.stored(
            self.table, release.listing(self.table).folders(partitions)
        )
        return self.winners(join_lookup(stored_df, employees_df, ["employee_id"]))

    def fold(self, draft: Draft) -> None:
        compact_fragmented_partitions(draft, self.table.name, self.winners)
