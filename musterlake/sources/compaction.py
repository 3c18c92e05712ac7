"""Compaction to limit the number of folders in continuously appended tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterlake.sources.warehouse import UNNAMED, Draft, Route

MAX_FOLDERS = 12

Layout = Callable[[DataFrame], DataFrame]


def well_sized(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")


def merge_folders(
    draft: Draft,
    name: str,
    partition: str,
    folders: Sequence[str],
    layout: Layout = well_sized,
) -> None:
    """Compact the given folders of a table partition into a single folder."""
    table = draft.table(name)
    df = layout(draft.stored(name, folders))
    draft.split(
        df,
        [Route(table, df.columns)],
        part=None if partition == UNNAMED else F.lit(partition),
    )
    draft.unlist(table, folders)


def compact_fragmented_partitions(
    draft: Draft, name: str, layout: Layout = well_sized
) -> None:
    """Fully rewrite each partition that has at least ``MAX_FOLDERS`` folders, applying ``layout``."""
    for partition, folders in draft.listing(name).parts.items():
        if len(folders) >= MAX_FOLDERS:
            merge_folders(draft, name, partition, folders, layout)
