"""Skew-resistant window functions for groups of any size.

A plain window sorts each group in one task, which stalls when one key holds a large share of the rows.
This module detects hot groups by sampling and range-partitions each into consecutive slices. Windows run
per slice, and one summary row per slice carries values across slice boundaries. The sample only determines
the boundaries; results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from musterlake.functions.numbers import or_zero
from musterlake.operators.skew import (
    GROUP,
    group_key,
    sample_slices,
    compute_slice_size,
)
from musterlake.session import materialize

_HOT = "_hot_group"
_SLICE = "_slice"
_BOUNDARIES = "_cuts"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows prepared by ``order_groups``. Chained operations share one shuffle; ``rows`` returns the result."""

    sliced: DataFrame
    order: tuple[str, ...]
    lanes: tuple[str, ...]
    is_split: bool

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(*self.lanes) if self.is_split else self.sliced

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.where(condition))

    def with_previous(self, name: str, *columns: Column | str) -> OrderedGroups:
        """Add the struct ``name`` with ``columns`` from the group's previous row, or null for the first row."""
        return self._with_neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def with_next(self, name: str, *columns: Column | str) -> OrderedGroups:
        """Add the struct ``name`` with ``columns`` from the group's next row, or null for the last row."""
        return self._with_neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def with_sums(
        self, running: Mapping[str, Column], whole: Mapping[str, Column] | None = None
    ) -> OrderedGroups:
        """Add sums of non-null amounts: inclusive running totals for ``running``, group totals for ``whole``."""
        whole = whole or {}
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        summed = self.sliced.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in running.items()
            }
            | {name: F.sum(amount).over(full_window) for name, amount in whole.items()}
        )
        if not self.is_split:
            return replace(self, sliced=summed)

        preceding_slices = _cross_slice_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        all_slices = _cross_slice_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carried = F.struct(
            *[F.sum(name).over(preceding_slices).alias(name) for name in running],
            *[F.sum(name).over(all_slices).alias(name) for name in whole],
        )
        return self._carry_across(
            summed,
            summaries={
                name: F.sum(amount) for name, amount in {**running, **whole}.items()
            },
            carried=carried,
            corrected={
                name: F.col(name) + or_zero(f"_carried.{name}") for name in running
            }
            | {name: F.coalesce(f"_carried.{name}", name) for name in whole},
        )

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> OrderedGroups:
        shifted = self.sliced.withColumn(
            name, offset_fn(value).over(self._within_slice())
        )
        if not self.is_split:
            return replace(self, sliced=shifted)
        return self._carry_across(
            shifted,
            summaries={name: boundary_agg(value, F.struct(*self.order))},
            carried=offset_fn(name).over(_cross_slice_window()),
            corrected={name: F.coalesce(name, "_carried")},
        )

    def _carry_across(
        self,
        partial_df: DataFrame,
        summaries: Mapping[str, Column],
        carried: Column,
        corrected: dict[str, Column],
    ) -> OrderedGroups:
        """Aggregate each hot slice, compute its carry-over from the other slices, and apply that to its rows."""
        carry_df = (
            self.sliced.where(F.col(_HOT).isNotNull())
            .groupBy(_HOT, _SLICE)
            .agg(*[summary.alias(name) for name, summary in summaries.items()])
            .select(_HOT, _SLICE, carried.alias("_carried"))
        )
        # One row per hot slice, so the broadcast is bounded. Materialize to avoid recomputation in later steps.
        joined = partial_df.join(
            F.broadcast(materialize(carry_df, "carry")), [_HOT, _SLICE], "left"
        )
        return replace(self, sliced=joined.withColumns(corrected).drop("_carried"))

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.lanes).orderBy(*self.order)


def order_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    copies_are_spare: bool = False,
    slice_rows: int | None = None,
) -> OrderedGroups:
    """Prepare windows partitioned by ``keys`` and sorted ascending by the non-null ``order_by`` columns.

    Planning scans the key and sort columns twice, to count and to sample them, so pass a materialized DataFrame
    rather than an expensive plan. ``slice_rows`` overrides the slice size derived from the row count.

    Rows that tie on ``order_by`` cannot be split across slices. If ties are always duplicates that are safe to
    drop, set ``copies_are_spare``: the input is then deduplicated first if ties fill whole slices.
    """
    row_count = df.count()
    slice_size = compute_slice_size(df, row_count, slice_rows)
    boundaries = (
        _find_slice_boundaries(df, keys, order_by, slice_size)
        if row_count > slice_size
        else None
    )
    if boundaries is None or boundaries.num_rows == 0:
        return OrderedGroups(df, tuple(order_by), tuple(keys), is_split=False)
    if copies_are_spare and pc.any(boundaries["has_long_tie"]).as_py():
        return order_groups(
            materialize(df.distinct(), "without_copies"),
            keys,
            order_by,
            slice_rows=slice_rows,
        )

    # Partition windows by these derived columns, not by the keys. Otherwise Spark would skip the shuffle for
    # input that is already partitioned by key, leaving a hot group in a single task.
    cold_keys = {
        f"_cold_{key}": F.when(F.col(_HOT).isNull(), F.col(key)) for key in keys
    }
    sliced = _assign_slices(
        df, keys, order_by, boundaries.drop_columns("has_long_tie")
    ).withColumns(cold_keys)
    return OrderedGroups(
        sliced, tuple(order_by), (*cold_keys, _HOT, _SLICE), is_split=True
    )


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_rows: int
) -> pa.Table:
    """Return one row per oversized group, with the ascending sort key values at which new slices start."""
    sample, samples_per_slice = sample_slices(
        df, keys, slice_rows, F.struct(*order_by).alias("position")
    )
    numbered = sample.withColumn(
        "number", F.row_number().over(Window.partitionBy(GROUP).orderBy("position"))
    )
    positions = F.collect_set("position")
    boundaries = (
        numbered.where(F.col("number") % samples_per_slice == 0)
        .groupBy(GROUP)
        .agg(
            F.sort_array(positions).alias(_BOUNDARIES),
            (F.size(positions) < F.count("*")).alias("has_long_tie"),
        )
        .toArrow()
    )
    return boundaries.append_column(
        _HOT, pa.array(range(boundaries.num_rows), pa.int32())
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], boundaries: pa.Table
) -> DataFrame:
    hot_groups = F.broadcast(df.sparkSession.createDataFrame(boundaries))
    df = df.select("*", group_key(keys)).join(hot_groups, GROUP, "left")

    # Binary search, unrolled into plain projections so that it stays in whole-stage codegen.
    df = df.withColumn(_SLICE, F.lit(0))
    sort_key = F.struct(*order_by)
    max_boundaries = pc.max(pc.list_value_length(boundaries[_BOUNDARIES])).as_py()
    for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        reaches_boundary = F.get(_BOUNDARIES, F.col(_SLICE) + (step - 1)) <= sort_key
        df = df.withColumn(
            _SLICE, F.col(_SLICE) + F.when(reaches_boundary, step).otherwise(0)
        )
    return df.drop(GROUP, _BOUNDARIES)


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy(_HOT).orderBy(_SLICE)
