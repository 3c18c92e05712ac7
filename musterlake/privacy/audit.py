"""Disclosure audit that finds which cube totals can be derived from the published totals.

A random pay perturbation is projected onto the null space of the published totals using conjugate gradients, so any
total they determine is left unchanged. Each iteration joins and aggregates (finest cell, covering cell) pairs. A block
preconditioner, in which each task solves one block of finest cells, keeps the iteration count low. The choice of
blocks affects only the rate of convergence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.operators import linear
from musterlake.operators.linear import MAX_ITERATIONS, conjugate_gradients
from musterlake.operators.skew import join_lookup
from musterlake.session import materialize, materialize_result

# Pickle the solver by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(linear)

BLOCK_CELLS = 200_000

# Well above the audit's rounding error, and well below the typical perturbation of a non-recoverable cell.
_DISCLOSURE_THRESHOLD = 1e-5
_TOLERANCE = 1e-11


def find_recoverable_cells(
    candidates: DataFrame, cells: DataFrame, covers: DataFrame, seed: int
) -> DataFrame:
    """Return the ``candidates`` whose total is unchanged by a random pay perturbation that preserves published totals.

    ``cells`` has ``cell`` and ``suppressed`` columns. ``covers`` maps each ``finest`` cell to every covering ``cell``.
    """

    def run_audit() -> DataFrame:
        perturbation = _sample_null_space_perturbation(cells, covers, seed).select(
            "finest", "change"
        )
        totals = (
            covers.join(perturbation, "finest")
            .groupBy("cell")
            .agg(F.abs(F.sum("change")).alias("leeway"))
        )
        return candidates.join(
            totals.where(F.col("leeway") >= _DISCLOSURE_THRESHOLD), "cell", "left_anti"
        )

    return materialize_result(cells.sparkSession, run_audit, "unmoved_cells")


def _sample_null_space_perturbation(
    cells: DataFrame, covers: DataFrame, seed: int
) -> DataFrame:
    """Sample a ``change`` for each suppressed ``finest`` cell, summing to zero within every published cell."""
    free_cells = (
        covers.where("finest = cell")
        .join(cells.where("suppressed"), "cell")
        .select("finest")
    )
    published_covers = join_lookup(
        covers, cells.where("NOT suppressed").select("cell"), ["cell"]
    ).join(free_cells, "finest")
    published_covers = materialize(published_covers, "shown_covers")
    sizes = materialize(published_covers.groupBy("cell").count(), "shown_sizes")
    constraint = F.struct(F.xxhash64(F.to_json("cell")).alias("key"), "count")
    cell_constraints = (
        join_lookup(published_covers, sizes, ["cell"])
        .groupBy("finest")
        .agg(F.collect_list(constraint).alias("watchers"))
    )
    noise = (F.xxhash64(F.lit(seed), "finest") / 2.0**63).alias("change")
    free_cells = materialize(
        free_cells.join(cell_constraints, "finest", "left").select("*", noise),
        "free_cells",
    )

    state = free_cells.where(F.isnotnull("watchers"))
    num_blocks = state.count() // BLOCK_CELLS + 1
    prev_residual_dot = 1.0
    state = _with_covering_means(state, "change", published_covers).withColumns(
        {"residual": F.col("noticed"), "direction": F.lit(0.0)}
    )
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("noticed")
    for _ in range(MAX_ITERATIONS):
        if _total(state, residual * residual) <= num_blocks * _TOLERANCE**2:
            return state.select(free_cells.columns).unionByName(
                free_cells.where(F.isnull("watchers"))
            )
        preconditioned = _apply_block_preconditioner(state, num_blocks)
        residual_dot = _total(preconditioned, F.col("energy"))
        next_direction = F.col("steered") + residual_dot / prev_residual_dot * direction
        state = state.join(preconditioned, "finest").select(
            *free_cells.columns, residual, next_direction.alias("direction")
        )
        state = _with_covering_means(state, "direction", published_covers)
        step_size = residual_dot / _total(state, direction * matvec)
        prev_residual_dot = residual_dot
        state = state.withColumn("change", F.col("change") - step_size * direction)
        state = state.withColumn("residual", residual - step_size * matvec)
    raise ArithmeticError(f"no solution within {MAX_ITERATIONS} steps")


def _with_covering_means(
    state: DataFrame, value_col: str, published_covers: DataFrame
) -> DataFrame:
    """Add ``noticed``: each published cell's mean ``value_col``, summed over those covering the finest cell."""
    means = (
        published_covers.join(state.select("finest", value_col), "finest")
        .groupBy("cell")
        .agg(F.avg(value_col).alias("mean"))
    )
    covering_means = join_lookup(
        published_covers, materialize(means, "shown_means"), ["cell"]
    )
    sums = covering_means.groupBy("finest").agg(F.sum("mean").alias("noticed"))
    return materialize(state.join(sums, "finest"), "audit_state")


def _apply_block_preconditioner(state: DataFrame, num_blocks: int) -> DataFrame:
    """Return each ``finest`` cell's preconditioned residual (``steered``) and ``steered * residual`` (``energy``)."""

    def solve_block(block: pa.Table) -> pa.Table:
        constraints = block["watchers"].combine_chunks()
        residual = block["residual"].to_numpy()
        finest_idx = constraints.value_parent_indices().to_numpy()
        keys, sizes = (field.to_numpy() for field in constraints.flatten().flatten())
        published_idx = np.unique(keys, return_inverse=True)[1]

        def matvec(x: np.ndarray) -> np.ndarray:
            return np.bincount(
                finest_idx,
                np.bincount(published_idx, x[finest_idx])[published_idx] / sizes,
                len(x),
            )

        preconditioned = conjugate_gradients(matvec, residual, _TOLERANCE / 2)
        return pa.table(
            {
                "finest": block["finest"],
                "steered": preconditioned,
                "energy": preconditioned * residual,
            }
        )

    blocked_df = state.select(
        "finest",
        "watchers",
        "residual",
        F.pmod(F.hash("finest"), F.lit(num_blocks)).alias("block"),
    )
    schema = state.select(
        "finest", F.col("residual").alias("steered"), F.col("residual").alias("energy")
    ).schema
    return materialize(
        blocked_df.groupBy("block").applyInArrow(solve_block, schema), "steered"
    )


def _total(rows: DataFrame, value: Column) -> float:
    return rows.agg(F.sum(value)).first()[0] or 0.0
