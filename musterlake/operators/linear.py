"""Ridge regression on categorical labels, solved by conjugate gradients with one Spark job per iteration.

A preconditioner keeps the iteration count low. It solves a bounded approximation of the problem: the highest-weight
cells exactly, and only the diagonal contribution of the rest. It affects only the speed of convergence. The stopping
criterion is the residual norm, which bounds the error of every effect. Spark ML's L-BFGS stops on the loss instead,
which with high-weight cells hides errors in how the effects are attributed to the factors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterlake.operators.shaping import stack_fields

# The model has one coefficient per label and is broadcast, so inputs with more labels than this are rejected.
MAX_LABELS = 2_000_000
PRECONDITIONER_CELLS = 200_000
MAX_ITERATIONS = 100_000

# Maximum absolute error in any fitted effect.
TOLERANCE = 1e-7

LinearOperator = Callable[[np.ndarray], np.ndarray]


def fit_label_effects(
    cells: DataFrame,
    factors: Sequence[str],
    penalty: float,
    preconditioner_cells: int = PRECONDITIONER_CELLS,
) -> DataFrame:
    """Fit additive label effects to each cell's ``target`` and return ``factor, label, weight, effect``.

    ``cells`` must be materialized, with a string column for each of ``factors``, a ``target`` and a ``weight``.
    The effects minimise the weighted squared error plus ``penalty`` times the sum of their squares.
    """
    labels = (
        stack_fields(
            cells, {name: F.col(name) for name in factors}, keep=["weight", "target"]
        )
        .groupBy(
            F.col("field_name").alias("factor"), F.col("field_value").alias("label")
        )
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * F.col("target")).alias("total"),
        )
        .withColumn("key", F.xxhash64("factor", "label"))
        .limit(MAX_LABELS + 1)
        .toArrow()
        .sort_by("key")
    )
    if labels.num_rows > MAX_LABELS:
        raise ValueError(
            f"more than {MAX_LABELS} labels; one of {list(factors)} must hold ids or free text"
        )

    keys = labels["key"].to_numpy()
    keyed = cells.select(
        *[F.xxhash64(F.lit(name), name).alias(name) for name in factors], "weight"
    )
    top_cells = keyed.orderBy(F.desc("weight")).limit(preconditioner_cells).toArrow()
    preconditioner = _build_preconditioner(
        top_cells, keys, labels["weight"].to_numpy() + penalty
    )
    matvec = partial(_apply_normal_matrix, keyed, keys, penalty)
    effects = conjugate_gradients(
        matvec, labels["total"].to_numpy(), penalty * TOLERANCE, preconditioner
    )
    label_effects = labels.select(["factor", "label", "weight"]).append_column(
        "effect", pa.array(effects)
    )
    return cells.sparkSession.createDataFrame(label_effects)


def conjugate_gradients(
    matvec: LinearOperator,
    rhs: np.ndarray,
    tolerance: float,
    preconditioner: LinearOperator = np.copy,
) -> np.ndarray:
    """Solve the symmetric positive-definite system ``matvec(x) = rhs`` to a residual norm within ``tolerance``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = 0.0
    prev_rho = 1.0
    for _ in range(MAX_ITERATIONS):
        if np.linalg.norm(residual) <= tolerance:
            return solution
        preconditioned = preconditioner(residual)
        rho = residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_rho = rho
    raise ArithmeticError(f"no solution within {MAX_ITERATIONS} steps")


def _apply_normal_matrix(
    keyed: DataFrame, keys: np.ndarray, penalty: float, effects: np.ndarray
) -> np.ndarray:
    """Return, for each label, the weighted sum of its cells' predictions plus ``penalty`` times its effect."""
    model = keyed.sparkSession.createDataFrame(
        pa.table({"key": keys, "effect": effects})
    )
    factors = keyed.columns[:-1]
    for name in factors:
        keyed = keyed.join(F.broadcast(model.toDF(name, f"{name}_effect")), name)
    predicted = F.col("weight") * sum(F.col(f"{name}_effect") for name in factors)
    by_label = keyed.select(
        F.explode(F.array(*factors)).alias("key"), predicted.alias("amount")
    ).groupBy("key")
    return (
        by_label.sum("amount").toArrow().sort_by("key")[1].to_numpy()
        + penalty * effects
    )


def _build_preconditioner(
    top_cells: pa.Table, keys: np.ndarray, diagonal: np.ndarray
) -> LinearOperator:
    *label_ids, weights = (column.to_numpy() for column in top_cells.columns)
    label_ids = [np.searchsorted(keys, ids) for ids in label_ids]

    def sum_by_label(values: np.ndarray) -> np.ndarray:
        return sum(np.bincount(ids, values, len(keys)) for ids in label_ids)

    def matvec(effects: np.ndarray) -> np.ndarray:
        return (
            sum_by_label(weights * sum(effects[ids] for ids in label_ids))
            + remaining_diagonal * effects
        )

    remaining_diagonal = diagonal - sum_by_label(weights)
    return lambda rhs: conjugate_gradients(
        matvec, rhs, 1e-14 * np.linalg.norm(rhs), lambda r: r / diagonal
    )
