"""Cross-fitting: each row is scored by a model whose training data excludes that employee."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_HASH_FOLDS = 5


def assign_fold(training: DataFrame) -> Column:
    """Return a ``fold`` column based on a hash of the employee id.

    The smallest training id gets a dedicated fold. Even with very few ids, a fold's training set is
    therefore empty only if no other employee has training rows.
    """
    min_id = training.agg(F.min("employee_id")).first()[0]
    hash_fold = F.pmod(F.xxhash64("employee_id"), NUM_HASH_FOLDS).cast("int")
    return (
        F.when(F.col("employee_id") == min_id, NUM_HASH_FOLDS)
        .otherwise(hash_fold)
        .alias("fold")
    )


def compute_out_of_fold_sums(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """For each key and ``fold``, sum ``value_cols`` over all other folds. All folds are computed in one pass."""
    fold_aggregates = [
        F.struct(
            F.lit(fold).alias("fold"),
            *[
                F.sum(F.when(F.col("fold") != fold, F.col(name))).alias(name)
                for name in value_cols
            ],
        )
        for fold in range(NUM_HASH_FOLDS + 1)
    ]
    sums = (
        df.groupBy(*keys)
        .agg(F.array(*fold_aggregates).alias("outside"))
        .select(*keys, F.inline("outside"))
    )
    return sums.where(F.isnotnull(value_cols[0]))
