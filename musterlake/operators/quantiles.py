"""Exact quantiles that, unlike the built-in ``percentile``, avoid buffering a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.operators.ordered import order_groups
from musterlake.session import materialize


def histogram(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Compute and materialize the ``frequency`` of each combination of ``columns``."""
    return materialize(
        df.groupBy(*columns).agg(F.count("*").alias("frequency")), "histogram"
    )


def exact_quantiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with its ``value_count`` and one quantile column per named probability.

    ``frequencies`` holds finite values with their ``frequency``; a value may appear more than once.
    Quantile p is at position p * (n - 1) of the sorted values, linearly interpolated between neighbours.
    """
    frequency = F.col("frequency")
    ranked = (
        order_groups(
            frequencies.select(*keys, value_column, frequency), keys, [value_column]
        )
        .with_sums(running={"reached": frequency}, whole={"value_count": frequency})
        .rows
    )

    def value_at(position: Column) -> Column:
        return F.min(
            F.when(F.col("reached") > position, F.col(value_column).cast("double"))
        )

    def quantile(probability: float) -> Column:
        position = (F.col("value_count") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return ranked.groupBy(*keys, "value_count").agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )
