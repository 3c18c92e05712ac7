"""Column expressions for bucketing values into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterlake.policy import Scale


def bucket_label(scale: Scale, value: Column) -> Column:
    """Return the bucket label for ``value``. Null and NaN fail every upper bound check, so they get the last label."""
    return _map_by_range(scale, value, scale.labels)


def bucket_index(scale: Scale, value: Column) -> Column:
    """Return the zero-based index of the bucket containing ``value``."""
    return _map_by_range(scale, value, range(len(scale.labels)))


def label_rank(scale: Scale, label: Column) -> Column:
    """Return a sort key that follows the scale's label order, with unknown labels last."""
    position = F.array_position(F.lit(list(scale.labels)), label)
    return F.when(position > 0, position).otherwise(len(scale.labels) + 1)


def _map_by_range(scale: Scale, value: Column, outputs: Sequence) -> Column:
    result = F.lit(outputs[-1])
    for upper_bound, output in reversed(list(zip(scale.starts, outputs))):
        result = F.when(value < upper_bound, output).otherwise(result)
    return result
