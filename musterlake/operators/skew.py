"""Data skew handling for joins and clustered writes.

Adaptive query execution splits a partition only once it reaches hundreds of megabytes, only in some plans,
and only when enabled. This module therefore detects hot keys by sampling and salts them. The sample affects
how evenly the work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.functions.numbers import explode_range
from musterlake.schemas import quoted
from musterlake.session import fits_broadcast, shuffle_partitions

# A slice is the largest chunk of one key's rows kept together. Several fit in a partition, which balances sizes.
SLICES_PER_PARTITION = 8
MIN_SLICE_ROWS = 10_000
SAMPLES_PER_SLICE = 32

# Caps the number of hot keys and slices, the only skew metadata that is collected or broadcast.
MAX_SLICES = 65_536

# Clusters smaller than this are never split on write.
MIN_SPLIT_CLUSTER_ROWS = 100_000

GROUP = "_group"
_SALT_BUCKETS = "_ways"
_SALT = "_salt"


def compute_slice_size(
    rows: DataFrame, row_count: int, target_size: int | None = None
) -> int:
    """Return rows per slice: ``target_size`` or a default based on shuffle partitions, subject to ``MAX_SLICES``."""
    if target_size is None:
        target_size = max(
            MIN_SLICE_ROWS,
            row_count // (SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession)),
        )
    return max(target_size, row_count // MAX_SLICES + 1)


def sample_slices(
    rows: DataFrame, keys: Sequence[str], slice_rows: int, *columns: Column
) -> tuple[DataFrame, int]:
    """Return a sample of ``GROUP`` and ``columns``, and the number of sampled rows that represent one slice."""
    num_samples = min(SAMPLES_PER_SLICE, slice_rows)
    return (
        rows.select(group_key(keys), *columns).sample(
            fraction=num_samples / slice_rows, seed=1
        ),
        num_samples,
    )


def group_key(keys: Sequence[str]) -> Column:
    """Combine the keys into one struct for null-safe comparison."""
    return F.struct(*keys).alias(GROUP)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` (inner, left, semi or anti) to a materialized ``lookup`` table that has no hot keys itself.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise both sides are shuffled,
    with hot keys salted across several tasks and their lookup rows replicated for each salt value.
    If ``rows`` is expensive to compute, detect hot keys from ``keys_as_in``, a cheaper DataFrame with the same keys.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    sample_source = rows if keys_as_in is None else keys_as_in
    hot_keys = _find_hot_keys(sample_source, keys, sample_source.count())
    if hot_keys is None:
        return rows.join(lookup, list(keys), how)
    salted_lookup = (
        _with_salt_buckets(lookup, keys, hot_keys)
        .withColumn(_SALT, explode_range(0, F.col(_SALT_BUCKETS) - 1))
        .drop(_SALT_BUCKETS)
    )
    return (
        _add_salt(rows, keys, hot_keys)
        .join(salted_lookup, [*keys, _SALT], how)
        .drop(_SALT)
    )


def cluster_for_write(
    rows: DataFrame,
    columns: Sequence[str],
    row_count: int,
    *,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Cluster rows by ``columns`` before writing. ``row_count`` may be an estimate.

    Pass ``keys_as_in`` to detect large clusters from a cheaper DataFrame with roughly the same values.
    """
    hot_keys = _find_hot_keys(
        rows if keys_as_in is None else keys_as_in,
        columns,
        row_count,
        MIN_SPLIT_CLUSTER_ROWS,
    )
    if hot_keys is None:
        return rows.hint("rebalance", *columns).sortWithinPartitions(*columns)
    return (
        _add_salt(rows, columns, hot_keys)
        .hint("rebalance", *columns, _SALT)
        .drop(_SALT)
        .sortWithinPartitions(*columns)
    )


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int, min_rows: int = 0
) -> DataFrame | None:
    """Return keys with at least two slices and ``min_rows`` rows, with their slice counts; None if there are none."""
    slice_rows = compute_slice_size(rows, row_count)
    min_buckets = max(2, min_rows // slice_rows)
    if row_count < min_buckets * slice_rows:
        return None
    sample, samples_per_slice = sample_slices(rows, keys, slice_rows)
    bucket_count = F.floor(F.count("*") / samples_per_slice).alias(_SALT_BUCKETS)
    hot_keys = (
        sample.groupBy(GROUP)
        .agg(bucket_count)
        .where(F.col(_SALT_BUCKETS) >= min_buckets)
        .toArrow()
    )
    return rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _with_salt_buckets(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    return (
        rows.select("*", group_key(keys))
        .join(F.broadcast(hot_keys), GROUP, "left")
        .drop(GROUP)
        .fillna(1, [_SALT_BUCKETS])
    )


def _add_salt(rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    """Add a salt independent of row order, so task retries reproduce it. The partition id spreads exact duplicates."""
    salt = F.pmod(
        F.hash(*map(quoted, rows.columns)).cast("long") + F.spark_partition_id(),
        _SALT_BUCKETS,
    )
    return (
        _with_salt_buckets(rows, keys, hot_keys)
        .withColumn(_SALT, F.when(F.col(_SALT_BUCKETS) > 1, salt).otherwise(0))
        .drop(_SALT_BUCKETS)
    )
