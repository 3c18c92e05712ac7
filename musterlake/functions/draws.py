"""Deterministic pseudo-random values derived from a key and a salt, independent of partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterlake.functions.scales import bucket_label
from musterlake.policy import Scale


def hash_bucket(key: Column, salt: str, num_buckets: int) -> Column:
    """Hash the salted key into ``[0, num_buckets)``. Casting to long avoids ``abs`` overflow on the minimum int."""
    hashed = F.hash(F.concat(F.lit(salt), key.cast("string"))).cast("long")
    return (F.abs(hashed) % num_buckets).cast("int")


def uniform_choice(key: Column, salt: str, values: Sequence[str]) -> Column:
    return F.get(F.lit(list(values)), hash_bucket(key, salt, len(values)))


def weighted_choice(key: Column, salt: str, weights: Mapping[str, int]) -> Column:
    *boundaries, total_weight = accumulate(weights.values())
    return bucket_label(
        Scale(tuple(weights), tuple(boundaries)), hash_bucket(key, salt, total_weight)
    )


def uniform_amount(key: Column, salt: str, min_value: int, range_size: int) -> Column:
    return hash_bucket(key, salt, range_size).cast("double") + min_value


def uniform_date(key: Column, salt: str, start_date: date, num_days: int) -> Column:
    return F.date_add(F.lit(start_date), hash_bucket(key, salt, num_days))


def padded_id(key: Column, prefix: str, width: int) -> Column:
    """Return ``prefix`` plus the key zero-padded to ``width``. Longer keys are not truncated, so IDs stay unique."""
    digits = key.cast("string")
    return F.concat(
        F.lit(prefix), F.repeat(F.lit("0"), width - F.length(digits)), digits
    )


def numbered_email(key: Column, prefix: str, domain: str) -> Column:
    return F.concat(F.lit(prefix), key.cast("string"), F.lit(f"@{domain}"))
