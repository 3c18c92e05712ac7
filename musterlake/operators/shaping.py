"""DataFrame reshaping helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stack_fields(
    df: DataFrame, fields: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` into ``field_name`` and ``field_value``, retaining the ``keep`` columns."""
    return df.unpivot(
        list(keep),
        [value.alias(name) for name, value in fields.items()],
        "field_name",
        "field_value",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def grand_total(df: DataFrame, amount: Column | str) -> Column:
    """Return the sum of ``amount`` over ``df`` as a scalar subquery for use in another DataFrame."""
    return df.agg(F.sum(amount)).scalar()


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("latest")
    )
    return latest.select(
        *[name if name in keys else f"latest.{name}" for name in df.columns]
    )


def build_month_spine(spark: SparkSession, months: range) -> DataFrame:
    """Return one row per month number. Union it with facts before grouping to retain months with no data."""
    return spark.range(months.start, months.stop, numPartitions=1).select(
        F.col("id").cast("int").alias("month")
    )
