"""Two-dimensional dominance counting within groups, without a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.operators.ordered import order_groups

_DIGIT_BITS = 4
_RADIX = 1 << _DIGIT_BITS


def count_dominating(
    df: DataFrame,
    row_id: str,
    keys: Sequence[str],
    int_col: Column,
    numeric_col: Column,
) -> DataFrame:
    """Count, for each row, the rows in its group that are strictly greater in both columns.

    Returns ``row_id, dominated_by``, omitting rows with a count of zero. ``int_col`` is an integer such as a day
    number, ``numeric_col`` is any number, and neither may be null. ``df`` is scanned several times, so it should
    be materialized.

    In base 16, a greater ``int_col`` value shares a prefix and then has a greater digit, at exactly one position.
    For each position, rows with the same prefix are therefore sorted by descending ``numeric_col``, and running
    counts track how many had a greater digit there. This takes one sort per digit, usually four.
    """
    min_value, max_value = df.agg(F.min(int_col), F.max(int_col)).first()
    num_bits = (max_value - min_value).bit_length() if max_value != min_value else 1
    shifted = F.call_function(
        "shiftright", int_col.cast("long") - (min_value or 0), F.col("place")
    )
    digit_rows = df.withColumn(
        "place", F.explode(F.lit(list(range(0, num_bits, _DIGIT_BITS))))
    ).select(
        *keys,
        "place",
        F.shiftright(shifted, _DIGIT_BITS).alias("leading"),
        (-numeric_col).alias("descending"),
        (shifted % _RADIX).cast("int").alias("digit"),
        row_id,
    )

    # Ties on numeric_col are sorted by ascending digit, so tied rows do not count as dominating each other.
    indicators = {
        f"above_{digit}": (F.col("digit") > digit).cast("long")
        for digit in range(_RADIX - 1)
    }
    running_counts = (
        order_groups(
            digit_rows, [*keys, "place", "leading"], ["descending", "digit", row_id]
        )
        .with_sums(indicators)
        .rows
    )
    count_at_position = F.coalesce(
        *[
            F.when(F.col("digit") == digit, F.col(name))
            for digit, name in enumerate(indicators)
        ]
    )
    return (
        running_counts.select(row_id, count_at_position.alias("at_place"))
        .where(F.col("at_place") > 0)
        .groupBy(row_id)
        .agg(F.sum("at_place").alias("dominated_by"))
    )
