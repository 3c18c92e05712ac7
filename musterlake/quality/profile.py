"""Profiling of raw data: missing values, frequent values and spelling variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from musterlake.functions.numbers import or_zero
from musterlake.functions.text import to_canonical_string, normalize_text
from musterlake.operators.shaping import stack_fields, union_all
from musterlake.policy import DEFAULT_LABELS
from musterlake.schemas import quoted
from musterlake.session import create_small_dataframe
from musterlake.sources.inputs import read_input

# Merge sketches in two stages so that no single task has to merge a sketch from every scan task.
_SKETCH_GROUPS = 512


def column_profile(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct and top-value counts per column, plus string blanks and max length, in one scan."""
    string_exprs = {
        column.name: to_canonical_string(F.col(quoted(column.name)), column.dataType)
        for column in df.schema
    }
    frequencies = (
        stack_fields(df, string_exprs).groupBy("field_name", "field_value").count()
    )
    zero_counts = create_small_dataframe(
        df.sparkSession,
        [(name, 0) for name in string_exprs],
        "field_name string, count bigint",
    )

    value = F.col("field_value")
    count = F.col("count")
    is_string = F.col("field_name").isin(
        [column.name for column in df.schema if column.dataType == StringType()]
    )
    return (
        union_all([frequencies, zero_counts])
        .groupBy("field_name")
        .agg(
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            or_zero(F.max(F.when(value.isNotNull(), count))).alias("top_count"),
            F.when(is_string, or_zero(F.sum(F.when(F.trim(value) == "", count)))).alias(
                "blank_count"
            ),
            F.when(is_string, F.max(F.length(value))).alias("max_length"),
        )
    )


def find_spelling_variants(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Map label variants that differ only in case or surrounding spaces to their most common spelling."""
    spellings = (
        stack_fields(df, {name: F.col(name) for name in fields})
        .where(F.isnotnull("field_value"))
        .groupBy("field_name", F.col("field_value").alias("spelling"))
        .agg(F.count("*").alias("row_count"))
    )
    frequency_window = Window.partitionBy(
        "field_name", normalize_text("spelling")
    ).orderBy(F.desc("row_count"), "spelling")
    return spellings.withColumns(
        {
            "usual_spelling": F.first("spelling").over(frequency_window),
            "usual_count": F.first("row_count").over(frequency_window),
        }
    ).where(F.col("spelling") != F.col("usual_spelling"))


def find_frequent_values(
    df: DataFrame, fields: Sequence[str], one_in: int = 1_000
) -> DataFrame:
    """Find values that occur in at least one in ``one_in`` rows, in a single pass that shuffles only sketches.

    A frequent-items sketch with m slots never underestimates, and overestimates by at most 3.5 / m of the rows.
    At the size used here there are no false negatives, and the error is less than half the threshold.
    """
    max_items_tracked = F.lit(8 * one_in)
    top_k = F.lit(2 * one_in)
    strings_df = df.select(*[F.col(name).cast("string") for name in fields])
    sketches = strings_df.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        F.count("*").alias("row_count"),
        *[
            F.call_function(
                "approx_top_k_accumulate", F.col(name), max_items_tracked
            ).alias(name)
            for name in fields
        ],
    )
    # Group by a constant, because a global merge of zero sketches raises an error instead of returning no rows.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("row_count").alias("row_count"),
        *[
            F.call_function(
                "approx_top_k_combine", F.col(name), max_items_tracked
            ).alias(name)
            for name in fields
        ],
    )
    estimates = {
        name: F.call_function("approx_top_k_estimate", F.col(name), top_k)
        for name in fields
    }
    return (
        stack_fields(merged, estimates, keep=["row_count"])
        .select("row_count", "field_name", F.inline("field_value"))
        .where(F.isnotnull("item") & (F.col("count") * one_in >= F.col("row_count")))
        .select(
            "field_name",
            F.col("item").alias("field_value"),
            F.col("count").alias("approx_rows"),
        )
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the current export."""
    return column_profile(read_input(spark, data_dir, "bronze_employees"))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants in the current export that split a department, title, location or status in reports."""
    return find_spelling_variants(
        read_input(spark, data_dir, "bronze_employees"), list(DEFAULT_LABELS)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids, emails and hire dates so frequent in the feed that they are probably placeholders."""
    return find_frequent_values(
        read_input(spark, data_dir, "employee_feed"),
        ["employee_id", "email", "hire_date"],
    )
