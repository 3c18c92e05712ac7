"""Stratified sampling for manually auditing records against personnel files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterlake.functions.employee import label_or_default, has_id
from musterlake.functions.numbers import int_divide
from musterlake.operators.skew import join_lookup
from musterlake.session import materialize
from musterlake.sources.inputs import read_input

# Number of leading hash bits that determine the bucket: 4,096 equally likely buckets per department.
_BUCKET_BITS = 12


def sample_departments(df: DataFrame, seed: int, one_in: int = 50) -> DataFrame:
    """Uniformly sample exactly one in ``one_in`` distinct IDs from each department, rounding up.

    The IDs with the lowest seeded hashes are selected. Hashes are counted in range buckets, and only the
    buckets that contain sampled IDs are sorted, each independently.
    """
    strata_df = materialize(
        df.where(has_id())
        .select(label_or_default("department"), "employee_id")
        .distinct(),
        "strata",
    )
    id_hash = F.xxhash64(F.lit(seed).cast("long"), "department", "employee_id")
    hashed_df = strata_df.withColumns(
        {"ticket": id_hash, "lot": F.shiftright(id_hash, 64 - _BUCKET_BITS)}
    )
    department_window = Window.partitionBy("department")
    stratum_size = F.sum("count").over(department_window)
    selected_buckets_df = (
        hashed_df.groupBy("department", "lot")
        .count()
        .select(
            "department",
            "lot",
            (
                F.sum("count").over(department_window.orderBy("lot")) - F.col("count")
            ).alias("in_earlier_lots"),
            stratum_size.alias("stratum_size"),
            int_divide(stratum_size + (one_in - 1), one_in).alias("sample_size"),
        )
        .where(F.col("in_earlier_lots") < F.col("sample_size"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("department", "lot").orderBy("ticket", "employee_id")
    )
    return (
        join_lookup(
            hashed_df,
            materialize(selected_buckets_df, "winning_lots"),
            ["department", "lot"],
        )
        .withColumn("place", F.col("in_earlier_lots") + rank_in_bucket)
        .where(F.col("place") <= F.col("sample_size"))
        .select("department", "employee_id", "stratum_size", "sample_size")
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible 2% sample of the current export, stratified by department."""
    return sample_departments(read_input(spark, data_dir, "bronze_employees"), seed)
