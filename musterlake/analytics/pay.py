"""Pay benchmarks and per-employee pay comparisons. All results are exact except the quantile trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterlake.functions.employee import label_or_default
from musterlake.functions.numbers import is_positive_finite
from musterlake.operators.dominance import count_dominating
from musterlake.operators.ordered import order_groups
from musterlake.operators.quantiles import exact_quantiles, histogram
from musterlake.operators.skew import join_lookup
from musterlake.plans.silver import read_silver, filter_finite_pay
from musterlake.session import materialize, run_concurrently
from musterlake.sources.inputs import read_input

BENCHMARK_PERCENTILES = {
    "p10": 0.10,
    "p25": 0.25,
    "p50": 0.50,
    "p75": 0.75,
    "p90": 0.90,
}
TREND_QUANTILES = {"p25": 0.25, "p50": 0.50, "p75": 0.75, "p95": 0.95}
PEER_GROUP_COLUMNS = ("department", "job_title")


def compute_pay_benchmarks(silver_df: DataFrame) -> DataFrame:
    """Compute salary percentiles per job title and location, plus a per-title rollup with a null location."""
    exploded_df = filter_finite_pay(silver_df).withColumn(
        "location", F.explode(F.array("location", F.lit(None)))
    )
    histogram_df = histogram(exploded_df, "job_title", "location", "salary")
    percentiles_df = exact_quantiles(
        histogram_df, ["job_title", "location"], "salary", BENCHMARK_PERCENTILES
    )
    return percentiles_df.withColumnRenamed("value_count", "employee_count")


def compute_relative_pay(silver_df: DataFrame) -> DataFrame:
    """Compute each salary's ratio to its job title median and the percentage of the workforce earning the same or less."""
    salaries_df = filter_finite_pay(silver_df).select(
        "employee_id", "job_title", "salary"
    )
    histogram_df = histogram(salaries_df, "job_title", "salary")
    medians_df, percentiles_df = run_concurrently(
        silver_df.sparkSession,
        [
            lambda: _compute_title_medians(histogram_df),
            lambda: _compute_workforce_percentiles(histogram_df),
        ],
    )
    pay_ratio = (F.col("salary") / F.col("median_salary")).alias("pay_ratio")
    enriched_df = join_lookup(
        join_lookup(salaries_df, percentiles_df, ["salary"]), medians_df, ["job_title"]
    )
    return enriched_df.select(*salaries_df.columns, pay_ratio, "workforce_percentile")


def find_pay_outliers(silver_df: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Find salaries more than ``threshold`` median absolute deviations (MAD) from their job title's median.

    Unlike the mean and standard deviation, the median and MAD are robust to outliers.
    """
    salaries_df = filter_finite_pay(silver_df).select(
        "employee_id", "job_title", "salary"
    )
    histogram_df = histogram(salaries_df, "job_title", "salary")
    deviation = F.col("salary") - F.col("median_salary")
    deviations_df = join_lookup(
        histogram_df, _compute_title_medians(histogram_df), ["job_title"]
    ).withColumn("distance", F.abs(deviation))
    title_stats_df = exact_quantiles(
        deviations_df,
        ["job_title", "median_salary"],
        "distance",
        {"median_deviation": 0.5},
    )
    mad = F.col("median_deviation")
    return (
        join_lookup(
            salaries_df,
            materialize(title_stats_df.where(mad > 0), "pay_norms"),
            ["job_title"],
        )
        .where(F.abs(deviation) > threshold * mad)
        .select(
            *salaries_df.columns, "median_salary", mad, (deviation / mad).alias("score")
        )
    )


def _compute_title_medians(histogram_df: DataFrame) -> DataFrame:
    medians_df = exact_quantiles(
        histogram_df, ["job_title"], "salary", {"median_salary": 0.5}
    )
    return materialize(medians_df.select("job_title", "median_salary"), "title_medians")


def _compute_workforce_percentiles(histogram_df: DataFrame) -> DataFrame:
    frequency = F.col("frequency")
    # is_paid is true for every row, so it is a single hot key and is split like any other skewed group.
    keyed_df = histogram_df.select(
        "salary", frequency, (F.col("salary") > 0).alias("is_paid")
    )
    ordered_groups = order_groups(keyed_df, ["is_paid"], ["salary"])
    cumulative_df = ordered_groups.with_sums(
        running={"reached": frequency}, whole={"workforce": frequency}
    ).rows
    percentile = (F.max("reached") * 100 / F.max("workforce")).alias(
        "workforce_percentile"
    )
    return materialize(
        cumulative_df.groupBy("salary").agg(percentile), "pay_percentiles"
    )


def get_top_earners(silver_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` active employees per department, ranked by their highest salary and including ties.

    Ranking runs on distinct salaries, and each task emits only its local top N per department.
    """
    earners_df = (
        filter_finite_pay(silver_df)
        .where("is_active")
        .groupBy("department", "employee_id")
        .agg(F.max("salary").alias("salary"))
    )
    earners_df = materialize(earners_df, "earners")
    rank_window = Window.partitionBy("department").orderBy(F.desc("salary"))
    top_salaries_df = (
        earners_df.groupBy("department", "salary")
        .count()
        .withColumn("step", F.row_number().over(rank_window))
        .where(F.col("step") <= top_n)
        .withColumn("pay_rank", F.sum("count").over(rank_window) - F.col("count") + 1)
        .where(F.col("pay_rank") <= top_n)
        .join(
            earners_df.groupBy("department").agg(F.sum("salary").alias("payroll")),
            "department",
        )
    )
    return join_lookup(
        earners_df,
        materialize(top_salaries_df, "top_salaries"),
        ["department", "salary"],
    ).select(
        "department",
        "employee_id",
        "salary",
        F.col("pay_rank").cast("int"),
        (F.col("salary").cast("double") * 100 / F.col("payroll")).alias(
            "payroll_share_pct"
        ),
    )


def find_pay_compression(silver_df: DataFrame) -> DataFrame:
    """Find active employees paid less than peers hired after them, with the count of such peers and the largest gap."""
    peers_df = (
        filter_finite_pay(silver_df)
        .where("is_active")
        .select("employee_id", *PEER_GROUP_COLUMNS, "hire_date", "salary")
    )
    # Materialize so row ids stay stable across downstream reads and task retries.
    indexed_df = materialize(
        peers_df.withColumn("row_id", F.monotonically_increasing_id()), "peers"
    )
    dominance_counts_df = count_dominating(
        indexed_df,
        "row_id",
        PEER_GROUP_COLUMNS,
        F.unix_date("hire_date"),
        F.col("salary"),
    )

    later_hires_window = (
        Window.partitionBy(*PEER_GROUP_COLUMNS)
        .orderBy(F.desc("hire_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_later_salary_df = (
        indexed_df.groupBy(*PEER_GROUP_COLUMNS, "hire_date")
        .agg(F.max("salary").cast("double").alias("best"))
        .select(
            *PEER_GROUP_COLUMNS,
            "hire_date",
            F.max("best").over(later_hires_window).alias("best_later"),
        )
    )
    return (
        join_lookup(
            indexed_df,
            materialize(max_later_salary_df, "best_later"),
            [*PEER_GROUP_COLUMNS, "hire_date"],
        )
        .join(dominance_counts_df, "row_id")
        .select(
            *peers_df.columns,
            F.col("dominated_by").alias("better_paid_later_hires"),
            (F.col("best_later") - F.col("salary")).alias("largest_gap_zar"),
        )
    )


def compute_pay_quantile_trend(
    exports_df: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate salary quantiles per export and department, plus a per-export rollup (null department), in one pass.

    Each estimate is an observed salary with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx("salary", list(TREND_QUANTILES.values()), accuracy)
    return (
        exports_df.where(is_positive_finite(F.col("salary")))
        .select("export_date", label_or_default("department"), "salary")
        .groupingSets(
            [["export_date", "department"], ["export_date"]],
            "export_date",
            "department",
        )
        .agg(
            F.count("*").alias("employee_count"),
            *[
                estimates[index].alias(name)
                for index, name in enumerate(TREND_QUANTILES)
            ],
        )
    )


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pay benchmarks for each job title in the current export."""
    return compute_pay_benchmarks(read_silver(spark, data_dir))


def pay_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each salary in the current export with its job title median and the workforce distribution."""
    return compute_relative_pay(read_silver(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary outliers in the current export, likely monthly amounts, values in cents or data entry errors."""
    return find_pay_outliers(read_silver(spark, data_dir))


def top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten earners per department in the current export, with their share of department payroll."""
    return get_top_earners(read_silver(spark, data_dir))


def pay_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees in the current export paid less than later hires with the same department and job title."""
    return find_pay_compression(read_silver(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary quantiles for each historical export."""
    return compute_pay_quantile_trend(read_input(spark, data_dir, "employee_exports"))
