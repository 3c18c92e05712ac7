"""Multiplicative pay model: ridge regression of log salary on categorical factors.

One pass aggregates the input into one weighted row per combination of factor levels, and the model is fitted on those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.functions.numbers import or_zero
from musterlake.functions.text import normalize_text
from musterlake.models.folds import assign_fold, compute_out_of_fold_sums
from musterlake.operators.linear import fit_label_effects
from musterlake.operators.skew import join_lookup
from musterlake.plans.silver import read_silver, filter_finite_pay
from musterlake.policy import PLAUSIBLE_SALARY
from musterlake.session import materialize, create_small_dataframe
from musterlake.sources.inputs import read_input

PAY_FACTORS = ("department", "job_title", "location")


def fit_factor_effects(silver: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate the pay multiplier of each department, title and location, controlling for the other two factors.

    ``penalty`` is the L2 regularization strength, which shrinks levels with few employees towards no effect.
    """
    aggregates = materialize(
        _aggregate_log_pay(filter_finite_pay(silver), PAY_FACTORS), "pay_cells"
    )
    baseline = aggregates.agg(F.sum("log_pay") / F.sum("weight")).first()[0]
    effects = fit_label_effects(
        aggregates.withColumn("target", _mean_log_pay() - baseline),
        PAY_FACTORS,
        penalty,
    )
    multiplier = F.exp("effect").alias("pay_multiplier")
    return effects.select(
        "factor", "label", F.col("weight").alias("employee_count"), multiplier
    )


def predict_salaries(bronze: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Predict each row's salary from its pay factors and hire year, training on other employees' plausible salaries."""
    is_training = F.col("salary").between(*PLAUSIBLE_SALARY).eqNullSafe(True)
    factors = {f"{name}_label": normalize_text(name) for name in PAY_FACTORS}
    factors["hire_year"] = F.year("hire_date").cast("string")
    employees = bronze.select(
        "employee_id",
        "job_title",
        "salary",
        is_training.alias("is_training"),
        assign_fold(bronze.where(is_training)),
        *[F.coalesce(level, F.lit("")).alias(name) for name, level in factors.items()],
    )
    fold_aggregates = _aggregate_log_pay(
        employees.where("is_training"), ["fold", *factors]
    )
    out_of_fold_sums = materialize(
        compute_out_of_fold_sums(fold_aggregates, list(factors), ["weight", "log_pay"]),
        "pay_cells",
    )
    baselines = out_of_fold_sums.groupBy("fold").agg(
        (F.sum("log_pay") / F.sum("weight")).alias("baseline")
    )
    broadcast_baselines = F.broadcast(
        create_small_dataframe(
            bronze.sparkSession, baselines.collect(), baselines.schema
        )
    )

    # Prefix each level with its fold, so the per-fold models share no coefficients and can be fitted together.
    fold_levels = {name: F.concat_ws(" ", "fold", name) for name in factors}
    centred = out_of_fold_sums.join(broadcast_baselines, "fold").withColumns(
        fold_levels | {"target": _mean_log_pay() - F.col("baseline")}
    )
    effects = materialize(
        fit_label_effects(centred, list(factors), penalty), "pay_effects"
    )

    scored = employees.join(broadcast_baselines, "fold", "left").withColumns(
        fold_levels
    )
    for name in factors:
        factor_effects = effects.where(F.col("factor") == name).select(
            "label", "effect"
        )
        scored = join_lookup(
            scored, factor_effects.toDF(name, f"{name}_effect"), [name], "left"
        )

    estimate = F.exp(
        sum((or_zero(f"{name}_effect") for name in factors), F.col("baseline"))
    )
    min_salary, max_salary = (F.lit(float(limit)) for limit in PLAUSIBLE_SALARY)
    expected = F.when(
        F.isnotnull("baseline"), F.least(F.greatest(estimate, min_salary), max_salary)
    )
    return scored.select(
        "employee_id",
        "job_title",
        "salary",
        "is_training",
        expected.alias("expected_salary"),
    )


def _aggregate_log_pay(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("weight"), F.sum(F.log("salary")).alias("log_pay")
    )


def _mean_log_pay() -> Column:
    return F.col("log_pay") / F.col("weight")


def pay_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of department, job title and location on pay in the current export."""
    return fit_factor_effects(read_silver(spark, data_dir))


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a salary for every row of the current export, for imputing missing or implausible values."""
    return predict_salaries(read_input(spark, data_dir, "bronze_employees"))
