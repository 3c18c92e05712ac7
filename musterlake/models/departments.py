"""Naive Bayes imputation of missing departments from job title and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.functions.employee import has_department
from musterlake.functions.text import normalize_text
from musterlake.models.folds import assign_fold, compute_out_of_fold_sums
from musterlake.operators.shaping import stack_fields
from musterlake.operators.skew import join_lookup
from musterlake.session import materialize, shuffle_partitions
from musterlake.sources.inputs import read_input

FEATURE_COLUMNS = ("job_title", "location")

# Pseudocount added to each department, following the feature distribution of the whole workforce.
SMOOTHING = 10.0

_FEATURE_COMBINATION_KEYS = ["fold", *FEATURE_COLUMNS]
_FEATURE_VALUE_KEYS = ["fold", "field_name", "field_value"]


def predict_departments(bronze: DataFrame) -> DataFrame:
    """Predict the most likely department for each row, training on other employees with a known department.

    Rows are aggregated into counts, each feature combination is scored once, and the predictions are joined back.
    Only departments that co-occur with one of the feature values are scored. If none do, the largest is the fallback.
    """
    employees = bronze.select(
        "employee_id",
        "department",
        has_department().alias("is_labelled"),
        assign_fold(bronze.where(has_department())),
        *[
            F.coalesce(normalize_text(name), F.lit("")).alias(name)
            for name in FEATURE_COLUMNS
        ],
    )
    combinations = materialize(
        employees.groupBy(
            *_FEATURE_COMBINATION_KEYS, "department", "is_labelled"
        ).count(),
        "department_cases",
    )
    cooccurrences = compute_out_of_fold_sums(
        _stack_features(combinations.where("is_labelled")),
        [*_FEATURE_VALUE_KEYS[1:], "department"],
        ["count"],
    )
    cooccurrences = materialize(
        cooccurrences.withColumnRenamed("count", "together"), "department_clues"
    )

    department_sizes = cooccurrences.groupBy("fold", "department").agg(
        (F.sum("together") / len(FEATURE_COLUMNS)).alias("size")
    )
    fold_stats = F.broadcast(
        department_sizes.groupBy("fold").agg(
            F.sum("size").alias("workforce"),
            F.max(F.struct("size", "department"))["department"].alias("largest"),
        )
    )
    log_ratios = _log_likelihood_ratios(cooccurrences.join(fold_stats, "fold")).join(
        department_sizes, ["fold", "department"]
    )
    predictions = materialize(
        _select_top_department(
            combinations.select(_FEATURE_COMBINATION_KEYS), log_ratios
        ),
        "department_answers",
    )

    suggestion = F.coalesce("likeliest", "largest").alias("suggested_department")
    scored = join_lookup(
        employees, predictions, _FEATURE_COMBINATION_KEYS, "left"
    ).join(fold_stats, "fold", "left")
    return scored.select("employee_id", "department", "is_labelled", suggestion)


def _stack_features(df: DataFrame) -> DataFrame:
    return stack_fields(
        df, {name: F.col(name) for name in FEATURE_COLUMNS}, keep=df.columns
    )


def _log_likelihood_ratios(cooccurrences: DataFrame) -> DataFrame:
    """Compute the smoothed log-likelihood of each feature value per department, relative to zero co-occurrences."""
    value_counts = cooccurrences.groupBy(_FEATURE_VALUE_KEYS).agg(
        F.sum("together").alias("with_clue")
    )
    pseudocount = SMOOTHING * F.col("with_clue") / F.col("workforce")
    log_ratio = F.log1p(F.col("together") / pseudocount).alias("evidence")
    return cooccurrences.join(value_counts, _FEATURE_VALUE_KEYS).select(
        *_FEATURE_VALUE_KEYS, "department", log_ratio
    )


def _select_top_department(combinations: DataFrame, log_ratios: DataFrame) -> DataFrame:
    """Return the highest-scoring department for each feature combination.

    Scores are rounded so that ties are broken by department name rather than floating-point summation order.
    """
    base_score = F.log("size") - len(FEATURE_COLUMNS) * F.log(F.col("size") + SMOOTHING)
    # Each combination fans out to many departments, so even a small input is worth repartitioning across all tasks.
    repartitioned = combinations.repartition(
        shuffle_partitions(combinations.sparkSession), *_FEATURE_COMBINATION_KEYS
    ).distinct()
    return (
        join_lookup(
            _stack_features(repartitioned),
            materialize(log_ratios, "department_evidence"),
            _FEATURE_VALUE_KEYS,
        )
        .groupBy(*_FEATURE_COMBINATION_KEYS, "department", "size")
        .agg(F.round(base_score + F.sum("evidence"), 9).alias("score"))
        .groupBy(_FEATURE_COMBINATION_KEYS)
        .agg(F.max(F.struct("score", "department"))["department"].alias("likeliest"))
    )


def department_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a department for every row of the current export, for imputing those reported as unknown."""
    return predict_departments(read_input(spark, data_dir, "bronze_employees"))
