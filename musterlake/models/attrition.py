"""Logistic regression model of the probability that an employee leaves before the next export."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterlake.functions.employee import has_id, status_is
from musterlake.functions.numbers import or_zero
from musterlake.functions.text import normalize_text
from musterlake.operators.quantiles import histogram
from musterlake.operators.shaping import get_latest_per_key
from musterlake.plans.exports import list_export_dates
from musterlake.policy import DAYS_PER_YEAR
from musterlake.session import materialize
from musterlake.sources.inputs import read_input

# Categorical values are hashed into a fixed number of buckets, so the model size does not depend on the data.
NUM_HASH_FEATURES = 4_096

# L2 regularization strength, relative to the summed log loss.
PRIOR_WEIGHT = 10.0

# Values outside these ranges are treated as data entry errors, such as monthly pay or a placeholder date.
_VALID_SALARY_RANGE = (100_000, 5_000_000)
_VALID_TENURE_DAYS_RANGE = (-366, 20_000)
_TYPICAL_SALARY = 500_000


def predict_attrition_risk(exports: DataFrame) -> DataFrame:
    """Return ``employee_id, leave_risk`` for non-terminated employees in the latest export.

    The model is trained on earlier exports, using point-in-time features and labelling employees who are missing or
    terminated in the next export as leavers. If the training data lacks either class, everyone gets the same risk.
    """
    dates = [str(export_date) for export_date in list_export_dates(exports)]
    features = _build_features()
    export_index = F.array_position(
        F.lit(dates).cast("array<date>"), F.col("export_date")
    ).alias("export")
    staff_features = (
        exports.where(_is_staff())
        .withColumns(features)
        .select("employee_id", export_index, *features)
    )
    # Deduplicate to one row per employee and export, which bounds the window partition size.
    staff = get_latest_per_key(
        staff_features, ["employee_id", "export"], list(features)
    )
    next_export = F.lead("export").over(
        Window.partitionBy("employee_id").orderBy("export")
    )
    staff = materialize(
        staff.withColumn(
            "label", (~next_export.eqNullSafe(F.col("export") + 1)).cast("double")
        ),
        "staff",
    )

    latest = staff.where(F.col("export") == len(dates))
    # Features are binned, so identical examples aggregate into weighted rows and each iteration scans less data.
    training = histogram(staff.where(F.col("export") < len(dates)), *features, "label")
    weight = F.col("frequency")
    num_examples, num_leavers = training.agg(
        or_zero(F.sum(weight)), or_zero(F.sum(weight * F.col("label")))
    ).first()
    if num_leavers in (0, num_examples):
        return latest.select(
            "employee_id",
            F.lit((num_leavers + 1) / (num_examples + 2)).alias("leave_risk"),
        )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="frequency",
        regParam=PRIOR_WEIGHT / num_examples,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    scored = estimator.fit(hasher.transform(training)).transform(
        hasher.transform(latest)
    )
    return scored.select(
        "employee_id", vector_to_array("probability")[1].alias("leave_risk")
    )


def with_outcomes(risks: DataFrame, later_export: DataFrame) -> DataFrame:
    """Add ``has_left``, which is true if the employee has no non-terminated record in ``later_export``."""
    retained = (
        later_export.where(_is_staff())
        .select("employee_id", F.lit(False).alias("has_left"))
        .distinct()
    )
    return risks.join(retained, "employee_id", "left").fillna(True, ["has_left"])


def _is_staff() -> Column:
    return has_id() & ~status_is("terminated")


def _build_features() -> dict[str, Column]:
    salary = F.col("salary")
    tenure_days = F.datediff("export_date", "hire_date")
    log_pay = F.when(
        salary.between(*_VALID_SALARY_RANGE), F.log2(salary / _TYPICAL_SALARY)
    )
    log_tenure = F.when(
        tenure_days.between(*_VALID_TENURE_DAYS_RANGE),
        F.log((F.greatest(tenure_days, F.lit(0)) + 30) / DAYS_PER_YEAR),
    )
    return {
        "pay": F.rint(or_zero(log_pay) * 4) / 4,
        "tenure": F.rint(or_zero(log_tenure) * 2) / 2,
        "lacks_pay": log_pay.isNull().cast("double"),
        "lacks_tenure": log_tenure.isNull().cast("double"),
        **{
            name: normalize_text(name) for name in ("status", "job_title", "department")
        },
    }


def attrition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition risk for the latest historical export, with actual outcomes from the current export."""
    risks = predict_attrition_risk(read_input(spark, data_dir, "employee_exports"))
    return with_outcomes(risks, read_input(spark, data_dir, "bronze_employees"))
