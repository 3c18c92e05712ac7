"""Preview of the reports after fixing data quality issues that need no manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK
from musterlake.operators.skew import join_lookup
from musterlake.plans.gold import DEPARTMENTS
from musterlake.plans.silver import build_silver
from musterlake.policy import DEFAULT_LABELS
from musterlake.quality.profile import find_spelling_variants
from musterlake.schemas import EMPLOYEE_FIELDS
from musterlake.session import materialize
from musterlake.sources.inputs import read_input


def normalize_and_deduplicate(bronze: DataFrame) -> DataFrame:
    """Normalize bronze labels to their most common spelling, set blank labels to null, and deduplicate records.

    Distinct records with the same id are all kept: casual staff share an id, and conflicts need manual review.
    """
    variants = materialize(
        find_spelling_variants(bronze, list(DEFAULT_LABELS)), "spellings"
    )
    df = bronze
    for name in DEFAULT_LABELS:
        field_variants = variants.where(F.col("field_name") == name).select(
            F.col("spelling").alias(name), "usual_spelling"
        )
        label = F.when(F.trim(name) != "", F.coalesce("usual_spelling", name))
        df = (
            join_lookup(df, field_variants, [name], "left")
            .withColumn(name, label)
            .drop("usual_spelling")
        )
    return df.groupBy(*EMPLOYEE_FIELDS).agg(
        F.min("ingestion_timestamp").alias("ingestion_timestamp")
    )


def mended_department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current export's department report after normalizing labels and removing duplicates."""
    silver = build_silver(
        normalize_and_deduplicate(read_input(spark, data_dir, "bronze_employees")),
        REPORTING_CLOCK,
    )
    return DEPARTMENTS.of(silver, REPORTING_CLOCK)
