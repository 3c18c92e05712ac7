"""Silver layer: cleaned and enriched employee records that pass the data quality rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK, RunClock
from musterlake.functions import employee
from musterlake.functions.numbers import is_positive_finite
from musterlake.functions.text import normalize_text, looks_like_email
from musterlake.operators.expectations import (
    DROP,
    FAIL,
    WARN,
    Expectation,
    drop_violations,
    enforce,
)
from musterlake.operators.skew import cluster_for_write
from musterlake.policy import DEFAULT_LABELS, PLAUSIBLE_SALARY
from musterlake.session import run_concurrently
from musterlake.sources.inputs import read_input
from musterlake.sources.warehouse import Draft, Table, Warehouse

CLUSTER_COLUMNS = ("department", "status")

SILVER = Table(
    "employees_silver_mv",
    "Cleaned and enriched employees that pass the quality rules",
    {"quality": "silver", "clustered_by": ",".join(CLUSTER_COLUMNS)},
)
RULE_COUNTS = Table(
    "rule_counts",
    "Rows that passed and failed each rule, per run and batch",
    {"quality": "audit"},
)


def enrich_employees(
    bronze_df: DataFrame, clock: RunClock, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Project every bronze row to the 17 silver columns, followed by the ``keep`` columns.

    This deliberately uses a single ``select`` so that each expression reads the raw value, not a cleaned one.
    """
    return bronze_df.select(*_silver_columns(clock), *keep)


@lru_cache
def _silver_columns(clock: RunClock) -> tuple[Column | str, ...]:
    cleaned_cols = _cleaned_columns()
    return (
        "employee_id",
        employee.full_name("first_name", "last_name").alias("full_name"),
        "first_name",
        "last_name",
        *[
            cleaned_cols[name]
            for name in ("email", "department", "job_title", "location", "salary")
        ],
        employee.salary_band(F.col("salary")).alias("salary_band"),
        "hire_date",
        *[expr.alias(name) for name, expr in tenure_columns(clock.today).items()],
        cleaned_cols["status"],
        employee.status_is("active").alias("is_active"),
        F.col("ingestion_timestamp").alias("bronze_ingestion_timestamp"),
        clock.stamp.alias("silver_processed_timestamp"),
    )


def clean_employees(bronze_df: DataFrame) -> DataFrame:
    """Apply silver's cleaning to the source columns. This is sufficient for evaluating the quality rules."""
    return bronze_df.withColumns(_cleaned_columns())


def _cleaned_columns() -> dict[str, Column]:
    return {
        "email": normalize_text("email").alias("email"),
        "salary": employee.stored_salary("salary").alias("salary"),
        **{name: employee.label_or_default(name) for name in DEFAULT_LABELS},
    }


def tenure_columns(as_of: Column) -> dict[str, Column]:
    """Return the silver column expressions that depend on the as-of date."""
    tenure_days = F.datediff(as_of, "hire_date")
    return {
        "tenure_years": employee.tenure_years(tenure_days),
        "tenure_category": employee.tenure_category(tenure_days),
    }


def build_employee_rules(as_of: Column) -> list[Expectation]:
    """Build the eight standard data quality rules.

    Silver applies them to enriched rows, where a null department or location has already defaulted to ``Unknown``
    and passes. Apply them to bronze to catch those nulls as well.
    """
    salary = F.col("salary")
    return [
        Expectation("valid_employee_id", employee.has_id(), FAIL),
        Expectation(
            "valid_name", F.isnotnull("first_name") & F.isnotnull("last_name"), DROP
        ),
        Expectation("valid_department", F.isnotnull("department"), DROP),
        Expectation("valid_salary", salary > 0, DROP),
        Expectation("valid_hire_date", F.col("hire_date") <= as_of, DROP),
        Expectation("valid_location", F.isnotnull("location"), DROP),
        Expectation("valid_email_format", looks_like_email(F.col("email")), WARN),
        Expectation("reasonable_salary_range", salary.between(*PLAUSIBLE_SALARY), WARN),
    ]


def stage_silver(
    draft: Draft,
    bronze_df: DataFrame,
    clock: RunClock,
    rules: Sequence[Expectation] | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Enrich ``bronze_df``, enforce the rules, record their counts, and write the clustered result to the draft.

    Overwrites silver, or appends to it when given a streaming ``batch_id``. A violated ``FAIL`` rule raises
    before anything is written. Returns the new rows as stored.
    """
    enriched_df = enrich_employees(bronze_df, clock)
    validation = enforce(enriched_df, _default_rules(clock) if rules is None else rules)
    valid_df = build_silver(bronze_df, clock) if rules is None else validation.kept
    # Sampling before the drop rules reads only the two clustering columns, not every column the rules check.
    clustered_df = cluster_for_write(
        valid_df, CLUSTER_COLUMNS, validation.checked, keys_as_in=enriched_df
    )
    write = draft.replace if batch_id is None else draft.append
    stored_df, _ = run_concurrently(
        bronze_df.sparkSession,
        [
            lambda: write(SILVER.tagged(as_of=clock.as_of), clustered_df),
            lambda: record_counts(draft, validation.counts, clock, batch_id),
        ],
    )
    return stored_df


def record_counts(
    draft: Draft, counts: DataFrame, clock: RunClock, batch_id: int | None = None
) -> DataFrame:
    """Write per-rule pass/fail counts with their run time. Repeating a run overwrites its counts."""
    audit_df = counts.withColumns(
        {"run_time": clock.stamp, "batch_id": F.lit(batch_id).cast("long")}
    )
    run_partition = f"as of {clock.as_of} at {clock.run_time.isoformat()}"
    return draft.append(
        RULE_COUNTS, audit_df, part=run_partition if batch_id is None else None
    )


def build_silver(bronze_df: DataFrame, clock: RunClock) -> DataFrame:
    """Build the silver DataFrame lazily, without writing it. Employee IDs are not validated."""
    # The salary rule implies this filter, but it applies to a cast column and would not be pushed down to the scan.
    positive_salary_df = bronze_df.where(F.col("salary") > 0)
    return drop_violations(
        enrich_employees(positive_salary_df, clock), _default_rules(clock)
    )


@lru_cache
def _default_rules(clock: RunClock) -> tuple[Expectation, ...]:
    return tuple(build_employee_rules(clock.today))


def in_clusters(silver: DataFrame) -> DataFrame:
    """Cluster stored silver rows by department and status for writing."""
    return cluster_for_write(silver, CLUSTER_COLUMNS, silver.count())


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver rows from the current export in ``data_dir``, as of the reporting date."""
    return build_silver(
        read_input(spark, data_dir, "bronze_employees"), REPORTING_CLOCK
    )


def filter_finite_pay(silver: DataFrame) -> DataFrame:
    """Filter out NaN and infinite salaries, which pass the rules but would corrupt aggregate statistics."""
    return silver.where(is_positive_finite(F.col("salary")))


def silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the current export, enriched but not yet validated."""
    return enrich_employees(
        read_input(spark, data_dir, "bronze_employees"), REPORTING_CLOCK
    )


def silver_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver from the current export, and return it."""
    draft = Warehouse.scratch(spark, "silver").draft()
    stage_silver(
        draft, read_input(spark, data_dir, "bronze_employees"), REPORTING_CLOCK
    )
    return draft.commit().read(SILVER)
