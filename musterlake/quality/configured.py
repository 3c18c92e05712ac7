"""Table-driven quality rules that data stewards can change without a code release."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from musterlake.operators.expectations import (
    FAIL,
    Expectation,
    drop_violations,
    count_rule_outcomes,
)
from musterlake.schemas import quoted
from musterlake.session import run_concurrently, create_small_dataframe
from musterlake.sources.inputs import read_input
from musterlake.sources.warehouse import Table, Warehouse

STEWARDED = Table(
    "stewarded_employees",
    "Rows that pass the stewards' drop rules",
    {"quality": "silver"},
)
STEWARD_COUNTS = Table(
    "steward_rule_counts", "The outcome of each steward's rule", {"quality": "audit"}
)

# Rules become part of the query plan. A larger table is a misconfiguration and is rejected rather than truncated.
MAX_RULES = 10_000

_COUNTS_SCHEMA = "rule_name string, on_violation string, usable boolean, passed bigint, failed bigint"


def compile_rule(rule: Row, schema: StructType) -> Expectation | None:
    """Compile a rule row into an expectation, or return None if its check kind or column is unknown or incompatible.

    ``not_null`` applies to any column, ``range`` to numbers, and ``length``, ``like`` and ``one_of`` to strings.
    A null value, pattern or list fails the check.
    """
    if rule.field_name not in schema.names:
        return None
    value = F.col(quoted(rule.field_name))
    match rule.check_kind, schema[rule.field_name].dataType:
        case "not_null", _:
            predicate = value.isNotNull()
        case "range", NumericType():
            predicate = _within_bounds(value, rule)
        case "length", StringType():
            predicate = _within_bounds(F.length(value), rule)
        case "like", StringType():
            # Rule patterns have no escape character, so backslashes are matched literally.
            predicate = F.like(
                value,
                F.lit(rule.like_pattern and rule.like_pattern.replace("\\", "\\\\")),
            )
        case "one_of", StringType():
            predicate = (
                value.isin(rule.allowed_values) if rule.allowed_values else F.lit(False)
            )
        case _:
            return None
    return Expectation(rule.rule_name, predicate, rule.on_violation)


def _within_bounds(value: Column, rule: Row) -> Column:
    conditions = [value.isNotNull()]
    if rule.low_bound is not None:
        conditions.append(value >= rule.low_bound)
    if rule.high_bound is not None:
        conditions.append(value <= rule.high_bound)
    return reduce(and_, conditions)


def enforce_configured(
    warehouse: Warehouse, df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Evaluate all valid rules in one pass, publish the rows that pass the drop rules, and return per-rule counts.

    If a fail rule is violated, only the counts are published.
    """
    rules = rules_df.take(MAX_RULES + 1)
    if len(rules) > MAX_RULES:
        raise ValueError(f"the rules table has more than {MAX_RULES} rows")
    expectations = [
        expectation for rule in rules if (expectation := compile_rule(rule, df.schema))
    ]
    outcomes = {
        row.rule: (row.passed, row.failed)
        for row in count_rule_outcomes(df, expectations).collect()
    }
    counts = [
        (
            rule.rule_name,
            rule.on_violation,
            rule.rule_name in outcomes,
            *outcomes.get(rule.rule_name, (None, None)),
        )
        for rule in rules
    ]

    draft = warehouse.draft()
    writes = [
        lambda: draft.replace(
            STEWARD_COUNTS,
            create_small_dataframe(warehouse.spark, counts, _COUNTS_SCHEMA).coalesce(1),
        )
    ]
    if not any(rule.action == FAIL and outcomes[rule.name][1] for rule in expectations):
        writes.append(
            lambda: draft.replace(STEWARDED, drop_violations(df, expectations))
        )
    run_concurrently(warehouse.spark, writes)
    return draft.commit().read(STEWARD_COUNTS)


def quality_configured_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the stewards' rules on the current export, and return each rule's outcome."""
    bronze = read_input(spark, data_dir, "bronze_employees")
    rules_df = read_input(spark, data_dir, "quality_rules")
    return enforce_configured(Warehouse.scratch(spark, "stewarded"), bronze, rules_df)
