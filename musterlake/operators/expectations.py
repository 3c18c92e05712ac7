"""Named row-level data quality rules that fail the run, drop the row or only count the violation.

A row passes a rule only if the predicate is true, so null is a violation. Every rule is evaluated
on every row before any rows are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.functions.text import concat_matching_names
from musterlake.session import create_small_dataframe

FAIL = "fail"
DROP = "drop"
WARN = "warn"


@dataclass(frozen=True, eq=False)
class Expectation:
    name: str
    predicate: Column
    action: str = WARN

    @property
    def passes(self) -> Column:
        return self.predicate.eqNullSafe(True)


@dataclass(frozen=True)
class EnforcementResult:
    """The rows that passed the ``DROP`` rules, pass/fail counts per rule, and the number of rows checked."""

    kept: DataFrame
    counts: DataFrame
    checked: int


class RuleViolation(Exception):
    """Raised when rows violate a ``FAIL`` rule.

    ``broken`` maps each violated ``FAIL`` rule to its failed row count; ``counts`` covers all rules.
    """

    def __init__(self, broken: Mapping[str, int], counts: DataFrame) -> None:
        super().__init__(
            "; ".join(
                f"{row_count} row(s) break the rule {rule}"
                for rule, row_count in broken.items()
            )
        )
        self.broken = dict(broken)
        self.counts = counts


def downgrade_fail_rules(rules: Iterable[Expectation]) -> list[Expectation]:
    """Return the rules with every ``FAIL`` action downgraded to ``WARN``."""
    return [
        replace(rule, action=WARN) if rule.action == FAIL else rule for rule in rules
    ]


def passes_all(rules: Iterable[Expectation], *actions: str) -> Column:
    """Return true where a row passes every rule whose action is in ``actions``, otherwise false or null."""
    return reduce(
        and_, [rule.predicate for rule in rules if rule.action in actions], F.lit(True)
    )


def broken_rules(rules: Iterable[Expectation]) -> Column:
    """Return the comma-separated names of the rules that a row violates."""
    return concat_matching_names({rule.name: ~rule.passes for rule in rules})


def flag_rows(df: DataFrame, rules: Iterable[Expectation]) -> DataFrame:
    """Add one boolean column per rule, true where the row passes it."""
    return df.withColumns({rule.name: rule.passes for rule in rules})


def drop_violations(df: DataFrame, rules: Iterable[Expectation]) -> DataFrame:
    """Return the rows that pass every ``DROP`` rule. Filters on the raw predicates to allow predicate pushdown."""
    return df.where(passes_all(rules, DROP))


def count_rule_outcomes(
    df: DataFrame, rules: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rule, action, passed, failed`` per rule and group in one pass. Also supports streaming DataFrames."""
    pass_counts = [
        F.count_if(rule.predicate).alias(f"passed_{index}")
        for index, rule in enumerate(rules)
    ]
    totals = df.groupBy(*by).agg(F.count("*").alias("checked"), *pass_counts)
    outcomes = [
        F.struct(
            F.lit(rule.name),
            F.lit(rule.action),
            F.col(f"passed_{index}").alias("passed"),
        )
        for index, rule in enumerate(rules)
    ]
    exploded_outcomes = F.inline(
        F.array(*outcomes).cast(
            "array<struct<rule:string,action:string,passed:bigint>>"
        )
    )
    fail_count = F.col("checked") - F.col("passed")
    return (
        totals.select(*by, "checked", exploded_outcomes)
        .withColumn("failed", fail_count)
        .drop("checked")
    )


def enforce(df: DataFrame, rules: Sequence[Expectation]) -> EnforcementResult:
    """Evaluate the rules eagerly and return the valid rows with per-rule counts, or raise ``RuleViolation``.

    Counting runs as a separate job that reads only the checked columns. A check inside the write plan can be
    optimized away for dropped rows, and observed metrics double-count when a lost stage is retried.
    """
    outcomes_df = count_rule_outcomes(df, rules)
    outcomes = outcomes_df.collect()
    counts = create_small_dataframe(
        df.sparkSession, outcomes, outcomes_df.schema
    ).coalesce(1)
    violations = {
        outcome.rule: outcome.failed
        for outcome in outcomes
        if outcome.action == FAIL and outcome.failed
    }
    if violations:
        raise RuleViolation(violations, counts)
    row_count = outcomes[0].passed + outcomes[0].failed if outcomes else df.count()
    return EnforcementResult(drop_violations(df, rules), counts, row_count)
