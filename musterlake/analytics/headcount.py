"""Headcount over time, derived from the change feed.

An id counts as employed at a point in time if its latest prior change is neither a delete nor ``terminated``.
Only month-end state is needed, so changes are first deduplicated to the latest per employee and month. Downstream
window partitions therefore hold at most one row per month, regardless of how many changes an employee has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK
from musterlake.functions.dates import (
    month_number,
    date_to_month_number,
    month_start,
    utc_date,
)
from musterlake.functions.employee import label_or_default, has_id, status_is
from musterlake.functions.numbers import explode_range, or_zero, percentage
from musterlake.operators.shaping import (
    get_latest_per_key,
    build_month_spine,
    union_all,
)
from musterlake.plans.feed import CHANGE_ORDER, is_delete
from musterlake.session import materialize
from musterlake.sources.inputs import read_input

REPORTED_MONTHS = 24


def build_turnover_bridge(feed_df: DataFrame, months: range) -> DataFrame:
    """Build the monthly opening-to-closing headcount bridge and turnover rate for each department.

    Turnover is leavers divided by the mean of opening and closing headcount. Rows where both are zero are omitted.
    """
    old_department = F.col("before")
    new_department = F.col("after")
    month = F.greatest(_utc_month_number("changed_at"), F.lit(months.start - 1))
    movements_df = (
        _get_month_end_states(
            feed_df, month, months.stop, _department_if_employed().alias("after")
        )
        .withColumn(
            "before",
            F.lag(new_department).over(
                Window.partitionBy("employee_id").orderBy("month")
            ),
        )
        .where(~old_department.eqNullSafe(new_department))
        .withColumn(
            "department",
            F.explode(F.array_compact(F.array(old_department, new_department))),
        )
    )
    is_inflow = F.col("department") == new_department
    is_outflow = F.col("department") == old_department
    flow_types = {
        "joiners": is_inflow & old_department.isNull(),
        "transfers_in": is_inflow & old_department.isNotNull(),
        "leavers": is_outflow & new_department.isNull(),
        "transfers_out": is_outflow & new_department.isNotNull(),
    }
    flows_df = movements_df.groupBy("department", "month").agg(
        *[F.count_if(cond).alias(name) for name, cond in flow_types.items()]
    )

    net_change = (
        F.col("joiners")
        + F.col("transfers_in")
        - F.col("leavers")
        - F.col("transfers_out")
    )
    in_reported_month = F.col("month") == F.col("reported_month")
    opening = F.col("opening")
    closing = F.col("closing")
    return (
        flows_df.withColumn(
            "reported_month",
            explode_range(F.greatest("month", F.lit(months.start)), months[-1]),
        )
        .groupBy(month_start("reported_month").alias("month_start"), "department")
        .agg(
            or_zero(F.sum(F.when(~in_reported_month, net_change))).alias("opening"),
            *[
                or_zero(F.sum(F.when(in_reported_month, F.col(name)))).alias(name)
                for name in flow_types
            ],
            F.sum(net_change).alias("closing"),
        )
        .where(opening + closing > 0)
        .withColumn("turnover_pct", percentage(F.col("leavers") * 2, opening + closing))
    )


def compute_cohort_retention(feed_df: DataFrame, last_month: int) -> DataFrame:
    """Compute month-end retention through ``last_month``, grouping employees into cohorts by first-seen month."""
    employee_window = Window.partitionBy("employee_id").orderBy("month")
    flows_df = (
        _get_month_end_states(
            feed_df,
            _utc_month_number("changed_at"),
            last_month + 1,
            _is_employed().cast("int").alias("employed"),
        )
        .withColumns(
            {
                "cohort": F.first("month").over(employee_window),
                "was_employed": F.lag("employed").over(employee_window),
            }
        )
        .groupBy("cohort", "month")
        .agg(
            F.count_if(F.isnull("was_employed")).alias("newcomers"),
            F.sum(F.col("employed") - or_zero("was_employed")).alias("net"),
        )
    )
    months_since = (F.col("reported_month") - F.col("cohort")).alias("months_since")
    return (
        flows_df.withColumn("reported_month", explode_range(F.col("month"), last_month))
        .groupBy(month_start("cohort").alias("cohort_month"), months_since)
        .agg(F.sum("newcomers").alias("cohort_size"), F.sum("net").alias("retained"))
        .withColumn(
            "retention_pct", percentage(F.col("retained"), F.col("cohort_size"))
        )
    )


def compute_headcount_restatements(feed_df: DataFrame, months: range) -> DataFrame:
    """Compare each month-end headcount as known at the time with its restated value after late-arriving changes."""
    final = F.col("final")
    reported = F.col("reported")
    metrics = {
        "reported_headcount": reported,
        "final_headcount": final,
        "missed": final & ~reported,
        "overcounted": reported & ~final,
    }
    employee_window = Window.partitionBy("employee_id").orderBy("month")
    sum_exprs = [or_zero(F.sum(name)).alias(name) for name in metrics]
    deltas_df = (
        _get_reported_and_final_employment(feed_df, months)
        .withColumns({name: cond.cast("int") for name, cond in metrics.items()})
        .withColumns(
            {
                name: F.col(name) - F.lag(name, default=0).over(employee_window)
                for name in metrics
            }
        )
        .groupBy("month")
        .agg(*sum_exprs)
    )
    carried_forward_df = deltas_df.withColumn(
        "month", explode_range(F.col("month"), months[-1])
    )
    return (
        union_all([carried_forward_df, build_month_spine(feed_df.sparkSession, months)])
        .groupBy(month_start("month").alias("month_start"))
        .agg(*sum_exprs)
    )


def _get_reported_and_final_employment(feed_df: DataFrame, months: range) -> DataFrame:
    """Return each employee's month-end employment flags for the months in which they can change.

    ``final`` applies a change from its event month; ``reported`` from the later of its event and ingestion months.
    """
    event_month = F.greatest(_utc_month_number("changed_at"), F.lit(months.start))
    changes_df = feed_df.where(has_id()).select(
        "employee_id",
        F.struct(*CHANGE_ORDER, _is_employed().alias("employed")).alias("change"),
        event_month.alias("made"),
        F.greatest(event_month, _utc_month_number("ingestion_timestamp")).alias(
            "known"
        ),
    )
    ingested_change = F.when(F.col("month") == F.col("known"), F.col("change"))
    employee_window = Window.partitionBy("employee_id").orderBy("month")
    return (
        changes_df.withColumn(
            "month", F.explode(F.array_distinct(F.array("made", "known")))
        )
        .where(F.col("month") < months.stop)
        .groupBy("employee_id", "month")
        .agg(F.max("change").alias("final"), F.max(ingested_change).alias("reported"))
        .withColumns(
            {
                name: F.max(name).over(employee_window)["employed"].eqNullSafe(True)
                for name in ("final", "reported")
            }
        )
    )


def project_headcount(feed_df: DataFrame, end_month: int, years: int = 10) -> DataFrame:
    """Project annual headcount per department from the transitions in the year before ``end_month``.

    Assumes a constant number of external hires and constant retention, transfer and attrition rates per department.
    """
    month = _utc_month_number("changed_at")
    change = F.struct(*CHANGE_ORDER, _department_if_employed().alias("department"))
    cutoffs = {"origin": end_month - 12, "department": end_month}
    flows_df = (
        feed_df.where(has_id() & (month < end_month))
        .groupBy("employee_id")
        .agg(
            *[
                F.max(F.when(month < cutoff, change))["department"].alias(name)
                for name, cutoff in cutoffs.items()
            ]
        )
        .groupBy(*cutoffs)
        .count()
    )
    transitions_df = materialize(
        _compute_annual_transitions(materialize(flows_df, "yearly_flows")),
        "yearly_steps",
    )

    # Accumulate each department's projections in an array, so each iteration references the previous result once
    # and no subplan is duplicated.
    projections_df = transitions_df.groupBy("department").agg(
        F.array(F.sum("now").cast("double")).alias("path")
    )
    is_same_department = F.col("origin") == F.col("department")
    for year in range(years):
        inflow = F.col("path")[year] * F.col("rate") + F.col("intake")
        prior_headcounts = [
            F.max(F.when(is_same_department, F.col("path")[prior_year]))
            for prior_year in range(year + 1)
        ]
        projections_df = (
            transitions_df.join(projections_df.toDF("origin", "path"), "origin")
            .groupBy("department")
            .agg(F.array(*prior_headcounts, F.sum(inflow)).alias("path"))
        )
    return projections_df.select(
        "department", F.posexplode("path").alias("years_ahead", "headcount")
    )


def _compute_annual_transitions(flows_df: DataFrame) -> DataFrame:
    """Compute the transition ``rate`` from each origin to each destination department.

    Each department also gets a row with its external hires (``intake``) and current headcount (``now``).
    """
    origin, count = F.col("origin"), F.col("count")
    inflows_df = flows_df.select(
        "department", count.alias("now"), F.when(origin.isNull(), count).alias("intake")
    )
    department_totals_df = (
        union_all(
            [
                inflows_df,
                flows_df.select(origin.alias("department"), count.alias("at_start")),
            ]
        )
        .where(F.isnotnull("department"))
        .groupBy(F.col("department").alias("origin"))
        .agg(
            *[
                or_zero(F.sum(name)).alias(name)
                for name in ("at_start", "now", "intake")
            ]
        )
    )
    rates_df = (
        flows_df.where(F.isnotnull("department"))
        .join(department_totals_df, "origin")
        .select(origin, "department", (count / F.col("at_start")).alias("rate"))
    )
    # A department that started empty has no observed outflow rate, so assume 100% retention.
    self_transitions_df = department_totals_df.select(
        origin,
        origin.alias("department"),
        (F.col("at_start") == 0).cast("double").alias("rate"),
        "now",
        "intake",
    )
    return union_all([rates_df, self_transitions_df]).fillna(0, ["now", "intake"])


def _utc_month_number(timestamp_col: str) -> Column:
    return month_number(utc_date(timestamp_col))


def _is_employed() -> Column:
    return ~is_delete() & ~status_is("terminated")


def _department_if_employed() -> Column:
    return F.when(_is_employed(), label_or_default("department"))


def _get_month_end_states(
    feed_df: DataFrame, month: Column, stop_month: int, state: Column
) -> DataFrame:
    changes_df = feed_df.where(has_id()).select(
        "employee_id", month.alias("month"), *CHANGE_ORDER, state
    )
    return get_latest_per_key(
        changes_df.where(F.col("month") < stop_month),
        ["employee_id", "month"],
        CHANGE_ORDER,
    )


def _get_reported_months() -> range:
    current_month = date_to_month_number(REPORTING_CLOCK.as_of)
    return range(current_month - REPORTED_MONTHS, current_month)


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joiners, leavers, transfers and turnover per department for the last 24 complete months."""
    return build_turnover_bridge(
        read_input(spark, data_dir, "employee_feed"), _get_reported_months()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for each monthly cohort through the last complete month."""
    return compute_cohort_retention(
        read_input(spark, data_dir, "employee_feed"), _get_reported_months()[-1]
    )


def headcount_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of late-arriving changes on the last 24 month-end headcounts."""
    return compute_headcount_restatements(
        read_input(spark, data_dir, "employee_feed"), _get_reported_months()
    )


def headcount_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each department's headcount over the next ten years from the last twelve complete months."""
    return project_headcount(
        read_input(spark, data_dir, "employee_feed"), _get_reported_months().stop
    )
