"""Monthly hiring forecast by department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK
from musterlake.functions.dates import month_number, date_to_month_number, month_start
from musterlake.functions.numbers import explode_range, or_zero
from musterlake.plans.silver import read_silver
from musterlake.session import materialize

# Exponential decay factor per year, used when computing each department's and each month's share of hires.
YEARLY_DECAY = 0.8

# Pseudocount of hires per year, spread evenly over the months, to stabilize growth and seasonality on sparse data.
SMOOTHING_HIRES = 24


def forecast_hires(silver: DataFrame, first_month: int) -> DataFrame:
    """Return forecast and actual hires per department for the twelve months starting at ``first_month``.

    Uses all earlier hires, with weights that decay yearly. Most departments hire too few people to estimate their own
    trend or seasonality, so the forecast is made at company level and allocated top-down to departments.
    """
    month_offset = month_number("hire_date") - first_month
    keys = (
        "department",
        (-F.floor(month_offset / 12)).alias("years_back"),
        F.pmod(month_offset, 12).alias("season"),
    )
    monthly_hires = materialize(
        silver.groupBy(*keys).agg(F.count("*").alias("hires")), "monthly_hires"
    )
    years_back = F.col("years_back")
    hires = F.col("hires")
    history = monthly_hires.where(years_back > 0)
    weighted_hires = hires * F.pow(YEARLY_DECAY, years_back - 1)
    weighted_total = F.sum(weighted_hires)

    def sum_hires_where(condition: Column, value: Column = hires) -> Column:
        return or_zero(F.sum(F.when(condition, value)))

    recent_total, previous_total = (
        sum_hires_where(years_back.between(lag, lag + 1)) + SMOOTHING_HIRES
        for lag in (1, 2)
    )
    growth = recent_total / previous_total
    scale_factor = or_zero(
        F.try_divide(sum_hires_where(years_back == 1) * growth, weighted_total)
    )
    seasonal_shares = [
        (
            sum_hires_where(F.col("season") == season, weighted_hires)
            + SMOOTHING_HIRES / 12
        )
        / (weighted_total + SMOOTHING_HIRES)
        for season in range(12)
    ]
    monthly_factors = history.agg(
        F.array(*[scale_factor * share for share in seasonal_shares])
    ).scalar()
    return (
        history.groupBy("department")
        .agg(weighted_total.alias("recent_hires"))
        .withColumn("season", explode_range(0, 11))
        .join(monthly_hires.where(years_back == 0), ["department", "season"], "left")
        .select(
            "department",
            month_start(F.col("season") + first_month).alias("month_start"),
            or_zero(hires).alias("actual_hires"),
            (F.col("recent_hires") * F.get(monthly_factors, F.col("season"))).alias(
                "forecast_hires"
            ),
        )
    )


def hiring_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast against actual hires over the last twelve complete months."""
    return forecast_hires(
        read_silver(spark, data_dir), date_to_month_number(REPORTING_CLOCK.as_of) - 12
    )
