"""Source monitoring: distribution drift in exports, schema drift in uploads, and feed volume and latency."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.functions.dates import MICROS_PER_SECOND, micros_between, utc_date
from musterlake.functions.employee import salary_band
from musterlake.functions.numbers import explode_range, or_zero
from musterlake.functions.records import parse_json_members, json_type
from musterlake.operators.quantiles import exact_quantiles
from musterlake.operators.shaping import stack_fields, union_all
from musterlake.policy import DEFAULT_LABELS
from musterlake.schemas import EMPLOYEE_FIELDS
from musterlake.session import materialize, create_small_dataframe
from musterlake.sources.inputs import read_input

BASELINE_DAYS = 28
ALERT_FACTOR = 2


def compute_distribution_drift(exports: DataFrame) -> DataFrame:
    """Measure distribution drift between consecutive exports for each label column and for salary bands.

    ``distance`` is the total variation distance: the share of rows that would have to change their value.
    """
    fields = {name: F.col(name) for name in DEFAULT_LABELS} | {
        "salary_band": salary_band(F.col("salary"))
    }
    unpivoted = stack_fields(exports, fields, keep=["export_date"])
    counts = unpivoted.groupBy(unpivoted.columns).count()

    # One row per export, so the collected and broadcast data is bounded by the number of dates.
    export_sizes = sorted(exports.groupBy("export_date").count().collect())
    comparison_rows = [
        (*export, later[0], export is later)
        for earlier, later in pairwise(export_sizes)
        for export in (earlier, later)
    ]
    schema = "export_date date, size long, later_date date, is_later boolean"
    comparisons = create_small_dataframe(exports.sparkSession, comparison_rows, schema)

    share = F.col("count") / F.col("size")
    is_later = F.col("is_later")
    return (
        counts.join(F.broadcast(comparisons), "export_date")
        .groupBy("later_date", "field_name", "field_value")
        .agg(
            F.max(F.when(~is_later, share)).alias("earlier"),
            F.max(F.when(is_later, share)).alias("later"),
        )
        .groupBy(F.col("later_date").alias("export_date"), "field_name")
        .agg(
            F.least(
                F.sum(F.abs(or_zero("later") - or_zero("earlier"))) / 2, F.lit(1.0)
            ).alias("distance"),
            F.count_if(F.isnull("earlier")).alias("new_values"),
            F.count_if(F.isnull("later")).alias("lost_values"),
        )
    )


def detect_schema_drift(uploads: DataFrame) -> DataFrame:
    """Return the top-level keys and value types in archived JSON uploads, with when each was first and last seen."""
    line = F.explode(F.split("file_text", "\r?\n")).alias("line")
    key_types = F.transform(
        parse_json_members(F.col("line")),
        lambda member: F.struct(
            member["key"].alias("json_key"),
            json_type(member["value"]).alias("json_type"),
        ),
    )
    return (
        uploads.select("file_name", "landed_at", line)
        # Parsing is the expensive step, so rebalance first to spread a large file's lines across partitions.
        .hint("rebalance")
        .select("file_name", "landed_at", F.inline(F.array_distinct(key_types)))
        .groupBy("json_key", "json_type")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("in_schema", F.col("json_key").isin(*EMPLOYEE_FIELDS))
    )


def compute_daily_feed_health(feed: DataFrame) -> DataFrame:
    """Compute volume and ingestion delay per UTC day, including empty days, with alerts for outages and spikes.

    A day is ``low`` below half, and ``high`` above twice, the median change count of the previous 28 days.
    """
    delay = micros_between("changed_at", "ingestion_timestamp").alias("delay")
    delays = materialize(
        feed.groupBy(
            F.unix_date(utc_date("ingestion_timestamp")).alias("day"), delay
        ).agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("change_id").alias("frequency"),
        ),
        "delays",
    )
    medians = exact_quantiles(delays, ["day"], "delay", {"median": 0.5}).select(
        "day", "median"
    )
    date_range = delays.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    date_spine = date_range.select(
        explode_range(F.col("first_day"), F.col("last_day")).alias("day")
    )
    daily_metrics = (
        union_all([delays, medians, date_spine])
        .groupBy("day")
        .agg(
            F.struct(
                or_zero(F.sum("deliveries")).alias("row_count"),
                or_zero(F.sum("frequency")).alias("change_count"),
                (F.max("median") / MICROS_PER_SECOND).alias("median_delay_seconds"),
                (F.max("delay") / MICROS_PER_SECOND).alias("max_delay_seconds"),
            ).alias("figures")
        )
    )

    # Explode each day onto itself and the following days to get a rolling baseline without an unpartitioned window.
    lag = F.col("lag")
    prior_change_count = F.when(lag > 0, F.col("figures.change_count"))
    with_baseline = (
        daily_metrics.withColumn("lag", explode_range(0, BASELINE_DAYS))
        .groupBy(F.date_from_unix_date(F.col("day") + lag).alias("load_date"))
        .agg(
            F.max(F.when(lag == 0, F.col("figures"))).alias("own"),
            F.when(
                F.count(prior_change_count) == BASELINE_DAYS,
                F.median(prior_change_count),
            ).alias("usual_changes"),
        )
        .where(F.isnotnull("own"))
    )
    change_count = F.col("own.change_count")
    baseline = F.col("usual_changes")
    alert = (
        F.when(change_count * ALERT_FACTOR < baseline, "low")
        .when(change_count > baseline * ALERT_FACTOR, "high")
        .otherwise("none")
    )
    return with_baseline.select("load_date", "own.*", baseline, alert.alias("alert"))


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distribution drift between consecutive past exports."""
    return compute_distribution_drift(read_input(spark, data_dir, "employee_exports"))


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and types in archived JSON uploads, and whether each key is in the declared schema."""
    return detect_schema_drift(read_input(spark, data_dir, "json_drops"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily volume and ingestion delay of the change feed."""
    return compute_daily_feed_health(read_input(spark, data_dir, "employee_feed"))
