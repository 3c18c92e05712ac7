"""Readers for the raw input tables in a data folder, with schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterlake.schemas import (
    BRONZE_SCHEMA,
    DROP_SCHEMA,
    EXPORT_SCHEMA,
    FEED_SCHEMA,
    REQUEST_SCHEMA,
    RULE_SCHEMA,
    conform_to_schema,
)

INPUT_SCHEMAS = {
    "bronze_employees": BRONZE_SCHEMA,
    "employee_exports": EXPORT_SCHEMA,
    "employee_feed": FEED_SCHEMA,
    "csv_drops": DROP_SCHEMA,
    "json_drops": DROP_SCHEMA,
    "quality_rules": RULE_SCHEMA,
    "erasure_requests": REQUEST_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    schema = INPUT_SCHEMAS[name]
    df = conform_to_schema(spark.read.parquet(f"{data_dir}/{name}.parquet"), schema)
    return df if df.columns == schema.names else df.select(*schema.names)


def read_archives(
    spark: SparkSession, data_dir: str, *file_formats: str
) -> dict[str, DataFrame]:
    """Read the archived uploads for each file format, with one row per file."""
    return {
        file_format: read_input(spark, data_dir, f"{file_format}_drops")
        for file_format in file_formats
    }
