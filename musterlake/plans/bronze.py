"""Bronze layer: raw employee records, with no data quality rules applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterlake.clock import REPORTING_CLOCK
from musterlake.schemas import BRONZE_SCHEMA, conform_to_schema
from musterlake.sources.generator import generate_employees
from musterlake.sources.inputs import read_input
from musterlake.sources.warehouse import Table, Warehouse

BRONZE = Table(
    "bronze_employees", "Employee records as delivered", {"quality": "bronze"}
)


def publish_bronze(warehouse: Warehouse, source_df: DataFrame) -> DataFrame:
    """Validate ``source_df`` against the bronze schema and overwrite the bronze table with it."""
    return warehouse.replace(BRONZE, conform_to_schema(source_df, BRONZE_SCHEMA))


def bronze_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a synthetic bronze table with the same row count as the real export."""
    row_count = read_input(spark, data_dir, "bronze_employees").count()
    return publish_bronze(
        Warehouse.scratch(spark, "generated"),
        generate_employees(spark, row_count, REPORTING_CLOCK),
    )
