"""Ingestion of the CSV and JSON Lines files that site offices upload to landing folders."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from musterlake.functions.numbers import explode_range, int_divide
from musterlake.functions.records import (
    csv_fields,
    csv_record,
    json_fields,
    json_record,
)
from musterlake.operators.shaping import union_all
from musterlake.session import settings
from musterlake.sources.restoring import with_original_names

PARSERS = {"csv": (csv_fields, csv_record), "json": (json_fields, json_record)}

# Estimated cost of opening a file. Spark's 4 MB default would limit a task to 32 files, however small they are.
OPEN_COST_BYTES = 32 * 1024


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a reader that ingests each file once, regardless of age, in micro-batches of about ``batch_bytes``."""
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def bulk_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily configure streams to list new files with one task per core and read many small files per task."""
    return settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
            "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
        },
    )


def read_line_stream(
    spark: SparkSession, folders: Mapping[str, str], batch_bytes: int | None = None
) -> DataFrame:
    """Stream the lines of all files in ``folders``, which maps each file format to its landing folder."""
    return union_all(
        create_file_stream_reader(spark, batch_bytes)
        .text(folder, lineSep="\n")
        .select(*_line_columns(file_format))
        for file_format, folder in sorted(folders.items())
    )


def extract_uploaded_lines(
    batch_df: DataFrame, folders: Mapping[str, str]
) -> DataFrame:
    """Return the content lines of a batch from ``folders``, with each upload's original name and landing time."""
    return with_original_names(filter_content_lines(batch_df), folders.values()).drop(
        "file_key"
    )


def filter_content_lines(lines_df: DataFrame, chunk_size: int = 4_096) -> DataFrame:
    """Remove empty lines and CSV headers from a micro-batch of ``read_line_stream``.

    Lines are shuffled in small chunks, which spreads a large file (even a compressed one) over many tasks and
    merges small files into well-sized partitions. The last line of each chunk is also copied into the next, so
    a line with no predecessor in its own chunk is the first line of its file split.
    """
    position = F.col("position")
    chunk_id = int_divide(position, chunk_size)
    next_line_chunk_id = int_divide(position + 1, chunk_size)
    chunk_window = Window.partitionBy("run", "file_key", "split_start").orderBy(
        position
    )
    is_first_line = (F.col("split_start") == 0) & (
        F.row_number().over(chunk_window) == 1
    )
    return (
        lines_df.withColumn("position", F.monotonically_increasing_id())
        .withColumn("run", explode_range(chunk_id, next_line_chunk_id))
        .withColumn("is_header", is_first_line & (F.col("file_format") == "csv"))
        .where((F.col("run") == chunk_id) & ~F.col("is_header") & (F.col("line") != ""))
        .select("file_format", "source_file", "ingestion_timestamp", "file_key", "line")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into typed employee fields and an ``is_accepted`` flag. Only rejected lines keep their raw text."""
    fields, records = zip(*map(_parsing_steps, PARSERS))
    is_accepted = F.col("record").isNotNull()
    parsed_df = lines_df.select("*", *fields).withColumn("record", F.coalesce(*records))
    return parsed_df.select(
        "record.*",
        "ingestion_timestamp",
        "source_file",
        "file_format",
        F.when(~is_accepted, F.col("line")).alias("line"),
        is_accepted.alias("is_accepted"),
    )


@cache
def _parsing_steps(file_format: str) -> tuple[Column, Column]:
    to_fields, to_record = PARSERS[file_format]
    fields = F.when(F.col("file_format") == file_format, to_fields(F.col("line")))
    return fields.alias(f"{file_format}_fields"), to_record(
        F.col(f"{file_format}_fields")
    )


@cache
def _line_columns(file_format: str) -> list[Column]:
    line = F.col("value")
    return [
        F.lit(file_format).alias("file_format"),
        F.url_decode(
            F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        ).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("ingestion_timestamp"),
        F.col("_metadata.file_path").alias("file_key"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
    ]
