"""Duplicate detection and identity resolution: duplicate ids, fuzzy duplicates, rehires and resent files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterlake.functions.employee import has_id
from musterlake.functions.text import (
    normalize_text,
    looks_like_email,
    concat_matching_names,
)
from musterlake.operators.components import connected_components
from musterlake.operators.near_matches import find_ids_within_one_edit
from musterlake.operators.shaping import union_all
from musterlake.operators.skew import join_lookup
from musterlake.schemas import EMPLOYEE_FIELDS, RECORD_FIELDS
from musterlake.session import materialize
from musterlake.sources.inputs import read_archives, read_input

# An email address used by more ids than this is treated as a shared mailbox.
MAX_IDS_PER_ADDRESS = 5


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return each duplicate id with its row count, distinct record count and conflicting fields.

    Duplicates are found from the id column alone, and only their records are compared. A field conflicts if its
    min and max differ or it is null in only some records, which avoids collecting its values.
    """
    duplicate_ids = materialize(
        df.groupBy("employee_id").count().where("count > 1").drop("count"),
        "repeated_ids",
    )
    record_count = F.count("*")
    conflicts = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, record_count - 1)
        for name in RECORD_FIELDS
    }
    return (
        join_lookup(df, duplicate_ids, ["employee_id"], "left_semi")
        .groupBy(*EMPLOYEE_FIELDS)
        .count()
        .groupBy("employee_id")
        .agg(
            F.sum("count").alias("row_count"),
            record_count.alias("record_count"),
            concat_matching_names(conflicts).alias("conflicting_fields"),
        )
    )


def find_fuzzy_duplicates(df: DataFrame) -> DataFrame:
    """Return id pairs with the same hire date and first name, and last names within an edit distance of one."""
    normalized_names = {
        name: normalize_text(name) for name in ("first_name", "last_name")
    }
    candidates = df.where(
        has_id()
        & F.isnotnull("hire_date")
        & (F.trim("first_name") != "")
        & (F.trim("last_name") != "")
    )
    pairs = find_ids_within_one_edit(
        candidates.withColumns(normalized_names),
        "employee_id",
        ["hire_date", "first_name"],
        "last_name",
    )
    return pairs.toDF("employee_id_a", "employee_id_b", "name_distance")


def resolve_identities(df: DataFrame) -> DataFrame:
    """Cluster ids transitively by work email, and return each id with its cluster's smallest id and size."""
    address = F.when(looks_like_email(F.col("email")), normalize_text("email")).alias(
        "address"
    )
    employee_emails = materialize(
        df.where(has_id()).select("employee_id", address).distinct(), "addresses"
    )
    components = connected_components(_build_email_edges(employee_emails)).toDF(
        "employee_id", "cluster"
    )
    clusters = components.groupBy("cluster").agg(
        F.min("employee_id").alias("person_id"), F.count("*").alias("id_count")
    )
    return (
        employee_emails.select("employee_id")
        .distinct()
        .join(
            join_lookup(components, materialize(clusters, "people"), ["cluster"]),
            "employee_id",
            "left",
        )
        .select(
            "employee_id",
            F.coalesce("person_id", "employee_id").alias("person_id"),
            F.coalesce("id_count", F.lit(1)).alias("id_count"),
        )
    )


def _build_email_edges(employee_emails: DataFrame) -> DataFrame:
    """Build edges from the smallest id of each email address to all of its ids, excluding shared mailboxes.

    One id over the limit is enough to identify a shared mailbox, so Spark discards the rest before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy("address").orderBy("employee_id")
    )
    return (
        employee_emails.where(F.isnotnull("address"))
        .withColumn("place", row_number)
        .where(F.col("place") <= MAX_IDS_PER_ADDRESS + 1)
        .groupBy("address")
        .agg(F.collect_list("employee_id").alias("ids"))
        .where(F.size("ids").between(2, MAX_IDS_PER_ADDRESS))
        .select(F.array_min("ids"), F.explode("ids"))
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return archived uploads that duplicate an earlier file, with the original file and the repeated line count.

    ``uploads`` must also have a ``file_format`` column. Only a hash of each file's content is shuffled.
    """
    text = F.col("file_text")
    body = F.when(
        F.col("file_format") == "csv", F.regexp_replace(text, r"\A[^\n]*+", "")
    ).otherwise(text)
    line_count = (
        F.size(F.array_remove(F.split(body, r"\r?\n"), ""))
        .cast("long")
        .alias("repeated_lines")
    )
    files = uploads.select(
        "file_format",
        "file_name",
        "landed_at",
        F.sha2(text, 256).alias("digest"),
        line_count,
    )
    files = materialize(files, "digests").where(F.col("repeated_lines") > 0)

    first_upload = F.min(F.struct("landed_at", "file_name"))
    originals = files.groupBy("file_format", "digest").agg(
        first_upload["file_name"].alias("first_file_name"),
        first_upload["landed_at"].alias("first_landed_at"),
    )
    return (
        join_lookup(
            files, materialize(originals, "originals"), ["file_format", "digest"]
        )
        .where(F.col("file_name") != F.col("first_file_name"))
        .select(
            "file_format",
            "file_name",
            "landed_at",
            "first_file_name",
            "first_landed_at",
            "repeated_lines",
        )
    )


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV and JSON uploads that were resent under a new name and are double-counted in the reports."""
    archives = read_archives(spark, data_dir, "csv", "json")
    return find_duplicate_uploads(
        union_all(
            df.withColumn("file_format", F.lit(file_format))
            for file_format, df in archives.items()
        )
    )


def duplicate_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the current export, which inflate its headcounts."""
    return find_duplicate_ids(read_input(spark, data_dir, "bronze_employees"))


def double_entry_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees in the current export who were probably entered twice."""
    return find_fuzzy_duplicates(read_input(spark, data_dir, "bronze_employees"))


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each id in the feed to a person, so that each person can be counted once."""
    return resolve_identities(read_input(spark, data_dir, "employee_feed"))
