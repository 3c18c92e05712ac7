"""Synthetic employee data for testing downstream layers at any scale."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import RunClock
from musterlake.functions.draws import (
    numbered_email,
    padded_id,
    uniform_choice,
    uniform_amount,
    uniform_date,
    weighted_choice,
)


@dataclass(frozen=True)
class Vocabulary:
    """Values and ranges for generating synthetic employees. Values are sampled by index, so their order matters."""

    first_names: tuple[str, ...] = (
        "Amahle",
        "Andile",
        "Anika",
        "Ayanda",
        "Boitumelo",
        "Dineo",
        "Farouk",
        "Hendrik",
        "Imani",
        "Karabo",
        "Katlego",
        "Khanyi",
        "Lesedi",
        "Lwazi",
        "Marike",
        "Neo",
        "Olwethu",
        "Pieter",
        "Priya",
        "Refilwe",
        "Sanele",
        "Tumelo",
        "Vusi",
        "Yolanda",
    )
    last_names: tuple[str, ...] = (
        "Adams",
        "Baloyi",
        "Botha",
        "Chauke",
        "Coetzee",
        "Daniels",
        "Govender",
        "Gumede",
        "Hlongwane",
        "Jacobs",
        "Kekana",
        "Langa",
        "Maluleke",
        "Mkhize",
        "Modise",
        "Motaung",
        "Mudau",
        "Nel",
        "Ntuli",
        "Pillay",
        "Sebola",
        "Tau",
        "Venter",
        "Xaba",
    )
    # The demo company's departments, job titles, office locations and weighted statuses.
    departments: tuple[str, ...] = (
        "Engineering",
        "Sales",
        "Marketing",
        "HR",
        "Finance",
        "Operations",
        "IT",
        "Customer Support",
    )
    job_titles: tuple[str, ...] = (
        "Manager",
        "Senior Analyst",
        "Analyst",
        "Coordinator",
        "Specialist",
        "Director",
        "Associate",
        "Lead",
    )
    locations: tuple[str, ...] = (
        "Johannesburg",
        "Cape Town",
        "Durban",
        "Pretoria",
        "Port Elizabeth",
        "Bloemfontein",
        "East London",
        "Polokwane",
    )
    statuses: tuple[tuple[str, int], ...] = (("Active", 80), ("On Leave", 20))
    # Email domain, annual salary range (ZAR) and hire date range.
    email_domain: str = "company.com"
    lowest_salary: int = 300_000
    salary_span: int = 1_200_000
    first_hire_date: date = date(2020, 1, 1)
    hiring_days: int = 1800


def row_numbers(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate an ``id`` column with the values 1 to ``num_rows``, in parallel."""
    if num_rows < 0:
        raise ValueError("the row count cannot be negative")
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // 50_000)
    return spark.range(
        1, num_rows + 1, numPartitions=max(1, parallelism, num_rows // 5_000_000)
    )


def generate_employees(
    spark: SparkSession,
    num_rows: int,
    clock: RunClock,
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Generate ``num_rows`` bronze rows. Each row depends only on its row number, so no shuffle is needed."""
    key = F.col("id")
    return row_numbers(spark, num_rows).select(
        padded_id(key, "EMP", 5).alias("employee_id"),
        uniform_choice(key, "fname_", vocabulary.first_names).alias("first_name"),
        uniform_choice(key, "lname_", vocabulary.last_names).alias("last_name"),
        numbered_email(key, "employee", vocabulary.email_domain).alias("email"),
        uniform_choice(key, "dept_", vocabulary.departments).alias("department"),
        uniform_choice(key, "job_", vocabulary.job_titles).alias("job_title"),
        uniform_amount(
            key, "salary_", vocabulary.lowest_salary, vocabulary.salary_span
        ).alias("salary"),
        uniform_date(
            key, "hire_", vocabulary.first_hire_date, vocabulary.hiring_days
        ).alias("hire_date"),
        uniform_choice(key, "loc_", vocabulary.locations).alias("location"),
        weighted_choice(key, "status_", dict(vocabulary.statuses)).alias("status"),
        clock.stamp.alias("ingestion_timestamp"),
    )
