"""Shared conventions for consumers of the HR change data capture (CDC) feed.

Inserts and updates contain the full record; deletes contain only the id. Changes can arrive late, out of order
and more than once; rows with the same ``change_id`` are duplicates. No job needs a deduplication pass: a
duplicate cannot change a maximum, and it is identical to its original and sorts directly after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.functions.dates import month_number, utc_period
from musterlake.functions.employee import has_id
from musterlake.operators.ordered import OrderedGroups, order_groups
from musterlake.operators.shaping import get_latest_per_key

CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def arrival_quarter() -> Column:
    """Return the starting month number of the UTC quarter in which a row was ingested."""
    return month_number(utc_period("ingestion_timestamp", "quarter"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each employee id, which may be a delete."""
    return get_latest_per_key(changes.where(has_id()), ["employee_id"], CHANGE_ORDER)


def order_changes(changes: DataFrame, *columns: Column | str) -> OrderedGroups:
    """Order each employee's changes by event time, selecting only the id, the sort keys and ``columns``."""
    projected = changes.where(has_id()).select("employee_id", *CHANGE_ORDER, *columns)
    return order_groups(projected, ["employee_id"], CHANGE_ORDER, copies_are_spare=True)
