"""Change detection between full exports. Each overwrites the last, so changes must be derived by diffing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.functions.employee import has_id
from musterlake.functions.numbers import explode_range
from musterlake.functions.text import concat_matching_names
from musterlake.schemas import RECORD_FIELDS
from musterlake.session import create_small_dataframe
from musterlake.sources.inputs import read_input

# Exports are tracked in a 64-bit mask. Longer histories span several pages, which overlap by one export.
_COMPARISONS_PER_PAGE = 60


def list_export_dates(exports: DataFrame) -> list[date]:
    """Return the distinct export dates in ascending order. Safe to collect, as there is at most one per day."""
    return sorted(
        row.export_date for row in exports.select("export_date").distinct().collect()
    )


def select_export(exports: DataFrame, export_date: date) -> DataFrame:
    return exports.where(
        F.col("export_date") == F.lit(str(export_date)).cast("date")
    ).drop("export_date")


def diff_exports(exports: DataFrame) -> DataFrame:
    """Return the employees added, removed or changed between consecutive exports, with the changed fields.

    Ids can repeat, so a field has changed if its set of values has. The sets are never built: each distinct
    (id, field, value) gets a bitmask of the exports that contain it, and adjacent bits are compared.
    Even a heavily skewed id is therefore distributed across all tasks. Values are shuffled as 64-bit hashes.
    """
    dates = list_export_dates(exports)
    bit_positions = [
        (export_date, page, bit)
        for page, start in enumerate(range(0, len(dates) - 1, _COMPARISONS_PER_PAGE))
        for bit, export_date in enumerate(
            dates[start : start + _COMPARISONS_PER_PAGE + 1]
        )
    ]
    bit_lookup = F.broadcast(
        create_small_dataframe(
            exports.sparkSession, bit_positions, "export_date date, page int, bit int"
        )
    )

    # Field 0 is a constant sentinel that tracks whether the id is present in an export.
    field_hashes = F.array(
        F.lit(0), *[F.xxhash64(F.isnull(name), name) for name in RECORD_FIELDS]
    )
    presence_masks = (
        exports.where(has_id())
        .join(bit_lookup, "export_date")
        .select(
            "employee_id",
            "page",
            "bit",
            F.posexplode(field_hashes).alias("field", "value"),
        )
        .groupBy("employee_id", "page", "field", "value")
        .agg(F.bit_or(_bit_mask("bit")).alias("held_by"))
    )
    comparison_count = min(len(dates) - 1, _COMPARISONS_PER_PAGE)
    all_present_mask = (1 << (comparison_count + 1)) - 1
    in_newer_export = F.bit_get("held_by", F.col("bit"))
    differences = (
        presence_masks.where(F.col("held_by") != all_present_mask)
        .withColumn("bit", explode_range(1, comparison_count))
        .where(in_newer_export != F.bit_get("held_by", F.col("bit") - 1))
        .join(bit_lookup, ["page", "bit"])
        .groupBy("export_date", "employee_id")
        .agg(
            F.max(F.when(F.col("field") == 0, in_newer_export)).alias("id_held_later"),
            F.bit_or(_bit_mask("field")).alias("fields"),
        )
    )
    id_in_newer_export = F.col("id_held_later")
    change_kind = (
        F.when(id_in_newer_export == 1, "added")
        .when(id_in_newer_export == 0, "removed")
        .otherwise("changed")
    )
    changed_flags = {
        name: F.bit_get("fields", F.lit(index)) == 1
        for index, name in enumerate(RECORD_FIELDS, start=1)
    }
    return differences.select(
        "export_date",
        "employee_id",
        change_kind.alias("change_kind"),
        F.when(id_in_newer_export.isNull(), concat_matching_names(changed_flags)).alias(
            "changed_fields"
        ),
    )


def _bit_mask(position_column: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.col(position_column))


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each historical export and the previous one."""
    return diff_exports(read_input(spark, data_dir, "employee_exports"))
