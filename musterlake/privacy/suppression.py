"""Cell suppression for the dashboard cube, so that a small group's pay cannot be read or derived.

Silver is aggregated into the cube, plus a few ids per cell to identify small cells. Complementary suppression depends
only on that summary, which stays in DataFrames regardless of dimension cardinality. It runs in two steps: first prevent
differencing along one dimension from exposing a small group, then use a linear algebra audit to block all other
derivations.

A ``cell`` is a struct of the cube's dimensions, where null means all values.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterlake.analytics.dashboard import CUBE_DIMENSIONS, build_dashboard_cube
from musterlake.operators.skew import join_lookup
from musterlake.plans.silver import read_silver, filter_finite_pay
from musterlake.privacy.audit import find_recoverable_cells
from musterlake.session import materialize, materialize_result
from musterlake.sources.warehouse import Table, Warehouse

PUBLIC_CUBE = Table(
    "workforce_cube_public",
    "The dashboard cube without small groups",
    {"quality": "gold", "report_type": "dashboard"},
)

MIN_GROUP_SIZE = 5

# With this many safe cells, the audit may give a false positive, so flagged cells are re-audited before suppressing more.
_MANY_CLEARED = 5_000


def build_suppressed_cube(
    silver: DataFrame, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return ``build_dashboard_cube`` with ``is_small`` and ``suppressed`` flags, and suppressed measures set to null."""
    if min_size < 1:
        raise ValueError("the smallest allowed group must have at least one member")
    flags = materialize_result(
        silver.sparkSession,
        lambda: _compute_suppression_flags(filter_finite_pay(silver), min_size),
        "cell_flags",
    )

    cube = build_dashboard_cube(silver)
    measures = [
        F.when(~F.col("suppressed"), F.col(name)).alias(name)
        for name in cube.columns[len(CUBE_DIMENSIONS) :]
    ]
    flagged = cube.withColumn("cell", F.struct(*CUBE_DIMENSIONS)).join(flags, "cell")
    return flagged.select(*CUBE_DIMENSIONS, "is_small", "suppressed", *measures)


def _compute_suppression_flags(silver: DataFrame, min_size: int) -> DataFrame:
    """Return ``cell, is_small, suppressed`` for every non-empty cell."""
    rollups = [
        _roll_up_cell("finest", *dimensions)
        for dimensions in product(*[(dimension, None) for dimension in CUBE_DIMENSIONS])
    ]
    members = _sample_member_hashes(silver, min_size).withColumn(
        "cell", F.explode(F.array(*rollups))
    )
    members = materialize(members, "cell_members")
    covers = members.where("place = 1").select("finest", "cell")

    is_small = (F.count_distinct("member") < min_size).alias("is_small")
    cells = members.groupBy("cell").agg(
        is_small, F.count_if(F.col("place") == 1).alias("size")
    )
    cells = materialize(cells.withColumn("suppressed", F.col("is_small")), "cells")
    small_cells = cells.where("is_small").select("cell")
    small_members = materialize(
        join_lookup(members, small_cells, ["cell"]).select("cell", "member"),
        "small_members",
    )
    for dimension in CUBE_DIMENSIONS:
        cells = _suppress_cells(
            cells, _find_complementary_cells(cells, small_members, dimension, min_size)
        )

    # Further suppression never exposes a cell, so a cell that passes the audit need not be checked again.
    candidates = small_cells
    remaining_count = small_cells.count()
    seed = 0
    while remaining_count:
        candidates = find_recoverable_cells(candidates, cells, covers, seed)
        previous_count = remaining_count
        remaining_count = candidates.count()
        seed = seed + 1
        if remaining_count and previous_count - remaining_count < _MANY_CLEARED:
            cells = _suppress_cells(
                cells, _find_cheapest_overlapping_cells(candidates, cells, covers)
            )
    return cells.select("cell", "is_small", "suppressed")


def _sample_member_hashes(silver: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` hashed ids per finest cell, enough to tell whether any union of cells has that many."""
    members = silver.select(
        *CUBE_DIMENSIONS, F.xxhash64("employee_id").alias("member")
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy(*CUBE_DIMENSIONS).orderBy("member")
    )
    sampled = members.withColumn("place", row_number).where(F.col("place") <= limit)
    return sampled.select(F.struct(*CUBE_DIMENSIONS).alias("finest"), "member", "place")


def _roll_up_cell(cell_col: str, *dimensions: str | None) -> Column:
    """Return the ancestor of ``cell_col`` with the given dimensions rolled up to null."""
    labels = {
        name: (
            F.lit(None).cast("string") if name in dimensions else F.col(cell_col)[name]
        )
        for name in CUBE_DIMENSIONS
    }
    return F.struct(*[label.alias(name) for name, label in labels.items()])


def _rollup_level() -> Column:
    return sum(F.col("cell")[name].isNull().cast("int") for name in CUBE_DIMENSIONS)


def _suppression_cost() -> Column:
    """Rank information loss by the number of finest cells covered, breaking ties by rollup level and then labels."""
    return F.struct("size", _rollup_level().alias("openness"), "cell")


def _suppress_cells(cells: DataFrame, cells_to_suppress: DataFrame) -> DataFrame:
    flagged = cells.join(
        cells_to_suppress.distinct().withColumn("chosen", F.lit(True)), "cell", "left"
    )
    return materialize(
        flagged.withColumn("suppressed", F.coalesce("chosen", "suppressed")).drop(
            "chosen"
        ),
        "cells",
    )


def _find_complementary_cells(
    cells: DataFrame, small_members: DataFrame, dimension: str, min_size: int
) -> DataFrame:
    """Return each published cell's cheapest published child where differencing on ``dimension`` exposes a small group.

    One pass is enough: a cell suppressed here is not small, so it cannot leave a small remainder elsewhere.
    """
    parent = _roll_up_cell("cell", dimension).alias("whole")
    is_child = F.col("cell")[dimension].isNotNull()
    remainders = (
        small_members.where(is_child)
        .groupBy(parent)
        .agg(F.count_distinct("member").alias("people"))
    )
    breakdowns = (
        cells.where("NOT is_small")
        .groupBy(parent)
        .agg(
            F.bool_or("suppressed").alias("is_safe"),
            F.min_by("cell", F.when(is_child, _suppression_cost())).alias("cell"),
        )
    )
    return (
        breakdowns.where("NOT is_safe")
        .join(remainders.where(F.col("people") < min_size), "whole")
        .select("cell")
    )


def _find_cheapest_overlapping_cells(
    recoverable_cells: DataFrame, cells: DataFrame, covers: DataFrame
) -> DataFrame:
    """Return the cheapest published cell overlapping each recoverable cell, excluding the grand total.

    If there is none, the grand total needs another unknown term, so fall back to the cheapest cover of the finest cell
    with the fewest published covers left.
    """
    published = cells.where(
        ~F.col("suppressed") & (_rollup_level() < len(CUBE_DIMENSIONS))
    )
    cover_costs = join_lookup(
        covers, published.select("cell", _suppression_cost().alias("worth")), ["cell"]
    ).groupBy("finest")
    cover_costs = materialize(
        cover_costs.agg(F.min("worth").alias("worth"), F.count("*").alias("left")),
        "offers",
    )
    fallback = cover_costs.agg(F.min_by("worth", F.struct("left", "finest"))).scalar()
    candidates = join_lookup(covers, recoverable_cells, ["cell"]).join(
        cover_costs, "finest", "left"
    )
    cheapest = candidates.groupBy("cell").agg(F.min("worth").alias("cheapest"))
    return cheapest.select(F.coalesce("cheapest", fallback)["cell"].alias("cell"))


def small_group_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cube for the current export, suppressing groups of fewer than five people."""
    return Warehouse.scratch(spark, "public_cube").replace(
        PUBLIC_CUBE, build_suppressed_cube(read_silver(spark, data_dir))
    )
