from __future__ import annotations

from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from musterlake.analytics.dashboard import CUBE_DIMENSIONS
from musterlake.plans.silver import build_silver
from musterlake.privacy import audit
from musterlake.privacy.suppression import (
    build_suppressed_cube,
    small_group_suppression,
)
from musterlake.session import create_small_dataframe
from musterlake.statements import statement
from tests.helpers import (
    CLOCK,
    employee,
    create_df,
    query,
    arrow_to_rows,
    runs,
    utc_datetime,
)


def read_employee_ids_on_disk(directory: Path) -> set[str]:
    tables = [pq.ParquetFile(path).read() for path in directory.rglob("*.parquet")]
    return {
        employee_id
        for table in tables
        if "employee_id" in table.column_names
        for employee_id in table["employee_id"].to_pylist()
    }


@runs(small_group_suppression)
def test_small_groups_cannot_be_read_or_derived_from_published_cube(result, data_dir):
    members = defaultdict(set)
    leaf_cells = defaultdict(set)
    for row in query(data_dir, statement("paid_rows")).to_pylist():
        labels = tuple(row[name] for name in CUBE_DIMENSIONS)
        for cell in product(*[(label, None) for label in labels]):
            members[cell].add(row["employee_id"])
            leaf_cells[cell].add(labels)
    small_cells = [cell for cell in members if len(members[cell]) < 5]
    published = {
        row[:3]: row[5:] for row in arrow_to_rows(result) if not row.suppressed
    }
    assert {row[:3]: row.is_small for row in arrow_to_rows(result)} == {
        cell: len(members[cell]) < 5 for cell in members
    }
    assert {
        row[5:] for row in arrow_to_rows(result.filter(pc.field("suppressed")))
    } <= {(None,) * 5}
    expected_cube = {
        row[:3]: row[3:]
        for row in arrow_to_rows(query(data_dir, statement("workforce_cube")))
    }
    assert all(
        measures == pytest.approx(expected_cube[cell])
        for cell, measures in published.items()
    )
    if not members:
        return
    assert (None,) * 3 in published and len(published) >= (
        len(members) - len(small_cells)
    ) / 2

    suppressed_ids = defaultdict(set)
    for cell, axis in product(members.keys() - published.keys(), range(3)):
        suppressed_ids[(*cell[:axis], None, *cell[axis + 1 :]), axis] |= members[cell]
    assert all(
        len(ids) >= 5
        for (parent_cell, _), ids in suppressed_ids.items()
        if parent_cell in published
    )

    def build_coverage_matrix(cells) -> np.ndarray:
        return np.array(
            [
                [leaf in leaf_cells[cell] for cell in cells]
                for leaf in leaf_cells[None, None, None]
            ],
            float,
        )

    published_matrix = build_coverage_matrix(published)
    sensitive_matrix = build_coverage_matrix(small_cells)
    residuals = (
        sensitive_matrix
        - published_matrix @ np.linalg.lstsq(published_matrix, sensitive_matrix)[0]
    )
    assert np.linalg.norm(residuals, axis=0).min() > 1e-3


def test_single_small_cell_in_dense_cube_is_protected_without_suppressing_grand_total(
    spark,
):
    leaf_cells = list(product("abc", repeat=3))
    members = {
        cell: range(9 * n, 9 * n + (5 if n else 1)) for n, cell in enumerate(leaf_cells)
    }
    employees = [
        employee(f"E{n}", **dict(zip(CUBE_DIMENSIONS, cell)))
        for cell, ids in members.items()
        for n in ids
    ]
    cube_df = build_suppressed_cube(build_silver(create_df(spark, employees), CLOCK))
    published = [row[:3] for row in cube_df.where("NOT suppressed").collect()]
    coverage = [
        [
            all(label in (leaf_label, None) for label, leaf_label in zip(cell, leaf))
            for leaf in leaf_cells
        ]
        for cell in published
    ]
    assert (
        np.linalg.matrix_rank([*coverage, np.eye(27)[0]])
        == np.linalg.matrix_rank(np.array(coverage, float)) + 1
    )
    assert (None, None, None) in published and len(published) > 45


def test_high_cardinality_cube_is_suppressed_without_collecting_cells(
    spark, monkeypatch
):
    silver_df = build_silver(
        create_df(
            spark, [employee(f"E{n}", department=f"team {n}") for n in range(300)]
        ),
        CLOCK,
    )
    original_collect = type(silver_df).collect

    def collect_with_size_check(df) -> list:
        assert len(rows := original_collect(df)) <= 2
        return rows

    monkeypatch.setattr(type(silver_df), "collect", collect_with_size_check)
    counts_df = (
        build_suppressed_cube(silver_df)
        .groupBy(F.isnull("department"), "is_small", "suppressed", "employee_count")
        .count()
    )
    assert set(counts_df.collect()) == {
        (False, True, True, None, 4 * 300),
        (True, False, False, 300, 4),
    }


@pytest.mark.parametrize("block_cells", [2, audit.BLOCK_CELLS])
def test_audit_finds_cell_recoverable_by_multi_step_differencing(
    spark, monkeypatch, block_cells
):
    monkeypatch.setattr(audit, "BLOCK_CELLS", block_cells)
    # Pay can vary within either 2x2 block without changing the totals, but the totals determine the linking cell.
    suppressed = [*product("ab", "wx"), *product("cd", "yz"), ("b", "y")]
    pairs = [
        (leaf, cell)
        for leaf in suppressed
        for cell in product(*[(label, None) for label in leaf])
    ]
    cell_type = "struct<department: string, location: string>"
    coverage_df = create_small_dataframe(
        spark, pairs, f"finest {cell_type}, cell {cell_type}"
    )
    cells_df = create_small_dataframe(
        spark,
        {(cell, cell in suppressed) for _, cell in pairs},
        f"cell {cell_type}, suppressed boolean",
    )
    recoverable_df = audit.find_recoverable_cells(
        cells_df.where("suppressed").select("cell"), cells_df, coverage_df, seed=0
    )
    assert [tuple(row.cell) for row in recoverable_df.collect()] == [("b", "y")]


def test_minimum_group_size_is_configurable(spark):
    employees = [
        employee(f"{name}{n}", department=name)
        for name, size in zip("ABC", (2, 3, 9))
        for n in range(size)
    ]
    silver_df = build_silver(create_df(spark, employees * 2), CLOCK)
    for min_size, expected in ((2, set()), (4, {"A", "B"})):
        assert {
            row.department
            for row in build_suppressed_cube(silver_df, min_size)
            .where("suppressed")
            .collect()
        } == expected
