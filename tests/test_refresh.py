from __future__ import annotations

from datetime import date
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from musterlake.clock import RunClock
from musterlake.plans.bronze import BRONZE
from musterlake.plans.gold import ALL_REPORTS
from musterlake.plans.maintenance import silver_recluster
from musterlake.plans.silver import CLUSTER_COLUMNS, SILVER
from musterlake.statements import statement
from tests.helpers import assert_same_rows, query, runs

PUBLISHED_TABLES = [BRONZE, SILVER, *[report.table for report in ALL_REPORTS]]


def assert_clustered(silver_df) -> None:
    for path in silver_df.inputFiles():
        cluster_keys = pq.read_table(path, columns=list(CLUSTER_COLUMNS)).to_pylist()
        key_runs = [tuple(key.values()) for key, _ in groupby(cluster_keys)]
        assert len(key_runs) == len(set(key_runs))


@runs(silver_recluster)
def test_reclustered_silver_stores_each_cluster_key_in_one_file(result, data_dir):
    assert_same_rows(
        result.drop_columns("file_count"),
        query(data_dir, statement("cluster_contents")),
    )
    assert set(result["file_count"].to_pylist()) <= {1}


def test_months_later_clamps_to_month_end():
    assert RunClock.on(date(2023, 12, 31)).months_later(2).as_of == date(2024, 2, 29)
