from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from musterlake.operators import skew
from musterlake.session import session_builder
from tests.awkward import write_edge_case_tables, write_tables
from tests.helpers import get_executed_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a non-UTC time zone with DST to expose any dependence on local time."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("managed")))
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xmn400m")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def small_slices() -> Iterator[None]:
    """Lower the hot-key threshold so that small test tables exercise the skew-handling code paths."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 200)
        yield


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(df)
    ), "this plan would not scale"


@pytest.fixture(scope="session", autouse=True)
def guarded_writes() -> Iterator[None]:
    """Check the plan of every Parquet write, since most of a job's work goes into tables or materialized intermediates."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def _get_job_params(test: pytest.Item) -> tuple[Callable, str] | None:
    params = test.callspec.params if hasattr(test, "callspec") else {}
    return (params["job"], params["tables"]) if "job" in params else None


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Order end-to-end job tests last, so that their jobs can run in the background during the other tests."""
    items.sort(key=lambda test: _get_job_params(test) is not None)


@pytest.fixture(scope="session", autouse=True)
def background_runs(
    request, spark, small_slices, guarded_writes
) -> Iterator[dict[tuple, Future]]:
    """Run the selected tests' jobs in a thread pool, since a single job on small tables leaves most cores idle."""
    background_session = spark.newSession()
    pool = ThreadPoolExecutor(3)

    def run_job(job: Callable, input_dir: str) -> pa.Table:
        df = job(background_session, input_dir)
        assert_scalable_plan(df)
        return df.toArrow()

    job_params = dict.fromkeys(
        filter(None, map(_get_job_params, request.session.items))
    )
    yield {
        (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
        for job, tables in job_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(request, tables) -> str:
    return request.getfixturevalue(tables)


@pytest.fixture
def result(background_runs, job, tables) -> pa.Table:
    return background_runs[job, tables].result()
