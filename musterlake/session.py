"""Session-level helpers: the shared work folder, materialized intermediates and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterlake.sources.folders import Folder

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_INTERMEDIATE_FOLDERS: ContextVar[list[str]] = ContextVar("short_lived_folders")

# A refresh runs many short jobs, and streaming repeats them. These settings reduce the per-job overhead.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a task that routes rows to a few tables write them without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the recommended settings. They do not affect results."""
    return SparkSession.builder.appName("musterlake").config(map=SESSION_SETTINGS)


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder, which is accessible to all executors and survives executor loss.

    ``spark.checkpoint.dir`` may be left unset only in local mode.
    """
    sc = spark.sparkContext
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="musterlake-"))
        shared_folder = sc.getCheckpointDir()
    return f"{shared_folder.rstrip('/')}/{label}_{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size statistics,
    so a later join broadcasts the result only if it is below the session's broadcast threshold.
    """
    return _write_and_reload(df, _new_intermediate_folder(df.sparkSession, label))


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediates this thread materialized inside the block, if the block exits without an error."""
    folders: list[str] = []
    token = _INTERMEDIATE_FOLDERS.set(folders)
    try:
        yield
    finally:
        _INTERMEDIATE_FOLDERS.reset(token)
    for folder in folders:
        shared_folder, _, name = folder.rpartition("/")
        Folder(spark, shared_folder).remove(name)


def materialize_result(
    spark: SparkSession, build_result: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_result``, then delete the intermediates used to build it."""
    folder = _new_intermediate_folder(spark, label)
    with short_lived_intermediates(spark):
        return _write_and_reload(build_result(), folder)


def _new_intermediate_folder(spark: SparkSession, label: str) -> str:
    folder = new_work_folder(spark, label)
    _INTERMEDIATE_FOLDERS.get([]).append(folder)
    return folder


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate (the file size, for stored data) is within the broadcast threshold."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        size_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
