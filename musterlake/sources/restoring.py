"""Restore archived uploads as files, writing from the executors to any file system that Spark supports.

Spark generates its own output file names, and object stores cannot set a modification time. A manifest in the landing
folder, ignored by file streams, therefore maps each restored file to its original name and landing time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterlake.operators.skew import join_lookup
from musterlake.session import fits_broadcast, materialize
from musterlake.sources.folders import Folder

FILES_PER_TASK = 2_000

_MANIFEST = "_restored"
_MANIFEST_SCHEMA = "restored_as string, file_name string, landed_at timestamp"

# A restored file is identified by its restore run, its task, and its index within that task.
_RESTORED_PATH = (
    r"\A(restored-[0-9a-f]{32})/part-0*([0-9]+)-(?:[^/]*-)?c0*([0-9]+)\.txt\z"
)


def restore_files(archive: DataFrame, folder: str) -> str:
    """Write each ``file_name, landed_at, file_text`` row as a file, skipping uploads already in ``folder``.

    Each run writes newline-terminated files to its own subfolder. The operation is idempotent: a rerun, even after a
    failure, writes only the missing files. Concurrent restores to the same folder are not supported.
    """
    spark = archive.sparkSession
    target = Folder(archive.sparkSession, folder)
    target.make()
    if target.exists(_MANIFEST):
        archive = _find_missing_uploads(archive, target)
    if not (num_files := archive.count()):
        return target.path

    run_id = f"restored-{uuid4().hex}"
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_files / FILES_PER_TASK)
    )
    partitioned = archive.withColumn(
        "task", F.pmod(F.hash("file_name"), F.lit(num_tasks))
    ).repartitionById(num_tasks, "task")
    sort_cols = "file_name", "landed_at"
    file_index = F.row_number().over(Window.partitionBy("task").orderBy(*sort_cols)) - 1
    manifest = partitioned.select(
        F.concat_ws(" ", F.lit(run_id), "task", file_index).alias("restored_as"),
        *sort_cols,
    )
    manifest.hint("rebalance").write.mode("append").parquet(target / _MANIFEST)

    text = F.col("file_text")
    body = F.left(text, F.length(text) - text.endswith("\n").cast("int"))
    if target.mounted_at:
        name = F.format_string("part-%d-c%d.txt", "task", file_index)
        _write_mounted(
            partitioned.select(name.alias("name"), body.cast("binary").alias("body")),
            target,
            run_id,
        )
    else:
        files = partitioned.sortWithinPartitions(*sort_cols).select(body)
        files.write.option("maxRecordsPerFile", 1).text(
            target / run_id, compression="none"
        )
    return target.path


def _write_mounted(files: DataFrame, target: Folder, subfolder: str) -> None:
    """Write each ``name, body`` row as a file from the executors, then commit by renaming the staging folder.

    On a mounted file system, Hadoop without its native library spawns two ``chmod`` processes per file and then
    commits the files sequentially. That overhead far exceeds the cost of writing a small upload.
    """
    staging_name = f"_{subfolder}"
    target.make(staging_name)
    staging_dir = Path(target.mounted_at, staging_name)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Task retries are idempotent: they only ever replace a complete file with an identical one.
        temp_path = staging_dir / f".{uuid4().hex}"
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                temp_path.write_bytes((body.as_py() or b"") + b"\n")
                temp_path.replace(staging_dir / name)
            yield batch.select(["name"])

    files.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
    target.move(staging_name, subfolder)


def with_original_names(lines: DataFrame, folders: Iterable[str]) -> DataFrame:
    """Set the original ``source_file`` and ``ingestion_timestamp`` on lines whose ``file_key`` is a restored file's path.

    Joining a manifest too large to broadcast takes three passes over the lines, so in that case they are materialized
    first and each file is read only once.
    """
    spark = lines.sparkSession
    manifest_paths = [
        folder / _MANIFEST
        for path in folders
        if (folder := Folder(spark, path)).exists(_MANIFEST)
    ]
    if not manifest_paths:
        return lines
    keyed_lines = lines.withColumn("restored_as", _manifest_key("file_key"))
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(*set(manifest_paths))
    if not fits_broadcast(manifest):
        keyed_lines = materialize(keyed_lines, "landed_lines")
    original_metadata = {
        "source_file": F.coalesce("file_name", "source_file"),
        "ingestion_timestamp": F.coalesce("landed_at", "ingestion_timestamp"),
    }
    joined = join_lookup(keyed_lines, manifest, ["restored_as"], "left")
    return joined.withColumns(original_metadata).select(lines.columns)


def _find_missing_uploads(archive: DataFrame, target: Folder) -> DataFrame:
    """Return the archived uploads that have not been restored to ``target``.

    The manifest is written before the files, so an entry counts only if its file exists. File listing is limited to
    runs that included one of these uploads, so new uploads need no listing at all.
    """
    spark = archive.sparkSession
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(target / _MANIFEST)
    entries = manifest.join(archive.select("file_name"), "file_name", "left_semi")
    run_ids = (
        entries.select(F.substring_index("restored_as", " ", 1)).distinct().collect()
    )
    if not (
        subfolders := [
            target / run_id for (run_id,) in run_ids if target.exists(run_id)
        ]
    ):
        return archive
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(subfolders)
    )
    restored = manifest.join(
        files.select(_manifest_key("path").alias("restored_as")),
        "restored_as",
        "left_semi",
    )
    return archive.join(restored, "file_name", "left_anti")


def _manifest_key(path_col: str) -> Column:
    return F.regexp_replace(
        F.substring_index(path_col, "/", -2), _RESTORED_PATH, "$1 $2 $3"
    )
