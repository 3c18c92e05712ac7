"""Replay of stored rows as incoming files, for backfilling a stream or testing restart recovery."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.operators.shaping import union_all
from musterlake.session import run_concurrently, new_work_folder
from musterlake.sources.folders import Folder
from musterlake.sources.landing import create_file_stream_reader
from musterlake.sources.restoring import restore_files

DELIVERIES = 3


class TableReplay:
    """Replays a table into a folder as batches of Parquet files, all staged in a single pass.

    Batches are delivered in ascending order of the integer expression ``batch_id``. By default rows are assigned
    randomly, so duplicates and changes to the same employee are spread across batches and arrive out of order.
    """

    def __init__(self, rows: DataFrame, batch_id: Column | None = None) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        if batch_id is None:
            batch_id = F.floor(F.rand(seed=0) * DELIVERIES)
        self._folder = Folder(self._spark, new_work_folder(self._spark, "replay"))
        self._folder.make("arrived")
        rows.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet(
            self._folder / "waiting"
        )
        if not self._waiting():
            rows.write.parquet(self._folder / "waiting/delivery=0")

    @cached_property
    def stream(self) -> DataFrame:
        """A streaming DataFrame over the delivered batches."""
        return (
            create_file_stream_reader(self._spark)
            .schema(self._schema)
            .parquet(self._folder / "arrived")
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch that has already been delivered."""
        return self._spark.read.schema(self._schema).parquet(
            self._folder / f"arrived/delivery{batch_id}"
        )

    def deliveries(self) -> Iterator[int]:
        """Deliver one pending batch per iteration and yield its ID."""
        for batch_id in self._waiting():
            self._folder.move(
                f"waiting/delivery={batch_id}", f"arrived/delivery{batch_id}"
            )
            yield batch_id

    def _waiting(self) -> list[int]:
        names = self._folder.list("waiting")
        return sorted(
            int(name.removeprefix("delivery="))
            for name in names
            if name.startswith("delivery=")
        )


class ArchiveReplay:
    """Replays archived uploads in their original order, into one landing folder per file format."""

    def __init__(self, archives: Mapping[str, DataFrame]) -> None:
        self._archives = archives
        self._spark = next(iter(archives.values())).sparkSession
        root = Folder(self._spark, new_work_folder(self._spark, "landing"))
        for file_format in archives:
            root.make(file_format)
        self.folders = {file_format: root / file_format for file_format in archives}

    def land_all(self) -> dict[str, str]:
        """Restore all archived files and return the landing folders."""
        self._land(F.lit(True))
        return self.folders

    def deliveries(self) -> Iterator[int]:
        """Restore the files in batches of roughly equal file count, yielding each batch ID."""
        micros = F.unix_micros("landed_at")
        timestamps_df = union_all(
            archive_df.select(micros.alias("micros"))
            for archive_df in self._archives.values()
        )
        boundaries = timestamps_df.approxQuantile(
            "micros", [step / DELIVERIES for step in range(1, DELIVERIES)], 0.001
        )
        file_batch_id = sum(
            ((micros > boundary).cast("int") for boundary in boundaries), F.lit(0)
        )
        for batch_id in range(DELIVERIES):
            self._land(file_batch_id == batch_id)
            yield batch_id

    def _land(self, condition: Column) -> None:
        def make_restore_action(file_format: str):
            return lambda: restore_files(
                self._archives[file_format].where(condition), self.folders[file_format]
            )

        run_concurrently(
            self._spark,
            [make_restore_action(file_format) for file_format in self._archives],
        )
