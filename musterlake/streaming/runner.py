"""Structured Streaming helpers that commit each micro-batch exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Mapping
from contextlib import AbstractContextManager, nullcontext

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from musterlake.clock import Clock, RunClock, resolve_clock
from musterlake.operators.expectations import RuleViolation
from musterlake.session import settings
from musterlake.sources.compaction import compact_fragmented_partitions
from musterlake.sources.warehouse import Draft, Warehouse

BatchStep = Callable[[Draft, DataFrame, int], object]

# A query copies the session config at startup, so serialize starts to keep per-query overrides isolated.
_START_LOCK = threading.Lock()


def start_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: BatchStep,
    *,
    every: str | None = None,
    output_mode: str = "append",
    options: Mapping[str, object] | None = None,
    turn: AbstractContextManager = nullcontext(),
) -> StreamingQuery:
    """Call ``process_batch(draft, batch_df, batch_id)`` for each micro-batch of ``rows`` and commit the draft.

    ``every`` is a trigger interval such as ``"5 minutes"``; if omitted, the query processes the available
    data and stops. The batch ID is committed together with the tables, so a batch replayed after a crash
    is not applied twice. Each batch runs inside the ``turn`` context manager, such as a lock.
    """
    checkpoint_path = f"streams/{name}"
    if name in warehouse.latest().progress and not warehouse.folder.exists(
        checkpoint_path
    ):
        raise RuntimeError(
            f"the checkpoint of {name} is lost, so it cannot tell which files its tables hold"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        last_batch_id = draft.progress.get(name, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of {name} is at batch {batch_id}, its tables at batch {last_batch_id}"
            )
        if batch_id == last_batch_id:
            # Stateful operators only commit their state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        # Spark may disable adaptive query execution for streams, but the queries in process_batch rely on it.
        with settings(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            process_batch(draft, batch_df, batch_id)
            for table, listing in list(draft.listings.items()):
                if listing != draft.base.listings.get(table):
                    compact_fragmented_partitions(draft, table)
        draft.progress[name] = batch_id
        draft.commit()

    def commit_batch_with_lock(batch_df: DataFrame, batch_id: int) -> None:
        with turn:
            commit_batch(batch_df, batch_id)

    writer = (
        rows.writeStream.foreachBatch(commit_batch_with_lock)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.folder / checkpoint_path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _START_LOCK, settings(rows.sparkSession, options or {}):
        return writer.start()


class DatedStream:
    """A stream that refreshes date-dependent tables on date rollover, even if no new rows arrive.

    ``process_batch(draft, batch_df, batch_id, now)`` receives the current time for each batch. Spark runs no batch
    without input, so ``on_date_change(draft, now)`` handles rollovers, but only while a caller waits on the stream.
    """

    def __init__(
        self,
        rows: DataFrame,
        warehouse: Warehouse,
        name: str,
        clock: Clock,
        process_batch: Callable[[Draft, DataFrame, int, RunClock], object],
        on_date_change: Callable[[Draft, RunClock], object],
        every: str | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._clock = clock
        self._new_day = on_date_change
        self._turn, self._date = threading.Lock(), None

        def process_with_clock(
            draft: Draft, batch_df: DataFrame, batch_id: int
        ) -> None:
            now = resolve_clock(clock)
            process_batch(draft, batch_df, batch_id, now)
            self._date = now.as_of

        self.query = start_stream(
            rows, warehouse, name, process_with_clock, every=every, turn=self._turn
        )

    def awaitTermination(self, timeout: float) -> bool:
        terminated = self.query.awaitTermination(timeout)
        self._follow_date()
        return terminated

    def processAllAvailable(self) -> None:
        self.query.processAllAvailable()
        self._follow_date()

    def stop(self) -> None:
        self.query.stop()

    def _follow_date(self) -> None:
        with self._turn:
            now = resolve_clock(self._clock)
            if (
                now.as_of != self._date
                and self._name in (draft := self._warehouse.draft()).progress
            ):
                self._new_day(draft, now)
                draft.commit()
                self._date = now.as_of


def await_streams(*queries: StreamingQuery | DatedStream) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def run_after_each_delivery(
    deliveries: Iterable[int], start_query: Callable[[], StreamingQuery | DatedStream]
) -> None:
    """Run the stream to completion after each delivery, so that it repeatedly resumes from its checkpoint."""
    for _ in deliveries:
        await_streams(start_query())


def is_rule_violation(error: StreamingQueryException) -> bool:
    """Detect a ``RuleViolation`` by message, since Spark only propagates the text of errors raised in a batch."""
    return f"{RuleViolation.__name__}: " in str(error)
