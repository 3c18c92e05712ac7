"""NumPy and Arrow helpers that run on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Process text in chunks of about this size to keep intermediate arrays small.
CHUNK_BYTES = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def find_all(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all matches as two parallel arrays: indices into ``queries`` and indices into ``sorted_values``."""
    match_starts = np.searchsorted(sorted_values, queries, "left")
    match_counts = np.searchsorted(sorted_values, queries, "right") - match_starts
    return np.repeat(np.arange(len(queries)), match_counts), concat_ranges(
        match_starts, match_counts
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists), np.int64)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``limit`` bytes of ``text`` each. Oversized values are never split."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        chunk_starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)
