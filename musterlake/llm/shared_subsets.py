"""Count, for each shingle set in a corpus, the segments whose subset also occurs in another set.

This is the only stage of the Jaccard join that shuffles data for every document, so signatures are truncated to 32 bits
and packed many per row. Counts may be overestimated, which only adds downstream work, but are never underestimated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.llm.arrays import find_run_starts, iter_text_chunks
from musterlake.llm.segments import Partitioning
from musterlake.llm.words import shingle_sets
from musterlake.session import shuffle_partitions

SIGNATURES_PER_BUCKET = 500_000
_PACK_BATCH_SIZE = 1_000_000

# Sentinel owner for signatures deduplicated on the map side, so each task shuffles a frequent one only once per batch.
_MULTIPLE_OWNERS = np.uint64(0)
_PACKED_BUCKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "signatures": pa.binary(),
        "owners": pa.binary(),
        "sharers": pa.binary(),
    }
)


def compute_set_fingerprint(tokens: np.ndarray) -> np.ndarray:
    """Return the 128-bit hash of a sorted set as two 64-bit integers."""
    return np.frombuffer(xxhash.xxh3_128_digest(tokens), "<i8")


def make_owner_id(fingerprint_high: Column, is_secondary: Column) -> Column:
    """Build a set's id for its primary or secondary band. Duplicate sets share an id, so they count as one set."""
    return fingerprint_high.bitwiseAND(-2).bitwiseOR(is_secondary)


def count_shared_subsets(
    docs_df: DataFrame, partitioning: Partitioning, width: int, shingle_count: int
) -> DataFrame:
    """Return ``owner, shared`` for each set and band with a shared subset. ``shingle_count`` sets the bucket count."""
    num_partitions = shuffle_partitions(docs_df.sparkSession)
    num_buckets = max(
        math.ceil(shingle_count / 2 / SIGNATURES_PER_BUCKET), 2 * num_partitions
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = {}, 0
        for chunk in iter_text_chunks(batches):
            for tokens in shingle_sets(chunk["text"], width):
                set_id = int(compute_set_fingerprint(tokens)[0]) & -2
                for is_secondary, band in enumerate(
                    partitioning.bands(len(tokens)) if set_id not in buffer else ()
                ):
                    buffer[set_id | is_secondary] = partitioning.signatures(
                        tokens, band
                    )[0]
                    num_buffered += partitioning.segment_count(band)
            if num_buffered >= _PACK_BATCH_SIZE:
                yield _pack_signatures(buffer, num_buckets)
                buffer, num_buffered = {}, 0
        if buffer:
            yield _pack_signatures(buffer, num_buckets)

    packed_df = docs_df.select("text").mapInArrow(
        pack_partition, "bucket long, signatures binary, owners binary, sharers binary"
    )
    counts_df = packed_df.groupBy("bucket").applyInArrow(
        _count_shared_by_owner, "owner long, shared long"
    )
    return counts_df.groupBy("owner").agg(F.sum("shared").alias("shared"))


def _pack_signatures(
    signatures_by_owner: dict[int, np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Pack distinct signatures with their owners, and owners already known to share a subset, into rows by bucket."""
    signatures = np.concatenate(list(signatures_by_owner.values()))
    owners = np.repeat(
        np.array(list(signatures_by_owner), np.int64),
        [len(sigs) for sigs in signatures_by_owner.values()],
    ).view(np.uint64)
    order = np.argsort(signatures)
    sorted_signatures = signatures[order]
    duplicate_indices = np.flatnonzero(sorted_signatures[1:] == sorted_signatures[:-1])
    is_shared = np.zeros(len(order), bool)
    is_first = np.ones(len(order), bool)
    is_shared[order[duplicate_indices]] = is_shared[order[duplicate_indices + 1]] = True
    is_first[order[duplicate_indices + 1]] = False

    matched_owners = owners[is_shared]
    signatures, owners = (
        signatures[is_first],
        np.where(is_shared, _MULTIPLE_OWNERS, owners)[is_first],
    )
    rows = [
        (*packed, b"")
        for packed in _split_by_bucket(
            signatures, num_buckets, signatures.astype("<u4"), owners.astype("<u8")
        )
    ]
    rows += [
        (bucket, b"", b"", packed)
        for bucket, packed in _split_by_bucket(
            matched_owners, num_buckets, matched_owners.astype("<u8")
        )
    ]
    return pa.record_batch(list(map(list, zip(*rows))), _PACKED_BUCKET_SCHEMA)


def _split_by_bucket(
    keys: np.ndarray, num_buckets: int, *columns: np.ndarray
) -> Iterator[tuple]:
    """Yield each bucket id with its slice of ``columns`` as bytes. Order is preserved so owner runs compress well."""
    bucket_ids = ((keys >> np.uint64(32)) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    for start, indices in zip(starts, np.split(order, starts[1:])):
        yield int(bucket_ids[order[start]]), *[
            column[indices].tobytes() for column in columns
        ]


def _count_shared_by_owner(bucket: pa.Table) -> pa.Table:
    def unpack_column(name: str, dtype: str) -> np.ndarray:
        return np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)

    signatures = unpack_column("signatures", "<u4")
    order = np.argsort(signatures)
    owners = unpack_column("owners", "<u8")[order]
    starts = find_run_starts(signatures[order])
    has_multiple_owners = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    has_primary_owner = np.minimum.reduceat(owners & np.uint64(1), starts) == 0
    is_shared = np.repeat(
        has_multiple_owners & has_primary_owner, np.diff(starts, append=len(owners))
    ) & (owners != _MULTIPLE_OWNERS)
    matched_owners, counts = np.unique(
        np.append(owners[is_shared], unpack_column("sharers", "<u8")),
        return_counts=True,
    )
    return pa.table({"owner": matched_owners.view(np.int64), "shared": counts})
