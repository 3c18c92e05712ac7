"""Shortest-pack-first packing of pieces into training sequences (Krell, Kosec, Perez and Fitzgibbon, 2021).

The packing plan is computed from the length histogram, whose size depends on the sequence length, not the corpus size.
The plan is a list of patterns, each specifying which lengths share a sequence and how many sequences use that layout.
Pieces are then ranked within each length and assigned to slots by rank.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterlake.functions.numbers import int_divide
from musterlake.llm.tokens import ID_BYTES
from musterlake.schemas import quoted
from musterlake.session import materialize, shuffle_partitions, create_small_dataframe


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``used`` tokens each, stored as ``runs`` of (length, repeats)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> PackingPattern:
        *previous_runs, (last_length, repeats) = self.runs
        runs = (
            (*previous_runs, (length, repeats + 1))
            if length == last_length
            else (*self.runs, (length, 1))
        )
        return PackingPattern(self.used + length, runs, count)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order to the least-filled sequences. Each length adds at most two patterns."""
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold from 1 to {capacity} tokens")
    patterns: list[PackingPattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_assigned)
                )
            remaining -= num_assigned

        # No existing sequence can fit the remaining pieces, so fill each new sequence before starting another.
        num_full, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, num_full), (remainder, 1)):
            if repeats and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(repeats * length, ((length, repeats),), count),
                )
    return sorted(patterns, reverse=True)


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces_df``, which must have ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. The input is scanned twice and shuffled once.
    Pieces of equal length are ranked by a hash of ``doc_id`` and ``start``, so the result is deterministic. Duplicate
    pieces each get their own slot, and pieces with a null or non-positive length are dropped. Other columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns no rows.
    """
    spark = pieces_df.sparkSession
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.lit(shuffle_partitions(spark)))
    salted_df = pieces_df.where(F.col("length") > 0).select(
        "length",
        salt.alias("lane"),
        F.struct(*map(quoted, pieces_df.columns)).alias("piece"),
    )

    # Salt the window to avoid skew on frequent lengths. Ranks in each salt bucket ("lane") are offset by the row count
    # of the preceding buckets.
    counts_df = materialize(
        salted_df.groupBy("length", "lane").count(), "length_counts"
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy("piece.doc_id", "piece.start")
        )
        - 1
    )
    ranked_df = salted_df.join(
        counts_df.select("length", "lane", rank_offset.alias("ahead")).hint(
            "shuffle_hash"
        ),
        ["length", "lane"],
    )
    ranked_df = ranked_df.withColumn("rank", F.col("ahead") + local_rank)

    histogram = dict(
        counts_df.groupBy(F.least("length", F.lit(capacity + 1))).sum("count").collect()
    )
    slots_df = create_small_dataframe(
        spark,
        _iter_slots(plan_patterns(histogram, capacity)),
        "length long, first_rank long, last_rank long, repeats long, first_sequence long, first_offset long",
    )
    assigned_df = ranked_df.join(F.broadcast(slots_df), "length").where(
        "rank BETWEEN first_rank AND last_rank"
    )
    slot_index = F.col("rank") - F.col("first_rank")
    piece = F.col("piece").withField(
        "sequence_id",
        F.col("first_sequence") + int_divide(slot_index, F.col("repeats")),
    )
    piece = piece.withField(
        "offset",
        F.col("first_offset") + slot_index % F.col("repeats") * F.col("length"),
    )
    return assigned_df.select(piece.alias("piece")).select("piece.*")


def build_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Aggregate packed pieces and their ``ids`` into rows of ``sequence_id, n_tokens, offsets, ids``.

    ``offsets`` holds the start position of each piece, for attention masking. The ids are padded to ``capacity``
    unless the token count is a power of two.
    """
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    n_tokens = F.col("n_tokens")
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_bytes = (
        F.when(n_tokens.bitwiseAND(n_tokens - 1) == 0, n_tokens).otherwise(capacity)
        * ID_BYTES
    )
    padded_ids = F.call_function(
        "rpad",
        ids,
        padded_bytes.cast("int"),
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per run of each pattern, with the range of ranks assigned to it."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = assigned_counts[length]
            assigned_counts[length] += repeats * pattern.count
            yield length, first_rank, assigned_counts[
                length
            ] - 1, repeats, sequence_id, offset
            offset += repeats * length
        sequence_id += pattern.count
