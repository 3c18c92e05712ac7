"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size. Each task indexes one
shard in windows of ascending id and evaluates one query block. In each window, query terms whose combined score upper
bounds cannot exceed the current k-th best score are non-essential. Only the postings of essential terms are traversed;
the rest are probed while a candidate can still reach the top k. The per-shard results are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterlake.llm.arrays import lengths_to_offsets, flatten_lists, list_lengths
from musterlake.llm.frames import deduplicate_by_id

SHARD_POSTINGS = 2_000_000
BLOCK_POSTINGS = 250_000

# The first window is small because it has no pruning threshold and is scored in full. Later windows grow.
FIRST_WINDOW_ROWS = 1024
MAX_WINDOW_ROWS = 32_768

_NO_THRESHOLD = np.iinfo(np.int64).min
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_postings: int = SHARD_POSTINGS,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return ``query_id, rank, id, score`` for each query's top ``k`` corpus rows, or all rows if there are fewer.

    Both inputs need ``id`` and ``vector``, a map from terms to signed integer weights; other columns are ignored.
    Every corpus row is a candidate, so scores may be negative or zero (e.g. for an empty vector). Ties are broken by
    smaller id. Rows are deduplicated by id, and those with a null id, vector or weight are dropped. Empty input
    returns no rows. The search fails if the weights are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    corpus = _filter_valid_vectors(corpus)
    num_shards = _compute_num_partitions(corpus, shard_postings)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        _compute_num_partitions(queries, block_postings),
        math.ceil(parallelism / num_shards),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    num_tasks = min(4 * num_shards * num_blocks, 64 * parallelism)
    blocks = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).repartition(num_tasks, "shard", "block")
    shards = _partition_and_replicate(
        corpus, "shard", num_shards, "block", num_blocks
    ).repartition(num_tasks, "shard", "block")
    cogrouped = blocks.groupBy("shard", "block").cogroup(
        shards.groupBy("shard", "block")
    )
    hits = cogrouped.applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("id").cast("long").alias("id"),
        F.map_keys("vector").alias("terms"),
        F.map_values("vector").cast("array<long>").alias("weights"),
    )
    return deduplicate_by_id(vectors, "id").where(
        F.forall("weights", lambda weight: weight.isNotNull())
    )


def _compute_num_partitions(df: DataFrame, postings_per_partition: int) -> int:
    total = df.agg(F.sum(F.size("terms") + 1)).first()[0]
    return math.ceil((total or 1) / postings_per_partition)


def _partition_and_replicate(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each row into one bucket and replicate it for every bucket on the other side of the cogroup."""
    return df.select(
        *[F.col(name).alias(name) for name in df.columns],
        F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int").alias(bucket_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return _HITS_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    vocabulary = pc.list_flatten(shard["terms"]).combine_chunks().dictionary_encode()
    windows = list(
        _iter_posting_windows(
            shard, np.asarray(vocabulary.indices), len(vocabulary.dictionary)
        )
    )
    max_abs_weight = np.abs(flatten_lists(shard["weights"]).astype(float)).max(
        initial=0
    )

    all_terms = np.asarray(
        pc.index_in(pc.list_flatten(block["terms"]), vocabulary.dictionary).fill_null(
            -1
        )
    )
    all_weights = flatten_lists(block["weights"])
    offsets = lengths_to_offsets(list_lengths(block["terms"]))
    hits = []
    for query_id, start, end in zip(block["id"].to_pylist(), offsets, offsets[1:]):
        in_vocab_indices = start + np.flatnonzero(all_terms[start:end] >= 0)
        terms = all_terms[in_vocab_indices]
        weights = all_weights[in_vocab_indices]
        if np.abs(weights.astype(float)).sum() * max_abs_weight >= 2.0**63:
            raise OverflowError(
                f"the scores of query {query_id} might not fit in 64 bits"
            )
        ids = scores = np.empty(0, np.int64)
        for window in windows:
            new_ids, new_scores = window.beating(
                scores[-1] if len(scores) == k else _NO_THRESHOLD, terms, weights
            )
            is_eligible = (new_ids != query_id) | (not skip_own_id)
            ids = np.append(ids, new_ids[is_eligible])
            scores = np.append(scores, new_scores[is_eligible])
            top_k = np.argsort(-scores, kind="stable")[:k]
            ids, scores = ids[top_k], scores[top_k]
        hits.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
    )


def _iter_posting_windows(
    shard: pa.Table, terms: np.ndarray, term_count: int
) -> Iterator[PostingWindow]:
    ids = np.asarray(shard["id"])
    weights = flatten_lists(shard["weights"])
    lengths = list_lengths(shard["terms"])
    offsets = lengths_to_offsets(lengths)
    start, size = 0, FIRST_WINDOW_ROWS
    while start < len(ids):
        end = min(start + size, len(ids))
        posting_slice = slice(offsets[start], offsets[end])
        yield PostingWindow(
            ids[start:end],
            lengths[start:end],
            terms[posting_slice],
            weights[posting_slice],
            term_count,
        )
        start, size = end, min(8 * size, MAX_WINDOW_ROWS)


class PostingWindow:
    """An inverted index over consecutive rows, with upper and lower bounds on each term's weight."""

    def __init__(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ):
        term_order = np.argsort(terms, kind="stable")
        self._ids = ids
        self._rows = np.repeat(np.arange(len(ids)), lengths)[term_order]
        self._weights = weights[term_order]
        self._bounds = lengths_to_offsets(np.bincount(terms, minlength=term_count))
        self._highest, self._lowest = np.zeros((2, term_count), np.int64)
        np.maximum.at(self._highest, terms, weights)
        np.minimum.at(self._lowest, terms, weights)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        posting_slice = slice(self._bounds[term], self._bounds[term + 1])
        return self._rows[posting_slice], self._weights[posting_slice]

    def beating(
        self, threshold: int, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids that score above ``threshold``, in ascending order, and their scores."""
        has_postings = self._bounds[terms + 1] > self._bounds[terms]
        terms = terms[has_postings]
        weights = weights[has_postings]
        max_scores = np.maximum(
            weights * self._highest[terms], weights * self._lowest[terms]
        )
        score_order = np.argsort(max_scores)
        terms = terms[score_order].tolist()
        weights = weights[score_order].tolist()

        # upper_bounds[n] is the maximum total contribution of the n terms with the lowest max scores.
        upper_bounds = lengths_to_offsets(max_scores[score_order])
        num_non_essential = int(np.searchsorted(upper_bounds[1:], threshold, "right"))
        scores = np.zeros(len(self._ids), np.int64)
        for term, weight in zip(terms[num_non_essential:], weights[num_non_essential:]):
            rows, values = self.postings(term)
            np.add.at(scores, rows, values * weight)

        candidates = np.flatnonzero(
            scores + upper_bounds[num_non_essential] > threshold
        )
        scores = scores[candidates]
        for term_idx in reversed(range(num_non_essential)):
            if not len(candidates):
                break
            rows, values = self.postings(terms[term_idx])
            positions = np.searchsorted(rows[:-1], candidates)
            scores += (
                (rows[positions] == candidates) * values[positions] * weights[term_idx]
            )
            competitive = np.flatnonzero(scores + upper_bounds[term_idx] > threshold)
            candidates = candidates[competitive]
            scores = scores[competitive]
        return self._ids[candidates], scores
