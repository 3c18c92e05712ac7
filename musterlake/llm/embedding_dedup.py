"""Near-duplicate detection for embeddings using product quantization.

Each distinct vector is assigned to an inverted list, stores a PQ code for its residual, and probes its nearest lists.
Lookup tables give its approximate distance to each encoded vector in those lists. The approximation error is bounded by
the code's quantization error, so pruning never drops a true match. Remaining candidates are verified by cosine
similarity in double precision. A match is missed only if its list is not probed, and there are no false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterlake.llm.arrays import (
    lengths_to_offsets,
    find_all,
    flatten_lists,
    list_lengths,
    concat_ranges,
    find_run_starts,
)
from musterlake.llm.frames import fingerprint, deduplicate_by_id, with_tiles
from musterlake.llm.linkage import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    build_equivalence_classes,
    with_components,
)
from musterlake.llm.quantizer import SUBSPACE_WIDTH, ProductQuantizer
from musterlake.operators.skew import join_lookup
from musterlake.session import materialize, materialize_result

SAMPLE_SIZE = 32_768
SAMPLES_PER_LIST = 16
TILE_ROWS = 8192

_BATCH_ROWS = 1024

# Tolerance for float32 rounding error in squared distances between unit vectors.
_ROUNDING_TOLERANCE = 1e-3


def is_finite_vector(vector: Column | str) -> Column:
    """Return true if no component is null, NaN or infinite, and null for a null vector."""
    return F.forall(
        vector, lambda component: F.coalesce(F.abs(component) < math.inf, F.lit(False))
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    *,
    within: str | None = None,
    recall: float = 0.995,
    sample_size: int = SAMPLE_SIZE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group near-duplicates by linking rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns ``vec_id, n_links, component_id, kept``.

    If ``within`` is set, only rows with the same non-null value in that column are compared. The quantizer is fitted on
    at most ``sample_size`` vectors and probes enough lists to reach the target ``recall`` for pairs at the threshold.
    Recall is higher for closer pairs, and exact duplicates are always found. All rows are both indexed and queried.

    Null, empty, zero and non-finite vectors are never linked, nor are vectors of different lengths. Rows with a null id
    are dropped and the rest are deduplicated by id. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    group_col = F.col(within) if within else F.lit(0)
    scoped_df = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").alias("vector"),
        F.struct(group_col.alias("group"), F.size("embedding").alias("length")).alias(
            "scope"
        ),
    )
    is_valid_vector = is_finite_vector("vector") & F.exists(
        "vector", lambda component: component != 0
    )
    fingerprint_col = F.when(
        is_valid_vector & F.col("scope.group").isNotNull(),
        fingerprint("scope", "vector"),
    )
    items = deduplicate_by_id(scoped_df, "id").withColumn(
        "fingerprint", fingerprint_col
    )
    build_groups = partial(
        _build_duplicate_groups, items, threshold, recall, sample_size, tile_rows
    )
    return materialize_result(vectors.sparkSession, build_groups, "vector_groups")


def _build_duplicate_groups(
    items: DataFrame, threshold: float, recall: float, sample_size: int, tile_rows: int
) -> DataFrame:
    classes_df = build_equivalence_classes(items, "scope", "vector")
    if num_classes := classes_df.count():
        quantizer = _fit_quantizer(
            classes_df, num_classes, sample_size, threshold, recall
        )
        link_counts_df = _find_similar_pairs(
            _index_vectors(classes_df, quantizer, tile_rows),
            quantizer,
            threshold,
            tile_rows,
        )
        components_df = with_components(
            items.select("id", "fingerprint"), classes_df, link_counts_df
        )
    else:
        components_df = items.withColumns(
            {"n_links": F.lit(0).cast("long"), "component_id": F.col("id")}
        )
    is_representative = F.col("id") == F.col("component_id")
    return components_df.select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )


def _fit_quantizer(
    classes_df: DataFrame,
    num_classes: int,
    sample_size: int,
    threshold: float,
    recall: float,
) -> ProductQuantizer:
    oversampled_df = classes_df.where(
        F.pmod("fingerprint.high", F.lit(num_classes))
        < sample_size + 4 * math.isqrt(sample_size)
    )
    sample = (
        oversampled_df.orderBy("fingerprint.low")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    num_dims = SUBSPACE_WIDTH * math.ceil(
        np.median(list_lengths(sample)) / SUBSPACE_WIDTH
    )
    num_lists = max(1, min(math.isqrt(num_classes), len(sample) // SAMPLES_PER_LIST))
    return ProductQuantizer.fit(
        _normalize_and_project(sample, num_dims).astype(np.float32),
        num_lists,
        threshold,
        recall,
    )


def _normalize_and_project(
    vectors: pa.Array | pa.ChunkedArray, num_dims: int
) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad to ``num_dims``. The projection never increases distances."""
    values = flatten_lists(vectors).astype(np.float64)
    lengths = list_lengths(vectors)
    offsets = lengths_to_offsets(lengths)[:-1]
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    dim_idx = concat_ranges(0, lengths)
    values /= np.maximum.reduceat(np.abs(values), offsets)[row_idx]
    values /= np.sqrt(np.add.reduceat(values**2, offsets))[row_idx]
    matrix = np.zeros((len(lengths), num_dims))
    in_bounds = dim_idx < num_dims
    matrix[row_idx[in_bounds], dim_idx[in_bounds]] = values[in_bounds]
    return matrix


def _index_vectors(
    classes_df: DataFrame, quantizer: ProductQuantizer, tile_rows: int
) -> DataFrame:
    """Add each class's ``lists`` to probe, PQ ``code``, quantization ``error`` and its scope's number of ``shards``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                chunk = batch.slice(start, _BATCH_ROWS)
                projected = _normalize_and_project(
                    chunk["vector"], quantizer.width
                ).astype(np.float32)
                list_ids = quantizer.nearest_lists(projected).astype(np.int32)
                codes = quantizer.encode(projected, list_ids[:, 0])
                errors = np.linalg.norm(
                    projected - quantizer.decode(list_ids[:, 0], codes), axis=1
                )
                new_columns = [
                    pa.array(list(list_ids)),
                    pa.array([code.tobytes() for code in codes]),
                    pa.array(errors),
                ]
                yield pa.record_batch(
                    [*chunk.columns, *new_columns],
                    [*chunk.schema.names, "lists", "code", "error"],
                )

    shard_counts_df = classes_df.groupBy("scope").agg(
        F.ceil(F.count("*") / tile_rows).alias("shards")
    )
    large_scopes_df = materialize(
        shard_counts_df.where(F.col("shards") > 1), "large_scopes"
    )
    sharded_df = join_lookup(
        classes_df.drop("fingerprint"), large_scopes_df, ["scope"], "left"
    ).fillna(1, ["shards"])
    schema = StructType(
        [
            *sharded_df.schema,
            *StructType.fromDDL("lists array<int>, code binary, error float"),
        ]
    )
    return materialize(sharded_df.mapInArrow(encode_batches, schema), "coded_vectors")


def _find_similar_pairs(
    indexed_df: DataFrame, quantizer: ProductQuantizer, threshold: float, tile_rows: int
) -> DataFrame:
    """Find similar pairs and return their link counts.

    Inverted lists are grouped into shards so that a vector is shuffled once per shard rather than once per probe.
    """

    def route_to_shard(shard: Column, is_query: bool) -> DataFrame:
        routed_df = indexed_df.withColumn("shard", shard).withColumn(
            "is_visitor", F.lit(is_query)
        )
        return routed_df.withColumn("cell", F.struct("scope", "shard")).drop(
            "scope", "shard", "shards"
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, quantizer, threshold)

    shard_ids = F.transform("lists", lambda list_id: list_id % F.col("shards"))
    cells_df = route_to_shard(shard_ids[0], False).unionByName(
        route_to_shard(F.explode(F.array_distinct(shard_ids)), True)
    )
    return (
        with_tiles(cells_df, F.lit(1), tile_rows)
        .groupBy("cell", "tile")
        .applyInArrow(compare_tile, LINK_COUNT_SCHEMA)
    )


def _compare_tile(
    tile: pa.Table, quantizer: ProductQuantizer, threshold: float
) -> pa.Table:
    """Link each query vector to the similar indexed vectors in its probed lists that have a smaller id."""
    link_counter = LinkCounter(tile)
    ids = np.asarray(tile["id"])
    is_query = np.asarray(tile["is_visitor"])
    unit_vectors = _normalize_and_project(tile["vector"], len(tile["vector"][0]))
    projected = _normalize_and_project(tile["vector"], quantizer.width).astype(
        np.float32
    )
    list_ids = flatten_lists(tile["lists"]).reshape(len(tile), -1)
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    sq_norms = (projected**2).sum(axis=1)
    decoded_sq_norms = (quantizer.decode(list_ids[:, 0], codes) ** 2).sum(axis=1)
    max_sq_distances = (
        math.sqrt(2 - 2 * threshold) + np.asarray(tile["error"])
    ) ** 2 + _ROUNDING_TOLERANCE

    indexed_rows = np.flatnonzero(~is_query)
    indexed_rows = indexed_rows[np.argsort(list_ids[indexed_rows, 0])]
    run_starts = np.union1d(
        find_run_starts(list_ids[indexed_rows, 0]),
        np.arange(0, len(indexed_rows), _BATCH_ROWS),
    )
    runs = np.split(indexed_rows, run_starts[1:])
    run_list_ids = list_ids[indexed_rows[run_starts], 0]

    query_rows = np.flatnonzero(is_query)
    for start in range(0, len(query_rows), _BATCH_ROWS):
        query_batch = query_rows[start : start + _BATCH_ROWS]
        lookup_tables = quantizer.lookup_tables(projected[query_batch])
        probes, probed_runs = find_all(run_list_ids, list_ids[query_batch].ravel())
        for run in np.unique(probed_runs):
            query_idx = probes[probed_runs == run] // list_ids.shape[1]
            queries, candidates = query_batch[query_idx], runs[run]
            dot_products = sum(
                table[query_idx[:, None], code]
                for table, code in zip(lookup_tables, codes[candidates].T)
            )
            dot_products += (projected[queries] @ quantizer.centres[run_list_ids[run]])[
                :, None
            ]
            sq_distances = (
                sq_norms[queries, None]
                + decoded_sq_norms[candidates]
                - 2 * dot_products
            )
            pair_mask = (sq_distances <= max_sq_distances[candidates]) & (
                ids[queries, None] > ids[candidates]
            )
            if pair_mask.any():
                row_mask = pair_mask.any(axis=1)
                col_mask = pair_mask.any(axis=0)
                queries, candidates = queries[row_mask], candidates[col_mask]
                left, right = np.nonzero(
                    pair_mask[row_mask][:, col_mask]
                    & (unit_vectors[queries] @ unit_vectors[candidates].T >= threshold)
                )
                link_counter.add(queries[left], candidates[right])
    return link_counter.table()
