from __future__ import annotations

import math

import numpy as np

from musterlake.llm.embedding_dedup import find_near_duplicate_vectors
from musterlake.llm.quantizer import ProductQuantizer
from musterlake.session import create_small_dataframe
from tests.llm.helpers import collect_by_id, groups_of, with_conflicting_columns

THRESHOLD = 0.93


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_neighbours(
    rng, vectors: np.ndarray, min_cosine: float, max_cosine: float
) -> np.ndarray:
    """Generate a neighbour for each unit vector, with cosine similarity in the given range."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(min_cosine, max_cosine, (len(vectors), 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def table(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )


def collect_components(df) -> dict[int, tuple]:
    rows_by_id = collect_by_id(df, "vec_id")
    assert all(
        row["kept"] == (vec_id == row["component_id"])
        for vec_id, row in rows_by_id.items()
    )
    return {
        vec_id: (row["n_links"], row["component_id"])
        for vec_id, row in rows_by_id.items()
    }


def get_actual_and_expected_components(
    spark, vectors: np.ndarray, labels: np.ndarray, **options
) -> tuple[dict, dict]:
    df = table(spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    adjacency = np.triu(
        (vectors @ vectors.T >= THRESHOLD) & (labels[:, None] == labels), 1
    )
    expected = groups_of(range(len(vectors)), np.argwhere(adjacency).tolist())
    return (
        collect_components(
            find_near_duplicate_vectors(df, THRESHOLD, within="label", **options)
        ),
        expected,
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [base_vectors, generate_neighbours(rng, base_vectors, 0.92, 0.94)]
    )
    actual, expected = get_actual_and_expected_components(
        spark, vectors, np.arange(4000) % 2, sample_size=1500, tile_rows=700
    )
    assert all(actual[vec_id][0] <= expected[vec_id][0] for vec_id in expected)
    assert (
        sum(degree for degree, _ in actual.values())
        >= 0.98 * sum(degree for degree, _ in expected.values())
        > 1000
    )


def test_dense_duplicate_cluster_has_exact_counts_across_tiles(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(500, 20)))
    duplicates = np.repeat(base_vectors[:1], 200, axis=0)
    vectors = np.vstack(
        [base_vectors, duplicates[:50], generate_neighbours(rng, duplicates, 0.999, 1)]
    )
    actual, expected = get_actual_and_expected_components(
        spark, vectors, np.arange(750) % 2, tile_rows=40
    )
    assert actual == expected


def test_quantizer_approximates_vectors_and_probes_few_lists():
    vectors = normalize_vectors(
        np.random.default_rng(3).normal(size=(3000, 32))
    ).astype(np.float32)
    quantizer = ProductQuantizer.fit(vectors, 64, THRESHOLD, 0.99)
    list_ids = quantizer.nearest_lists(vectors)[:, 0]
    codes = quantizer.encode(vectors, list_ids)
    decoded = quantizer.decode(list_ids, codes)
    residual_scores = sum(
        lookup_table[0, code]
        for lookup_table, code in zip(quantizer.lookup_tables(vectors[:1]), codes.T)
    )
    assert np.allclose(
        residual_scores + quantizer.centres[list_ids] @ vectors[0],
        decoded @ vectors[0],
        atol=1e-5,
    )
    assert (
        np.linalg.norm(vectors - decoded, axis=1).mean() < 0.55
        and 1 < quantizer.probes < 24
    )


def test_handles_nulls_duplicate_ids_and_invalid_vectors(spark):
    duplicate_rows = [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [2e200, 4e200], 0),
        (3, [1.0, 2.0], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [
        *[(vector, 0) for vector in invalid_vectors],
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0], 1),
    ]
    singletons.append(([1.0, 2.0] + [0.0] * 5000, 0))
    df = table(
        spark,
        [
            *duplicate_rows,
            (None, [1.0, 2.0], 0),
            *[(vec_id, *row) for vec_id, row in enumerate(singletons, 10)],
        ],
    )
    actual = collect_components(
        find_near_duplicate_vectors(
            with_conflicting_columns(df), THRESHOLD, within="label"
        )
    )
    assert actual == dict.fromkeys((1, 2, 3), (2, 1)) | {
        vec_id: (0, vec_id) for vec_id in range(10, 10 + len(singletons))
    }


def test_handles_input_without_valid_vectors(spark):
    assert (
        collect_components(find_near_duplicate_vectors(table(spark, []), THRESHOLD))
        == {}
    )
    assert collect_components(
        find_near_duplicate_vectors(table(spark, [(4, None, 0)]), THRESHOLD)
    ) == {4: (0, 4)}
