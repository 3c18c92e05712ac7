from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from musterlake.llm import frames, jaccard_join
from musterlake.llm.jaccard_join import find_jaccard_groups, remove_near_duplicates
from musterlake.llm.segments import Partitioning
from musterlake.session import materialize
from tests.llm.helpers import (
    collect_by_id,
    create_documents_df,
    groups_of,
    generate_words,
    generate_text,
    with_conflicting_columns,
    create_documents_df_with_ids,
)


def brute_force_components(
    texts: dict[int, str | None], threshold: float = 0.8, width: int = 5
) -> dict[int, tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        } - {()}
    min_similarity = Fraction(str(threshold))
    edges = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
        and overlap >= min_similarity * len(shingle_sets[left] | shingle_sets[right])
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), *group)
        for doc_id, group in groups_of(shingle_sets, edges).items()
    }


def collect_components(df) -> dict[int, tuple]:
    return {
        doc_id: (row["n_shingles"], row["n_links"], row["component_id"])
        for doc_id, row in collect_by_id(df).items()
    }


def generate_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate edited, truncated and exact duplicates of varying length, with about a third in one cluster."""
    texts = []
    lengths = (3, 6, 9, 10, 14, 18, 25, 36, 52, 76, 112, 400) * 2
    for length, cluster_size in [(60, 120), *[(length, 12) for length in lengths]]:
        original = generate_words(rng, length)
        for _ in range(cluster_size):
            words = original[: length - rng.randint(0, length // 4)]
            for _ in range(rng.randint(0, 1 + length // 50)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "threshold, width, tile_bytes", [(0.8, 5, 40_000), (0.55, 1, 1_000_000)]
)
def test_near_duplicate_clusters_match_brute_force(spark, threshold, width, tile_bytes):
    texts = generate_near_duplicate_texts(random.Random(width))
    groups_df = find_jaccard_groups(
        create_documents_df(spark, texts), threshold, width, tile_bytes=tile_bytes
    )
    assert collect_components(groups_df) == brute_force_components(
        dict(enumerate(texts)), threshold, width
    )


def test_pairs_at_exact_threshold_are_linked_across_all_size_bands(spark, monkeypatch):
    monkeypatch.setattr(frames, "NARROW_BROADCAST_ROWS", 0)
    texts = []
    for n_dropped in range(1, 70):
        words = [f"w{n_dropped}x{i}" for i in range(5 * n_dropped + 4)]
        texts += [
            " ".join(words),
            " ".join(words[n_dropped:]),
            " ".join(words[: -n_dropped - 1]),
        ]
    actual = collect_components(find_jaccard_groups(create_documents_df(spark, texts)))
    assert actual == brute_force_components(dict(enumerate(texts)))
    assert [actual[doc_id][1] for doc_id in range(len(texts))] == [1, 1, 0] * 69


def test_boilerplate_yields_few_candidates(spark, monkeypatch):
    rng, row_counts = random.Random(5), {}

    def materialize_and_count(df, label: str):
        materialized_df = materialize(df, label)
        row_counts[label] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(jaccard_join, "materialize", materialize_and_count)
    boilerplate = generate_text(rng, 140)
    texts = [f"{boilerplate} {generate_text(rng, 60)}" for _ in range(200)]
    assert {
        n_links
        for _, n_links, _ in collect_components(
            find_jaccard_groups(create_documents_df(spark, texts))
        ).values()
    } == {0}
    assert row_counts["shingle_sets"] > 20 and row_counts["visits"] < 20


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(0, 2**32))
def test_similar_sets_share_guaranteed_number_of_signatures(overlap, seed):
    rng = np.random.default_rng(seed)
    partitioning = Partitioning(0.8)
    tokens = rng.integers(2**64, size=overlap + overlap // 4, dtype=np.uint64)
    overlap_start = rng.integers(overlap // 4 + 1)
    smaller, larger = sorted(
        [tokens[: overlap_start + overlap], tokens[overlap_start:]], key=len
    )
    band = partitioning.bands(len(larger))[0]
    n_matches = (
        partitioning.signatures(smaller, band)[0]
        == partitioning.signatures(larger, band)[0]
    ).sum()
    for size in (len(smaller), len(larger)):
        assert (
            n_matches
            >= dict(zip(partitioning.bands(size), partitioning.certain_matches(size)))[
                band
            ]
            > 0
        )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 150_000)
    texts = {
        -5: "One two",
        1: "one\tTWO\n",
        2: None,
        3: "",
        4: " \n",
        5: "",
        6: "Ä b",
        7: "ä b",
    }
    texts |= {8: long_text, 9: f"x {long_text}"}
    docs_df = with_conflicting_columns(
        create_documents_df_with_ids(
            spark, [*texts.items(), (1, texts[1]), (None, "one two")]
        )
    )
    assert collect_components(find_jaccard_groups(docs_df)) == brute_force_components(
        texts
    )
    deduplicated_df = remove_near_duplicates(docs_df.where("doc_id < 8"))
    assert deduplicated_df.columns == docs_df.columns and sorted(
        collect_by_id(deduplicated_df)
    ) == [-5, 2, 3, 4, 5, 6, 7]


def test_empty_input_returns_no_rows(spark):
    assert collect_components(find_jaccard_groups(create_documents_df(spark, []))) == {}
