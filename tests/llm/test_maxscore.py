from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from musterlake.llm.maxscore import PostingWindow, search_top_k
from musterlake.session import create_small_dataframe
from tests.helpers import collect_records
from tests.llm.helpers import with_conflicting_columns


def create_vectors_df(spark, rows):
    return create_small_dataframe(spark, rows, "id long, vector map<string, long>")


def collect_ranking(df) -> list[tuple]:
    return sorted(tuple(row.values()) for row in collect_records(df))


def brute_force_top_k(queries, corpus, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                doc_id,
            )
            for doc_id, vector in corpus
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        results += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("shard_postings", [3000, 1_000_000])
def test_sparse_signed_vectors_with_many_ties_match_brute_force(spark, shard_postings):
    rng = random.Random(3)
    terms = [f"t{i}" for i in range(40)]
    corpus = [
        (doc_id, {term: rng.randint(-3, 5) for term in rng.sample(terms, doc_id % 9)})
        for doc_id in range(2500)
    ]
    queries = [*corpus[::61], (9000, {"unknown": 4}), (9001, dict.fromkeys(terms, -1))]
    top_k_df = search_top_k(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, corpus),
        7,
        shard_postings=shard_postings,
        block_postings=80,
    )
    assert collect_ranking(top_k_df) == brute_force_top_k(queries, corpus, 7)


def test_skips_non_essential_postings_when_no_candidate_can_exceed_threshold():
    accessed_terms = []

    class SpyPostingWindow(PostingWindow):
        def postings(self, term):
            accessed_terms.append(term)
            return super().postings(term)

    # Term 0 is frequent with a low weight. Terms 1 and 2 are rare with high weights, but never co-occur.
    window = SpyPostingWindow(
        np.arange(3),
        np.array([2, 2, 1]),
        np.array([0, 1, 0, 2, 0]),
        np.array([1, 9, 1, 10, 1]),
        3,
    )
    ids, _ = window.beating(11, np.arange(3), np.ones(3, np.int64))
    assert not len(ids) and accessed_terms == [2, 1]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, {"a": 2}),
        (1, {"a": 2}),
        (2, {"a": -3}),
        (3, {}),
        (4, None),
        (5, {"a": None}),
        (None, {"a": 9}),
    ]
    vectors_df = with_conflicting_columns(create_vectors_df(spark, rows))
    assert collect_ranking(
        search_top_k(vectors_df, vectors_df, 5)
    ) == brute_force_top_k(rows[1:4], rows[1:4], 5)
    assert collect_ranking(
        search_top_k(vectors_df.where("id = 1"), vectors_df, 1, skip_own_id=False)
    ) == [(1, 1, 1, 4)]


def test_empty_input_returns_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, {"a": 1})])
    empty_df = create_vectors_df(spark, [])
    assert (
        collect_ranking(search_top_k(vectors_df, empty_df, 3))
        == collect_ranking(search_top_k(empty_df, vectors_df, 3))
        == []
    )


def test_raises_on_int64_score_overflow(spark):
    vectors_df = create_vectors_df(spark, [(1, {"a": 2**40}), (2, {"a": 2**40})])
    with pytest.raises(PythonException, match="64 bits"):
        search_top_k(vectors_df, vectors_df, 1).collect()
