from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from musterlake.llm.arrays import iter_text_chunks
from musterlake.llm.frames import deduplicate_by_id, with_tiles
from musterlake.llm.linkage import find_connected_components
from musterlake.llm.words import hash_words
from musterlake.session import create_small_dataframe
from tests.helpers import collect_records
from tests.llm.helpers import (
    groups_of,
    with_conflicting_columns,
    create_documents_df_with_ids,
)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abAÄä\0 \t\n\x0b\xa0", max_size=40), max_size=6))
def test_hashes_match_iff_words_match(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    expected = [(text or "").encode().lower().split() for text in texts]
    assert [end - start for start, end in zip(offsets, offsets[1:])] == [
        len(words) for words in expected
    ]
    words = sum(expected, [])
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_chunking_does_not_split_texts():
    texts = ["a" * 3, None, "b" * 50, "", "c" * 4, "d" * 4]
    chunks = list(iter_text_chunks([pa.record_batch({"text": texts})], limit=10))
    assert (
        len(chunks) > 1
        and [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    )


def test_deduplicate_by_id_drops_null_and_duplicate_ids(spark):
    df = with_conflicting_columns(
        create_documents_df_with_ids(
            spark, [(1, "b"), (1, "a"), (1, "a"), (None, "c"), (2, None)]
        )
    )
    deduped_df = deduplicate_by_id(df, "doc_id")
    assert deduped_df.columns == df.columns
    assert sorted(
        (row["doc_id"], row["text"]) for row in collect_records(deduped_df)
    ) == [(1, "a"), (2, None)]


def test_tiles_are_bounded_and_cover_each_query_candidate_pair_once(spark):
    rows = [
        (cell, row_id, is_query)
        for cell, count in ((1, 200), (2, 3))
        for row_id in range(count)
        for is_query in (True, False)
    ]
    tiled_rows = collect_records(
        with_tiles(
            create_small_dataframe(
                spark, rows, "cell long, id long, is_visitor boolean"
            ),
            F.lit(1),
            40,
        )
    )
    queries, candidates = (
        [row for row in tiled_rows if row["is_visitor"] == is_query]
        for is_query in (True, False)
    )
    pair_counts = Counter(
        (query["cell"], query["id"], candidate["id"])
        for query in queries
        for candidate in candidates
        if (query["cell"], query["tile"]) == (candidate["cell"], candidate["tile"])
    )
    assert len(pair_counts) == 200 * 200 + 3 * 3 and set(pair_counts.values()) == {1}
    assert max(Counter((row["cell"], row["tile"]) for row in tiled_rows).values()) < 130


def test_connected_components_resolve_chains_and_stars_to_min_id(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 400)],
        (700, 700),
    ]
    actual = collect_records(
        find_connected_components(
            create_small_dataframe(spark, edges, "id long, parent long")
        )
    )
    expected = groups_of({node for edge in edges for node in edge}, edges)
    expected_roots = {
        node: root for node, (_, root) in expected.items() if node != root
    }
    assert {row["id"]: row["parent"] for row in actual} == expected_roots
