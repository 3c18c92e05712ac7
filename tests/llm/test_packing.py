from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from musterlake.llm.packing import pack_pieces, plan_patterns, build_sequences
from musterlake.llm.tokens import DEFAULT_TOKENIZER, tokenize_into_pieces
from musterlake.session import create_small_dataframe
from tests.helpers import collect_records
from tests.llm.helpers import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    create_documents_df_with_ids,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\u2003\x85\x1c,.'é𝄞1!",
    "  ",
    " ",
    "word",
    "it's",
    "'re",
    "<|endoftext|>",
    "A",
]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_packed_sequences_round_trip_token_ids(spark, name):
    rng = random.Random(1)
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], name))
    texts = [
        None,
        "",
        generate_text(rng, 30_000),
        *["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 90)) for n in range(1500)],
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(create_documents_df(spark, texts)),
            48,
            1,
            tokenizer_path,
        ),
        48,
    ).cache()
    sequences = collect_by_id(build_sequences(packed_df, 48, 7), "sequence_id")

    unpacked_ids = [[] for _ in texts]
    for piece in collect_records(packed_df.orderBy("start")):
        assert piece["start"] == len(unpacked_ids[piece["doc_id"]])
        unpacked_ids[piece["doc_id"]] += unpack_token_ids(
            sequences[piece["sequence_id"]]["ids"]
        )[piece["offset"] :][: piece["length"]]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert unpacked_ids == [[*encoding.ids, 1] for encoding in encodings]

    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        sum(row["n_tokens"] for row in sequences.values())
        == sum(map(len, unpacked_ids))
        > 0.98 * 48 * len(sequences)
    )
    for row in sequences.values():
        n_tokens = row["n_tokens"]
        assert unpack_token_ids(row["ids"])[n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else 48 - n_tokens
        )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_patterns_match_naive_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not pack_lengths or min(pack_lengths) + length > 20:
            pack_lengths.append(0)
        pack_lengths[pack_lengths.index(min(pack_lengths))] += length

    patterns = plan_patterns(histogram, 20)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_lengths)


def test_packs_documents_with_duplicate_or_null_ids(spark):
    docs_df = create_documents_df_with_ids(
        spark, [(1, "a b"), (1, "a b"), (None, "a b")]
    )
    actual = collect_records(pack_pieces(tokenize_into_pieces(docs_df, 8, 1), 8))
    placements = sorted(
        (row["sequence_id"], row["offset"], row["length"]) for row in actual
    )
    assert placements == [(0, 0, 3), (0, 3, 3), (1, 0, 3)]


def test_handles_edge_case_pieces(spark):
    pieces_df = create_small_dataframe(
        spark,
        [(1, 0, 5), (2, None, 3), (3, 0, None)],
        "doc_id long, start long, length long",
    )
    actual = collect_by_id(pack_pieces(with_conflicting_columns(pieces_df), 8))
    assert {doc_id: row["offset"] for doc_id, row in actual.items()} == {
        1: 0,
        2: 5,
    } and actual[1]["rank"] == [("rank", 1)]
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(pieces_df, 4)
    assert (
        collect_records(
            pack_pieces(tokenize_into_pieces(create_documents_df(spark, []), 8, 1), 8)
        )
        == []
    )
