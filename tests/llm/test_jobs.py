"""Test the built-in jobs on the sample tables against brute-force results or held-out labels."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from musterlake.llm import jobs
from musterlake.llm.line_dedup import MIN_RUN_CHARS
from musterlake.llm.tokens import DEFAULT_TOKENIZER
from tests.helpers import arrow_to_rows, runs
from tests.llm import test_jaccard_join, test_line_dedup, test_maxscore, test_mixing
from tests.llm.helpers import groups_of, split_words

SAMPLE_FIXTURES = ("sample_dir",)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@runs(jobs.top_k_search, on=SAMPLE_FIXTURES)
def test_top_k_search(result, data_dir):
    vectors = read_column_by_id(data_dir, "embeddings", "embedding").items()
    corpus = [
        (vec_id, dict(enumerate(np.floor(256 * np.array(vector)).astype(int).tolist())))
        for vec_id, vector in vectors
    ]
    expected = test_maxscore.brute_force_top_k(
        [row for row in corpus if row[0] % 50 == 0], corpus, 5
    )
    assert sorted(map(tuple, arrow_to_rows(result))) == expected


@runs(jobs.jaccard_join, on=SAMPLE_FIXTURES)
def test_near_duplicate_groups(result, data_dir):
    actual = {
        row.doc_id: (row.n_shingles, row.n_links, row.component_id)
        for row in arrow_to_rows(result)
    }
    assert actual == test_jaccard_join.brute_force_components(
        read_column_by_id(data_dir, "documents", "text")
    )


@runs(jobs.embedding_dedup, on=SAMPLE_FIXTURES)
def test_embedding_dedup(result, data_dir):
    vectors, labels = read_column_by_id(
        data_dir, "embeddings", "embedding"
    ), read_column_by_id(data_dir, "embeddings", "label")
    ids, embeddings, labels = (
        np.array(list(values))
        for values in (vectors, vectors.values(), labels.values())
    )
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    edges = ids[
        np.argwhere(
            np.triu(
                (embeddings @ embeddings.T >= 0.93) & (labels[:, None] == labels), 1
            )
        )
    ]
    actual = {
        row.vec_id: (row.n_links, row.component_id) for row in arrow_to_rows(result)
    }
    assert actual == groups_of(vectors, edges.tolist())


@runs(jobs.license_scan, on=SAMPLE_FIXTURES)
def test_license_scan(result, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    expected = {
        doc_id: bool(re.search("(?i)license|rights reserved", text))
        for doc_id, text in texts.items()
    }
    actual = {row.doc_id: bool(row.licenses) for row in arrow_to_rows(result)}
    assert actual.keys() == expected.keys() and all(
        expected[doc_id] for doc_id in actual if actual[doc_id]
    )
    assert sum(actual.values()) >= 0.95 * sum(expected.values()) > 0


@runs(jobs.toxicity_scores, jobs.quality_scores, on=SAMPLE_FIXTURES)
def test_classifiers_on_held_out_labels(job, result, data_dir):
    label_column, n_folds, held_out_fold = (
        ("toxic", 4, 2) if job is jobs.toxicity_scores else ("quality", 5, 0)
    )
    rows = arrow_to_rows(result)
    true_labels = read_column_by_id(data_dir, "labels", label_column)
    assert len(rows) == len(read_column_by_id(data_dir, "documents", "text"))
    assert all(
        row.held_out
        == (zlib.crc32(str(row.doc_id).encode()) % n_folds == held_out_fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= (0.95 if len(is_correct) > 30 else 0.7)


@runs(jobs.sequence_packing, on=SAMPLE_FIXTURES)
def test_sequence_packing(result, data_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    expected = []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = {
            start: token_ids[start : start + 2048]
            for start in range(0, len(token_ids), 2048)
        }
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            for start, piece in pieces.items()
        ]
    assert sorted(row[:5] for row in arrow_to_rows(result)) == sorted(expected)

    sequence_lengths = Counter()
    for row in arrow_to_rows(result.sort_by("offset")):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


@runs(jobs.source_mixing, on=SAMPLE_FIXTURES)
def test_source_mixing(result, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    sources = read_column_by_id(data_dir, "documents", "source")
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in arrow_to_rows(result):
        assert row.size == len(split_words(texts.pop(row.doc_id))) >= row.taken / 2
        source_sizes[sources[row.doc_id]] += row.size
        sampled_sizes[sources[row.doc_id]] += row.taken
    assert not texts and sampled_sizes == pytest.approx(
        test_mixing.compute_capped_targets(source_sizes), abs=0.51
    )


@runs(jobs.line_dedup, on=SAMPLE_FIXTURES)
def test_removes_repeated_lines(result, data_dir):
    expected = test_line_dedup.brute_force_line_dedup(
        read_column_by_id(data_dir, "documents", "text"), MIN_RUN_CHARS
    )
    assert {row.doc_id: row.text for row in arrow_to_rows(result)} == expected
