from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from musterlake.llm.tokens import DEFAULT_TOKENIZER
from musterlake.session import materialize, create_small_dataframe
from tests.helpers import collect_records
from tests.llm.helpers import generate_text, with_conflicting_columns, split_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def create_data_dir(spark, data_dir: Path, documents: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, doc_id and f"source {doc_id % 2}", text and len(text) or 0)
        for doc_id, text in documents
    ]
    pq.write_table(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).toArrow(),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        create_small_dataframe(
            spark, [], "doc_id long, quality int, toxic int"
        ).toArrow(),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    duplicate_text, shared_passage, unique_text, long_text = (
        generate_text(rng, num_words) for num_words in (300, 60, 200, 20_000)
    )
    # The toxic phrase in the first document is synthetic test data.
    texts = {
        1: f"{shared_passage}\nyou stupid 1d10t",
        2: duplicate_text,
        3: duplicate_text,
        4: f"so {duplicate_text}",
        5: f"{shared_passage}\n{long_text}",
    }
    texts |= {6: f"{unique_text}\n{shared_passage}", 7: None, 8: ""}
    data_dir = create_data_dir(
        spark, tmp_path, [*texts.items(), (2, duplicate_text), (None, "no id")]
    )

    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_outputs.append(collect_records(docs_df))
    non_toxic, passage_deduped, near_deduped, mixed, packed = stage_outputs

    assert Counter(row["doc_id"] for row in non_toxic) == Counter(
        [2, 2, 3, 4, 5, 6, 7, 8, None]
    )
    unchanged_texts = {doc_id: texts[doc_id] for doc_id in (2, 4, 5, 7, 8)}
    assert {
        row["doc_id"]: row["text"] for row in passage_deduped
    } == unchanged_texts | {6: unique_text}
    assert sorted(row["doc_id"] for row in near_deduped) == [2, 5, 6, 7, 8]
    assert sum(len(split_words(row["text"])) for row in mixed) == 1.5 * 20_560
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    token_counts = Counter(
        (row["doc_id"], token)
        for row in packed
        for token in np.frombuffer(row["ids"], "<u4").tolist()
    )
    expected = [
        (row["doc_id"], token)
        for row in mixed
        for token in [*tokenizer.encode(row["text"]).ids, 1]
    ]
    assert token_counts == Counter(expected)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert collect_records(run(spark, create_data_dir(spark, tmp_path, []))) == []
