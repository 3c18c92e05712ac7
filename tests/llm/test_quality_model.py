from __future__ import annotations

import math
import random

import numpy as np

from musterlake.llm.quality import FtrlConfig, train_quality_model
from musterlake.session import create_small_dataframe
from tests.helpers import collect_records
from tests.llm.helpers import (
    collect_by_id,
    create_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
    create_documents_df_with_ids,
)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, label int")


def generate_low_quality_text(rng: random.Random) -> str:
    """Generate a navigation menu, all-caps text, or keyword stuffing with words unique to this document."""
    words = generate_words(rng, rng.randint(20, 200))
    keyword_stuffing = "".join(
        f"word{rng.random():.6f}x ".replace(".", "") * 30 for _ in range(3)
    )
    return rng.choice([" | ".join(words), "!! ".join(words).upper(), keyword_stuffing])


def test_model_classifies_held_out_documents_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    true_labels = [int(rng.random() < 0.8) for _ in range(900)]
    docs_df = create_documents_df(
        spark,
        [
            (
                generate_text(rng, rng.randint(20, 200))
                if is_high_quality
                else generate_low_quality_text(rng)
            )
            for is_high_quality in true_labels
        ],
    )
    train_labels_df = labels(spark, enumerate(true_labels[:600]))
    model = train_quality_model(
        docs_df, train_labels_df, sample_size=500, shard_bytes=120_000
    )
    scores = collect_by_id(docs_df.select("doc_id", model.score("text").alias("score")))
    assert (
        sum(
            (scores[doc_id]["score"] >= 0.3) == true_labels[doc_id]
            for doc_id in range(600, 900)
        )
        >= 297
    )
    retrained_model = train_quality_model(
        docs_df.repartition(7), train_labels_df, sample_size=500, shard_bytes=120_000
    )
    assert np.array_equal(model.weights, retrained_model.weights)


def test_ftrl_updates_match_published_per_coordinate_rule():
    rng = np.random.default_rng(2)
    optimizer = FtrlConfig(alpha=0.3, beta=1.0, l1=0.4, l2=0.1)
    z, n = np.zeros((2, 6))
    expected_z, expected_n = [0.0] * 6, [0.0] * 6

    def compute_weight(feature: int) -> float:
        thresholded_z = math.copysign(
            max(abs(expected_z[feature]) - 0.4, 0), expected_z[feature]
        )
        return -thresholded_z / ((1.0 + math.sqrt(expected_n[feature])) / 0.3 + 0.1)

    for label in rng.integers(2, size=50):
        features, values = rng.choice(6, 3, replace=False), rng.random(3)
        optimizer.update(z, n, features, values, label)
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(feature) * value
                        for feature, value in zip(features, values)
                    )
                )
            )
            - label
        )
        for feature, value in zip(features, values):
            sigma = (
                math.sqrt(expected_n[feature] + (error * value) ** 2)
                - math.sqrt(expected_n[feature])
            ) / 0.3
            expected_z[feature] += error * value - sigma * compute_weight(feature)
            expected_n[feature] += (error * value) ** 2
    assert np.allclose(
        optimizer.weights(z, n), [compute_weight(feature) for feature in range(6)]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "a b"),
        (4, generate_text(random.Random(1), 300_000)),
    ]
    docs_df = with_conflicting_columns(create_documents_df_with_ids(spark, rows))
    model = train_quality_model(
        docs_df, labels(spark, [(1, 0), (2, None), (3, 1), (3, 1), (4, 1), (None, 0)])
    )
    null_score, empty_score, *short_scores, long_score = [
        row["found"]
        for row in collect_records(docs_df.select(model.score("text").alias("found")))
    ]
    assert (
        0 < null_score == empty_score < 0.5 < min(short_scores) == max(short_scores) < 1
        and long_score > 0.5
    )


def test_model_without_labels_returns_neutral_score(spark):
    model = train_quality_model(create_documents_df(spark, []), labels(spark, []))
    assert collect_records(
        create_documents_df(spark, ["a"]).select(model.score("text").alias("score"))
    ) == [{"score": 0.5}]
    assert (
        collect_records(create_documents_df(spark, []).select(model.score("text")))
        == []
    )
