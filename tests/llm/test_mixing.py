from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from musterlake.llm.mixing import (
    assign_round_robin_weights,
    plan_source_mix,
    apply_mix_plan,
    permute_index,
)
from musterlake.session import create_small_dataframe
from tests.helpers import collect_records
from tests.llm.helpers import collect_by_id, with_conflicting_columns, split_words


def table(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )


def compute_capped_targets(source_sizes: dict, volume: float = 1.5) -> dict:
    """Compute targets for weights 5, 2, 1, capping each at twice its source's size and redistributing the excess."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = volume * sum(source_sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source
                for source in allocations
                if allocations[source] > 2 * source_sizes[source]
            ]
        ):
            return capped | allocations
        for source in over_cap:
            capped[source] = 2 * source_sizes[source]
            del weights[source]


def test_mix_meets_source_targets_and_samples_each_word_at_most_twice(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "é", "𝄞", "\uffff", "", None], [9, 1, 3, 1, 3, 1, 2, 1], k=900
    )
    rows = [
        (
            doc_id,
            "\n".join(
                f"{doc_id}:{position} " for position in range(rng.randint(0, 60))
            ),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]

    def build_plan(df):
        return plan_source_mix(
            df,
            assign_round_robin_weights(df, (5, 2, 1)),
            volume=1.5,
            block_words=16,
            shard_blocks=200,
        )

    docs_df = table(spark, rows)
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    plan = build_plan(docs_df)
    targets = compute_capped_targets(source_sizes)
    actual = collect_by_id(plan.per_document())
    assert [actual[doc_id]["target"] for doc_id in range(900)] == pytest.approx(
        [targets[source] for source in sources]
    )
    assert actual == collect_by_id(build_plan(docs_df.repartition(5)).per_document())

    mixed_rows = collect_records(apply_mix_plan(docs_df, plan))
    assert all(row["text"] in rows[row["doc_id"]][1] for row in mixed_rows)
    sampled_words = [
        (row["doc_id"], row["source"], word)
        for row in mixed_rows
        for word in split_words(row["text"])
    ]
    assert max(Counter(sampled_words).values()) == 2
    assert Counter(source for _, source, _ in sampled_words) == {
        source: int(target + 0.5) for source, target in targets.items()
    }
    assert Counter(doc_id for doc_id, _, _ in sampled_words) == +Counter(
        {doc_id: row["taken"] for doc_id, row in actual.items()}
    )

    slots = collect_records(
        plan.spans.groupBy("shard", "slot", "origin.source").agg(
            F.sum("length").alias("words")
        )
    )
    assert sorted(200 * row["shard"] + row["slot"] for row in slots) == list(
        range(len(slots))
    )
    assert sum(row["words"] != 16 for row in slots) <= 2 * len(source_sizes)
    hot_blocks_per_shard = Counter(
        row["shard"]
        for row in slots
        if row["source"] == "hot" and row["shard"] < len(slots) // 200
    )
    expected = 200 * targets["hot"] / sum(targets.values())
    assert len(set(hot_blocks_per_shard.values())) > 3 and all(
        abs(count - expected) < 30 for count in hot_blocks_per_shard.values()
    )


def test_keyed_permutations_cover_every_index(spark):
    indices_df = create_small_dataframe(
        spark,
        [(n, index) for n in (1, 2, 7, 500) for index in range(n)],
        "n long, index long",
    )
    actual = collect_records(
        indices_df.select(
            "*",
            *[
                permute_index(F.col("index"), F.col("n"), F.lit(key)).alias(key)
                for key in "ab"
            ],
        )
    )
    assert sorted((row["n"], row["a"]) for row in actual) == sorted(
        (row["n"], row["index"]) for row in actual
    )
    assert sum(row["a"] in (row["b"], row["index"]) for row in actual) < 20


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, None, "a"),
        (2, " ", "blank"),
        *[(3, " x y ", "a")] * 2,
        (4, long_text, None),
        (5, "z", "unwanted"),
    ]
    docs_df = with_conflicting_columns(table(spark, [*rows, (None, "z", "a")]))
    weights_df = create_small_dataframe(
        spark, [("a", 1.0), ("blank", 1.0), (None, 1.0)], "source string, weight double"
    )
    plan = plan_source_mix(docs_df, weights_df, volume=9)
    assert {
        doc_id: row["taken"]
        for doc_id, row in collect_by_id(plan.per_document()).items()
    } == {1: 0, 2: 0, 3: 4, 4: 200_000, 5: 0}
    mixed_df = apply_mix_plan(docs_df, plan)
    assert (
        mixed_df.columns == docs_df.columns
        and sorted(row["text"] for row in collect_records(mixed_df))
        == [" x y "] * 2 + [long_text] * 2
    )


def test_upsampling_long_text_yields_one_full_copy_and_many_disjoint_spans(spark):
    long_text = " ".join(map(str, range(200_000)))
    docs_df = table(spark, [(1, long_text, "a")])
    plan = plan_source_mix(
        docs_df, assign_round_robin_weights(docs_df, (1,)), volume=1.5, block_words=16
    )
    *spans, full_text = sorted(
        (row["text"] for row in collect_records(apply_mix_plan(docs_df, plan))), key=len
    )
    span_indices = [list(map(int, span.split())) for span in spans]
    assert full_text == long_text and len(spans) > 2000
    assert all(
        indices == list(range(indices[0], indices[-1] + 1)) for indices in span_indices
    )
    assert (
        sum(map(len, span_indices))
        == len({index for indices in span_indices for index in indices})
        == 100_000
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = table(spark, [])
    plan = plan_source_mix(docs_df, assign_round_robin_weights(docs_df, (1,)))
    assert (
        collect_records(plan.per_document())
        == collect_records(apply_mix_plan(docs_df, plan))
        == []
    )
