"""Tests for chat windowing. All conversations are synthetic."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from musterlake.llm.chat import (
    MARKER_TOKENS,
    WindowBudget,
    build_chat_windows,
    new_turns,
    extract_target_texts,
)
from musterlake.session import create_small_dataframe
from tests.helpers import collect_records
from tests.llm.helpers import with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    "\\",
    "#",
    "###",
    "### assistant: ",
    "</turn>",
    "</turn>\n",
    "<\\/turn>",
    ": ",
    "\n",
    "𝄞",
    "word",
    " ",
    "<",
]


def table(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def collect_parsed_windows(windows_df) -> list[dict]:
    turns = new_turns(F.col("text"), F.col("repeated_turns")).alias("turns")
    targets = extract_target_texts(F.col("text"), F.col("loss_spans")).alias("targets")
    return collect_records(
        windows_df.select("*", turns, targets).orderBy("conv_id", "first_turn")
    )


def build_greedy_windows(
    turns: list[tuple[str, str]], budget: WindowBudget
) -> list[tuple[int, int, int]]:
    """Compute the expected (first turn, repeated turn count, token count) of each window sequentially."""
    token_counts = [len(text) + MARKER_TOKENS for _, text in turns]
    system_turns = [0] if turns[0][0] == "system" else []
    windows = []
    for turn_idx, num_tokens in enumerate(token_counts):
        if turn_idx % budget.section_turns and (
            windows[-1][2] + num_tokens <= budget.tokens
            or turn_idx <= len(system_turns)
        ):
            windows[-1] = (*windows[-1][:2], windows[-1][2] + num_tokens)
            continue
        system_counts = token_counts[: len(system_turns)] if turn_idx else []
        history_counts = token_counts[
            max(turn_idx - budget.history_turns, len(system_turns)) : turn_idx
        ]
        while history_counts and sum(history_counts) > min(
            budget.history_tokens, budget.tokens - sum(system_counts) - num_tokens
        ):
            history_counts.pop(0)
        windows.append(
            (
                turn_idx,
                len(system_counts + history_counts),
                sum(system_counts + history_counts) + num_tokens,
            )
        )
    return windows


def test_window_repeats_system_turn_and_history_with_loss_masked(spark):
    messages = [
        ("system", "Be kind"),
        ("user", "a b c"),
        ("assistant", "d"),
        ("user", "e"),
        ("assistant", "f"),
    ]
    df = table(
        spark, [(1, turn_idx, *message) for turn_idx, message in enumerate(messages)]
    )
    first, second, third = collect_parsed_windows(
        build_chat_windows(df, WindowBudget(tokens=15, history_turns=1))
    )
    assert (
        first["text"]
        == "### system: Be kind</turn>\n### user: a b c</turn>\n### assistant: d</turn>\n"
    )
    assert (
        second["text"]
        == "### system: Be kind</turn>\n### assistant: d</turn>\n### user: e</turn>\n"
    )
    assert [window["targets"] for window in (first, second, third)] == [
        ["d"],
        [],
        ["f"],
    ]


@pytest.mark.parametrize(
    "budget",
    [
        WindowBudget(70, 2, 40, 50),
        WindowBudget(25, 0, 0, 1),
        WindowBudget(90, 3, 90, 4),
    ],
)
def test_windows_match_greedy_reference_and_round_trip_including_long_conversations(
    spark, budget
):
    rng = random.Random(1)
    roles = ["system", "user", "assistant", "assistant", "tool: ###", "x:"]
    conversations = [
        [
            (
                rng.choice(roles),
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 7))),
            )
            for _ in range(num_turns)
        ]
        for num_turns in [900, *[1 + i % 12 for i in range(80)]]
    ]
    rows = [
        (conv_id, 3 * turn_idx, *message)
        for conv_id, messages in enumerate(conversations)
        for turn_idx, message in enumerate(messages)
    ]
    actual = collect_parsed_windows(
        build_chat_windows(
            table(spark, rng.sample(rows, len(rows))), budget, F.length("text")
        )
    )

    for turns, (_, group) in zip(
        conversations, groupby(actual, lambda window: window["conv_id"]), strict=True
    ):
        windows = list(group)
        layout = [
            (row["first_turn"], row["repeated_turns"], row["n_tokens"])
            for row in windows
        ]
        expected_targets = [text for role, text in turns if role == "assistant"]
        assert layout == build_greedy_windows(turns, budget)
        assert [
            tuple(turn.values()) for row in windows for turn in row["turns"]
        ] == turns
        assert [text for row in windows for text in row["targets"]] == expected_targets
        for row in windows:
            assert (
                row["text"].count("###")
                == row["text"].count("</turn>")
                == row["new_turns"] + row["repeated_turns"]
            )


def test_handles_nulls_duplicates_oversized_turns_and_empty_input(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, None, None),
        *[(1, 1, "assistant", "twice")] * 2,
    ]
    rows.append((None, 0, "assistant", long_text))
    null_id_window, valid_id_window = collect_parsed_windows(
        build_chat_windows(with_conflicting_columns(table(spark, rows)))
    )
    assert (
        null_id_window["over_budget"]
        and null_id_window["targets"] == [long_text]
        and not valid_id_window["over_budget"]
    )
    turns = [tuple(turn.values()) for turn in valid_id_window["turns"]]
    assert turns == [*[("assistant", "twice")] * 2, ("", ""), ("user", "last")]
    assert collect_parsed_windows(build_chat_windows(table(spark, []))) == []
