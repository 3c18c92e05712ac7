from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest

from musterlake.llm.line_dedup import MIN_COPIES, remove_repeated_lines
from musterlake.llm.suffix_array import build_suffix_array
from musterlake.session import create_small_dataframe
from tests.helpers import collect_records
from tests.llm.helpers import (
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
    create_documents_df_with_ids,
)


def brute_force_line_dedup(
    texts: dict[int, str | None], min_chars: int, min_copies: int = MIN_COPIES
) -> dict[int, str | None]:
    """Deduplicate lines by removing each suffix's longest prefix match in a trie of all earlier suffixes.

    If the match is shorter than ``min_chars``, remove only its first line, provided it is frequent and not blank.
    """
    trie, deduplicated = {}, {}
    line_counts = Counter(
        line.strip(" \t\r")
        for text in texts.values()
        for line in (text or "").split("\n")
    )
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        stripped, removed = [line.strip(" \t\r") for line in lines], set()
        for start in range(len(stripped)):
            node, end = trie, start
            for line in stripped[start:]:
                end += line in node
                node = node.setdefault(line, {})
            if sum(len(line) + 1 for line in stripped[start:end]) >= min_chars:
                removed.update(range(start, end))
            elif (
                end > start
                and stripped[start]
                and line_counts[stripped[start]] >= min_copies
            ):
                removed.add(start)
        deduplicated[doc_id] = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
    return deduplicated


def collect_text_by_id(df) -> dict[int, str | None]:
    return {doc_id: row["text"] for doc_id, row in collect_by_id(df).items()}


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    base = "".join(rng.choices("abc", k=40))
    strings = ["a" * 60, "ab" * 20, base, base, base[7:] + "c"]
    strings += ["".join(rng.choices("aab", k=9)) for _ in range(60)]
    rows = [
        (sequence_id, offset, symbol)
        for sequence_id, string in enumerate(strings)
        for offset, symbol in enumerate(string)
    ]
    actual = collect_records(
        build_suffix_array(
            create_small_dataframe(
                spark, rows, "sequence long, offset int, symbol string"
            )
        ).orderBy("rank")
    )

    sorted_suffixes = sorted(
        (strings[sequence_id][offset:], sequence_id, offset)
        for sequence_id, offset, _ in rows
    )
    lcp = [
        0,
        *(
            len(commonprefix([previous[0], current[0]]))
            for previous, current in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]
    expected = [
        (sequence_id, offset, rank, lcp[rank])
        for rank, (_, sequence_id, offset) in enumerate(sorted_suffixes)
    ]
    assert [tuple(row.values()) for row in actual] == expected


@pytest.mark.parametrize(
    "min_chars, min_copies", [(7, 10**9), (19, 10**9), (19, MIN_COPIES)]
)
def test_random_texts_match_brute_force(spark, min_chars, min_copies):
    rng = random.Random(min_chars)
    common_lines = [
        "",
        "a",
        "a",
        "a",
        " a\r",
        "bb",
        "cccc",
        "a line that is long by itself",
    ]

    def generate_line() -> str:
        return (
            rng.choice(common_lines) if rng.random() < 0.9 else f"once {rng.random()}"
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(0, 25)))
        for _ in range(120)
    ]
    texts = rng.sample(texts + texts[:1] * 60 + ["a\n" * 14], 181)
    deduplicated_df = remove_repeated_lines(
        create_documents_df(spark, texts), min_chars, min_copies
    )
    assert collect_text_by_id(deduplicated_df) == brute_force_line_dedup(
        dict(enumerate(texts)), min_chars, min_copies
    )


def test_removes_short_headers_and_footers_but_keeps_blank_lines_and_rare_duplicates(
    spark,
):
    # These pages are synthetic test data.
    first_page = "title\nintro\nHome\nstory\nYes.\nend\nContact\nLegal"
    pages = [f" Home\r\ntop {n}\n\nbottom {n}\nContact\nLegal" for n in range(4)]
    book = "\n".join(f"Draft\npage {n}" for n in range(5))
    answers = [f"question {n}\nYes." for n in range(3)]
    actual = collect_text_by_id(
        remove_repeated_lines(
            create_documents_df(spark, [first_page, *pages, book, *answers])
        )
    )

    bodies = [f"top {n}\n\nbottom {n}" for n in range(4)]
    assert actual == dict(
        enumerate(
            [
                first_page,
                *bodies,
                "Draft\npage 0\npage 1\npage 2\npage 3\npage 4",
                *answers,
            ]
        )
    )


def test_handles_edge_case_rows(spark):
    passage = "x" * 60
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    texts = {
        1: None,
        2: "",
        3: "",
        4: f"{passage}\nok",
        5: f"{passage}\nok",
        6: f"ok\n{long_text}\n{passage}\nok\nend",
    }
    docs_df = with_conflicting_columns(
        create_documents_df_with_ids(
            spark, [*texts.items(), (4, texts[4]), (None, passage)]
        )
    )
    deduplicated_df = remove_repeated_lines(docs_df)
    assert deduplicated_df.columns == [
        *docs_df.columns,
        "removed_lines",
        "removed_runs",
    ]
    actual = collect_by_id(deduplicated_df)
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == texts | {
        5: "",
        6: f"ok\n{long_text}\nend",
    }
    assert (actual[6]["removed_lines"], actual[6]["removed_runs"]) == (
        2,
        [{"start": 50_001, "end": 50_003}],
    )
    assert (actual[1]["removed_lines"], actual[1]["removed_runs"]) == (0, [])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_text_by_id(remove_repeated_lines(create_documents_df(spark, []))) == {}
    )
