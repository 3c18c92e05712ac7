"""Test toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from musterlake.llm.labelled import sample_labelled_docs
from musterlake.llm.toxicity import (
    ENGLISH_LEXICON,
    Lexicon,
    LexiconMatcher,
    learn_lexicon,
    score_toxicity,
)
from musterlake.session import create_small_dataframe
from tests.helpers import collect_records
from tests.llm.helpers import (
    create_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
    create_documents_df_with_ids,
)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, label int")


@pytest.mark.parametrize(
    "text",
    "IDIOT!! 1d10t іdіоt ｉｄｉｏｔｓ ídïöt id\u200biot id!ot 1oser $cum p@thet1c scum$$$".split(),
)
def test_detects_obfuscated_terms(text):
    assert LexiconMatcher(ENGLISH_LEXICON).score(f"what a {text} today")[1:] == (1, 4)


@pytest.mark.parametrize(
    "text",
    ["oxymoron", "closer", "Scunthorpe", "the Trash-Can", "pond\nscum", "room 5417"],
)
def test_ignores_benign_words_and_exception_phrases(text):
    assert LexiconMatcher(ENGLISH_LEXICON).score(text)[:2] == (0, 0)


@settings(deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "c", "ab", "abc"]), max_size=12))
def test_automaton_matches_brute_force_search(words):
    def find_spans(phrase: str) -> list[range]:
        n_words = len(phrase.split())
        return [
            range(start, start + n_words)
            for start in range(len(words))
            if words[start : start + n_words] == phrase.split()
        ]

    exempt_positions = {position for span in find_spans("c a") for position in span}
    match_starts = {
        span[0]
        for term in ("a", "a b", "b c", "ab", "abc")
        for span in find_spans(term)
        if not exempt_positions >= set(span)
    }
    matcher = LexiconMatcher(Lexicon({"a": 1, "a b": 2, "b c": 1, "ab*": 1}, ["c a"]))
    assert matcher.score(" ".join(words))[1] == len(match_starts)


def test_accented_terms_require_matching_accents():
    matcher = LexiconMatcher(Lexicon({"grüx": 1}))
    assert [
        matcher.score(text)[1] for text in ("GRÜX", "gru\u0308x", "grux", "grúx")
    ] == [1, 1, 0, 0]


def test_scores_increase_with_term_weight_and_decrease_with_text_length():
    score = LexiconMatcher(ENGLISH_LEXICON).score
    assert (
        score("jerk " + "fine " * 50)[0]
        < score("moron " + "fine " * 50)[0]
        < score("moron fine")[0]
        <= 1
    )
    assert 0 < score("moron " + "fine " * 5000)[0] < 0.05


def test_learned_lexicon_detects_held_out_toxicity_and_is_robust_to_duplicates(spark):
    rng = random.Random(4)

    def generate_document(is_toxic: bool) -> str:
        words = generate_words(rng, 100) + [
            f"grux{word}" for word in generate_words(rng, 3 * is_toxic)
        ]
        return " ".join([*rng.sample(words, len(words)), "clown"])

    true_labels = [i % 8 == 0 for i in range(600)]
    texts = [
        *map(generate_document, true_labels),
        *[f"a harmless rarity here {generate_document(True)}"] * 60,
    ]
    docs_df = create_documents_df(spark, texts)
    train_labels = [
        *enumerate(map(int, true_labels[:400])),
        *[(doc_id, 1) for doc_id in range(600, 660)],
    ]
    lexicon = learn_lexicon(docs_df, labels(spark, train_labels))
    assert (
        "grux*" in lexicon.terms
        and "rarity" not in lexicon.terms
        and lexicon.terms["clown"] < 0.1
    )
    assert [
        LexiconMatcher(lexicon).score(text)[0] >= 0.3 for text in texts[400:600]
    ] == true_labels[400:]
    assert learn_lexicon(
        docs_df, labels(spark, train_labels), max_terms=1
    ).terms.keys() - ENGLISH_LEXICON.terms.keys() == {"grux*"}


def test_labelled_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = create_documents_df(spark, ["text"] * 500)
    assert (
        sample_labelled_docs(
            docs_df, labels(spark, [(doc_id, 0) for doc_id in range(500)]), 40
        ).count()
        == 40
    )
    sample_df = sample_labelled_docs(
        docs_df,
        labels(spark, [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (900, 1)]),
        40,
    )
    assert collect_records(sample_df) == [{"doc_id": 1, "text": "text", "label": 1}]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "moron"),
        (None, "moron"),
        (3, generate_text(random.Random(1), 300_000) + " moron"),
    ]
    docs_df = with_conflicting_columns(create_documents_df_with_ids(spark, rows))
    lexicon = learn_lexicon(docs_df, labels(spark, [(1, 1), (2, 0)]))
    actual = [
        row["found"]
        for row in collect_records(
            docs_df.select(score_toxicity("text", lexicon).alias("found"))
        )
    ]
    assert lexicon == ENGLISH_LEXICON and [row["n_matches"] for row in actual] == [
        0,
        0,
        1,
        1,
        1,
    ]
    assert [row["score"] >= 0.3 for row in actual] == [False, False, True, True, False]


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        learn_lexicon(docs_df, labels(spark, [])) == ENGLISH_LEXICON
        and collect_records(docs_df.select(score_toxicity("text"))) == []
    )
    assert LexiconMatcher(Lexicon({})).score("moron") == (0, 0, 1)
