from __future__ import annotations

import random
import re

from musterlake.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LICENSE_PASSAGES,
    LicenseTemplate,
    build_standard_templates,
)
from musterlake.llm.licenses import BAND_ROWS, compute_min_bands, scan_licenses
from tests.helpers import collect_records
from tests.llm.helpers import (
    collect_by_id,
    create_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
    create_documents_df_with_ids,
)


def shingles(text: str) -> set[tuple]:
    words = re.findall("[a-z0-9]+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def test_distinguishes_standard_templates_at_any_offset(spark):
    rng = random.Random(1)
    templates = build_standard_templates()
    texts = [
        f"{generate_text(rng, n)}\n{text.upper()}\n{generate_text(rng, 9)}"
        for n, (_, text) in enumerate(templates)
    ]
    actual = collect_by_id(scan_licenses(create_documents_df(spark, texts)))
    for index, template in enumerate(templates):
        (match,) = actual[index]["matches"]
        assert (match["license"], match["containment"], match["start_word"]) == (
            template.license,
            1.0,
            index,
        )


def test_edited_passages_match_brute_force_containment(spark):
    rng = random.Random(2)
    templates = [
        LicenseTemplate(f"L{length}", generate_text(rng, length))
        for length in (6, 13, 21, 37, 69, 130, 300)
    ]
    texts = []
    for _ in range(300):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randint(0, 1 + len(words) // 15)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(0, 1)
            )
        texts.append(
            f"{generate_text(rng, rng.randrange(400))} {' '.join(words)} {generate_text(rng, rng.randrange(50))}"
        )

    actual = collect_by_id(scan_licenses(create_documents_df(spark, texts), templates))
    for doc_id, text in enumerate(texts):
        containments = {
            name: len(shingles(template_text) & shingles(text))
            / len(shingles(template_text))
            for name, template_text in templates
        }
        expected = {
            name: containment
            for name, containment in containments.items()
            if containment >= 0.8
        }
        assert {
            match["license"]: match["containment"]
            for match in actual[doc_id]["matches"]
        } == expected
    assert 100 < sum(bool(row["licenses"]) for row in actual.values()) < 290


def test_band_count_is_minimal_for_false_negative_rate():
    for similarity in (0.2, 0.5, 0.9):
        n_bands = compute_min_bands(similarity, 1e-6)
        band_miss_prob = 1 - similarity**BAND_ROWS
        assert band_miss_prob**n_bands <= 1e-6 < band_miss_prob ** (n_bands - 1)


def test_handles_edge_case_rows(spark):
    long_text = f"All rights reserved. {generate_text(random.Random(3), 200_000)} {LICENSE_PASSAGES['MIT']}"
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, "reserved"),
        (5, long_text),
        *[(None, "under the ISC license")] * 2,
    ]
    actual = collect_records(
        scan_licenses(
            with_conflicting_columns(
                create_documents_df_with_ids(spark, rows).coalesce(1)
            )
        )
    )
    assert [row["licenses"] for row in actual] == [
        [],
        [],
        [],
        [],
        [ALL_RIGHTS_RESERVED, "MIT"],
        ["ISC"],
        ["ISC"],
    ]
    assert collect_records(scan_licenses(create_documents_df(spark, []))) == []
