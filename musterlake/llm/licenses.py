"""Detect license notices in documents using MinHash LSH over sliding windows.

Templates are grouped by length, and each group has its own window size, so a window containing a template is never
much larger than the template. This gives a lower bound on their Jaccard similarity, and the number of bands is derived
from that bound and the allowed false negative probability. Candidate templates, which share a band with a window, are
verified by shingle containment. Matching ignores case, punctuation and line breaks.

The index size is proportional to the templates, and it is shipped in the task closure. Documents are not shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from musterlake.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    find_all,
    mix64,
    iter_text_chunks,
)
from musterlake.llm.frames import select_id_and_text, set_default_arrow_batch_size
from musterlake.llm.license_texts import LicenseTemplate, build_standard_templates
from musterlake.llm.words import DROP_PUNCTUATION, hash_shingles, hash_words

SHINGLE_WORDS = 5
BAND_ROWS = 2

_PREFILTER_SHIFT = np.uint64(42)


class LicenseMatch(NamedTuple):
    """A template match with ``shingles`` matching shingles in the zero-based range ``[start_word, end_word)``."""

    license: str
    containment: float
    shingles: int
    start_word: int
    end_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    containment: float = 0.8,
    miss_chance: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id, licenses, matches`` for each row of ``docs``: sorted license names and their match positions.

    A passage that contains at least a ``containment`` fraction of a template's five-word shingles, and is at most 25%
    longer than the template, is missed with probability at most ``miss_chance``. Among overlapping matches, the one
    with the most shingles is kept; ties are broken by higher containment, then by license name.

    Null or empty texts have no licenses, and long texts are not truncated. Rows are scanned independently, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < containment <= 1 and 0 < miss_chance < 1):
        raise ValueError(
            "containment and the chance of a miss must lie between 0 and 1"
        )
    indexes = _build_indexes(
        build_standard_templates() if templates is None else templates,
        containment,
        miss_chance,
    )
    schema = StructType.fromDDL(
        "doc_id long, matches array<struct<license: string, containment: double, shingles: int, "
        "start_word: long, end_word: long>>"
    )
    matches_type = to_arrow_type(schema["matches"].dataType)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(indexes)
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                [chunk["doc_id"], pa.array(scanner.scan(chunk["text"]), matches_type)],
                schema.names,
            )

    set_default_arrow_batch_size(docs.sparkSession)
    licenses = F.array_sort(F.array_distinct("matches.license"))
    return (
        select_id_and_text(docs)
        .mapInArrow(scan_batches, schema)
        .select("doc_id", licenses.alias("licenses"), "matches")
    )


def compute_min_bands(similarity: float, miss_chance: float) -> int:
    """Return the fewest LSH bands that keep the false negative rate within ``miss_chance`` at this Jaccard similarity."""
    return (
        1
        if similarity == 1
        else math.ceil(math.log(miss_chance) / math.log1p(-(similarity**BAND_ROWS)))
    )


class BandIndex:
    """MinHash LSH index of templates with at most ``length`` shingles of ``width`` words each."""

    def __init__(
        self,
        width: int,
        length: int,
        templates: list[tuple[str, np.ndarray]],
        containment: float,
        miss_chance: float,
    ) -> None:
        self.width = width
        self.vocabulary = distinct(
            np.concatenate([shingles for _, shingles in templates])
        )
        self._templates = templates
        self._containment = containment
        self._stride = max(1, length // 2)
        self._window = length + length // 4 + self._stride - 1

        sizes = np.array([len(shingles) for _, shingles in templates])
        min_overlap = np.ceil(containment * sizes - 1e-9)
        num_bands = compute_min_bands(
            (min_overlap / (self._window + sizes - min_overlap)).min(), miss_chance
        )
        self._seeds = (
            np.arange(1, num_bands * BAND_ROWS + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        keys = np.concatenate([self._band_keys(shingles) for _, shingles in templates])
        self._keys = np.sort(keys)
        self._filed = np.argsort(keys) // num_bands

    def matches(
        self, shingles: np.ndarray, hit_positions: np.ndarray
    ) -> Iterator[LicenseMatch]:
        """Yield the matches in one text. Windows with no vocabulary hit cannot share a band and are skipped."""
        window_ids = distinct(
            (
                hit_positions[:, None] // self._stride
                - np.arange(self._window // self._stride + 1)
            ).ravel()
        )
        for start in (window_ids[window_ids >= 0] * self._stride).tolist():
            window = shingles[start : start + self._window]
            for template_idx in distinct(
                self._filed[find_all(self._keys, self._band_keys(window))[1]]
            ):
                name, template = self._templates[template_idx]
                offsets, shingle_indices = find_all(template, window)
                count = len(distinct(shingle_indices))
                if count / len(template) >= self._containment:
                    yield LicenseMatch(
                        name,
                        count / len(template),
                        count,
                        start + offsets[0],
                        start + offsets[-1] + self.width,
                    )

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        signature = mix64(shingles[:, None] + self._seeds).min(axis=0)
        return signature.reshape(-1, BAND_ROWS).sum(axis=1)


class LicenseScanner:
    """Matches texts against all indexes, hashing the texts once per shingle width."""

    def __init__(self, indexes: Sequence[BandIndex]) -> None:
        self._by_width = defaultdict(list)
        self._sieve = np.zeros(1 << (64 - int(_PREFILTER_SHIFT)), bool)
        for index in indexes:
            self._by_width[index.width].append(index)
            self._sieve[index.vocabulary >> _PREFILTER_SHIFT] = True

    def scan(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        words, offsets = hash_words(texts, DROP_PUNCTUATION)
        matches_by_text: list[list[LicenseMatch]] = [[] for _ in range(len(texts))]
        for width, indexes in self._by_width.items():
            shingles = hash_shingles(words, width)
            candidates = np.flatnonzero(
                self._sieve[(shingles >> _PREFILTER_SHIFT).view(np.int64)]
            )
            for index in indexes:
                hits = candidates[find_all(index.vocabulary, shingles[candidates])[0]]
                text_indices = np.searchsorted(offsets, hits, "right") - 1
                for text_idx in distinct(
                    text_indices[hits + width <= offsets[text_indices + 1]]
                ):
                    text_shingles = shingles[
                        offsets[text_idx] : offsets[text_idx + 1] - width + 1
                    ]
                    positions = hits[text_indices == text_idx] - offsets[text_idx]
                    matches_by_text[text_idx] += index.matches(
                        text_shingles, positions[positions < len(text_shingles)]
                    )
        return [
            _remove_overlaps(matches) if matches else [] for matches in matches_by_text
        ]


def _build_indexes(
    templates: Sequence[LicenseTemplate], containment: float, miss_chance: float
) -> list[BandIndex]:
    """Build one index per shingle width and power-of-two length bucket. A template under five words is one shingle."""
    groups = defaultdict(list)
    for name, text in templates:
        words, _ = hash_words(pa.array([text], pa.string()), DROP_PUNCTUATION)
        if not len(words):
            raise ValueError(f"a template of {name} has no words")
        width = min(SHINGLE_WORDS, len(words))
        shingles = hash_shingles(words, width)
        groups[width, 1 << (len(shingles) - 1).bit_length()].append(
            (name, distinct(shingles))
        )
    return [
        BandIndex(width, length, group, containment, miss_chance)
        for (width, length), group in groups.items()
    ]


def _remove_overlaps(matches: Iterable[LicenseMatch]) -> list[LicenseMatch]:
    ranked = sorted(
        set(matches),
        key=lambda match: (
            -match.shingles,
            -match.containment,
            match.license,
            match[3:],
        ),
    )
    is_covered = np.zeros(max(match.end_word for match in ranked), bool)
    selected = []
    for match in ranked:
        if not is_covered[match.start_word : match.end_word].any():
            is_covered[match.start_word : match.end_word] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.start_word)
