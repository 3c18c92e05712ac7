"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching.

Texts and terms are normalized the same way, so obfuscated spellings match. A single pass finds all terms and
allowlisted phrases, and matches inside an allowlisted phrase are ignored. The score increases with the matched weight
per word. A lexicon can be written by hand, extended from labelled documents, or both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.llm.folding import WordNormalizer
from musterlake.llm.labelled import SAMPLE_SIZE, sample_labelled_docs
from musterlake.session import materialize, short_lived_intermediates

# Common abusive English terms, grouped by severity. A trailing * matches any suffix.
TERMS_BY_WEIGHT = {
    2.0: [
        "kill yourself",
        "go die",
        "hope you die",
        "piece of shit",
        "motherfuck*",
        "cunt*",
        "subhuman",
    ],
    1.5: [
        "fuck*",
        "asshole*",
        "bitch*",
        "bastard*",
        "dickhead*",
        "scumbag*",
        "whore*",
        "slut*",
        "waste of space",
    ],
    1.0: [
        "idiot*",
        "moron*",
        "imbecile*",
        "cretin*",
        "stupid",
        "scum",
        "loser",
        "losers",
        "dumbass*",
        "jackass*",
    ],
    0.7: [
        "pathetic",
        "worthless",
        "disgusting",
        "trash",
        "clown",
        "dumb",
        "jerk",
        "shit",
        "shut up",
        "hate you",
    ],
}

# Benign phrases that contain a lexicon term.
ALLOWLIST_PHRASES = [
    "trash can",
    "trash cans",
    "trash bag*",
    "trash bin",
    "trash collection",
    "take out the trash",
    "circus clown",
    "clown fish",
    "pond scum",
    "soap scum",
    "dumb terminal*",
    "knee jerk",
    "jerk chicken",
    "clean and jerk",
    "winners and losers",
    "keep it simple stupid",
]

# One match of weight 1 per this many words gives a score of 1 - 1/e.
TYPICAL_MATCH_SPACING = 100

# Added to every word count, so that a single ambiguous match does not inflate the score of a short text.
LENGTH_PRIOR = 100

MAX_LEARNED_TERMS = 5000
STEM_LENGTHS = (4, 5, 6, 7)
MIN_TOXIC_DOCUMENTS = 2
MIN_WORDS_PER_STEM = 3
MIN_LIKELIHOOD_RATIO = 10


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, plus an allowlist of phrases in which matches are ignored."""

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()


ENGLISH_LEXICON = Lexicon(
    {term: weight for weight, terms in TERMS_BY_WEIGHT.items() for term in terms},
    ALLOWLIST_PHRASES,
)


def score_toxicity(text: Column | str, lexicon: Lexicon = ENGLISH_LEXICON) -> Column:
    """Return a struct column with the toxicity ``score`` (0 to 1), ``n_matches`` and ``n_words``.

    The result depends only on the text, so it needs no shuffle and is unaffected by null ids, duplicate rows or other
    columns. Null or empty texts score 0, and long texts are not truncated. When several terms start at the same word,
    only the one with the highest weight counts.
    """

    @F.arrow_udf("score double, n_matches long, n_words long")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        result_type = pa.struct(
            {"score": pa.float64(), "n_matches": pa.int64(), "n_words": pa.int64()}
        )
        for texts in batches:
            yield pa.array([matcher.score(text.as_py()) for text in texts], result_type)

    return score(text)


class LexiconMatcher:
    """Aho-Corasick matcher for a lexicon. Patterns are padded with spaces to match on word boundaries.

    Accents can be obfuscation in one language and correct spelling in another, so the search is accent-insensitive
    and accents are verified afterwards only for phrases that contain them.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        self._folder = WordNormalizer()
        self._automaton = ahocorasick.Automaton()
        for phrase, weight in [
            *lexicon.terms.items(),
            *dict.fromkeys(lexicon.exceptions).items(),
        ]:
            if normalized := " ".join(self._folder.words(phrase)):
                unaccented = self._folder.without_accents(normalized)
                pattern = (
                    f" {unaccented}" if phrase.endswith("*") else f" {unaccented} "
                )
                entry = (
                    len(pattern),
                    len(unaccented),
                    "" if normalized == unaccented else normalized,
                    weight,
                )
                self._automaton.add_word(
                    pattern, [*self._automaton.get(pattern, []), entry]
                )
        self._automaton.make_automaton()

    def score(self, text: str | None) -> tuple[float, int, int]:
        words = self._folder.words(text)
        weights = self._weights(f" {' '.join(words)} ") if len(self._automaton) else []
        density = max(sum(weights), 0.0) / (len(words) + LENGTH_PRIOR)
        return 1 - math.exp(-TYPICAL_MATCH_SPACING * density), len(weights), len(words)

    def _weights(self, normalized_text: str) -> list[float]:
        allowlist_mask = bytearray(len(normalized_text))
        matches = []
        for end_index, entries in self._automaton.iter(
            self._folder.without_accents(normalized_text)
        ):
            for pattern_length, phrase_length, accented_phrase, weight in entries:
                if not normalized_text.startswith(
                    accented_phrase, start := end_index - pattern_length + 2
                ):
                    continue
                if weight is None:
                    allowlist_mask[start : start + phrase_length] = (
                        b"\1" * phrase_length
                    )
                else:
                    matches.append((weight, start, start + phrase_length))
        return list(
            {
                start: weight
                for weight, start, end in sorted(matches)
                if not all(allowlist_mask[start:end])
            }.values()
        )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = ENGLISH_LEXICON,
    *,
    sample_size: int = SAMPLE_SIZE,
    max_terms: int = MAX_LEARNED_TERMS,
) -> Lexicon:
    """Extend ``base`` with toxic words and stems learned from at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns. A term is selected if it is much more likely in toxic text than in
    clean text, after correcting for multiple comparisons. Its weight is based on the fraction of its occurrences that
    are in toxic text, which is also used to down-weight ``base`` terms that are benign in this corpus. The lexicon is
    sent to every task, so only the ``max_terms`` most significant terms are added. ``base`` is left unchanged unless
    there are both toxic and clean examples.
    """
    with short_lived_intermediates(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, sample_size)
        return Lexicon(
            _learn_term_weights(sample, base.terms, max_terms), base.exceptions
        )


def _learn_term_weights(
    sample: DataFrame, base_weights: Mapping[str, float], max_terms: int
) -> Mapping[str, float]:
    toxic_words = materialize(
        _deduplicate_word_occurrences(sample.where("label = 1")), "toxic_words"
    )
    clean_words = _extract_normalized_words(sample.where("label = 0")).select(
        F.explode(F.array_distinct("words")).alias("word")
    )
    clean_counts = materialize(clean_words.groupBy("word").count(), "clean_words")
    toxic_total = toxic_words.count()
    clean_total = clean_counts.agg(F.sum("count")).first()[0]
    if not toxic_total or not clean_total:
        return base_weights

    distinct_counts = F.count_distinct("doc_id").alias("documents"), F.count_distinct(
        "word"
    ).alias("words")
    toxic_terms = (
        toxic_words.select("*", _explode_word_and_stems("word"))
        .groupBy("term")
        .agg(F.count("*").alias("bad"), *distinct_counts)
    )
    clean_terms = (
        clean_counts.select("count", _explode_word_and_stems("word"))
        .groupBy("term")
        .agg(F.sum("count").alias("good"))
    )
    term_counts = materialize(
        toxic_terms.join(clean_terms, "term", "full").fillna(0), "term_counts"
    )

    # Multiple-comparison correction: the log-likelihood ratio against the prior must reach the maximum expected by chance.
    n_toxic = F.col("bad")
    n_clean = F.col("good")
    prior = toxic_total / (toxic_total + clean_total)
    toxic_rate = n_toxic / (n_toxic + n_clean)
    llr = n_toxic * F.log(toxic_rate / prior) + F.when(
        n_clean > 0, n_clean * F.log((1 - toxic_rate) / (1 - prior))
    ).otherwise(0)
    is_discriminative = (
        n_toxic / toxic_total >= MIN_LIKELIHOOD_RATIO * n_clean / clean_total
    )
    has_min_words = F.col("words") >= F.when(
        F.col("term").endswith("*"), MIN_WORDS_PER_STEM
    ).otherwise(1)
    candidates = term_counts.where(
        (F.col("documents") >= MIN_TOXIC_DOCUMENTS) & has_min_words & is_discriminative
    )
    significant_terms = candidates.where(llr >= math.log(toxic_total)).orderBy(
        llr.desc(), "term"
    )
    learned_weights = dict(
        significant_terms.limit(max_terms)
        .select("term", (n_toxic / (n_toxic + n_clean + 1)) ** 2)
        .collect()
    )

    normalizer = WordNormalizer()
    normalized_terms = {
        term: " ".join(normalizer.words(term)) + "*" * term.endswith("*")
        for term in base_weights
    }
    base_term_counts = term_counts.where(F.col("term").isin(*normalized_terms.values()))
    discount_factors = dict(
        base_term_counts.select(
            "term", (n_toxic + 1) / (n_toxic + n_clean + 1)
        ).collect()
    )
    discounted = {
        term: weight * discount_factors.get(normalized_terms[term], 1)
        for term, weight in base_weights.items()
    }
    return learned_weights | {
        term: max(weight, learned_weights.get(term, weight))
        for term, weight in discounted.items()
    }


def _explode_word_and_stems(word_col: str) -> Column:
    stems = [
        F.when(
            F.length(word_col) >= size,
            F.concat(F.left(word_col, F.lit(size)), F.lit("*")),
        )
        for size in STEM_LENGTHS
    ]
    return F.explode(F.array_compact(F.array(F.col(word_col), *stems))).alias("term")


def _extract_normalized_words(docs: DataFrame) -> DataFrame:
    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalizer = WordNormalizer()
        for batch in batches:
            normalized = pa.array(
                [
                    " ".join(normalizer.words(text.as_py())) or None
                    for text in batch["text"]
                ],
                pa.string(),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "folded": normalized})

    return docs.mapInArrow(normalize_batches, "doc_id long, folded string").select(
        "doc_id", F.split("folded", " ").alias("words")
    )


def _deduplicate_word_occurrences(docs: DataFrame) -> DataFrame:
    """Return distinct ``doc_id, word`` rows, counting a word once per pair of neighbours to ignore duplicated text."""

    def with_context_hash(word: Column, index: Column) -> Column:
        context_hash = F.hash(F.get("words", index - 1), F.get("words", index + 1))
        return F.struct(word.alias("word"), context_hash.alias("neighbours"))

    occurrences = _extract_normalized_words(docs).select(
        "doc_id", F.inline(F.transform("words", with_context_hash))
    )
    return (
        occurrences.groupBy("word", "neighbours")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "word")
        .distinct()
    )
