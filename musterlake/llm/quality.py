"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Each executor runs per-coordinate updates on a shard of the training sample, and shard states are averaged every few
passes. The model has one weight per hash bucket regardless of corpus size, and scoring is a sparse dot product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.llm.arrays import GOLDEN_GAMMA, find_run_starts, iter_text_chunks
from musterlake.llm.labelled import SAMPLE_SIZE, sample_labelled_docs
from musterlake.llm.words import ISOLATE_PUNCTUATION, hash_shingles, hash_words
from musterlake.session import short_lived_intermediates

HASH_BITS = 18
NGRAM_WIDTHS = (1, 2)
SHARD_BYTES = 12 << 20

# Feature layout: hashed n-grams, then the intercept, then the word count one-hot encoded in power-of-two buckets.
_INTERCEPT_INDEX = 1 << HASH_BITS
NUM_FEATURES = _INTERCEPT_INDEX + 1 + 64

# Replaces consecutive repeats of a word, so keyword stuffing produces the same features regardless of the word.
_REPEAT_MARKER = GOLDEN_GAMMA


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate (``alpha``, ``beta``), L1/L2 penalties and shard ``passes`` per merge."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01
    merges: int = 2
    passes: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        old_n = n[indices]
        weights = self.weights(z[indices], old_n)
        gradient = (_logistic(weights @ values) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability that a text has label 1.

        The score depends only on the text, so it needs no shuffle and is unaffected by null ids, duplicate rows or
        other columns. Null text is scored as empty text, using only the intercept and length features. Long texts are
        not truncated.
        """
        weights = self.weights

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _logistic(weights[indices] @ values)
                    for indices, values in vectorize(texts)
                ],
                pa.float64(),
            )

        return score(text)


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    *,
    sample_size: int = SAMPLE_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> QualityModel:
    """Train on at most ``sample_size`` documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels_df``.

    Training is deterministic regardless of input partitioning. If there are no labels, every text scores 0.5.
    """
    state = np.zeros((2, NUM_FEATURES))
    with short_lived_intermediates(docs_df.sparkSession):
        sample_df = sample_labelled_docs(docs_df, labels_df, sample_size).withColumn(
            "lot", F.xxhash64("doc_id", "text")
        )
        num_shards = math.ceil(
            (sample_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / shard_bytes
        )
        sharded_df = sample_df.withColumn(
            "shard", F.pmod(F.hash("doc_id"), F.lit(num_shards))
        ).repartition(4 * num_shards, "shard")
        for _ in range(config.merges):
            state = state + _sum_shard_updates(sharded_df, config, state) / num_shards
    return QualityModel(config.weights(*state).astype(np.float32))


def vectorize(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature indices and their values. N-grams are weighted by sqrt(relative frequency)."""
    for chunk in iter_text_chunks(pa.table({"text": texts}).to_batches()):
        word_hashes, text_offsets = hash_words(chunk["text"], ISOLATE_PUNCTUATION)
        is_repeat = np.zeros(len(word_hashes) + 1, bool)
        is_repeat[1:-1] = word_hashes[1:] == word_hashes[:-1]
        is_repeat[text_offsets] = False
        word_hashes[is_repeat[:-1]] = _REPEAT_MARKER
        buckets = [
            (hash_shingles(word_hashes, width) >> (64 - HASH_BITS)).astype(np.int32)
            for width in NGRAM_WIDTHS
        ]

        for start, end in pairwise(text_offsets.tolist()):
            text_buckets = [
                ngrams[start : max(start, end - width + 1)]
                for ngrams, width in zip(buckets, NGRAM_WIDTHS)
            ]
            sorted_buckets = np.sort(np.concatenate(text_buckets))
            run_starts = find_run_starts(sorted_buckets)
            frequencies = (
                np.append(run_starts[1:], len(sorted_buckets)) - run_starts
            ) / max(len(sorted_buckets), 1)
            bias_indices = [
                _INTERCEPT_INDEX,
                _INTERCEPT_INDEX + 1 + (end - start).bit_length(),
            ]
            yield np.concatenate(
                [sorted_buckets[run_starts], bias_indices]
            ), np.concatenate([np.sqrt(frequencies), [1.0, 1.0]])


def _logistic(margin: float) -> float:
    return (1 + math.tanh(margin / 2)) / 2


def _sum_shard_updates(
    sharded_df: DataFrame, config: FtrlConfig, state: np.ndarray
) -> np.ndarray:
    """Train each shard starting from ``state`` and return the sum of the state deltas."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        examples = list(zip(vectorize(shard["text"]), shard["label"].to_pylist()))
        z, n = state.copy()
        for _ in range(config.passes):
            for (indices, values), label in examples:
                config.update(z, n, indices, values, label)
        updated_indices = np.flatnonzero(n != state[1])
        return pa.table(
            {
                "feature": updated_indices,
                "z": (z - state[0])[updated_indices],
                "n": (n - state[1])[updated_indices],
            }
        )

    # Sum as decimals so the result does not depend on shard order.
    sum_exprs = [
        F.sum(F.col(name).cast("decimal(28, 12)")).cast("double").alias(name)
        for name in "zn"
    ]
    deltas_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "feature long, z double, n double"
    )
    totals = deltas_df.groupBy("feature").agg(*sum_exprs).toArrow()
    state_delta = np.zeros_like(state)
    state_delta[:, np.asarray(totals["feature"])] = (
        totals["z"].to_numpy(),
        totals["n"].to_numpy(),
    )
    return state_delta
