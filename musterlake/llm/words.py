"""Vectorized tokenization and 64-bit hashing of words and word shingles."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from musterlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    distinct,
    concat_ranges,
    mix64,
)


def _build_byte_classes(punctuation: int) -> bytes:
    byte_classes = dict.fromkeys(string.whitespace.encode(), 0) | dict.fromkeys(
        string.punctuation.encode(), punctuation
    )
    return bytes(byte_classes.get(byte, 1) for byte in range(256))


# Byte class tables for tokenizing UTF-8 text. A word is a run of bytes of the same class; class 0 is a delimiter.
SPLIT_ON_WHITESPACE = _build_byte_classes(punctuation=1)
DROP_PUNCTUATION = _build_byte_classes(punctuation=0)
ISOLATE_PUNCTUATION = _build_byte_classes(punctuation=2)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(
    texts: pa.Array, byte_classes: bytes = SPLIT_ON_WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of all texts in order, and each text's offsets into that array.

    ASCII letters are lowercased before hashing. A null text has no words.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    buffer = b" ".join([b"", *encoded, b" " * 8]).lower()
    class_ids = np.frombuffer(buffer.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    word_run_indices = np.flatnonzero(class_ids[boundaries])
    starts = boundaries[word_run_indices]
    lengths = boundaries[word_run_indices + 1] - starts

    # Read each word in 8-byte chunks through a strided view that exposes a uint64 at every byte offset.
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    chunks = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ]
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunk_hashes = mix64(
        (chunks & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
        + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
    )
    word_hashes = np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])
    return word_hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return one hash per sliding window of ``shingle_size`` words, in order."""
    num_shingles = max(0, len(word_hashes) - shingle_size + 1)
    combined = word_hashes[:num_shingles]
    for offset in range(1, shingle_size):
        combined = combined * GOLDEN_GAMMA + word_hashes[offset : offset + num_shingles]
    return mix64(combined)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes.

    A text with fewer than ``shingle_size`` words has a single shingle, or none if it has no words.
    """
    word_hashes, offsets = hash_words(texts)
    shingles = hash_shingles(word_hashes, shingle_size)
    for start, end in pairwise(offsets.tolist()):
        if end - start >= shingle_size:
            yield distinct(shingles[start : end - shingle_size + 1])
        else:
            yield hash_shingles(word_hashes[start:end], max(1, end - start))
