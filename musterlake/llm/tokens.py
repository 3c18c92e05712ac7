"""Documents as token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from musterlake.llm.arrays import (
    lengths_to_offsets,
    distinct,
    concat_ranges,
    iter_text_chunks,
)
from musterlake.llm.frames import select_id_and_text, set_default_arrow_batch_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

MAX_CACHED_WORDS = 1_000_000
_CHUNK_BYTES = 3 << 20
_WORD_BATCH_SIZE = 500
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: each text's ids and ``end_id``, cut after every ``capacity`` ids.

    ``ids`` holds little-endian unsigned 32-bit numbers. The tokenizer file, by default one in the folder that
    ``TOKENIZER_DIR`` names, is read once and sent to the executors. A null or empty text is just ``end_id``. Every row
    is a document, also if it is repeated or has no id. Other columns are ignored; an empty table gives no rows.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = path.read_text(encoding="utf-8")
    parsed = json.loads(definition)
    token_sizes = _token_sizes(parsed) if _splits_at_words(parsed) else None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            if encoder is None:
                encoder = (
                    TextEncoder(definition)
                    if token_sizes is None
                    else CachedWordEncoder(definition, token_sizes)
                )
            pieces = []
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"].fill_null(""))
            ):
                ids = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    pieces.append(
                        (doc_id, start, len(piece), len(ids), piece.tobytes())
                    )
            yield pa.record_batch(list(map(list, zip(*pieces))), _PIECES_SCHEMA)

    set_default_arrow_batch_size(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


class TextEncoder:
    def __init__(self, definition: str) -> None:
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (np.array(self._ids_of(text), np.uint32) for text in texts.to_pylist())

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class CachedWordEncoder(TextEncoder):
    """The same ids several times faster: a word goes through the tokenizer once and is then remembered."""

    def __init__(self, definition: str, token_sizes: np.ndarray) -> None:
        super().__init__(definition)
        self._token_sizes = token_sizes
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        joined, text_bounds = _concat_texts(texts)
        cuts = _find_word_starts(joined, text_bounds)
        words = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(joined)
        )
        words = words.dictionary_encode()
        numbers = self._numbers_of(words.dictionary)
        starts = self._bounds[numbers]
        counts = self._bounds[numbers + 1] - self._bounds[numbers]
        in_order = np.asarray(words.indices)
        for first, end in pairwise(np.searchsorted(cuts, text_bounds).tolist()):
            own = in_order[first:end]
            yield self._ids[concat_ranges(starts[own], counts[own])]

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.large_string()),
            np.empty(0, np.uint32),
            lengths_to_offsets([]),
        )

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        asked_as = np.asarray(pc.index_in(self._words, words).fill_null(-1))
        numbers = np.full(len(words), -1)
        numbers[asked_as[asked_as >= 0]] = np.flatnonzero(asked_as >= 0)
        is_new = numbers < 0
        numbers[is_new] = len(self._words) + np.arange(is_new.sum())
        self._learn(words.filter(is_new))
        return numbers

    def _learn(self, words: pa.Array) -> None:
        """Words that stay apart when joined are encoded together, and parted again by the sizes of their tokens."""
        joined, bounds = _concat_texts(words)
        fusing = np.flatnonzero(
            ~np.isin(bounds, _find_word_starts(joined, bounds[[0, -1]]), kind="table")
        )
        breaks = np.concatenate(
            [
                fusing - 1,
                fusing,
                np.arange(0, len(words), _WORD_BATCH_SIZE),
                [len(words)],
            ]
        )
        runs = (
            joined[start:end].decode()
            for start, end in pairwise(bounds[distinct(breaks)].tolist())
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, runs)), np.uint32)
        ends = len(self._ids) + np.searchsorted(
            lengths_to_offsets(self._token_sizes[ids]), bounds[1:]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._bounds = np.append(self._ids, ids), np.append(
            self._bounds, ends
        )


def _splits_at_words(definition: dict) -> bool:
    """Whether this is a plain byte-level tokenizer, whose tokens never cross the cuts of ``_word_starts``."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    return bool(
        definition["normalizer"] is None
        and (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex")
        and not (
            splitter["add_prefix_space"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n,.")
            for token in added
        )
    )


def _token_sizes(definition: dict) -> np.ndarray:
    """The bytes of text behind each id of a byte-level tokenizer."""
    sizes = {
        number: len(token) for token, number in definition["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode())
        for token in definition["added_tokens"]
    }
    return np.array(
        [sizes.get(number, 0) for number in range(max(sizes) + 1)], np.int32
    )


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return b"".join(encoded), lengths_to_offsets(list(map(len, encoded)))


def _find_word_starts(joined: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Cuts at a space or line end beside a visible ASCII character, and between a small letter and a comma or stop."""
    data = np.frombuffer(joined, np.uint8)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_space = data == ord(" ")
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_stop = (data == ord(",")) | (data == ord("."))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = (
        is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
        | is_letter[:-1] & is_stop[1:]
    )
    is_cut[:-2] |= is_space[:-1] & is_visible[1:]
    is_cut[text_bounds] = True
    return np.flatnonzero(is_cut)
