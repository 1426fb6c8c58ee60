"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from epilake.llm.batches import map_texts
from epilake.llm.corpus import select_keyed_texts
from epilake.llm.words import (
    NOT_WHITESPACE,
    lengths_to_offsets,
    get_positions_in_runs,
    expand_run_ids,
    rebatch_by_size,
    split_words,
)

TOKEN_TYPE = np.dtype("<u4")

# Above this many ids, a worker evicts the newer half of its cached words, which are the rarer ones.
MAX_CACHED_IDS = 4_000_000

_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 500

# Delimits the words in a batched tokenizer call, marking where each word's ids end.
_SEPARATOR = "^"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    ``end_id`` is appended to every document, so a null or empty document yields only that id. Only
    documents longer than ``max_length`` are split, into full pieces and a remainder. ``token_ids``
    holds little-endian uint32 values. Every row is encoded, including duplicates.

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library. If the tokenizer splits on
    whitespace and discards it, ``by_word`` produces the same ids several times faster.
    """
    # A broadcast variable is loaded once per worker, so it can cache the encoder across tasks.
    sc = documents.sparkSession.sparkContext
    broadcast_state = sc.broadcast({"tokenizer": Tokenizer.from_file(tokenizer_file)})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so a thread pool would only add per-thread heaps and caches.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = (_WordEncoder if by_word else _Encoder)(
                state["tokenizer"]
            )
        for batch in rebatch_by_size(batches, _SLICE_BYTES):
            ids, offsets = state["encoder"].encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _build_piece_batch(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
            )

    texts = select_keyed_texts(documents).drop("row_key")
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_texts(texts, tokenize_batches, schema)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // max_length)
    doc_index = expand_run_ids(piece_counts)
    piece_index = get_positions_in_runs(piece_counts)
    lengths = np.minimum(sizes[doc_index] - piece_index * max_length, max_length)
    pieces = np.split(ids, lengths_to_offsets(lengths)[1:-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * max_length,
            "length": lengths,
            "token_ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
        }
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        ids, lengths = self._one_by_one(texts.to_pylist())
        return ids, lengths_to_offsets(lengths)

    def _one_by_one(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids_of(text) for text in texts]
        return np.concatenate(ids), np.array([len(part) for part in ids])

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_TYPE)


class _WordEncoder(_Encoder):
    """An encoder that tokenizes each distinct word once and concatenates the cached ids."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._separator = self._ids_of(_SEPARATOR)
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, TOKEN_TYPE)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, NOT_WHITESPACE)
        cache_indices = self._look_up(words.vocabulary)[words.codes]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        gather_indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        return self._ids[gather_indices], offsets[words.bounds]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, adding any missing words to the cache."""
        while len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        hits = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        if len(new_words):
            self._remember(new_words)
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = [
            self._together(batch.to_numpy(zero_copy_only=False)) for batch in batches
        ]
        ids, lengths = map(np.concatenate, zip(*encoded, strict=True))
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate(
            [self._bounds, np.cumsum(lengths) + len(self._ids)]
        )
        self._ids = np.concatenate([self._ids, ids])

    def _together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in one tokenizer call to amortise the per-call overhead.

        Fall back to one call per word if any word contains the separator's token id.
        """
        ids = self._ids_of(f" {_SEPARATOR} ".join([*words, ""]))
        is_separator = np.isin(ids, self._separator)
        if is_separator.sum() != len(words):
            return self._one_by_one(words)
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _forget(self) -> None:
        self._words = self._words[: len(self._words) // 2]
        self._bounds = self._bounds[: len(self._words) + 1]
        self._ids = self._ids[: self._bounds[-1]]
