"""Vectorized word tokenization and hashing for batches of texts within a task."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, which bounds the row count in a slice of very short texts.
_ROW_BYTES = 256


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for each byte that matches the pattern, else 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Both masks include all non-ASCII bytes, so multi-byte characters are never split.
ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xff]")
NOT_WHITESPACE = build_byte_mask(rb"\S")


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        if batch.num_rows:
            row_sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            slice_offsets = find_run_offsets(
                lengths_to_offsets(row_sizes)[:-1] // target_bytes
            )
            for start, stop in zip(slice_offsets[:-1], slice_offsets[1:], strict=True):
                yield batch.slice(start, stop - start)


def split_words(texts: pa.Array, byte_mask: bytes = ALPHANUMERIC) -> EncodedWords:
    """Tokenize each text into maximal runs of bytes that match ``byte_mask``."""
    data, offsets = get_utf8_buffer(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(byte_mask), bool)
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_data = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_data)
    )
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_data)
    ).dictionary_encode()
    bounds = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return EncodedWords(words.dictionary, words.indices.to_numpy(), bounds)


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = get_utf8_buffer(strings)
    positions = get_positions_in_runs(np.diff(offsets)).astype(np.uint64)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(splitmix64(positions << np.uint64(8) | data), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a pseudorandom bijection on 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def expand_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, e.g. lengths ``[2, 3]`` give ``[0, 0, 1, 1, 1]``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position in its run, e.g. lengths ``[2, 3]`` give ``[0, 1, 0, 1, 2]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
