"""A text classifier in numpy: a bidirectional GRU with attention pooling.

A word enters as its own vector next to the sum of the vectors of its character n-grams, so that
unseen spellings still carry a signal. The network reads a text in overlapping windows. Attention
pools the states of each window into that window's score, and a text gets the highest of them, so a
passage counts however much text surrounds it. Training fits that maximum to the labels, which
pushes down even the most suspicious window of a long clean text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epilake.llm.gru import Tape, gradients, run, sigmoid
from epilake.llm.words import (
    bounds_of,
    hash_strings,
    places_in_runs,
    run_numbers,
    scramble,
    split_words,
    utf8_bytes,
)

Weights = dict[str, np.ndarray]

EMBEDDINGS = ("words", "grams")
_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}
_WINDOWS_PER_PASS = 512

# Keeps the attention weights finite without a pass to find their maximum.
_MOST_ATTENTION = 30.0


@dataclass(frozen=True)
class Architecture:
    """The sizes of a network. Words and n-grams are hashed into ``2 ** hash_bits`` vectors each."""

    window_words: int = 48
    overlap_words: int = 8
    gram_bytes: tuple[int, ...] = (3, 4, 5)
    hash_bits: int = 17
    vector_size: int = 4
    state_size: int = 8


@dataclass(frozen=True)
class Windows:
    """Texts as the network reads them.

    ``codes`` has a column per window and names distinct words; the code after the last one is
    padding. ``shares`` divides each word between the windows that hold it.
    """

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_owners: np.ndarray
    codes: np.ndarray
    shares: np.ndarray
    counts: np.ndarray


def cut_windows(texts: pa.Array, shape: Architecture) -> Windows:
    """Cover every word of every text. A text without words gets one window of padding."""
    words = split_words(pc.utf8_lower(texts))
    stride = shape.window_words - shape.overlap_words
    counts = np.maximum(-(-(words.counts - shape.overlap_words) // stride), 1)
    text = run_numbers(counts)
    starts = words.bounds[text] + places_in_runs(counts) * stride
    places = starts + np.arange(shape.window_words)[:, None]
    inside = places < words.bounds[text + 1]
    places[~inside] = len(words.codes)
    codes = np.append(words.codes, len(words.vocabulary))[places]
    shares = (inside / np.bincount(places.ravel())[places]).astype(np.float32)
    word_rows = _table_rows(hash_strings(words.vocabulary), shape)
    return Windows(word_rows, *_grams(words.vocabulary, shape), codes, shares, counts)


def _grams(vocabulary: pa.Array, shape: Architecture) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of all n-grams of the words, with spaces for their ends, and their words."""
    space, nothing = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
    data, bounds = utf8_bytes(
        pc.binary_join_element_wise(space, vocabulary, space, nothing)
    )
    word = run_numbers(np.diff(bounds))
    packed = data.astype(np.uint64)
    rows = []
    owners = []
    for size in range(2, max(shape.gram_bytes) + 1):
        packed = packed[:-1] << np.uint64(8) | data[size - 1 :]
        if size in shape.gram_bytes:
            whole = word[: len(packed)] == word[size - 1 :]
            rows.append(_table_rows(packed[whole], shape))
            owners.append(word[: len(packed)][whole])
    return np.concatenate(rows), np.concatenate(owners)


def _table_rows(values: np.ndarray, shape: Architecture) -> np.ndarray:
    return (scramble(values) >> np.uint64(64 - shape.hash_bits)).view(np.int64)


def initial_weights(shape: Architecture, random: np.random.Generator) -> Weights:
    """Embeddings start at zero, so a word that training never saw says nothing by itself."""
    inputs = 2 * shape.vector_size
    size = shape.state_size
    weights = {
        name: np.zeros((shape.vector_size, 1 << shape.hash_bits)) for name in EMBEDDINGS
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = random.normal(
            0, inputs**-0.5, (3 * size, inputs)
        )
        weights[f"{direction}_state"] = random.normal(
            0, 0.3 * size**-0.5, (3 * size, size)
        )
        weights[f"{direction}_bias"] = np.zeros((3 * size, 1))
    weights["attention"] = random.normal(0, 0.1, 2 * size)
    weights["output"] = random.normal(0, 0.1, 2 * size)
    weights["output_bias"] = np.zeros(1)
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass(frozen=True)
class TextNetwork:
    shape: Architecture
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Per text the highest score of its windows. Texts without words all get the same one."""
        windows = cut_windows(texts, self.shape)
        logits = self._window_logits(self._word_vectors(windows), windows)
        return sigmoid(logits[_highest(logits, windows.counts)].astype(np.float64))

    def loss_gradients(self, windows: Windows, labels: np.ndarray) -> Weights:
        """The gradient of the mean cross-entropy by every weight.

        A text's loss depends only on its highest-scoring window.
        """
        weights = self.weights
        vectors = self._word_vectors(windows)
        deciding = _highest(self._window_logits(vectors, windows), windows.counts)
        codes = windows.codes[:, deciding]
        inputs = _inputs(vectors, codes)
        tapes: dict[str, Tape] = {direction: [] for direction in _DIRECTIONS}
        states = self._states(inputs, tapes)
        attention = self._attention(states, windows.shares[:, deciding])
        summaries = np.einsum("tfw,tw->fw", states, attention)

        errors = ((sigmoid(self._logits(summaries)) - labels) / len(labels)).astype(
            states.dtype
        )
        pull = attention * errors
        by_score = pull * (weights["output"] @ states - weights["output"] @ summaries)
        found = {
            "output": summaries @ errors,
            "output_bias": errors.sum(keepdims=True),
            "attention": np.einsum("tfw,tw->f", states, by_score),
        }
        by_states = weights["output"][:, None] * pull[:, None]
        by_states += weights["attention"][:, None] * by_score[:, None]
        by_inputs = np.zeros_like(inputs)
        for (name, order), half in zip(
            _DIRECTIONS.items(), np.hsplit(by_states, 2), strict=True
        ):
            by_drive, found[f"{name}_state"] = gradients(
                half[order], weights[f"{name}_state"], tapes[name]
            )
            found[f"{name}_input"] = (by_drive @ inputs[order].transpose(0, 2, 1)).sum(
                axis=0
            )
            found[f"{name}_bias"] = by_drive.sum(axis=(0, 2))[:, None]
            by_inputs += (weights[f"{name}_input"].T @ by_drive)[order]
        return found | self._embedding_gradients(windows, codes, by_inputs)

    def most_telling(self, windows: Windows) -> Windows:
        """Of each text, only the window whose embeddings lean furthest along their first axis."""
        leaning = (
            self._word_vectors(windows)[:: self.shape.vector_size]
            .sum(axis=0)
            .clip(min=0)
        )
        kept = _highest(leaning[windows.codes].sum(axis=0), windows.counts)
        codes = windows.codes[:, kept]
        shares = windows.shares[:, kept]
        return replace(
            windows, codes=codes, shares=shares, counts=np.ones_like(windows.counts)
        )

    def _window_logits(self, vectors: np.ndarray, windows: Windows) -> np.ndarray:
        logits = []
        for first in range(0, windows.codes.shape[1], _WINDOWS_PER_PASS):
            part = slice(first, first + _WINDOWS_PER_PASS)
            states = self._states(_inputs(vectors, windows.codes[:, part]))
            attention = self._attention(states, windows.shares[:, part])
            logits.append(self._logits(np.einsum("tfw,tw->fw", states, attention)))
        return np.concatenate(logits)

    def _word_vectors(self, windows: Windows) -> np.ndarray:
        """A column per distinct word, and one of zeros for padding."""
        own = self.weights["words"][:, windows.word_rows]
        grams = np.take(self.weights["grams"], windows.gram_rows, axis=1)
        spelled = _sum_by(windows.gram_owners, grams, len(windows.word_rows))
        return np.pad(np.vstack([own, spelled]), ((0, 0), (0, 1)))

    def _embedding_gradients(
        self, windows: Windows, codes: np.ndarray, by_inputs: np.ndarray
    ) -> Weights:
        by_place = by_inputs.transpose(1, 0, 2).reshape(by_inputs.shape[1], -1)
        by_word = _sum_by(codes.ravel(), by_place, len(windows.word_rows) + 1)
        own, spelled = np.vsplit(by_word[:, :-1], 2)
        rows = 1 << self.shape.hash_bits
        return {
            "words": _sum_by(windows.word_rows, own, rows),
            "grams": _sum_by(windows.gram_rows, spelled[:, windows.gram_owners], rows),
        }

    def _states(
        self, inputs: np.ndarray, tapes: dict[str, Tape] | None = None
    ) -> np.ndarray:
        halves = []
        for name, order in _DIRECTIONS.items():
            drive = self.weights[f"{name}_input"] @ inputs[order]
            drive += self.weights[f"{name}_bias"]
            halves.append(
                run(drive, self.weights[f"{name}_state"], tapes and tapes[name])[order]
            )
        return np.concatenate(halves, axis=1)

    def _attention(self, states: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Weights that add up to 1 over the words of each window. Padding gets none."""
        scores = np.clip(
            self.weights["attention"] @ states, -_MOST_ATTENTION, _MOST_ATTENTION
        )
        masses = (shares > 0) * np.exp(scores)
        return masses / np.maximum(masses.sum(axis=0), 1e-30)

    def _logits(self, summaries: np.ndarray) -> np.ndarray:
        return self.weights["output"] @ summaries + self.weights["output_bias"]


def _inputs(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.take(vectors, codes, axis=1).transpose(1, 0, 2))


def _highest(logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text the number of its window with the highest logit."""
    return np.lexsort((-logits, run_numbers(counts)))[bounds_of(counts)[:-1]]


def _sum_by(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(groups, row, size) for row in values], values.dtype)
