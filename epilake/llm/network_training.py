"""Train a :class:`~epilake.llm.text_network.TextNetwork` on a sample of labelled texts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np
import pyarrow as pa

from epilake.llm.text_network import (
    EMBEDDINGS,
    Architecture,
    TextNetwork,
    Weights,
    Windows,
    split_into_windows,
    init_weights,
)
from epilake.llm.words import expand_run_ids

Batch = tuple[Windows, np.ndarray]

# Likelihood-ratio (G-test) statistic above which a word's association with a label is significant.
_SIGNIFICANCE_THRESHOLD = 16.0

# Fraction of training steps in which the seeded embeddings select the window. An untrained network
# ranks a long text's windows at random and would overfit to the wrong one.
_GUIDED = 0.25


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for ``steps`` batches of ``batch_texts`` texts, with linear learning rate decay to 0.

    Each step corrupts a ``dropout`` fraction of the words, forcing reliance on character n-grams.
    """

    steps: int = 200
    batch_texts: int = 48
    rate: float = 0.03
    embedding_rate: float = 0.05
    dropout: float = 0.1
    seed: int = 0


def fit_network(
    texts: pa.Array,
    labels: np.ndarray,
    architecture: Architecture = Architecture(),
    schedule: TrainingConfig = TrainingConfig(),
) -> TextNetwork:
    """Train on 0/1 labels with cross-entropy loss. With no training data, all scores are near 0."""
    rng = np.random.default_rng(schedule.seed)
    network = TextNetwork(architecture, init_weights(architecture, rng))
    network.weights["output_bias"][:] = np.log(
        (labels.sum() + 0.01) / ((1 - labels).sum() + 1)
    )
    if not len(labels):
        return network
    batch_indices = np.array_split(
        rng.permutation(len(labels)), -(-len(labels) // schedule.batch_texts)
    )

    def build_batch(indices: np.ndarray) -> Batch:
        return split_into_windows(texts.take(indices), architecture), labels[indices]

    _seed_embeddings(network.weights, map(build_batch, batch_indices))
    optimiser = _Adam(network.weights, schedule)
    for step, indices in enumerate(islice(cycle(batch_indices), schedule.steps)):
        windows, batch_labels = build_batch(indices)
        if step < _GUIDED * schedule.steps:
            windows = network.most_telling(windows)
        optimiser.update(
            network.loss_gradients(
                _apply_word_dropout(windows, schedule.dropout, rng), batch_labels
            )
        )
    return network


def _apply_word_dropout(
    windows: Windows, dropout_rate: float, rng: np.random.Generator
) -> Windows:
    """Simulate unseen spellings: sampled words get another word's vector and half their n-grams."""
    dropout_mask = rng.random(len(windows.word_rows)) < dropout_rate
    keep_mask = ~dropout_mask[windows.gram_owners] | (
        rng.random(len(windows.gram_rows)) < 0.5
    )
    return replace(
        windows,
        word_rows=np.where(
            dropout_mask, rng.permutation(windows.word_rows), windows.word_rows
        ),
        gram_rows=windows.gram_rows[keep_mask],
        gram_owners=windows.gram_owners[keep_mask],
    )


def _seed_embeddings(weights: Weights, batches: Iterable[Batch]) -> None:
    """Initialise the first embedding dimension from the log-count ratios of predictive words.

    Starting from zero, gradient descent would need many epochs to find these few words, and would
    overfit to rare words in the meantime.
    """
    num_embeddings = weights["words"].shape[1]
    counts = {name: np.zeros((2, num_embeddings)) for name in EMBEDDINGS}
    for windows, labels in batches:
        present = np.zeros((len(labels), len(windows.word_rows) + 1), bool)
        present[expand_run_ids(windows.counts), windows.codes] = True
        for label in (0, 1):
            doc_freqs = present[labels == label, :-1].sum(axis=0, dtype=float)
            np.add.at(counts["words"][label], windows.word_rows, doc_freqs)
            np.add.at(
                counts["grams"][label],
                windows.gram_rows,
                doc_freqs[windows.gram_owners],
            )
    weights["words"][0] = _significant_log_ratios(counts["words"]) / 4
    weights["grams"][0] = _significant_log_ratios(counts["grams"]) / 16


def _significant_log_ratios(counts: np.ndarray) -> np.ndarray:
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    expected = counts.sum(axis=0) * class_priors
    statistic = 2 * (counts * np.log((counts + 1e-9) / (expected + 1e-9))).sum(axis=0)
    log_negative, log_positive = np.log(counts / class_priors + 1)
    return np.where(statistic > _SIGNIFICANCE_THRESHOLD, log_positive - log_negative, 0)


class _Adam:
    """Adam with a single second moment per embedding table, so rare words get small updates."""

    def __init__(self, weights: Weights, schedule: TrainingConfig) -> None:
        self._weights = weights
        self._schedule = schedule
        self._step = 0
        self._means = dict.fromkeys(weights, 0.0)
        self._squares = dict.fromkeys(weights, 0.0)

    def update(self, gradients: Weights) -> None:
        decay_factor = 1 - self._step / self._schedule.steps
        self._step += 1
        for name, gradient in gradients.items():
            is_embedding = name in EMBEDDINGS
            squared_gradient = (
                np.vdot(gradient, gradient) if is_embedding else gradient * gradient
            )
            self._means[name] = 0.9 * self._means[name] + 0.1 * gradient
            self._squares[name] = 0.99 * self._squares[name] + 0.01 * squared_gradient
            learning_rate = (
                self._schedule.embedding_rate if is_embedding else self._schedule.rate
            )
            scale = np.sqrt(self._squares[name] / (1 - 0.99**self._step)) + 1e-8
            step_size = learning_rate * decay_factor / (1 - 0.9**self._step) / scale
            self._weights[name] -= step_size * self._means[name]
