"""Compute weighted shingles, ProbMinHash signatures and probability Jaccard similarity.

Based on Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability)
Jaccard Similarity" (2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epilake.llm.words import (
    lengths_to_offsets,
    hash_strings,
    expand_run_ids,
    splitmix64,
    split_words,
)

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingle hashes in ascending order, with weights that sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def of(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.bounds[text_id], self.bounds[text_id + 1])
        return self.hashes[text_slice], self.weights[text_slice]

    def owners(self) -> np.ndarray:
        return expand_run_ids(np.diff(self.bounds))


def build_weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Build shingles of ``shingle_size`` lower-cased words, weighted by frequency within the text.

    A shorter text yields one shingle of all its words. A text with no words is hashed as a whole.
    """
    words = split_words(pc.utf8_lower(texts))
    word_counts = words.counts
    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    starts = words.bounds[:-1] + shingle_size * np.arange(len(word_counts))
    padded = np.zeros(
        len(words.codes) + shingle_size * (len(word_counts) + 1), np.uint64
    )
    positions = np.arange(len(words.codes)) + shingle_size * expand_run_ids(word_counts)
    padded[positions] = hash_strings(words.vocabulary)[words.codes]
    if not word_counts.all():
        padded[starts[word_counts == 0]] = hash_strings(texts.filter(word_counts == 0))
    rolling_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]

    shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
    histograms = [
        np.unique(rolling_hashes[start : start + count], return_counts=True)
        for start, count in zip(starts, shingle_counts, strict=True)
    ]
    distinct_counts = [len(hashes) for hashes, _ in histograms]
    hashes, occurrences = (
        np.concatenate(column) for column in zip(*histograms, strict=True)
    )
    return Shingles(
        hashes,
        occurrences / np.repeat(shingle_counts, distinct_counts),
        lengths_to_offsets(distinct_counts),
    )


def compute_signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Compute ProbMinHash signatures: the earliest-arriving shingle for each text and slot.

    Each shingle generates arrivals at random slots as a Poisson process with its weight as the
    rate. Sampling stops once its arrival time reaches the largest slot minimum of its text. Two
    texts match in a slot with a probability equal to their probability Jaccard similarity.
    """
    min_times = np.full(len(shingles) * num_slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    hashes, weights, text_ids = shingles.hashes, shingles.weights, shingles.owners()
    last_times, num_sampled = np.zeros(len(hashes)), 0
    while len(hashes):
        # Short texts need many arrivals per shingle, so the batch size grows across iterations.
        steps = np.arange(
            num_sampled, num_sampled + max(1, num_sampled // 2), dtype=np.uint64
        )
        num_sampled += len(steps)
        wait_times, slot_ids = sample_arrivals(hashes, steps, num_slots)
        times = last_times + np.cumsum(wait_times, axis=0) / weights
        flat_indices = slot_ids + text_ids * num_slots
        np.minimum.at(min_times, flat_indices.ravel(), times.ravel())
        step_idx, shingle_idx = np.nonzero(times == min_times[flat_indices])
        signatures[flat_indices[step_idx, shingle_idx]] = hashes[shingle_idx]
        is_active = times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[text_ids]
        hashes, weights, text_ids, last_times = (
            x[is_active] for x in (hashes, weights, text_ids, times[-1])
        )
    return signatures.reshape(-1, num_slots)


def sample_arrivals(
    hashes: np.ndarray, steps: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample an exponential waiting time and a slot, seeded only by the step and shingle hash."""
    random_bits = splitmix64(hashes + splitmix64(steps)[:, None])
    wait_times = -np.log(
        ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40)
    )
    return (
        wait_times,
        (random_bits & np.uint64(0xFFFFFF)).view(np.int64) * num_slots >> 24,
    )


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per text and band, salted to avoid collisions across bands."""
    slot_salts = splitmix64(np.arange(signatures.shape[1], dtype=np.uint64))
    salted_hashes = splitmix64(signatures ^ slot_salts)
    return (
        salted_hashes.reshape(len(salted_hashes), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def probability_jaccard(shingles: Shingles, left: int, right: int) -> float:
    """Return the sum over shared shingles i of 1 / (sum over all j of max(xj / xi, yj / yi))."""
    (left_hashes, x), (right_hashes, y) = shingles.of(left), shingles.of(right)
    positions = np.minimum(
        np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[positions] == left_hashes
    x, y = x[is_shared], y[positions[is_shared]]
    # After sorting by x / y, the maximum is the y term up to i and the x term after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Return an upper bound on the probability Jaccard similarity of every pair of texts.

    If shared shingles make up fractions a and b of their weights, the bound is 1 / (1/a + 1/b - 1).
    This equals the similarity when no shingle repeats within a text.
    """
    order = np.argsort(shingles.hashes)
    hashes = shingles.hashes[order]
    is_duplicate = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    text_ids = shingles.owners()[order[is_shared]]
    weights = shingles.weights[order[is_shared]]
    shared_weights = np.zeros((len(shingles), len(shingles)), np.float32)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        block = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        weight_matrix = np.zeros(
            (len(shingles), columns[block][-1] - start + 1), np.float32
        )
        weight_matrix[text_ids[block], columns[block] - start] = weights[block]
        shared_weights += weight_matrix @ np.sign(weight_matrix).T
    # Add a tolerance for float32 rounding error.
    inverse = 1 / (shared_weights + 1e-3)
    return 1 / (inverse + inverse.T - 1)
