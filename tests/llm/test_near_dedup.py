"""Tests for ProbMinHash, connected components, and near-duplicate clustering against brute force."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from epilake.llm import near_dedup, probminhash
from epilake.llm.components import connected_components
from epilake.llm.near_dedup import NearDedupConfig, find_near_duplicates
from epilake.llm.queries import near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_stored_rows,
    write_documents,
)
from tests.support import assert_rows, create_df


def count_shingles(text, size=5):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    starts = range(max(len(words) - size + 1, 1))
    return Counter(tuple(words[i : i + size]) or text or "" for i in starts)


def similarity(x, y):
    shared = x.keys() & y.keys()
    weights = Counter((x[key], y[key]) for key in shared)
    weights[1, 0] = x.total() - sum(x[key] for key in shared)
    weights[0, 1] = y.total() - sum(y[key] for key in shared)
    return sum(
        count
        / sum(n * max(a / x_weight, b / y_weight) for (a, b), n in weights.items())
        for (x_weight, y_weight), count in weights.items()
        if x_weight and y_weight
    )


def cluster_brute_force(rows):
    doc_shingles = [count_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(doc_shingles):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    labels = np.arange(len(rows))
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for postings in posting_lists for pair in combinations(postings, 2)
    }:
        if (
            labels[a] != labels[b]
            and similarity(doc_shingles[a], doc_shingles[b]) >= 0.8 - 1e-9
        ):
            labels[labels == labels[b]] = labels[a]
    for (doc_id, _), label in zip(rows, labels):
        member_ids = [rows[member][0] for member in np.flatnonzero(labels == label)]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, min_id, len(member_ids), doc_id == min_id


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


TEXTS = [
    generate_text(seed, 20 + 30 * seed, vocabulary=12 + seed) for seed in range(6)
] + ["one", ""]


def test_probability_jaccard_matches_reference_and_respects_upper_bound():
    shingles = probminhash.build_weighted_shingles(pa.array(TEXTS), 1)
    bounds = probminhash.similarity_upper_bounds(shingles)
    for a, b in combinations(range(len(TEXTS)), 2):
        expected = similarity(count_shingles(TEXTS[a], 1), count_shingles(TEXTS[b], 1))
        assert probminhash.probability_jaccard(shingles, a, b) == pytest.approx(
            expected
        )
        assert bounds[a, b] >= expected


def test_signature_collision_rate_approximates_similarity():
    shingles = probminhash.build_weighted_shingles(pa.array(TEXTS), 1)
    signatures = probminhash.compute_signatures(shingles, 8_000)
    for a, b in combinations(range(len(TEXTS)), 2):
        exact = probminhash.probability_jaccard(shingles, a, b)
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(exact, abs=0.02)


def test_early_stopping_preserves_signatures():
    shingles = probminhash.build_weighted_shingles(pa.array(TEXTS), 2)
    for text_index, signature in enumerate(
        probminhash.compute_signatures(shingles, 16)
    ):
        hashes, weights = shingles.of(text_index)
        interarrival_times, slots = probminhash.sample_arrivals(
            hashes, np.arange(500, dtype=np.uint64), 16
        )
        arrival_times = interarrival_times.cumsum(axis=0) / weights
        earliest_indices = [
            np.where(slots == slot, arrival_times, np.inf).min(axis=0).argmin()
            for slot in range(16)
        ]
        assert signature.tolist() == hashes[earliest_indices].tolist()


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((300, leaf) for leaf in range(100, 300)),
        (500, 500),
    ]
    result_df = connected_components(create_df(spark, "node long, peer long", edges))
    assert_rows(
        result_df, [(n, 0) for n in range(1, 60)] + [(n, 100) for n in range(101, 301)]
    )


def test_query_matches_brute_force(spark, small_archive, tmp_path):
    words = generate_text(77, 104).split()
    boundary_rows = [(30_000 + size, " ".join(words[:size])) for size in (104, 84, 67)]
    long_near_duplicate = (30_200, apply_random_edits(EDGE_CASE_ROWS[-1][1], 100, 1))
    rows = read_stored_rows(small_archive, "documents", "doc_id", "text")
    rows += [
        *boundary_rows,
        long_near_duplicate,
        (30_201, "Two words"),
        (30_202, "two, WORDS"),
        *EDGE_CASE_ROWS,
    ]
    result_df = near_duplicates(spark, write_documents(tmp_path, rows))
    assert_rows(result_df, cluster_brute_force(rows))


def test_chunking_large_buckets_preserves_clusters(spark):
    base_text = generate_text(1, 200)
    passage = generate_text(2, 140)
    variants = [apply_random_edits(base_text, seed % 9, seed) for seed in range(60)]
    overlapping = [f"{passage} {generate_text(100 + seed, 25)}" for seed in range(20)]
    texts = [
        *variants,
        *overlapping,
        *(apply_random_edits(text, 2, 500 + n) for n, text in enumerate(overlapping)),
    ]
    rows = list(enumerate([*texts, *[base_text] * 50]))
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), NearDedupConfig(chunk_texts=6)
    )
    assert_rows(result_df, cluster_brute_force(rows))


def test_shared_passage_alone_generates_no_chunk_pairs(spark, monkeypatch):
    def assert_no_candidates(candidates_df, large_buckets_df):
        assert not large_buckets_df.isEmpty() and candidates_df.isEmpty()
        calls.append(True)
        return original_fn(candidates_df, large_buckets_df)

    original_fn = near_dedup._stray_pairings
    calls = []
    monkeypatch.setattr(near_dedup, "_stray_pairings", assert_no_candidates)
    rows = [
        (seed, f"{generate_text(-500, 140)} {generate_text(seed, 30)}")
        for seed in range(100)
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), NearDedupConfig(chunk_texts=6)
    )
    assert calls and result_df.filter("kept").count() == len(rows)
