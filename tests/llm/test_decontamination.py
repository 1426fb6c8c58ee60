"""Tests for benchmark decontamination and the SimHash index."""

import random
import re
from collections import Counter
from itertools import zip_longest

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epilake.llm import decontamination, simhash
from epilake.llm.decontamination import ContaminationConfig, find_contamination
from epilake.llm.queries import benchmark_contamination
from epilake.session import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_in_plan,
    create_documents_df,
    generate_text,
    read_stored_rows,
    write_documents,
    write_table,
)
from tests.support import assert_rows, create_df, settings

BENCHMARK_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def count_shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def best_similarity(words, item_words):
    """Return the item's highest multiset Jaccard similarity over all sliding windows."""
    target = count_shingles(item_words)
    ends = range(1, len(words) + len(item_words))
    windows = (
        count_shingles(words[max(end - len(item_words), 0) : end]) for end in ends
    )
    return max(
        (window & target).total() / (window | target).total() for window in windows
    )


def test_fingerprints_equal_bitwise_majority_of_word_hashes(spark):
    shapes = [
        shape for shape in simhash.WINDOW_SHAPES if shape.width in (1, 5, 6, 16, 320)
    ]
    words = generate_text(1, 400, vocabulary=200).split()
    words_df = create_df(spark, "words array<string>", [(words,), ([],)])
    pairs = [(a, b if len(a) <= 4 else None) for a, b in zip_longest(words, words[1:])]
    hashes_df = create_df(spark, "a string, b string", pairs).select(
        F.xxhash64("a"), F.xxhash64("a", "b")
    )
    word_hashes, pair_hashes = zip(*hashes_df.collect())

    def bitwise_majority(hashes):
        bit_counts = [
            sum(value >> bit & 1 for value in hashes) for bit in range(simhash.BITS)
        ]
        return sum(
            (2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts)
        )

    expected = [
        (
            width,
            start,
            bitwise_majority(
                (pair_hashes if stride > 1 else word_hashes)[start : start + width]
            ),
        )
        for width, stride in shapes
        for start in range(0, len(words) - width + 1, stride)
    ]
    fingerprints_df = simhash.window_fingerprints(words_df, shapes).drop("words")
    assert_rows(fingerprints_df, expected)
    assert_no_python_in_plan(fingerprints_df)


@pytest.mark.parametrize(("parts", "radius"), [(4, 7), (4, 3), (3, 5)])
def test_index_finds_all_fingerprints_within_hamming_radius(spark, parts, radius):
    rng, pairs = random.Random(radius), []
    for _ in range(2_000):
        fingerprint = rng.getrandbits(simhash.BITS)
        flip_mask = sum(1 << bit for bit in rng.sample(range(simhash.BITS), radius))
        pairs.append((fingerprint, fingerprint ^ flip_mask))
    index_keys = simhash.index_keys(F.col("a"), F.lit(8), parts, radius)
    probe_keys = simhash.probe_keys(F.col("b"), F.lit(8), parts)
    assert (
        create_df(spark, "a long, b long", pairs)
        .filter(~F.arrays_overlap(index_keys, probe_keys))
        .isEmpty()
    )


def test_query_matches_brute_force(spark, small_archive, tmp_path):
    items = read_stored_rows(small_archive, "benchmark", "item_id", "text")
    contaminated_rows = [
        (30_000, f"{generate_text(1, 30_000)} {items[0][1]}"),
        (None, items[1][1]),
    ]
    rows = (
        read_stored_rows(small_archive, "documents", "doc_id", "text")
        + contaminated_rows
        + EDGE_CASE_ROWS
    )
    write_table(
        tmp_path,
        "benchmark",
        BENCHMARK_SCHEMA,
        [*items, items[0], (90, None), (91, "...")],
    )
    result_df = benchmark_contamination(spark, write_documents(tmp_path, rows))

    def count_matching_items(text):
        words = tokenize(text)
        doc_shingles = count_shingles(words).keys()
        return sum(
            best_similarity(words, item) >= 0.8
            for item, shingles in shingled_items
            if doc_shingles & shingles
        )

    shingled_items = [
        (tokenize(text), count_shingles(tokenize(text)).keys()) for _, text in items
    ]
    expected = [
        (doc_id, (count := count_matching_items(text)) > 0, count)
        for doc_id, text in rows
    ]
    assert sum(flagged for _, flagged, _ in expected) > 10
    assert_rows(result_df.select("doc_id", "contaminated", "n_items"), expected)


def test_detects_copies_of_any_length_at_any_offset(spark):
    items = [
        (length, generate_text(length, length))
        for length in (2, 5, 7, 8, 11, 12, 31, 32, 100, 450)
    ]
    rows, expected = [], []
    for length, item in items:
        for offset in range(9):
            text = f"{generate_text(offset + 1000, offset)} {item.upper().replace(' ', ', ')}"
            rows.append((len(rows), text))
            expected.append((len(expected), length, offset, 1.0))
    words = dict(items)[100].split()
    rows += [
        (500, " ".join([*words[:50], "other", *words[51:]])),
        (501, " ".join(words[:75])),
    ]
    expected += [(500, 100, 0, 91 / 101), (501, None, None, 0.0)]
    benchmark_df = create_df(spark, "item_id long, text string", items)
    result_df = find_contamination(
        create_documents_df(spark, rows),
        benchmark_df,
        ContaminationConfig(index_rows=8_000),
    )
    assert_rows(
        result_df.select("doc_id", "item_id", "first_word", "similarity"), expected
    )


def test_recall_on_edited_copies_against_brute_force(spark):
    rng = random.Random(0)
    items = []
    rows = []
    expected_ids = set()
    for item_id, length in enumerate([20, 30, 40, 55, 80, 150] * 10):
        words = generate_text(item_id, length).split()
        edit_pos = rng.randrange(length)
        items.append((item_id, " ".join(words)))
        for edited in (
            [*words[:edit_pos], "other", *words[edit_pos + 1 :]],
            [*words[:edit_pos], "other", *words[edit_pos:]],
            words[:edit_pos] + words[edit_pos + 1 :],
            words[1 + edit_pos // 10 :],
            words[: -1 - edit_pos // 10],
        ):
            prefix = generate_text(1_000 + len(rows), rng.randrange(25))
            suffix = generate_text(999, 20)
            text = " ".join([prefix, *edited, suffix])
            if best_similarity(tokenize(text), words) >= 0.8:
                expected_ids.add(len(rows))
            rows.append((len(rows), text))
    benchmark_df = create_df(spark, "item_id long, text string", items)
    result_df = find_contamination(create_documents_df(spark, rows), benchmark_df)
    flagged_ids = {row.doc_id for row in result_df.filter("contaminated").collect()}
    assert 100 < len(expected_ids) < len(rows)
    assert flagged_ids <= expected_ids and len(flagged_ids) >= 0.98 * len(expected_ids)


def assert_closest_copies(spark, items, tokenized_docs, config=ContaminationConfig()):
    shingled_items = [
        (tokenize(text), count_shingles(tokenize(text)).keys()) for _, text in items
    ]
    expected = []
    for doc_id, words in enumerate(tokenized_docs):
        doc_shingles = count_shingles(words).keys()
        scores = [
            best_similarity(words, item)
            for item, shingles in shingled_items
            if doc_shingles & shingles
        ]
        scores = [score for score in scores if score >= config.threshold]
        expected.append((doc_id, len(scores), max(scores, default=0.0)))
    assert (
        len(tokenized_docs) / 4
        < sum(count > 0 for _, count, _ in expected)
        < len(tokenized_docs)
    )
    docs_df = create_documents_df(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(tokenized_docs)],
    )
    result_df = find_contamination(
        docs_df, create_df(spark, "item_id long, text string", items), config
    )
    assert_rows(result_df.select("doc_id", "n_items", "similarity"), expected)


def test_detects_all_edited_copies_meeting_threshold(spark, large_archive):
    # The edits and surrounding text are synthetic.
    items = read_stored_rows(large_archive, "benchmark", "item_id", "text")
    rng, tokenized_docs = random.Random(0), []
    for words in (tokenize(text) for _, text in items):
        edit_pos = rng.randrange(len(words))
        for edited in (
            [*words[:edit_pos], "other", *words[edit_pos + 1 :]],
            [*words[:edit_pos], "other", *words[edit_pos:]],
            words[:edit_pos] + words[edit_pos + 1 :],
            words[1 + edit_pos // 5 :],
            words[: -1 - edit_pos // 5],
        ):
            prefix, suffix = (
                generate_text(len(tokenized_docs), rng.choice([0, 0, 3, 70]))
                for _ in range(2)
            )
            tokenized_docs.append([*prefix.split(), *edited, *suffix.split()])
    assert_closest_copies(spark, items, tokenized_docs)


def test_similarity_respects_shingle_multiplicity(spark):
    # Synthetic texts with a two-word vocabulary.
    items = [
        (length, generate_text(length, length, vocabulary=2))
        for length in (9, 14, 25, 40)
    ]
    tokenized_docs = [
        generate_text(100 + length, length, vocabulary=2).split()
        for length in range(1, 120)
    ]
    assert_closest_copies(
        spark, items, tokenized_docs, ContaminationConfig(threshold=0.6)
    )


def test_probe_plan_is_native_and_within_jit_method_size_limit(
    spark, small_archive, monkeypatch, capsys
):
    def explain_and_materialize(df, label):
        assert_no_python_in_plan(df)
        df.explain("codegen")
        return materialize(df, label)

    monkeypatch.setattr(decontamination, "materialize", explain_and_materialize)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        benchmark_contamination(spark, small_archive)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_empty_benchmark_flags_no_documents(spark):
    empty_benchmark_df = create_df(spark, "item_id long, text string", [])
    result_df = find_contamination(
        create_documents_df(spark, [(1, "some text")]), empty_benchmark_df
    )
    assert_rows(result_df, [(1, False, 0, None, None, 0.0)])
