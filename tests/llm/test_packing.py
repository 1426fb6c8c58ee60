"""Tests for tokenization, best-fit decreasing bin packing, and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epilake.llm.best_fit import best_fit_decreasing
from epilake.llm.packing import assemble_sequences, pack_pieces
from epilake.llm.queries import TOKENIZER_FILE, packed_sequences
from epilake.llm.tokenization import tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_stored_rows,
    write_documents,
)
from tests.support import assert_rows, create_df


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_bin_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_contiguous_bin_fills(placements):
    """Return sorted bin fill levels, asserting that (bin, offset, length) placements are contiguous."""
    fills = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == fills[bin_id]
        fills[bin_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 25)), st.integers(32, 40))
def test_histogram_plan_matches_per_item_best_fit(histogram, capacity):
    placements = [
        (
            run.first_bin + n // run.per_bin,
            run.first_offset + n % run.per_bin * length,
            length,
        )
        for run in best_fit_decreasing(histogram, capacity)
        for n, length in enumerate([run.length] * run.count)
    ]
    assert get_contiguous_bin_fills(placements) == reference_bin_fills(
        Counter(histogram).elements(), capacity
    )


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    assert len(best_fit_decreasing(histogram, 4096)) < 5 * 4096


def test_query_matches_reference_tokenizer_and_best_fit(spark, small_archive, tmp_path):
    edge_case_text = "it's<|endoftext|>e \u0301 ΟΔΟΣ a\u00a0b\x1cc 'S 12,5\u2003x"
    extra_rows = [(30_000 + size, "a " * size) for size in (4095, 4096, 8191)] + [
        (7000, edge_case_text)
    ]
    extra_rows.append((7001, "2 ^ 3 x^2 ^^"))
    rows = (
        read_stored_rows(small_archive, "documents", "doc_id", "text")
        + extra_rows
        + EDGE_CASE_ROWS
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece = token_ids[start : start + 4096]
            expected.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(piece.tobytes()))
            )

    packed_rows = packed_sequences(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(expected)
    fills = get_contiguous_bin_fills(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert fills == reference_bin_fills([row.length for row in packed_rows], 4096)


def test_assembled_sequences_preserve_document_token_ids(spark):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = {n: generate_text(n, n) + "\n " for n in range(12)}
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, texts.items()), tokenizer_path, 64, end_id=50256
    )
    tokens_by_doc = {}
    for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        pieces = np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:])
        tokens_by_doc.update(zip(row.doc_ids, (piece.tolist() for piece in pieces)))
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text).ids, 50256] for n, text in texts.items()
    }


def test_extra_columns_pass_through(spark):
    pieces_df = create_df(
        spark, "length int, part string, rank int, offset int", [(3, "a", 7, 9)] * 2
    )
    assert_rows(pack_pieces(pieces_df, 6), [(3, "a", 7, 0, 0), (3, "a", 7, 0, 3)])


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, "length long", [(0,), (None,), (7,), (6,)]), 6)


def test_empty_table(spark, tmp_path):
    assert packed_sequences(spark, write_documents(tmp_path, [])).collect() == []
