"""Tests for exact deduplication, Golomb coding, and shuffle-free text fetching."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from epilake.llm.corpus import read_table
from epilake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from epilake.llm.fetch import drop_rows, fetch_texts, select_texts_with_locators
from epilake.llm.golomb import decode, encode
from epilake.llm.queries import exact_duplicates
from epilake.llm.statements import EXACT_DUPLICATES
from epilake.session import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    run_sql_on_documents,
    read_stored_rows,
    write_documents,
)
from tests.support import assert_rows, assert_same_table, settings


@search_settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**60) | st.integers(0, 9)))
def test_golomb_code_round_trips(numbers):
    assert decode(encode(np.array(sorted(numbers), np.int64))).tolist() == sorted(
        numbers
    )


def test_golomb_code_size_is_near_entropy_bound():
    numbers = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(encode(numbers)) / len(numbers) < 11.7


def test_query_matches_reference_sql(spark, small_archive, tmp_path):
    hot_key_rows = [(20_000 + i, "a  third\tof all rows") for i in range(500)]
    rows = (
        read_stored_rows(small_archive, "documents", "doc_id", "text")
        + hot_key_rows
        + EDGE_CASE_ROWS
    )
    data_dir = write_documents(tmp_path, rows)
    assert_same_table(
        exact_duplicates(spark, data_dir),
        run_sql_on_documents(data_dir, EXACT_DUPLICATES),
    )


def test_fingerprint_collisions_are_resolved_by_content(spark):
    unique_rows = [(i, f"text {i}") for i in range(10, 200)]
    rows = [
        (3, "a b"),
        (1, "a \r\n b"),
        (None, "a\x0bb"),
        (4, "a b "),
        (5, "A b"),
        *unique_rows,
    ]
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows), spare_bits=0
    ).drop("text_sha256")
    singletons = [(doc_id, doc_id, 1, True) for doc_id, _ in rows[3:]]
    assert_rows(
        result_df, [(1, 1, 3, True), (3, 1, 3, False), (None, 1, 3, False), *singletons]
    )


def test_deduplication_keeps_one_row_per_text(spark, tmp_path):
    rows = [
        (1, "x y"),
        (1, "x y"),
        (1, "x  y"),
        (2, "x y"),
        (2, "z"),
        (None, "w"),
        (None, "z"),
    ]
    docs_df = read_table(spark, write_documents(tmp_path, rows), "documents")
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert_rows(
        deduplicated_df.selectExpr("doc_id", "left(text, 1)"),
        [(1, "x"), (2, "z"), (None, "w")],
    )


def test_empty_table(spark, tmp_path):
    assert exact_duplicates(spark, write_documents(tmp_path, [])).collect() == []


@pytest.mark.parametrize("split_bytes", ["1k", "1g"])
def test_fetch_is_shuffle_free_and_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    data_dir = write_documents(tmp_path, [(i, f"text {i}") for i in range(300)])
    docs_df = read_table(spark, data_dir, "documents")
    locators_df = materialize(
        select_texts_with_locators(docs_df).filter("doc_id in (4, 6, 250)"), "test"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        fetched_df = fetch_texts(docs_df, locators_df).select("text")
        assert_rows(fetched_df, [("text 4",), ("text 6",), ("text 250",)])
    assert "Exchange" not in fetched_df._jdf.queryExecution().executedPlan().toString()


def test_drop_rows_supports_derived_dataframes(spark, tmp_path):
    rows = [(i // 3, f"text {i // 3}") for i in range(9)]
    docs_df = read_table(spark, write_documents(tmp_path, rows), "documents")
    filtered_df = docs_df.filter("doc_id < 2").selectExpr(
        "doc_id", "upper(text) AS text"
    )
    for derived_df, expected in [
        (filtered_df, [(0,)] * 3),
        (docs_df.distinct(), [(0,), (2,)]),
    ]:
        result_df = drop_rows(
            derived_df, select_texts_with_locators(derived_df).filter("doc_id = 1")
        )
        assert_rows(result_df.select("doc_id"), expected)
