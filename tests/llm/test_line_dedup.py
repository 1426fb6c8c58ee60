"""Tests for line-level deduplication across documents."""

from epilake.llm.line_dedup import drop_duplicate_lines
from epilake.llm.queries import deduplicated_lines
from epilake.llm.statements import DEDUPLICATED_LINES
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_in_plan,
    create_documents_df,
    run_sql_on_documents,
    read_stored_rows,
    write_documents,
)
from tests.support import assert_rows, assert_same_table

ROWS = [
    (1, "Ten chars!\nnine char\nten chars!\nÉtienne was here"),
    (
        2,
        " TEN CHARS!\r\nnine char\nétienne was here\nown line, twice\nown line, twice\n",
    ),
    (3, "ten chars!"),
    (4, None),
]


def test_keeps_duplicate_lines_only_in_first_document(spark):
    deduplicated_df = drop_duplicate_lines(create_documents_df(spark, ROWS))
    expected_text = "nine char\nétienne was here\nown line, twice\nown line, twice\n"
    assert_rows(
        deduplicated_df,
        [(1, ROWS[0][1], 4, 0), (2, expected_text, 6, 1), (3, "", 1, 1), (4, "", 1, 0)],
    )
    assert_no_python_in_plan(deduplicated_df)


def test_threshold_uses_document_frequency(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_duplicate_lines(docs_df, min_documents=3, keep_first=False)
    assert_rows(
        deduplicated_df.select("doc_id", "n_dropped"), [(1, 2), (2, 1), (3, 1), (4, 0)]
    )
    assert (
        drop_duplicate_lines(docs_df, min_documents=4).filter("n_dropped > 0").isEmpty()
    )


def test_query_matches_reference_sql(spark, small_archive, tmp_path):
    long_text = "\n".join(f"line number {i}" for i in range(30_000))
    extra_rows = [
        (30_000, long_text),
        (30_001, f"own\n{long_text}"),
        (None, "line number 7"),
    ]
    rows = (
        read_stored_rows(small_archive, "documents", "doc_id", "text")
        + extra_rows
        + EDGE_CASE_ROWS
    )
    data_dir = write_documents(tmp_path, rows)
    expected = run_sql_on_documents(data_dir, DEDUPLICATED_LINES)
    assert_same_table(deduplicated_lines(spark, data_dir), expected)


def test_empty_table(spark, tmp_path):
    assert deduplicated_lines(spark, write_documents(tmp_path, [])).collect() == []
