"""End-to-end tests for the five-stage pipeline. All documents and toxic terms are synthetic."""

import pyarrow as pa

import corpus_pipeline
from epilake.llm.corpus import read_table
from epilake.session import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    write_documents,
    write_table,
)
from tests.support import assert_rows

BENCHMARK_ITEM = generate_text(-1, 25, vocabulary=900)


def write_corpus(data_dir, rows, labels, items):
    write_table(data_dir, "labels", {"doc_id": pa.int64(), "toxic": pa.int32()}, labels)
    write_table(
        data_dir, "benchmark", {"item_id": pa.int64(), "text": pa.string()}, items
    )
    return write_documents(data_dir, rows)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(150)]
    toxic_rows = [
        (doc_id, f"zyxwit {generate_text(doc_id, 120)} zyxling")
        for doc_id in range(150, 200)
    ]
    injected_rows = [
        (300, clean_rows[0][1].replace(" ", "\n ")),
        (301, f"{clean_rows[1][1]} and more"),
        (302, f"{generate_text(302, 90)} {BENCHMARK_ITEM} {generate_text(303, 90)}"),
    ]
    labels = [(doc_id, int(doc_id >= 150)) for doc_id in range(200)]
    rows = clean_rows + toxic_rows + injected_rows + EDGE_CASE_ROWS
    data_dir = write_corpus(tmp_path, rows, labels, [(1, BENCHMARK_ITEM)])
    dropped_ids_by_stage = {
        "toxicity": range(150, 200),
        "exact_dedup": [300, 9002, None, 9006],
        "near_dedup": [301],
        "decontamination": [302],
    }

    docs_df = source_df = read_table(spark, data_dir, "documents")
    remaining_ids = [(doc_id,) for doc_id, _ in rows]
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(dropped_ids_by_stage)
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        for doc_id in dropped_ids_by_stage[name]:
            remaining_ids.remove((doc_id,))
        assert docs_df.schema == source_df.schema
        assert_rows(docs_df.select("doc_id"), remaining_ids)
    assert_rows(
        packing_stage(spark, docs_df, data_dir).filter("piece = 0").select("doc_id"),
        remaining_ids,
    )


def test_empty_tables(spark, tmp_path):
    packed_df = corpus_pipeline.run_pipeline(
        spark, write_corpus(tmp_path, [], [], [(1, BENCHMARK_ITEM)])
    )
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
