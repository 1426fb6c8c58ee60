"""Queries that run the operators on a directory of corpus tables, with compact, auditable results.

Each query takes ``(spark, data_dir)``. The directory holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.corpus import read_table
from epilake.llm.decontamination import find_contamination
from epilake.llm.exact_dedup import find_exact_duplicates
from epilake.llm.licenses import scan_licenses
from epilake.llm.line_dedup import drop_duplicate_lines
from epilake.llm.near_dedup import find_near_duplicates
from epilake.llm.packing import pack_pieces
from epilake.llm.pii import find_pii, train_span_model
from epilake.llm.pii_candidates import CANDIDATE_GENERATORS
from epilake.llm.pii_examples import generate_synthetic_examples
from epilake.llm.quotations import format_dialogues
from epilake.llm.text_network import TextNetwork
from epilake.llm.tokenization import tokenize_into_pieces
from epilake.llm.toxicity import held_out, score_toxicity, train_toxicity
from epilake.llm.warc import archive_pages, archived_pages
from epilake.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, base span hash and list of all PII spans."""
    model = train_span_model(generate_synthetic_examples(spark))
    pii_df = find_pii(read_table(spark, data_dir, "documents"), model)
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii_df.select(
        "doc_id",
        *(
            count_base_spans(generator.kind).alias(f"n_{generator.kind}")
            for generator in CANDIDATE_GENERATORS
            if generator.base
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines and those seen in earlier documents, and hash the remainder."""
    deduplicated_df = drop_duplicate_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item and report the closest match."""
    documents_df = read_table(spark, data_dir, "documents")
    return find_contamination(documents_df, read_table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, detected licences and best match score."""
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter("matches", lambda match: match["base"])

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return licenses_df.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one retained."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def formatted_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as dialogues in reply order, with quoted text removed."""
    return format_dialogues(read_table(spark, data_dir, "conversations"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a training sequence and its token ID checksum."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def build_sequence_layout(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`packed_sequences` on any documents. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_into_pieces(
        documents_df, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID, by_word=True
    )
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksums_df, SEQUENCE_LENGTH)


def web_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files to the shared scratch directory and read the records back."""
    warc_dir = new_scratch_path(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), warc_dir)
    unprefixed_digest = F.substring_index("payload_digest", ":", -1)
    return archived_pages(spark, warc_dir).withColumn(
        "payload_digest", unprefixed_digest
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents_df = read_table(spark, data_dir, "documents")
    scores_df = score_toxicity(documents_df, fit_toxicity_network(spark, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select("doc_id", held_out().alias("held_out"), "score", predicted)


def fit_toxicity_network(spark: SparkSession, data_dir: str) -> TextNetwork:
    """Train a toxicity network on the labels in ``data_dir``, excluding the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, how many documents have identical text and which is retained."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))
