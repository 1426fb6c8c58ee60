"""Score documents for toxicity with a recurrent network trained on labelled documents.

The network is trained on a bounded sample. Scoring is a single pass over all windows of all texts,
with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.batches import map_texts
from epilake.llm.corpus import select_keyed_texts
from epilake.llm.fetch import drop_rows, select_texts_with_locators
from epilake.llm.network_training import TrainingConfig, fit_network
from epilake.llm.text_network import Architecture, TextNetwork
from epilake.llm.words import rebatch_by_size

FOLDS = 5


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation holdout. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(0)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 12_000,
    max_text_bytes: int | None = None,
    arch: Architecture = Architecture(),
    schedule: TrainingConfig = TrainingConfig(),
) -> TextNetwork:
    """Train a network on ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    The sample is the ``sample_size`` labelled ids with the smallest hashes. Their texts are
    collected untruncated, since long negative examples show how high a window can score by chance.
    If they would not fit in memory, set ``max_text_bytes`` to exclude longer texts. Rows with a
    null id or label are dropped. Identical texts are deduplicated and treated as toxic if any of
    their labels is toxic. With no training examples, nothing scores as toxic.
    """
    texts = select_keyed_texts(documents)
    if max_text_bytes is not None:
        texts = texts.filter(F.octet_length("text") <= max_text_bytes)
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("text"))
        .limit(sample_size)
        .toArrow()
    )
    return fit_network(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), arch, schedule
    )


def score_toxicity(documents: DataFrame, network: TextNetwork) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    Null and empty texts get the network's score for a text with no words.
    """
    return _compute_scores(documents, network).drop("home", "row_key")


def drop_toxic(
    documents: DataFrame, network: TextNetwork, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``."""
    return drop_rows(
        documents,
        _compute_scores(documents, network).filter(F.col("score") >= threshold),
    )


def _compute_scores(documents: DataFrame, network: TextNetwork) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            scores = pa.array(network.score(batch["text"]))
            yield batch.drop_columns("text").append_column("score", scores)

    texts = select_texts_with_locators(documents)
    return map_texts(
        texts, score_batches, f"{texts.drop('text').schema.toDDL()}, score double"
    )
