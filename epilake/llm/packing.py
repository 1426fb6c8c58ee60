"""Pack documents into training sequences without splitting any document that fits in one.

The result matches best-fit decreasing over the whole corpus rather than per shard. Spark counts the
pieces of each length, :mod:`epilake.llm.best_fit` builds a packing plan from that histogram, and
each piece is matched to a placement by its rank among pieces of the same length.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.best_fit import Placement, best_fit_decreasing
from epilake.session import materialize


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Existing ``sequence_id``
    and ``offset`` columns are replaced; other columns are preserved. Rows of equal length,
    including duplicates, are placed in input order. Raises ``ValueError`` if a length is null or
    not between 1 and ``capacity``; ``tokenize_into_pieces`` never produces such a length.
    """
    staged_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            F.col("length").cast("long").alias("length"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("arrival"),
        ),
        "pieces",
    )
    counts_df = materialize(staged_df.groupBy("length", "part").count(), "piece-counts")
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(staged_df, counts_df)
        .join(F.broadcast(_plan_placements(counts_df, capacity)), "length")
        .filter((relative_rank >= 0) & (relative_rank < F.col("count")))
        .select(
            "piece.*",
            F.expr("first_bin + (rank - first_rank) div per_bin").alias("sequence_id"),
            (
                F.col("first_offset")
                + relative_rank % F.col("per_bin") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _plan_placements(counts_df: DataFrame, capacity: int) -> DataFrame:
    """Build the packing plan, which has at most ``3 * capacity * sqrt(2 * capacity)`` placements.

    Each length adds at most three bin ranges, and no bin holds more than ``sqrt(2 * capacity)``
    distinct lengths. In practice there are only a few placements per length.
    """
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(counts_df.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    placements = np.array(best_fit_decreasing(histogram, capacity), np.int64)
    columns = placements.reshape(-1, len(Placement._fields)).T
    return counts_df.sparkSession.createDataFrame(
        pa.table(list(columns), names=Placement._fields)
    )


def _rank_within_length(staged_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, using per-partition offsets to avoid skew."""
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    offsets_df = counts_df.select(
        "length", "part", (running_count - F.col("count")).alias("earlier")
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("arrival")) - 1
    )
    # The window needs this shuffle anyway, so a broadcast would save nothing.
    joined_df = staged_df.join(offsets_df.hint("merge"), ["length", "part"])
    return joined_df.withColumn("rank", F.col("earlier") + local_rank)
