"""Exact deduplication by exchanging Golomb-coded fingerprints.

1. Each partition (sender) sorts short fingerprints of its texts, splits them by range and sends
   each range to the task that owns it (owner), compressed to a few bytes per text.
2. Each owner replies with bitmaps flagging the fingerprints it received more than once.
3. Only the flagged texts, the duplicate candidates, are shuffled and compared byte by byte.

Based on Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data
Problems" (2013).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.fetch import (
    deduplicate_by_keep_key,
    fetch_texts,
    select_texts_with_locators,
)
from epilake.llm.golomb import decode, encode
from epilake.llm.words import lengths_to_offsets, find_run_offsets
from epilake.operators.skew import lookup_join
from epilake.session import materialize

# Limits on how many fingerprints a sender or owner task sorts at a time.
ROWS_PER_SENDER = 250_000
ROWS_PER_OWNER = 2_000_000


def find_exact_duplicates(documents: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; null and empty texts are treated as equal. The smallest id in each group is kept. Rows
    with the same id and text all count toward ``group_size`` and get the same result. About one in
    ``2 ** spare_bits`` unique texts is a false positive and is shuffled unnecessarily, which never
    affects the result.
    """
    return _resolve_duplicates(documents, spare_bits).drop(
        "home", "row_key", "keep_key"
    )


def drop_exact_duplicates(documents: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Keep exactly one row per group of duplicate texts, choosing the smallest id."""
    return deduplicate_by_keep_key(
        documents, _resolve_duplicates(documents, spare_bits)
    )


def _normalise_whitespace() -> Column:
    # Skip single spaces: they are by far the most common case and need no replacement.
    return F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _resolve_duplicates(documents: DataFrame, spare_bits: int) -> DataFrame:
    fingerprints = materialize(
        _send_fingerprints(documents, spare_bits), "fingerprints"
    )
    candidates = fetch_texts(documents, _find_duplicate_candidates(fingerprints))
    groups = materialize(_group_identical_texts(candidates), "equal-texts")
    matched = lookup_join(
        fingerprints, groups, ["text_sha256"], ["doc_id"], key_counts=groups
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return matched.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        "home",
        "row_key",
        "keep_key",
    )


def _send_fingerprints(documents: DataFrame, spare_bits: int) -> DataFrame:
    """Fingerprint each row and assign it a ``slot`` in a sender-to-owner message.

    The first row of each message holds the encoded payload in ``code``.
    """
    row_count = max(documents.count(), 1)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_owners = max(parallelism, math.ceil(row_count / ROWS_PER_OWNER))
    owner_range = math.ceil(row_count / num_owners) << spare_bits
    rows = select_texts_with_locators(documents).withColumn(
        "text_sha256", F.sha2(_normalise_whitespace(), 256)
    )
    rows = rows.drop("text")
    leading_bits = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    return rows.withColumn(
        "fingerprint", leading_bits % (num_owners * owner_range)
    ).mapInArrow(
        partial(_encode_messages, owner_range),
        f"{rows.schema.toDDL()}, sender long, owner long, slot long, code binary",
    )


def _encode_messages(
    owner_range: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for buffer_index, rows in enumerate(_buffer_batches(batches)):
        rows = rows.sort_by("fingerprint")
        owners, values = np.divmod(rows["fingerprint"].to_numpy(), owner_range)
        slots = np.empty(len(rows), np.int64)
        payloads = [None] * len(rows)
        offsets = find_run_offsets(owners)
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            owner_values = values[start:stop]
            # Send at most two copies of a fingerprint, which is enough to detect a duplicate.
            send_mask = np.ones(len(owner_values), bool)
            send_mask[2:] = owner_values[2:] != owner_values[:-2]
            slots[start:stop] = np.cumsum(send_mask) - 1
            payloads[start] = encode(owner_values[send_mask])
        sender_id = TaskContext.get().partitionId() << 32 | buffer_index
        yield from (
            rows.drop_columns("fingerprint")
            .append_column("sender", pa.array(np.full(len(rows), sender_id)))
            .append_column("owner", pa.array(owners))
            .append_column("slot", pa.array(slots))
            .append_column("code", pa.array(payloads, pa.binary()))
            .to_batches()
        )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= ROWS_PER_SENDER:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    messages = fingerprints.filter(F.col("code").isNotNull()).select(
        "sender", "owner", "code"
    )
    replies = messages.groupBy("owner").applyInArrow(
        _build_duplicate_bitmaps, "sender long, owner long, bitmap array<long>"
    )
    slot = F.col("slot").cast("int")
    is_candidate = F.getbit(F.col("bitmap")[F.shiftright(slot, 6)], slot % 64) == 1
    return fingerprints.join(replies, ["sender", "owner"]).filter(is_candidate)


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Build one owner's reply bitmaps, omitting messages that have no duplicates."""
    decoded = [decode(payload) for payload in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1,
        lengths_to_offsets([len(values) for values in decoded])[1:-1],
    )
    bitmaps = [
        (
            np.packbits(np.pad(mask, (0, -len(mask) % 64)), bitorder="little").view(
                "<i8"
            )
            if mask.any()
            else None
        )
        for mask in duplicate_masks
    ]
    replies = messages.select(["sender", "owner"])
    return replies.append_column(
        "bitmap", pa.array(bitmaps, pa.list_(pa.int64()))
    ).drop_null()


def _group_identical_texts(candidates: DataFrame) -> DataFrame:
    """Group candidates by their full normalised text and return the groups with duplicates.

    Partial aggregation means each task shuffles each distinct text only once.
    """
    first_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    return (
        candidates.groupBy(_normalise_whitespace().alias("text"))
        .agg(F.count("*").alias("count"), first_row.alias("first"))
        .filter(F.col("count") > 1)
        .select(
            F.sha2("text", 256).alias("text_sha256"),
            "count",
            F.col("first.doc_id").alias("keep_id"),
            F.col("first.row_key").alias("keep_key"),
        )
    )
