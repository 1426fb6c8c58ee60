"""Fetch or drop corpus rows by key without shuffling the corpus.

Hashed row keys are written to the shared folder, partitioned by source file. In a second scan, each
task reads only the keys for its own files. Nothing is broadcast, and the result does not depend on
how files are split into tasks. Falls back to a regular join if the documents are not read directly
from files, or if the shared folder is on a file system that Arrow cannot open.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.batches import map_texts
from epilake.llm.corpus import select_keyed_texts, row_key, temp_column_name
from epilake.session import materialize, new_scratch_path
from epilake.storage.files import Folder


def resolve_filesystem(location: str) -> tuple[pa.fs.FileSystem, str]:
    """Return the Arrow file system for a path or URI, and the path within it."""
    if location.startswith("file:") or "://" not in location:
        return pa.fs.LocalFileSystem(), os.path.abspath(
            re.sub("^file:(//)?", "", location)
        )
    return pa.fs.FileSystem.from_uri(location)


def select_texts_with_locators(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the locators ``home`` (source file hash) and ``row_key``."""
    path = _file_path(documents)
    return select_keyed_texts(
        documents, F.xxhash64(F.lit("") if path is None else path).alias("home")
    )


def fetch_texts(documents: DataFrame, locators: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and ``text`` for the rows that match ``locators``."""
    return select_keyed_texts(
        _filter_by_membership(documents, locators, keep_listed=True)
    )


def drop_rows(documents: DataFrame, locators: DataFrame) -> DataFrame:
    """Drop the rows that match ``locators``, preserving all columns."""
    return _filter_by_membership(documents, locators, keep_listed=False)


def deduplicate_by_keep_key(
    documents: DataFrame, dedup_results: DataFrame
) -> DataFrame:
    """For each ``keep_key`` in ``dedup_results``, keep a single row with that ``row_key``.

    The rest of the group is dropped. Rows without a ``keep_key`` pass through unchanged.
    """
    duplicates = dedup_results.filter(F.col("keep_key").isNotNull())
    is_canonical = (F.col("row_key") == F.col("keep_key")).alias("stays")
    duplicates = materialize(
        duplicates.groupBy("home", "row_key", is_canonical).count(), "copies"
    )
    key_counts = (
        duplicates.filter("stays").groupBy("row_key").agg(F.sum("count").alias("total"))
    )
    repeated_keys = duplicates.join(
        key_counts.filter("total > 1"), "row_key", "left_semi"
    )
    unique_rows = drop_rows(
        documents, duplicates.filter("NOT stays").unionByName(repeated_keys)
    )
    if repeated_keys.isEmpty():
        return unique_rows
    return unique_rows.union(
        _deduplicate_rows(
            _filter_by_membership(documents, repeated_keys, keep_listed=True)
        )
    )


def _deduplicate_rows(documents: DataFrame) -> DataFrame:
    rank = temp_column_name()
    window = Window.partitionBy(row_key()).orderBy(F.struct("*").cast("string"))
    return (
        documents.withColumn(rank, F.row_number().over(window))
        .filter(f"{rank} = 1")
        .drop(rank)
    )


def _filter_by_membership(
    documents: DataFrame, locators: DataFrame, keep_listed: bool
) -> DataFrame:
    spark = documents.sparkSession
    path = _file_path(documents)
    folder = Folder(spark, new_scratch_path(spark, "listed")).absolute()
    if path is None or not _is_arrow_readable(folder):
        join_key = temp_column_name()
        keys = materialize(locators.select(F.col("row_key").alias(join_key)), "listed")
        return documents.join(
            keys, row_key() == keys[join_key], "semi" if keep_listed else "anti"
        )

    key_hashes = locators.select("home", F.xxhash64("row_key").alias("ticket")).hint(
        "rebalance", "home"
    )
    key_hashes.write.partitionBy("home").parquet(folder)
    # Use positional names so the caller's columns cannot collide with the two added columns.
    positional_names = [f"column_{i}" for i in range(len(documents.columns))]
    rows = documents.select("*", F.xxhash64(path), F.xxhash64(row_key()))
    filtered = map_texts(
        rows.toDF(*positional_names, "home", "ticket"),
        partial(_filter_batches_by_membership, folder, keep_listed),
        documents.toDF(*positional_names).schema,
    )
    return filtered.toDF(*documents.columns)


def _file_path(documents: DataFrame) -> Column | None:
    """Return the source file path column, or None unless it is stable across scans.

    After a deduplication, for example, a row may come from a different file in each scan.
    """
    plan = documents._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return None
    try:
        return documents.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return None


def _is_arrow_readable(folder: str) -> bool:
    try:
        resolve_filesystem(folder)
    except (pa.ArrowException, OSError):
        return False
    return True


def _filter_batches_by_membership(
    folder: str, keep_listed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    if filesystem.get_file_info(root).type == pa.fs.FileType.NotFound:
        raise FileNotFoundError(f"this executor cannot see the shared folder {folder}")

    @lru_cache(maxsize=4)
    def load_key_hashes(file_hash: int) -> np.ndarray:
        arrays = [np.empty(0, np.int64)]
        selector = pa.fs.FileSelector(f"{root}/home={file_hash}", allow_not_found=True)
        for entry in filesystem.get_file_info(selector):
            if entry.extension == "parquet":
                with pq.ParquetFile(entry.path, filesystem=filesystem) as part_file:
                    arrays.append(
                        part_file.read(use_threads=False)["ticket"].to_numpy()
                    )
        return np.concatenate(arrays)

    for batch in batches:
        file_hashes = batch["home"].to_numpy()
        key_hashes = batch["ticket"].to_numpy()
        is_listed = np.zeros(batch.num_rows, bool)
        for file_hash in np.unique(file_hashes):
            file_mask = file_hashes == file_hash
            is_listed[file_mask] = np.isin(
                key_hashes[file_mask], load_key_hashes(int(file_hash))
            )
        yield batch.drop_columns(["home", "ticket"]).filter(is_listed == keep_listed)
