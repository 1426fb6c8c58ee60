"""Removing lines that many documents share, such as menus, footers and cookie notices.

Lines travel as hashes and positions only. The texts meet the positions to drop in one join at the
end, and are put together again in place. Everything is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.corpus import select_keyed_texts
from epilake.llm.expressions import ASCII_WHITESPACE, ascii_lower, indices
from epilake.operators.skew import lookup_join
from epilake.session import materialize

# Two hashes, because a large corpus has enough lines for 64 bits to collide.
_LINE_HASH_COLS = ["hash_high", "hash_low"]


def drop_duplicate_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Per row: ``doc_id``, the remaining ``text``, ``n_lines`` before and ``n_dropped``.

    Lines are compared without the ASCII whitespace at their ends, and with A to Z lower-cased. One
    that is then at least ``min_length`` characters long and occurs under ``min_documents``
    different ids is dropped; with ``keep_first`` it stays under the smallest of them. A null or
    empty text is one empty line. Rows with the same id count as one document, and so do all rows
    without an id.
    """
    texts = select_keyed_texts(documents)
    lines = materialize(_hash_lines(texts, min_length), "lines")
    shared = materialize(_find_duplicate_lines(lines, min_documents), "shared-lines")
    doomed = lookup_join(
        lines, shared, _LINE_HASH_COLS, ["doc_id", "position"], "inner", shared
    )
    if keep_first:
        doomed = doomed.filter(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    positions = doomed.groupBy("row_key").agg(
        F.collect_set("position").alias("dropped")
    )

    cut = texts.join(positions, "row_key", "left").select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    kept = F.array_except(indices(F.size("lines")), "dropped")
    return cut.select(
        "doc_id",
        F.array_join(F.transform(kept, lambda at: F.col("lines")[at]), "\n").alias(
            "text"
        ),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = F.posexplode(F.split("text", "\n")).alias("position", "line")
    return (
        texts.select("doc_id", "row_key", lines)
        .withColumn("line", F.btrim("line", F.lit(ASCII_WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .withColumns(
            {name: F.xxhash64(F.lit(name), "line") for name in _LINE_HASH_COLS}
        )
        .drop("line")
    )


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Counting per document first spreads even the most common line over all tasks."""
    per_document = lines.groupBy(*_LINE_HASH_COLS, "doc_id").count()
    return (
        per_document.groupBy(*_LINE_HASH_COLS)
        .agg(
            F.count("*").alias("documents"),
            F.sum("count").alias("count"),
            F.min("doc_id").alias("first_id"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
