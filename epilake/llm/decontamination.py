"""Finding benchmark items inside training documents.

1. Documents are covered with overlapping windows in the sizes of the items, and each window gets a
   SimHash fingerprint. Sizes are rounded down to a short ladder, so that items of similar length
   share their windows and every copy of an item holds a whole one.
2. A multi-index over the items' windows returns all fingerprints within a Hamming radius.
3. Each hit is widened to the item's full length and verified by weighted shingle similarity.
4. Edits can move a fingerprint beyond any useful radius, and a copy away from the hit's alignment.
   The exact search of :mod:`epilake.llm.edited_copies` adds those copies, down to the threshold.

Everything is done by built-in functions, and the windows never leave the task that made them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm import edited_copies, simhash
from epilake.llm.corpus import select_keyed_texts, text_or_empty, exclude_by_row_key
from epilake.llm.expressions import bind, indices
from epilake.operators.frames import union_all
from epilake.operators.skew import lookup_join
from epilake.session import materialize


@dataclass(frozen=True)
class ContaminationConfig:
    """What counts as a copy of an item, and how it is searched for.

    A passage is a copy if its weighted Jaccard similarity to the item reaches ``threshold``, where
    a shingle weighs as much as it occurs. A passage has the item's length, unless the document
    begins or ends within it. Copies are found whatever the ``radius``. Fingerprints and anchors are
    broadcast in shares of about ``index_rows`` keys, and the corpus is scanned once per share. For
    a large benchmark, a radius below ``parts`` makes the index of fingerprints 17 times smaller
    than the defaults do.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 7
    parts: int = 4
    index_rows: int = 4_000_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Per row: ``doc_id``, ``contaminated``, ``n_items`` and the closest copy that it holds.

    That copy is given as ``item_id``, ``first_word`` and ``similarity`` (null, null and 0 for a
    clean document). ``benchmark`` has ``item_id`` and ``text``. Case, punctuation and spacing do
    not matter. An item shorter than a shingle has to occur word for word, one without words matches
    nothing, and a repeated one counts once. Null and empty documents are clean.
    """
    closest = F.min(
        F.struct(-F.col("similarity"), "item_id", "first_word", "similarity")
    )
    leaks = (
        _copies(documents, benchmark, search)
        .groupBy("row_key")
        .agg(F.count_distinct("item").alias("n_items"), closest.alias("closest"))
    )
    answered = select_keyed_texts(documents).join(leaks, "row_key", "left")
    return answered.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.first_word",
        F.coalesce("closest.similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """The rows that :func:`find_contamination` finds clean."""
    return exclude_by_row_key(
        documents, _copies(documents, benchmark, search).select("row_key").distinct()
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _copies(
    documents: DataFrame, benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    items = materialize(
        _prepare_benchmark_items(benchmark, search.shingle_words), "items"
    )
    texts = select_keyed_texts(documents).select("row_key", _words().alias("words"))
    return union_all(
        find(texts, items, search).select(
            "row_key", "item", "item_id", "first_word", "similarity"
        )
        for find in (_match_by_fingerprints, _match_by_anchors)
    ).filter(F.col("similarity") >= search.threshold)


def _match_by_fingerprints(
    texts: DataFrame, items: DataFrame, search: ContaminationConfig
) -> DataFrame:
    in_use = sorted(row.shape for row in items.select("shape").distinct().collect())
    shapes = [simhash.WINDOW_SHAPES[place] for place in in_use or [-1]]
    targets = materialize(_build_item_windows(items, shapes), "item-windows")
    keys = targets.count() * simhash.index_key_count(search.parts, search.radius)
    shares = max(1, math.ceil(keys / search.index_rows))
    share = F.pmod(F.xxhash64("item", "offset"), F.lit(shares))

    windows = simhash.window_fingerprints(texts, shapes)
    hits = union_all(
        _find_candidate_passages(windows, targets.filter(share == n), search)
        for n in range(shares)
    )
    candidates = materialize(hits.distinct(), "leak-candidates")

    pairs = lookup_join(candidates, items.drop("words"), ["item"], ["row_key"], "inner")
    found = _numbered_shingles(F.col("passage"), search.shingle_words)
    similarity = bind(found, lambda shingles: _jaccard(shingles, F.col("shingles")))
    return pairs.withColumn("similarity", similarity)


def _match_by_anchors(
    texts: DataFrame, items: DataFrame, search: ContaminationConfig
) -> DataFrame:
    size = search.shingle_words
    anchors = materialize(
        edited_copies.select_anchors(items, size, search.threshold), "item-anchors"
    )
    shares = max(1, math.ceil(anchors.count() / search.index_rows))
    share = F.pmod("key", F.lit(shares))
    hits = union_all(
        edited_copies.extract_anchor_contexts(texts, anchors.filter(share == n), size)
        for n in range(shares)
    )
    contexts = materialize(hits.distinct(), "leak-contexts")
    pairs = lookup_join(
        contexts, items.drop("shingles"), ["item"], ["row_key"], "inner"
    )
    return edited_copies.find_closest_passages(pairs, size)


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    items = benchmark.select("item_id", _words().alias("words")).distinct()
    return items.filter(F.size("words") > 0).withColumns(
        {
            "item": F.monotonically_increasing_id(),
            "shape": simhash.select_shape_index(F.size("words")),
            "shingles": _numbered_shingles(F.col("words"), shingle_words),
        }
    )


def _build_item_windows(
    items: DataFrame, shapes: Sequence[simhash.WindowShape]
) -> DataFrame:
    """An item's windows begin at every word, since a copy may stand anywhere in a document."""
    width = F.lit([shape.width for shape in simhash.WINDOW_SHAPES])[F.col("shape")]
    stride = F.lit([shape.stride for shape in simhash.WINDOW_SHAPES])[F.col("shape")]
    shifted = items.withColumn("skipped", F.explode(indices(stride))).select(
        "item",
        "shape",
        "skipped",
        F.size("words").alias("length"),
        F.slice("words", F.col("skipped") + 1, F.size("words")).alias("words"),
    )
    windows = simhash.window_fingerprints(shifted, shapes).filter(
        F.col("width") == width
    )
    offset = (F.col("skipped") + F.col("start")).alias("offset")
    return windows.select(
        "item", "length", "width", offset, F.col("fingerprint").alias("target")
    )


def _find_candidate_passages(
    windows: DataFrame, targets: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """The item-sized passage around each window that is near one of the targets."""
    fingerprint = F.col("fingerprint")
    target = F.col("target")
    width = F.col("width")
    listed = simhash.index_keys(target, width, search.parts, search.radius)
    index = targets.withColumn("key", F.explode(listed)).drop("width")
    probed = simhash.probe_keys(fingerprint, width, search.parts)
    aligned = F.col("start") - F.col("offset")
    first = F.greatest(aligned, F.lit(0))
    passage = F.slice("words", first + 1, aligned + F.col("length") - first)
    return (
        windows.withColumn("key", F.explode(probed))
        .join(F.broadcast(index), "key")
        .filter(simhash.hamming_distance(fingerprint, target) <= search.radius)
        .select("row_key", "item", first.alias("first_word"), passage.alias("passage"))
    )


def _numbered_shingles(words: Column, size: int) -> Column:
    """Each shingle with the number of its occurrence, so that set overlap respects the weights."""

    def numbered(ordered: Column) -> Column:
        return F.transform(
            ordered,
            lambda shingle, at: F.concat_ws(
                "#", shingle, at - F.array_position(ordered, shingle)
            ),
        )

    return bind(F.sort_array(edited_copies.build_shingles(words, size)), numbered)


def _jaccard(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))
