"""An exact search for edited copies of items, in built-in functions only.

A passage of similarity ``t`` holds at least the share ``t`` of an item's shingles, so it cannot
avoid a larger share than ``1 - t`` of them. That many of the item's rarest shingles are its
anchors. Around each one in a document, the item is compared with the passage at every position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.expressions import bind, indices


def build_shingles(words: Column, size: int) -> Column:
    """All runs of ``size`` words, in order. Fewer words than that make one shingle."""
    starts = indices(F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.transform(
        starts, lambda at: F.array_join(F.slice(words, at + 1, size), " ")
    )


def select_anchors(items: DataFrame, size: int, threshold: float) -> DataFrame:
    """Per ``item`` its ``n_shingles``, and the ``key`` of each of its anchors."""
    total = F.col("n_shingles")
    keyed = _hash_shingles(items, size).select(
        "item", "key", (F.size("words") - size + 1).alias("n_shingles")
    )
    rarer = F.row_number().over(Window.partitionBy("item").orderBy("count", "key")) - 1
    return (
        keyed.join(keyed.groupBy("key").count(), "key")
        .withColumn("best_without_rarer", (total - rarer) / total)
        .filter(F.col("best_without_rarer") >= threshold)
        .select("item", "n_shingles", "key")
        .distinct()
    )


def extract_anchor_contexts(
    texts: DataFrame, anchors: DataFrame, size: int
) -> DataFrame:
    """Per anchor in a text, a ``context`` that covers all item-sized passages that hold it.

    The first of them would begin at word ``earliest``, which may lie before the text. Anchors in
    one item-sized block give equal rows, so that a copy is examined at most twice.
    """
    total = F.col("n_shingles")
    block = F.col("at") - F.col("at") % total
    earliest = block - total + 1
    end = block + 2 * total + size - 2
    first = F.greatest(earliest, F.lit(0))
    context = F.slice("words", first + 1, end - first)
    return (
        _hash_shingles(texts, size)
        .join(F.broadcast(anchors), "key")
        .select("row_key", "item", earliest.alias("earliest"), context.alias("context"))
    )


def find_closest_passages(pairs: DataFrame, size: int) -> DataFrame:
    """Add ``similarity`` and ``first_word`` of the passage in ``context`` most like ``words``."""
    found = build_shingles(F.col("context"), size)
    own = build_shingles(F.col("words"), size)
    closest = bind(
        found, lambda found: bind(own, lambda own: _best_passage_match(found, own))
    )
    return pairs.select("*", F.inline(F.array(closest))).drop("order")


def _hash_shingles(rows: DataFrame, size: int) -> DataFrame:
    placed = rows.withColumn("at", F.explode(indices(F.size("words") - size + 1)))
    words = (F.col("words")[F.col("at") + place] for place in range(size))
    return placed.withColumn("key", F.xxhash64(*words))


def _best_passage_match(found: Column, own: Column) -> Column:
    total, earliest = F.size(own), F.col("earliest")
    origin = F.greatest(earliest, F.lit(0))
    starts = F.sequence(earliest - origin, earliest - origin + 2 * total - 2)

    def passage(start: Column, credits: Column) -> Column:
        first = F.greatest(start, F.lit(0))
        length = F.least(start + total, F.size(found)) - first
        counted = F.filter(
            credits, lambda credit: start.between(credit["from"], credit["to"])
        )

        def scored(overlap: Column) -> Column:
            similarity = overlap / (total + length - overlap)
            return F.struct(
                (-similarity).alias("order"),
                (origin + first).alias("first_word"),
                similarity.alias("similarity"),
            )

        return bind(F.size(counted), scored)

    return bind(
        _overlap_start_ranges(found, own),
        lambda credits: F.array_min(
            F.transform(starts, lambda start: passage(start, credits))
        ),
    )


def _overlap_start_ranges(found: Column, own: Column) -> Column:
    """Per shared shingle, the range of starts of the passages to whose overlap it adds.

    Those hold it, and before it fewer of its kind than the item has.
    """

    def credit(at: Column, shared: Column) -> Column:
        weight = F.size(F.filter(own, lambda shingle: shingle == found[at]))
        before = F.filter(
            shared, lambda other: (other < at) & (found[other] == found[at])
        )
        excluded = F.greatest(at - F.size(own), F.try_element_at(before, -weight))
        return F.struct((excluded + 1).alias("from"), at.alias("to"))

    places = F.filter(
        indices(F.size(found)), lambda at: F.array_contains(own, found[at])
    )
    return bind(
        places, lambda shared: F.transform(shared, lambda at: credit(at, shared))
    )
