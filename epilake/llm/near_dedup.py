"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

1. Compute a signature for each text and collapse identical texts into one node.
2. Nodes that match in a band form a bucket, whose smallest node is its leader. Buckets with the same
   leader form a candidate group, so a text is fetched once per group rather than per band or pair.
3. Split each group into chunks of bounded size. One task verifies each chunk and returns only the
   edges that connect previously separate components.
4. In multi-chunk groups, prune members with too many unique shingles to be similar to any other.
   Remaining members outside the main component are outliers, and are verified against all others,
   two chunks at a time.

No candidate pair is lost, and the work stays linear both for large clusters of near-duplicates and
for passages shared by many dissimilar texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.batches import map_texts
from epilake.llm.components import connected_components
from epilake.llm.fetch import (
    deduplicate_by_keep_key,
    fetch_texts,
    select_texts_with_locators,
)
from epilake.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    build_weighted_shingles,
)
from epilake.llm.words import rebatch_by_size
from epilake.operators.skew import lookup_join
from epilake.session import materialize

# Prevents rounding errors from rejecting a similarity exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity, LSH and task size settings for near-duplicate detection.

    Two texts are near-duplicates if the probability Jaccard similarity of their count-weighted
    shingles is at least ``threshold``. Banding misses a pair of similarity s with probability
    ``(1 - s ** band_slots) ** bands``: 3 in a million at the defaults. ``chunk_texts`` and
    ``chunk_bytes`` control the size of the verification tasks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    chunk_texts: int = 256
    chunk_bytes: int = 2 << 20


def find_near_duplicates(
    documents: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each row.

    A cluster is a connected component of the similarity graph. Its ``class_id`` is its smallest id,
    which is the one kept. Case, ASCII punctuation and spacing are ignored. Texts shorter than a
    shingle match only if all their words match; texts without words, including null and empty ones,
    match only if they are equal. Rows with the same id and text all count toward ``class_size`` and
    get the same result.
    """
    return _cluster_documents(documents, config).drop("home", "row_key", "keep_key")


def drop_near_duplicates(
    documents: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id."""
    return deduplicate_by_keep_key(documents, _cluster_documents(documents, config))


def _cluster_documents(documents: DataFrame, config: NearDedupConfig) -> DataFrame:
    rows = materialize(_compute_document_signatures(documents, config), "signatures")
    nodes = materialize(_deduplicate_by_digest(rows), "distinct-texts")
    members = materialize(_build_candidate_groups(nodes), "circles")
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    fetched = (
        fetch_texts(documents, candidate_nodes).select("row_key", "text").distinct()
    )
    texts = materialize(
        fetched.join(nodes, "row_key").select("node", "text"), "candidate-texts"
    )
    components = _find_verified_components(members, texts, config)

    labelled = _with_component_labels(
        nodes.select("digest", "node", "count", "first"), components
    )
    clusters = labelled.groupBy("label").agg(
        F.min("first").alias("keep"), F.sum("count").alias("count")
    )
    clusters = materialize(clusters.filter(F.col("count") > 1), "classes")
    duplicates = lookup_join(
        labelled.drop("count"), clusters, ["label"], ["node"], "inner", clusters
    )
    duplicates = duplicates.select("digest", "keep", F.col("count").alias("class_size"))
    class_id = F.coalesce("keep.doc_id", "doc_id")
    return lookup_join(rows, duplicates, ["digest"], ["row"], key_counts=nodes).select(
        "doc_id",
        class_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        class_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "home",
        "row_key",
        F.col("keep.row_key").alias("keep_key"),
    )


def _compute_document_signatures(
    documents: DataFrame, config: NearDedupConfig
) -> DataFrame:
    def add_lsh_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingles = build_weighted_shingles(batch["text"], config.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(shingles, config.bands * config.band_slots),
                config.bands,
            )
            offsets = np.arange(len(band_keys) + 1, dtype=np.int32) * config.bands
            buckets = pa.ListArray.from_arrays(offsets, band_keys.ravel())
            yield batch.drop_columns("text").append_column("buckets", buckets)

    # Fraction of a chunk's capacity that a text uses.
    load = F.greatest(
        F.octet_length("text") / config.chunk_bytes, F.lit(1 / config.chunk_texts)
    )
    rows = select_texts_with_locators(documents).withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "load": F.least(load, F.lit(1.0))}
    )
    signatures = map_texts(
        rows,
        add_lsh_buckets,
        f"{rows.drop('text').schema.toDDL()}, buckets array<long>",
    )
    return signatures.withColumn("row", F.monotonically_increasing_id())


def _deduplicate_by_digest(rows: DataFrame) -> DataFrame:
    first_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    representative = F.min(
        F.struct(F.col("row").alias("node"), "row_key", "home", "load", "buckets")
    )
    return (
        rows.groupBy("digest")
        .agg(
            F.count("*").alias("count"),
            first_row.alias("first"),
            representative.alias("sample"),
        )
        .select("digest", "count", "first", "sample.*")
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    entries = nodes.select("node", "load", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("count")
    )
    shared_buckets = materialize(buckets.filter(F.col("count") > 1), "buckets")
    members = lookup_join(
        entries, shared_buckets, ["bucket"], ["node"], "inner", shared_buckets
    )
    return members.select("leader", "node", "load").distinct()


def _find_verified_components(
    members: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    group_sizes = members.groupBy("leader").agg(
        F.count("*").alias("count"), F.ceil(F.sum("load")).alias("chunks")
    )
    large = materialize(group_sizes.filter(F.col("chunks") > 1), "large-circles")
    components = connected_components(
        _find_similarity_edges(_assign_chunks(members, large), texts, config)
    )
    if large.isEmpty():
        return components
    candidates = lookup_join(members, large, ["leader"], ["node"], "left_semi", large)
    candidates = materialize(
        _with_component_labels(
            _prune_candidates(candidates, large, texts, config), components
        ),
        "crowd",
    )
    extra_edges = materialize(
        _find_similarity_edges(_stray_pairings(candidates, large), texts, config),
        "further-links",
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(extra_edges.union(components))


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("label", F.coalesce("component", "node")).drop("component")


def _random_chunk(num_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "node"), num_chunks)


def _assign_chunks(members: DataFrame, large: DataFrame) -> DataFrame:
    """Assign each member to one chunk and replicate the leader to every chunk of its group."""
    num_chunks = F.coalesce("chunks", F.lit(1))
    leader_chunks = F.when(
        F.col("node") == F.col("leader"), F.sequence(F.lit(0), num_chunks - 1)
    )
    chunk = F.explode(leader_chunks.otherwise(F.array(_random_chunk(num_chunks))))
    members_with_sizes = lookup_join(
        members, large, ["leader"], ["node"], key_counts=large
    )
    assignments = members_with_sizes.select(
        "leader", "node", F.col("node").alias("label"), chunk.alias("chunk")
    )
    return assignments.withColumn("other_chunk", F.col("chunk"))


def _prune_candidates(
    crowd: DataFrame, large: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Drop members of large groups whose similarity upper bound is below the threshold.

    A text's shared weight is the total weight of its shingles that also occur in another text in
    ``crowd``. Two texts with shared weights a and b have similarity at most 1 / (1/a + 1/b - 1).
    Each member's bound is computed against the highest shared weight in its group.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingles = build_weighted_shingles(batch["text"], config.shingle_words)
            columns = [
                batch["node"].take(shingles.owners()),
                shingles.hashes.view("i8"),
                shingles.weights,
            ]
            yield pa.record_batch(columns, names=["node", "shingle", "weight"])

    candidate_texts = texts.join(crowd, "node", "left_semi")
    unique_weights = (
        map_texts(
            candidate_texts, explode_shingles, "node long, shingle long, weight double"
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("node").alias("node"),
            F.min("weight").alias("own"),
        )
        .filter(F.col("texts") == 1)
        .groupBy("node")
        .agg(F.sum("own").alias("own"))
    )
    shared_weight = 1 - F.coalesce("own", F.lit(0.0)) + _FLOAT_TOLERANCE
    scored = crowd.join(unique_weights, "node", "left").withColumn(
        "share", shared_weight
    )
    scored = materialize(scored, "shares")
    max_shared_weights = scored.groupBy("leader").agg(F.max("share").alias("best"))
    upper_bound = 1 / (1 / F.col("share") + 1 / F.col("best") - 1)
    joined = lookup_join(
        scored, max_shared_weights, ["leader"], ["node"], "inner", large
    )
    return joined.filter(upper_bound >= config.threshold).select(
        "leader", "node", "load"
    )


def _stray_pairings(crowd: DataFrame, large: DataFrame) -> DataFrame:
    """Pair each outlier chunk with every other chunk in its group.

    Outliers are the members outside the group's main component. Their chunks are numbered first.
    """
    component_loads = crowd.groupBy("leader", "label").agg(F.sum("load").alias("load"))
    groups = component_loads.groupBy("leader").agg(
        F.max(F.struct("load", "label"))["label"].alias("main"),
        F.ceil(F.max("load")).alias("main_chunks"),
        F.ceil(F.sum("load") - F.max("load")).alias("stray_chunks"),
    )
    outlier_chunks = F.col("stray_chunks")
    main_chunks = F.col("main_chunks")
    groups = materialize(groups.filter(outlier_chunks > 0), "mixed-circles")
    is_outlier = F.col("label") != F.col("main")
    chunk = F.when(is_outlier, _random_chunk(outlier_chunks)).otherwise(
        outlier_chunks + _random_chunk(main_chunks)
    )
    paired_chunks = F.sequence(
        F.lit(0),
        F.when(is_outlier, outlier_chunks + main_chunks).otherwise(outlier_chunks) - 1,
    )
    return (
        lookup_join(crowd, groups, ["leader"], ["node"], "inner", large)
        .select(
            "leader",
            "node",
            "label",
            chunk.alias("own"),
            F.explode(paired_chunks).alias("partner"),
        )
        .filter(F.col("own") != F.col("partner"))
        .select(
            "leader",
            "node",
            "label",
            F.least("own", "partner").alias("chunk"),
            F.greatest("own", "partner").alias("other_chunk"),
        )
    )


def _find_similarity_edges(
    assignments: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    def verify_candidates(candidates: pa.Table) -> pa.Table:
        return _compute_spanning_edges(candidates, config)

    grouped = assignments.join(texts, "node").groupBy("leader", "chunk", "other_chunk")
    return grouped.applyInArrow(verify_candidates, "node long, peer long")


def _compute_spanning_edges(candidates: pa.Table, config: NearDedupConfig) -> pa.Table:
    """Return edges from each ``label`` to the smallest label reachable through similar texts."""
    shingles = build_weighted_shingles(
        candidates["text"].combine_chunks(), config.shingle_words
    )
    min_similarity = config.threshold - _FLOAT_TOLERANCE
    pair_mask = np.triu(similarity_upper_bounds(shingles) >= min_similarity)
    initial_labels = candidates["label"].to_numpy()
    labels = initial_labels.copy()
    for left in range(len(labels)):
        for right in np.flatnonzero(pair_mask[left] & (labels != labels[left])):
            low, high = sorted((labels[left], labels[right]))
            if (
                low != high
                and probability_jaccard(shingles, left, right) >= min_similarity
            ):
                labels[labels == high] = low
    nodes, first_indices = np.unique(initial_labels, return_index=True)
    is_relabelled = labels[first_indices] != nodes
    return pa.table(
        {"node": nodes[is_relabelled], "peer": labels[first_indices][is_relabelled]}
    )
