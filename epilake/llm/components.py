"""Distributed connected components for graphs too large for a single machine.

Alternates large-star and small-star steps, following Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Converges in a logarithmic number of rounds, even on path graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.operators.skew import lookup_join
from epilake.session import materialize

_EDGES_PER_SLICE = 250


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``component``, given an edge list with ``node`` and ``peer`` columns.

    A component's id is its smallest node, which is omitted from the output. To handle skew,
    neighbours are only reduced through partial aggregation, and the edges of high-degree nodes
    are joined in slices.
    """
    endpoints = [
        F.greatest("node", "peer").alias("high"),
        F.least("node", "peer").alias("low"),
    ]
    edges_df = pairs_df.select(*endpoints)
    while True:
        edges_df = materialize(
            edges_df.filter(F.col("high") != F.col("low")).distinct(), "edges"
        )
        if _is_star_forest(edges_df):
            return edges_df.toDF("node", "component")
        edges_df = _small_star(materialize(_large_star(edges_df), "stars"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges_df, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_min_neighbour(edges_df, "high").select(
        source.alias("high"), F.col("least").alias("low")
    )


def _with_min_neighbour(edges_df: DataFrame, endpoint: str) -> DataFrame:
    """Add ``least`` to each edge: the minimum of the given endpoint's smaller neighbours."""
    min_neighbour_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF(endpoint, "least")
    )
    return lookup_join(
        edges_df,
        min_neighbour_df,
        [endpoint],
        ["high", "low"],
        slice_rows=_EDGES_PER_SLICE,
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
