"""Cluster locations into peer groups with k-means on development, life expectancy and age.

Clusters are initialized from the four standard human development index tiers. A k-means iteration
never increases the sum of squared distances, so the clusters are at least as compact as those
tiers, and the result is deterministic. Spark ML's k-means supports only random initialization.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import DEMOGRAPHICS, HEALTH
from epilake.functions.development import (
    HDI_THRESHOLDS,
    HDI_TIERS,
    population_share_60_plus,
    tier_index,
)
from epilake.functions.values import has_multiple_values
from epilake.session import materialize
from epilake.sources.archive import read_current

FEATURES = ("human_development_index", "life_expectancy", "older_share")

_MAX_ITERATIONS = 300
_DISTANCE_EPSILON = 1e-12


def cluster_locations(
    demographics: DataFrame, health: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Assign a ``cluster_id`` from 0 to 3 to each location that has all three features.

    At most a ``tolerance`` fraction of locations is closer to another centroid than to its own.
    Each iteration runs one aggregation over the locations and collects one row per cluster.
    """
    locations = demographics.withColumn("older_share", population_share_60_plus()).join(
        health, "location_key"
    )
    points = materialize(
        locations.select("location_key", *FEATURES).dropna(), "peer-features"
    )
    variances = points.agg(
        *(F.when(has_multiple_values(name), F.var_pop(name)) for name in FEATURES)
    ).first()
    weights = [1 / variance if variance else 0.0 for variance in variances]

    prev_cluster_id = F.lit(-1)
    cluster_id = tier_index(FEATURES[0], HDI_THRESHOLDS)
    distance = F.lit(0.0)
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            points.withColumns(
                {
                    "earlier": prev_cluster_id,
                    "cluster_id": cluster_id,
                    "distance": distance,
                }
            )
            .groupBy("cluster_id")
            .agg(
                F.array(*map(F.avg, FEATURES)).alias("mean"),
                F.count("*").alias("size"),
                F.count_if(F.col("cluster_id") != F.col("earlier")).alias("moved"),
                F.max("distance").alias("radius"),
                F.array(*(F.max_by(name, "distance") for name in FEATURES)).alias(
                    "outermost"
                ),
            )
            .collect()
        )
        centroids = {row.cluster_id: row.mean for row in clusters}
        empty_cluster_ids = set(range(len(HDI_TIERS))) - set(centroids)
        widest_cluster = max(clusters, key=lambda row: row.radius, default=None)
        if (
            empty_cluster_ids
            and widest_cluster
            and widest_cluster.radius > _DISTANCE_EPSILON
        ):
            centroids[min(empty_cluster_ids)] = widest_cluster.outermost
        elif sum(row.moved for row in clusters) <= tolerance * sum(
            row.size for row in clusters
        ):
            return points.withColumn("cluster_id", prev_cluster_id)
        nearest = _find_nearest_centroid(centroids, weights)
        prev_cluster_id = cluster_id
        cluster_id = nearest["cluster_id"]
        distance = nearest["distance"]
    raise RuntimeError(f"the peer groups did not settle within {_MAX_ITERATIONS} steps")


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into four peer groups by development, life expectancy and share aged 60+."""
    return cluster_locations(
        read_current(spark, data_dir, DEMOGRAPHICS),
        read_current(spark, data_dir, HEALTH, ["life_expectancy"]),
    )


def _find_nearest_centroid(
    centroids: Mapping[int, Sequence[float]], weights: Sequence[float]
) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its ``cluster_id``."""
    candidates = []
    for cluster_id, centroid in centroids.items():
        terms = zip(weights, FEATURES, centroid)
        distance_sql = " + ".join(
            f"{weight}D * pow({name} - {coord}D, 2)" for weight, name, coord in terms
        )
        candidates.append(
            f"struct({distance_sql} AS distance, {cluster_id} AS cluster_id)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")
