"""Iterative proportional fitting (raking) of local age structures to their parent's age shares.

After any number of iterations, a child's bands equal its initial values times one factor per band,
rescaled to its population. The only state a sibling group needs between iterations is therefore
its nine factors. Groups within the size limit run all iterations in a single row; larger groups
are distributed and need one aggregation per iteration. Both paths produce the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import AGE_BANDS, DEMOGRAPHICS
from epilake.functions.locations import parent
from epilake.functions.values import row_sum
from epilake.operators.skew import lookup_join
from epilake.session import materialize
from epilake.sources.archive import read_current


def rake_age_bands(
    demographics: DataFrame, iterations: int = 20, children_per_task: int = 10_000
) -> DataFrame:
    """Return the raked ``persons`` count per child location and age band.

    Each iteration scales every band across the siblings to match the parent's share for that band,
    then scales each child's bands to sum to its own population.
    """
    if iterations < 1:
        raise ValueError("raking takes at least one sweep")
    members = materialize(_build_sibling_groups(demographics), "raking-members")
    is_small = F.col("siblings") <= children_per_task
    fitted = _rake_single_task(members.filter(is_small), iterations - 1)
    if not (large_groups := members.filter(~is_small)).isEmpty():
        fitted = fitted.unionByName(
            _rake_distributed(large_groups, iterations - 1, children_per_task)
        )
    persons = _multiply_arrays(
        _scale_to_population(F.col("child"), F.col("factors")), F.col("factors")
    )
    persons_by_band = F.map_from_arrays(F.lit(list(AGE_BANDS)), persons)
    return fitted.select(
        "child.location_key", F.explode(persons_by_band).alias("age_band", "persons")
    )


def age_structure_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake local age structures to match local populations and the parent's age shares."""
    return rake_age_bands(
        read_current(spark, data_dir, DEMOGRAPHICS, ["population", *AGE_BANDS])
    )


def _build_sibling_groups(demographics: DataFrame) -> DataFrame:
    """Return each ``child`` with its group size, band ``targets`` and first-iteration ``factors``."""
    even_split = F.col("population") / len(AGE_BANDS)
    initial_bands = [
        F.when(F.col(band) > 0, F.col(band)).otherwise(even_split) for band in AGE_BANDS
    ]
    children = (
        demographics.filter("population > 0")
        .withColumns({"family": parent(), "bands": F.array(*initial_bands)})
        .filter("family IS NOT NULL")
        .select(
            "family", F.struct("location_key", "population", "bands").alias("child")
        )
    )
    parents = demographics.filter(
        " AND ".join(f"{band} > 0" for band in AGE_BANDS)
    ).select(
        F.col("location_key").alias("family"),
        F.transform(F.array(*AGE_BANDS), lambda band: band / row_sum(AGE_BANDS)).alias(
            "shares"
        ),
    )
    groups = (
        children.groupBy("family")
        .agg(
            F.count("*").alias("siblings"),
            F.sum("child.population").alias("people"),
            _sum_by_band("child.bands").alias("sums"),
        )
        .join(parents, "family")
        .withColumn(
            "targets", F.transform("shares", lambda share: share * F.col("people"))
        )
        .select(
            "family",
            "siblings",
            "targets",
            _compute_scaling_factors(F.col("sums")).alias("factors"),
        )
    )
    return lookup_join(children, groups, ["family"], ["child.location_key"], "inner")


def _rake_single_task(members: DataFrame, iterations: int) -> DataFrame:
    def update_factors(factors: Column, _: Column) -> Column:
        def add_child_bands(sums: Column, child: Column) -> Column:
            return F.zip_with(
                sums, _scale_to_population(child, factors), lambda a, b: a + b
            )

        return _compute_scaling_factors(
            F.aggregate("children", F.lit([0.0] * len(AGE_BANDS)), add_child_bands)
        )

    return (
        members.groupBy("family")
        .agg(
            F.first("targets").alias("targets"),
            F.first("factors").alias("factors"),
            F.collect_list("child").alias("children"),
        )
        .withColumn(
            "factors",
            F.aggregate(
                F.array_repeat(F.lit(0), iterations), "factors", update_factors
            ),
        )
        .select(F.explode("children").alias("child"), "factors")
    )


def _rake_distributed(
    members: DataFrame, iterations: int, children_per_task: int
) -> DataFrame:
    num_salts = F.ceil(F.col("siblings") / children_per_task)
    salt = F.pmod(F.xxhash64("child.location_key"), num_salts)
    children = members.select("family", "child", salt.alias("slice"))

    def join_children(groups: DataFrame) -> DataFrame:
        salted_groups = groups.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return children.join(
            materialize(salted_groups, "raking-factors"), ["family", "slice"]
        )

    fitted = members
    for _ in range(iterations):
        groups = (
            fitted.withColumn(
                "scaled", _scale_to_population(F.col("child"), F.col("factors"))
            )
            .groupBy("family", "siblings", "targets")
            .agg(_sum_by_band("scaled").alias("sums"))
            .withColumn("factors", _compute_scaling_factors(F.col("sums")))
        )
        fitted = join_children(groups)
    return fitted.select("child", "factors")


def _scale_to_population(child: Column, factors: Column) -> Column:
    """Scale the child's initial bands so their sum, weighted by ``factors``, equals its population."""
    return F.aggregate(
        _multiply_arrays(child["bands"], factors),
        F.lit(0.0),
        lambda acc, persons: acc + persons,
        lambda total: F.transform(
            child["bands"], lambda band: band * child["population"] / total
        ),
    )


def _compute_scaling_factors(sums: Column) -> Column:
    return F.zip_with("targets", sums, lambda target, band_sum: target / band_sum)


def _multiply_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _sum_by_band(column: str) -> Column:
    return F.array(*(F.sum(F.col(column)[index]) for index in range(len(AGE_BANDS))))
