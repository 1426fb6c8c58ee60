"""Repair non-monotonic cumulative totals with isotonic regression.

Uses the pool adjacent violators algorithm (Ayer et al., 1955). Each series is collected into one
array, bounded in size by the number of calendar days, and fitted with built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import DAY_KEY, EPIDEMIOLOGY
from epilake.sources.archive import read_current

METRICS = ("confirmed", "deceased", "recovered", "tested")


def fit_isotonic(values: Column) -> Column:
    """Return the non-decreasing least-squares fit to an array of integers."""

    def build_pool(count: Column, total: Column, size: Column, mean: Column) -> Column:
        """Build a pool struct. ``count`` and ``total`` are cumulative through the end of the pool."""
        fields = {"count": count, "total": total, "size": size, "mean": mean}
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def add_value(pools: Column, value: Column) -> Column:
        last_pool = F.element_at(pools, -1)
        count = last_pool["count"] + 1
        total = last_pool["total"] + value

        def compute_mean_after(pool: Column) -> Column:
            return (total - pool["total"]) / (count - pool["count"])

        def append_merged_pool(retained_pools: Column) -> Column:
            previous = F.element_at(retained_pools, -1)
            merged = build_pool(
                count, total, count - previous["count"], compute_mean_after(previous)
            )
            return F.array_append(retained_pools, merged)

        non_violating_pools = F.filter(
            pools, lambda pool: pool["mean"] <= compute_mean_after(pool)
        )
        retained_pools = F.when(value >= last_pool["mean"], pools).otherwise(
            non_violating_pools
        )
        return F.transform(F.array(retained_pools), append_merged_pool)[0]

    initial_pools = F.array(
        build_pool(F.lit(0), F.lit(0), F.lit(0), F.lit(float("-inf")))
    ).cast("array<struct<count: int, total: bigint, size: int, mean: double>>")
    pools = F.aggregate(values, initial_pools, add_value)
    return F.flatten(
        F.transform(pools, lambda pool: F.array_repeat(pool["mean"], pool["size"]))
    )


def repair_cumulative_totals(cases: DataFrame) -> DataFrame:
    """Return ``reported``, ``repaired`` and its ``increase`` per location, date and metric."""
    totals = cases.select(
        *DAY_KEY, *(F.col(f"cumulative_{name}").alias(name) for name in METRICS)
    )
    series = (
        totals.unpivot(list(DAY_KEY), list(METRICS), "metric", "reported")
        .filter("reported IS NOT NULL")
        .groupBy("location_key", "metric")
        .agg(F.sort_array(F.collect_list(F.struct("date", "reported"))).alias("days"))
        .withColumn("fitted", fit_isotonic(F.col("days.reported")))
    )

    def add_repaired_fields(day: Column, index: Column) -> Column:
        repaired = F.get("fitted", index)
        increase = repaired - F.get("fitted", index - 1)
        return day.withField("repaired", repaired).withField("increase", increase)

    days = series.select(
        "location_key", "metric", F.inline(F.transform("days", add_repaired_fields))
    )
    return days.select(*DAY_KEY, "metric", "reported", "repaired", "increase")


def cumulative_total_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the closest non-decreasing series to each location's cumulative totals."""
    measures = [f"cumulative_{name}" for name in METRICS]
    return repair_cumulative_totals(
        read_current(spark, data_dir, EPIDEMIOLOGY, measures)
    )
