"""Per-capita case metrics: rolling incidence, outbreaks, hotspots and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.feeds import DAY_KEY, EPIDEMIOLOGY
from epilake.functions.days import (
    location_date_window,
    date_range_window,
    first_day_of_peak,
    week_start,
)
from epilake.functions.locations import country
from epilake.functions.values import per_100k
from epilake.sources.archive import read_current, read_populations

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def compute_seven_day_incidence(cases: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute rolling cases and incidence over seven calendar days, plus the prior window's sum."""
    rolling_sums = cases.select(
        *DAY_KEY,
        F.sum("new_confirmed").over(date_range_window(-6, 0)).alias("cases_7d"),
        F.count("new_confirmed")
        .over(date_range_window(-6, 0))
        .cast("int")
        .alias("days_reported"),
        F.sum("new_confirmed").over(date_range_window(-13, -7)).alias("previous_7d"),
    )
    return rolling_sums.join(populations, "location_key", "left").select(
        *rolling_sums.columns, per_100k("cases_7d").alias("incidence")
    )


def detect_outbreaks(
    cases: DataFrame, populations: DataFrame, threshold: float = 150
) -> DataFrame:
    """Find runs of consecutive days with a seven-day incidence of at least ``threshold``."""
    high_incidence_days = (
        cases.select(
            *DAY_KEY,
            F.sum("new_confirmed").over(date_range_window(-6, 0)).alias("cases_7d"),
        )
        .join(populations.filter("population > 0"), "location_key")
        .filter(F.col("cases_7d") * 100_000 >= threshold * F.col("population"))
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    island_id = F.unix_date("date") - F.row_number().over(location_date_window())
    return (
        high_incidence_days.withColumn("run", island_id)
        .groupBy("location_key", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.max("cases_7d").alias("peak_cases_7d"),
            first_day_of_peak("cases_7d").alias("peak_date"),
        )
        .drop("run")
    )


def find_hotspots(
    cases: DataFrame, populations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` sub-national locations by incidence per country and week.

    Spark applies the limit in each task before the shuffle, so large countries do not cause skew.
    """
    rank_window = Window.partitionBy("country", "week_start").orderBy(
        F.desc("incidence"), "location_key"
    )
    return (
        cases.filter(
            F.col("new_confirmed").isNotNull() & F.col("location_key").contains("_")
        )
        .groupBy("location_key", week_start().alias("week_start"))
        .agg(F.sum("new_confirmed").alias("cases"))
        .join(populations.filter("population > 0"), "location_key")
        .withColumns({"country": country(), "incidence": per_100k("cases")})
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("country", "week_start", "place", "location_key", "cases", "incidence")
    )


def compute_incidence_quantiles(
    cases: DataFrame, populations: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of daily incidence across locations, using a mergeable sketch."""
    fractions = [percentile / 100 for percentile in percentiles]
    approx_quantiles = F.percentile_approx(
        per_100k("new_confirmed"), fractions, _QUANTILE_ACCURACY
    )
    return (
        cases.filter("new_confirmed IS NOT NULL")
        .join(populations.filter("population > 0"), "location_key")
        .groupBy("date")
        .agg(
            F.count("*").alias("location_count"),
            F.map_from_arrays(F.lit(list(percentiles)), approx_quantiles).alias(
                "quantiles"
            ),
        )
        .select("*", F.explode("quantiles").alias("percentile", "incidence"))
        .select("date", "percentile", "location_count", "incidence")
    )


def rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven-day cases and incidence per 100,000 people for each location and date."""
    return compute_seven_day_incidence(*_load_cases_and_populations(spark, data_dir))


def outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's periods of high seven-day incidence, with their peaks."""
    return detect_outbreaks(*_load_cases_and_populations(spark, data_dir))


def weekly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sub-national locations by incidence per country and week."""
    return find_hotspots(*_load_cases_and_populations(spark, data_dir))


def approx_incidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of daily incidence across all locations."""
    return compute_incidence_quantiles(*_load_cases_and_populations(spark, data_dir))


def _load_cases_and_populations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    cases = read_current(spark, data_dir, EPIDEMIOLOGY, ["new_confirmed"])
    return cases, read_populations(spark, data_dir)
