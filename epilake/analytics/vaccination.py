"""Vaccination reports: coverage milestones, manufacturer shares and as-of totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import (
    EPIDEMIOLOGY,
    VACCINATIONS,
    VACCINE_MANUFACTURERS,
    get_manufacturer_column,
)
from epilake.functions.days import last_non_null, month_start
from epilake.functions.values import array_sum, safe_divide
from epilake.operators.joins import as_of_join
from epilake.sources.archive import read_current, read_populations

_VACCINATED_COL = "cumulative_persons_vaccinated"
_FULLY_VACCINATED_COL = "cumulative_persons_fully_vaccinated"
_NEW_DOSES_COL = "new_vaccine_doses_administered"
_TOTAL_DOSES_COL = "cumulative_vaccine_doses_administered"


def compute_coverage_milestones(
    vaccinations: DataFrame,
    populations: DataFrame,
    target_percents: Sequence[int] = (1, 10, 25, 50),
) -> DataFrame:
    """Find the dates each location started vaccinating and first reached each coverage target."""

    def build_milestone(target_percent: int) -> Column:
        is_reached = F.col(_VACCINATED_COL) * 100 >= target_percent * F.col(
            "population"
        )
        reached_date = F.min(F.when(is_reached, F.col("date")))
        return F.struct(
            F.lit(target_percent).alias("target_percent"),
            reached_date.alias("reached_date"),
        )

    return (
        vaccinations.filter(F.col(_VACCINATED_COL) > 0)
        .join(populations.filter("population > 0"), "location_key")
        .groupBy("location_key")
        .agg(
            F.min("date").alias("start_date"),
            F.array(*map(build_milestone, target_percents)).alias("targets"),
        )
        .select("location_key", "start_date", F.inline("targets"))
        .withColumn("days_needed", F.datediff("reached_date", "start_date"))
        .select(
            "location_key",
            "target_percent",
            "start_date",
            "reached_date",
            "days_needed",
        )
    )


def compute_manufacturer_shares(vaccinations: DataFrame) -> DataFrame:
    """Compute doses, cumulative doses and dose share per location, month and manufacturer.

    Aggregating in wide format and unpivoting afterwards requires only one shuffle.
    """
    manufacturer_aggs = [
        F.struct(
            F.lit(manufacturer).alias("maker"),
            F.sum(get_manufacturer_column(_NEW_DOSES_COL, manufacturer)).alias("doses"),
            last_non_null(
                get_manufacturer_column(_TOTAL_DOSES_COL, manufacturer)
            ).alias("total_doses"),
        )
        for manufacturer in VACCINE_MANUFACTURERS
    ]
    return (
        vaccinations.groupBy("location_key", month_start().alias("month_start"))
        .agg(F.array(*manufacturer_aggs).alias("makers"))
        .withColumn("all_doses", array_sum(F.array_compact("makers.doses")))
        .select("location_key", "month_start", "all_doses", F.inline("makers"))
        .filter("doses IS NOT NULL")
        .withColumn("dose_share", safe_divide(F.col("doses"), F.col("all_doses")))
        .drop("all_doses")
    )


def with_vaccination_total(df: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Add the location's latest fully vaccinated count as of each date, and its age in days."""
    totals = vaccinations.filter(F.col(_FULLY_VACCINATED_COL).isNotNull()).select(
        "location_key",
        F.col("date").alias("vaccination_date"),
        F.col(_FULLY_VACCINATED_COL).alias("fully_vaccinated"),
    )
    joined = as_of_join(
        df, totals, ["location_key"], on="date", known_on="vaccination_date"
    )
    return joined.withColumn("age_days", F.datediff("date", "vaccination_date"))


def vaccination_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates each location first reached 1, 10, 25 and 50 percent vaccine coverage."""
    vaccinations = read_current(spark, data_dir, VACCINATIONS, [_VACCINATED_COL])
    return compute_coverage_milestones(vaccinations, read_populations(spark, data_dir))


def vaccine_maker_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturer's monthly doses, cumulative doses and share per location."""
    measures = [
        get_manufacturer_column(measure, manufacturer)
        for manufacturer in VACCINE_MANUFACTURERS
        for measure in (_NEW_DOSES_COL, _TOTAL_DOSES_COL)
    ]
    return compute_manufacturer_shares(
        read_current(spark, data_dir, VACCINATIONS, measures)
    )


def vaccination_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join epidemiology rows to the latest vaccination total, which silver may lack."""
    return with_vaccination_total(
        read_current(spark, data_dir, EPIDEMIOLOGY, ["new_confirmed", "new_deceased"]),
        read_current(spark, data_dir, VACCINATIONS, [_FULLY_VACCINATED_COL]),
    )
