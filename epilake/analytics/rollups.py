"""Totals and subtotals, grouped by hierarchy depth because parents already include their children."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import (
    DAY_KEY,
    DEMOGRAPHICS,
    EPIDEMIOLOGY,
    HEALTH,
    HOSPITALIZATIONS,
    VACCINATIONS,
)
from epilake.functions.days import week_start
from epilake.functions.development import HDI_THRESHOLDS, HDI_TIERS, tier_index
from epilake.functions.locations import country, depth
from epilake.functions.values import per_100k
from epilake.operators.joins import left_join_all
from epilake.sources.archive import read_current

_SUM_MEASURES = {
    "confirmed": "new_confirmed",
    "deceased": "new_deceased",
    "admissions": "new_hospitalized_patients",
    "doses": "new_vaccine_doses_administered",
}

_LIFE_EXPECTANCY_TIERS = ("under_70", "under_80", "80_plus")
_LIFE_EXPECTANCY_THRESHOLDS = (70, 80)


def compute_country_week_totals(silver: DataFrame) -> DataFrame:
    """Cube totals by country and week within each depth. A null dimension means all values.

    Daily rows are pre-aggregated by week, so the grouping sets expand a seventh as many rows.
    """
    weekly_totals = (
        silver.groupBy("location_key", week_start().alias("week_start"))
        .agg(
            F.count("*").alias("row_count"),
            *(F.sum(measure).alias(name) for name, measure in _SUM_MEASURES.items()),
        )
        .withColumns({"depth": depth(), "country": country()})
    )
    return _cube_per_depth(weekly_totals, "country", "week_start").agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("location_key").alias("locations"),
        *(F.sum(name).alias(name) for name in _SUM_MEASURES),
    )


def compute_mortality_by_tier(
    deaths: DataFrame, demographics: DataFrame, health: DataFrame
) -> DataFrame:
    """Compute deaths per 100,000 by HDI and life expectancy tier at each depth, with subtotals."""
    deaths_by_location = (
        deaths.filter("new_deceased IS NOT NULL")
        .groupBy("location_key")
        .agg(F.sum("new_deceased").alias("deaths"))
        .join(demographics.filter("population > 0"), "location_key")
        .join(health, "location_key", "left")
        .withColumns(
            {
                "depth": depth(),
                "hdi_band": _tier_label(
                    "human_development_index", HDI_THRESHOLDS, HDI_TIERS
                ),
                "life_band": _tier_label(
                    "life_expectancy",
                    _LIFE_EXPECTANCY_THRESHOLDS,
                    _LIFE_EXPECTANCY_TIERS,
                ),
            }
        )
    )
    return (
        _cube_per_depth(deaths_by_location, "hdi_band", "life_band")
        .agg(
            F.count("*").alias("locations"),
            F.sum("deaths").alias("deaths"),
            F.sum("population").alias("population"),
        )
        .fillna("all", ["hdi_band", "life_band"])
        .withColumn("deaths_per_100k", per_100k("deaths"))
    )


def weekly_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the silver rows' cases, deaths, admissions and doses by country and week."""
    base_df, *other_dfs = (
        read_current(
            spark,
            data_dir,
            feed,
            [m for m in _SUM_MEASURES.values() if m in feed.measures],
        )
        for feed in (EPIDEMIOLOGY, HOSPITALIZATIONS, VACCINATIONS)
    )
    return compute_country_week_totals(left_join_all(base_df, other_dfs, DAY_KEY))


def mortality_by_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths per 100,000 people by human development and life expectancy tier."""
    return compute_mortality_by_tier(
        read_current(spark, data_dir, EPIDEMIOLOGY, ["new_deceased"]),
        read_current(
            spark, data_dir, DEMOGRAPHICS, ["population", "human_development_index"]
        ),
        read_current(spark, data_dir, HEALTH, ["life_expectancy"]),
    )


def _cube_per_depth(df: DataFrame, first_dim: str, second_dim: str) -> GroupedData:
    grouping_sets = [
        ["depth", first_dim, second_dim],
        ["depth", first_dim],
        ["depth", second_dim],
        ["depth"],
    ]
    return df.groupingSets(grouping_sets, "depth", first_dim, second_dim)


def _tier_label(
    measure: str, thresholds: Sequence[float], tiers: Sequence[str]
) -> Column:
    return F.coalesce(
        F.get(F.lit(list(tiers)), tier_index(measure, thresholds)), F.lit("unknown")
    )
