"""Regional mobility indices and lagged correlation between mobility and cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import DAY_KEY, EPIDEMIOLOGY, MOBILITY
from epilake.functions.days import value_at_day_offset
from epilake.functions.locations import parent
from epilake.functions.values import safe_divide, has_multiple_values
from epilake.sources.archive import read_current, read_populations

_RETAIL_MOBILITY_COL = "mobility_retail_and_recreation"


def compute_regional_index(mobility: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute the population-weighted mean mobility of direct children per parent and date."""
    population = F.col("population")

    def weighted_mean(measure: str) -> Column:
        weight = F.when(F.col(measure).isNotNull(), population)
        return safe_divide(F.sum(F.col(measure) * population), F.sum(weight)).alias(
            measure
        )

    return (
        mobility.withColumn("parent_key", parent())
        .filter("parent_key IS NOT NULL")
        .join(populations.filter(population > 0), "location_key")
        .groupBy("parent_key", "date")
        .agg(
            F.count("*").alias("child_count"),
            F.sum(population).alias("covered_population"),
            *map(weighted_mean, MOBILITY.measures),
        )
    )


def compute_lagged_correlation(
    mobility: DataFrame,
    cases: DataFrame,
    lags: Sequence[int] = (0, 7, 14, 21, 28),
    min_pairs: int = 30,
) -> DataFrame:
    """Compute the Pearson correlation of retail mobility with later cases per location and lag.

    The pairs for all lags are built in a single pass over each location's date-sorted rows.
    """
    joined = mobility.select(*DAY_KEY, _RETAIL_MOBILITY_COL).join(
        cases.select(*DAY_KEY, "new_confirmed"), list(DAY_KEY), "full"
    )
    cases_by_lag = F.map_from_arrays(
        F.lit(list(lags)),
        F.array(*(value_at_day_offset("new_confirmed", lag) for lag in lags)),
    )
    both_vary = has_multiple_values(_RETAIL_MOBILITY_COL) & has_multiple_values("cases")
    stddev_product = F.when(
        both_vary, F.stddev_pop(_RETAIL_MOBILITY_COL) * F.stddev_pop("cases")
    )
    return (
        joined.withColumn("later", cases_by_lag)
        .filter(F.col(_RETAIL_MOBILITY_COL).isNotNull())
        .select(
            "location_key",
            _RETAIL_MOBILITY_COL,
            F.explode("later").alias("lag_days", "cases"),
        )
        .filter("cases IS NOT NULL")
        .groupBy("location_key", "lag_days")
        .agg(
            F.count("*").cast("int").alias("pair_count"),
            safe_divide(
                F.covar_pop(_RETAIL_MOBILITY_COL, "cases"), stddev_product
            ).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def mobility_regional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily mobility index per parent location, weighted by its children's populations."""
    mobility = read_current(spark, data_dir, MOBILITY)
    return compute_regional_index(mobility, read_populations(spark, data_dir))


def mobility_case_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each location's retail mobility with its cases zero to four weeks later."""
    return compute_lagged_correlation(
        read_current(spark, data_dir, MOBILITY, [_RETAIL_MOBILITY_COL]),
        read_current(spark, data_dir, EPIDEMIOLOGY, ["new_confirmed"]),
    )
