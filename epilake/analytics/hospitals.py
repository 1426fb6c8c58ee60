"""Hospital bed capacity and occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import HEALTH, HOSPITALIZATIONS
from epilake.functions.days import first_day_of_peak, week_start
from epilake.functions.locations import country
from epilake.functions.values import safe_divide
from epilake.operators.skew import lookup_join
from epilake.session import materialize
from epilake.sources.archive import read_current, read_populations

_PATIENTS_COL = "current_hospitalized_patients"
_BED_RATE_COL = "hospital_beds_per_1000"


def with_bed_capacity(
    locations: DataFrame, populations: DataFrame, health: DataFrame
) -> DataFrame:
    """Add bed capacity from each location's beds per 1,000, falling back to its country's rate."""
    valid_rates = health.filter(F.col(_BED_RATE_COL) > 0).select(
        "location_key", _BED_RATE_COL
    )
    bed_rates = materialize(valid_rates, "bed-rates")
    with_country_rate = lookup_join(
        locations.withColumn("country", country()),
        bed_rates.toDF("country", "country_rate"),
        ["country"],
        spread_by=["location_key"],
    )
    rate_source = (
        F.when(F.col("own_rate").isNotNull(), "own")
        .when(F.col("country_rate").isNotNull(), "country")
        .otherwise("none")
    )
    beds = F.col("population") * F.coalesce("own_rate", "country_rate") / 1000
    return (
        with_country_rate.join(
            bed_rates.toDF("location_key", "own_rate"), "location_key", "left"
        )
        .join(populations.filter("population > 0"), "location_key", "left")
        .select(
            *locations.columns, rate_source.alias("rate_source"), beds.alias("beds")
        )
    )


def compute_weekly_bed_occupancy(
    patients: DataFrame, populations: DataFrame, health: DataFrame
) -> DataFrame:
    """Compute the peak patient count and peak bed occupancy per location and week."""
    weekly_agg = (
        patients.filter(F.col(_PATIENTS_COL).isNotNull())
        .groupBy("location_key", week_start().alias("week_start"))
        .agg(
            F.max(_PATIENTS_COL).alias("peak_patients"),
            first_day_of_peak(_PATIENTS_COL).alias("peak_date"),
        )
    )
    weekly_peaks = materialize(weekly_agg, "weekly-peaks")
    occupancy = safe_divide(F.col("peak_patients"), F.col("beds"))
    return with_bed_capacity(weekly_peaks, populations, health).withColumn(
        "occupancy", occupancy
    )


def hospital_bed_strain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's weekly peak of hospitalized patients relative to bed capacity."""
    return compute_weekly_bed_occupancy(
        read_current(spark, data_dir, HOSPITALIZATIONS, [_PATIENTS_COL]),
        read_populations(spark, data_dir),
        read_current(spark, data_dir, HEALTH, [_BED_RATE_COL]),
    )
