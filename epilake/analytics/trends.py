"""Per-location time series: forward fill, positivity, fatality, growth and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.feeds import EPIDEMIOLOGY
from epilake.functions.days import (
    location_date_window,
    month_start,
    value_at_day_offset,
    week_start,
)
from epilake.functions.values import all_not_null, safe_divide
from epilake.sources.archive import read_current


def forward_fill(df: DataFrame, measure: str, max_fill_days: int = 14) -> DataFrame:
    """Forward-fill ``measure`` for up to ``max_fill_days`` days in each gap between observations."""
    gap_days = F.datediff(F.lead("date").over(location_date_window()), "date") - 1
    return (
        df.filter(F.col(measure).isNotNull())
        .withColumn(
            "reach", F.least(F.coalesce(gap_days, F.lit(0)), F.lit(max_fill_days))
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), "reach")))
        .select(
            "location_key",
            F.date_add("date", "age").alias("date"),
            F.col("date").alias("source_date"),
            measure,
            (F.col("age") > 0).alias("is_filled"),
        )
    )


def compute_monthly_ratios(
    epidemiology: DataFrame, death_lag_days: int = 14
) -> DataFrame:
    """Compute test positivity and the lagged case fatality ratio per location and month."""
    return (
        epidemiology.withColumn(
            "earlier_cases", value_at_day_offset("new_confirmed", -death_lag_days)
        )
        .groupBy("location_key", month_start().alias("month_start"))
        .agg(
            *_paired_ratio_aggs("positivity", "new_confirmed", "new_tested"),
            *_paired_ratio_aggs("fatality", "new_deceased", "earlier_cases"),
        )
    )


def compute_monthly_growth(cases: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a log-linear least-squares regression to daily cases per location and month."""
    log_cases = F.log("new_confirmed")
    day_index = F.dayofmonth("date") - 1
    return (
        cases.filter("new_confirmed > 0")
        .groupBy("location_key", month_start().alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.exp(F.regr_slope(log_cases, day_index)).alias("daily_factor"),
            F.exp(F.regr_intercept(log_cases, day_index)).alias("start_cases"),
        )
        .filter(F.col("day_count") >= min_days)
    )


def compute_weekday_factors(cases: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Compute the ratio of cases to the week's daily mean per location and ISO weekday.

    Only fully reported weeks are used. Dividing a day's cases by its factor removes the weekly
    seasonality of testing and reporting.
    """
    week_window = Window.partitionBy("location_key", week_start())
    return (
        cases.filter("new_confirmed >= 0")
        .withColumns(
            {
                "days": F.count("*").over(week_window),
                "even": F.avg("new_confirmed").over(week_window),
            }
        )
        .filter("days = 7")
        .groupBy("location_key", (F.weekday("date") + 1).alias("weekday"))
        .agg(
            F.count("*").cast("int").alias("week_count"),
            safe_divide(F.sum("new_confirmed"), F.sum("even")).alias("factor"),
        )
        .filter(F.col("week_count") >= min_weeks)
    )


def daily_panel_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's cumulative cases, forward-filling gaps for up to two weeks."""
    measure = "cumulative_confirmed"
    return forward_fill(read_current(spark, data_dir, EPIDEMIOLOGY, [measure]), measure)


def positivity_and_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly test positivity and the case fatality ratio with a two-week lag."""
    measures = ["new_confirmed", "new_deceased", "new_tested"]
    return compute_monthly_ratios(read_current(spark, data_dir, EPIDEMIOLOGY, measures))


def case_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential trend to daily cases per location and month."""
    return compute_monthly_growth(
        read_current(spark, data_dir, EPIDEMIOLOGY, ["new_confirmed"])
    )


def case_weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-of-week bias in each location's reported cases."""
    return compute_weekday_factors(
        read_current(spark, data_dir, EPIDEMIOLOGY, ["new_confirmed"])
    )


def _paired_ratio_aggs(name: str, numerator: str, denominator: str) -> list[Column]:
    """Build aggregates for the ratio of sums and the day count, where both columns are non-null."""
    both_present = all_not_null([numerator, denominator])
    numerator_sum, denominator_sum = (
        F.sum(F.when(both_present, F.col(c))) for c in (numerator, denominator)
    )
    return [
        safe_divide(numerator_sum, denominator_sum).alias(name),
        F.count_if(both_present).cast("int").alias(f"{name}_days"),
    ]
