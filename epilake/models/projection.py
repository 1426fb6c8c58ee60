"""Project cases two weeks ahead from every Sunday and backtest against actual counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import EPIDEMIOLOGY
from epilake.functions.days import full_week_sum, value_at_day_offset, week_start
from epilake.functions.values import clip, safe_divide, row_sum
from epilake.sources.archive import read_current

# Seven observed days ending on the forecast origin, followed by fourteen projected days.
_DAY_COLUMNS = [f"day_{day}" for day in range(21)]


def project_cases(cases: DataFrame) -> DataFrame:
    """Project fourteen days from each Sunday that ends two fully reported weeks.

    A day's infection pressure is the mean case count of the previous seven days. The growth factor
    is the last week's cases divided by its total infection pressure, and each projected day is the
    growth factor times that day's infection pressure.
    """
    daily_cases = clip(F.col("new_confirmed"), 0)
    weekday = F.weekday("date")
    weekly_cases = (
        cases.repartition("location_key")
        .groupBy("location_key", week_start().alias("week"))
        .agg(
            full_week_sum(daily_cases).alias("cases"),
            # Each day adds to the infection pressure of the next seven, in this week and the next.
            F.sum(daily_cases * (6 - weekday)).alias("on_this_week"),
            F.sum(daily_cases * (weekday + 1)).alias("on_next_week"),
            *(
                F.max(F.when(weekday == day, daily_cases)).alias(_DAY_COLUMNS[day])
                for day in range(7)
            ),
        )
        .filter("cases IS NOT NULL")
    )
    infection_pressure = (
        value_at_day_offset("on_next_week", -7, "week") + F.col("on_this_week")
    ) / 7
    forecast_origins = weekly_cases.withColumns(
        {
            "growth": safe_divide(F.col("cases"), infection_pressure),
            "actual_14d": value_at_day_offset("cases", 7, "week")
            + value_at_day_offset("cases", 14, "week"),
        }
    )
    projection_exprs = (
        f"growth * ({' + '.join(_DAY_COLUMNS[day - 7 : day])}) / 7 AS {_DAY_COLUMNS[day]}"
        for day in range(7, len(_DAY_COLUMNS))
    )
    return (
        forecast_origins.filter("growth IS NOT NULL")
        .selectExpr("*", *projection_exprs)
        .select(
            "location_key",
            F.date_add("week", 6).alias("origin_date"),
            "growth",
            row_sum(_DAY_COLUMNS[7:]).alias("projected_14d"),
            "actual_14d",
        )
    )


def case_projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's two-week case projections alongside the actual counts."""
    return project_cases(read_current(spark, data_dir, EPIDEMIOLOGY, ["new_confirmed"]))
