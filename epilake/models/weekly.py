"""One-week-ahead predictions of hospital admissions and case surges.

Features use only the weeks before each row's ``week_start``. Models are trained on weeks before a
cutoff date and predict weeks from the cutoff onward, so all predictions are out of sample.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.feeds import DAY_KEY, EPIDEMIOLOGY, HOSPITALIZATIONS, MOBILITY
from epilake.functions.days import (
    date_range_window,
    full_week_sum,
    value_at_day_offset,
    week_start,
)
from epilake.functions.values import all_not_null, clip, safe_divide
from epilake.models.regression import fit_linear, fit_logistic
from epilake.operators.frames import union_all
from epilake.session import materialize
from epilake.sources.archive import read_current

TRAINING_CUTOFF = date(2021, 3, 29)

_ADMISSIONS = "new_hospitalized_patients"
_MOBILITY_COLUMNS = (
    "mobility_retail_and_recreation",
    "mobility_transit_stations",
    "mobility_workplaces",
)

# Log changes beyond this magnitude are treated as reporting artefacts and clipped.
MAX_LOG_CHANGE = 1.5


def forecast_admissions(
    hospitalizations: DataFrame,
    cases: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    largest_log_change: float = MAX_LOG_CHANGE,
) -> DataFrame:
    """Forecast weekly admissions by regressing their log change on features from prior weeks.

    The strongest predictor is the gap between last week's admissions and those expected from its
    cases at the location's historical admission rate. Small counts are mostly noise, so each feature
    also has an interaction term with the relative noise of last week's count. Log changes in the
    features and the label are clipped at ``largest_log_change``; pass infinity to disable clipping.
    """
    log_change = partial(_clipped_log_change, largest=largest_log_change)
    weekly_df = _aggregate_weekly(
        [
            hospitalizations.select(*DAY_KEY, _ADMISSIONS),
            cases.select(*DAY_KEY, "new_confirmed"),
        ],
        previous=full_week_sum(clip(F.col(_ADMISSIONS), 0)),
        cases=7 * F.avg(clip(F.col("new_confirmed"), 0)),
    ).withColumn("earlier_cases", value_at_day_offset("cases", -7, "week"))

    previous = F.col("previous")
    cumulative_window = date_range_window(Window.unboundedPreceding, 0, "week")
    has_both_counts = all_not_null(["previous", "earlier_cases"])
    admission_rate = safe_divide(
        F.sum(F.when(has_both_counts, previous)).over(cumulative_window),
        F.sum(F.when(has_both_counts, F.col("earlier_cases"))).over(cumulative_window),
    )
    base_features = {
        "to_expected": log_change(previous, admission_rate * F.col("cases")),
        "to_recent_mean": log_change(
            previous, F.avg(previous).over(date_range_window(-21, 0, "week"))
        ),
        "trend": log_change(value_at_day_offset("previous", -7, "week"), previous),
        "case_trend": log_change(F.col("earlier_cases"), F.col("cases")),
        "earlier_case_trend": log_change(
            value_at_day_offset("cases", -14, "week"), F.col("earlier_cases")
        ),
    }
    noise = 1 / F.sqrt(1.0 + previous)
    features = base_features | {
        f"noisy_{name}": noise * feature for name, feature in base_features.items()
    }

    train_df, test_df = _train_test_split(
        weekly_df, features, previous.isNotNull(), cutoff
    )
    predicted_change = fit_linear(
        train_df, list(features), log_change(previous, F.col("actual"))
    )
    forecast = clip(F.expm1(F.log1p(previous) + predicted_change), 0.0).alias(
        "forecast"
    )
    return test_df.select("location_key", "week_start", "previous", "actual", forecast)


def predict_surges(
    cases: DataFrame,
    mobility: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    least_cases: int = 20,
    largest_log_change: float = MAX_LOG_CHANGE,
) -> DataFrame:
    """Predict the probability that cases rise by more than 20% week over week.

    Log-change features are clipped at ``largest_log_change``.
    """
    log_change = partial(_clipped_log_change, largest=largest_log_change)
    daily_cases = clip(F.col("new_confirmed"), 0)
    weekly_df = _aggregate_weekly(
        [
            cases.select(*DAY_KEY, "new_confirmed"),
            mobility.select(*DAY_KEY, *_MOBILITY_COLUMNS),
        ],
        previous=full_week_sum(F.col("new_confirmed")),
        mean=F.avg(daily_cases),
        mean_without_peak=safe_divide(
            F.sum(daily_cases) - F.max(daily_cases), F.count(daily_cases) - 1
        ),
        late_mean=F.avg(F.when(F.weekday("date") >= 3, daily_cases)),
        **{name: F.avg(name) for name in _MOBILITY_COLUMNS},
    )
    previous, mean = F.col("previous"), F.col("mean")

    def lag_weeks(name: str, num_weeks: int = 1) -> Column:
        return value_at_day_offset(name, -7 * num_weeks, "week")

    features = {
        "level": F.log1p(previous),
        "trend": log_change(lag_weeks("mean"), mean),
        "earlier_trend": log_change(lag_weeks("mean", 2), lag_weeks("mean")),
        "late_trend": log_change(lag_weeks("late_mean"), F.col("late_mean")),
        "backlog": log_change(F.col("mean_without_peak"), previous / 7),
    }
    for name in _MOBILITY_COLUMNS:
        features[f"has_{name}"] = F.col(name).isNotNull().cast("double")
        features[f"level_{name}"] = clip(F.col(name) / 100, -1.0, 1.0)
        features[f"change_{name}"] = clip(
            (F.col(name) - lag_weeks(name)) / 100, -1.0, 1.0
        )

    train_df, test_df = _train_test_split(
        weekly_df, features, previous >= least_cases, cutoff
    )
    is_surge = (5 * F.col("actual") > 6 * previous).alias("surged")
    probability = fit_logistic(train_df, list(features), is_surge).alias("probability")
    return test_df.select(
        "location_key", "week_start", "previous", is_surge, probability
    )


def admissions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's one-week-ahead hospital admissions forecast alongside actuals."""
    return forecast_admissions(
        read_current(spark, data_dir, HOSPITALIZATIONS, [_ADMISSIONS]),
        read_current(spark, data_dir, EPIDEMIOLOGY, ["new_confirmed"]),
    )


def case_surge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's one-week-ahead surge probability alongside the actual outcome."""
    return predict_surges(
        read_current(spark, data_dir, EPIDEMIOLOGY, ["new_confirmed"]),
        read_current(spark, data_dir, MOBILITY, _MOBILITY_COLUMNS),
    )


def _aggregate_weekly(feeds: list[DataFrame], **aggregates: Column) -> DataFrame:
    """Aggregate feeds by location and week, in a single shuffle that downstream windows reuse."""
    daily_df = union_all(feeds).repartition("location_key")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return daily_df.groupBy("location_key", week_start().alias("week")).agg(*agg_exprs)


def _train_test_split(
    weekly_df: DataFrame,
    features: Mapping[str, Column],
    is_eligible: Column,
    cutoff: date,
) -> tuple[DataFrame, DataFrame]:
    """Build a next-week example from each eligible week and split into train and test at ``cutoff``."""
    examples_df = weekly_df.select(
        "location_key",
        F.date_add("week", 7).alias("week_start"),
        "previous",
        value_at_day_offset("previous", 7, "week").alias("actual"),
        *(
            F.coalesce(feature, F.lit(0.0)).alias(name)
            for name, feature in features.items()
        ),
    )
    examples_df = materialize(examples_df.filter(is_eligible), "weekly-examples")
    ends_before_cutoff = F.date_add("week_start", 7) <= cutoff
    return examples_df.filter(ends_before_cutoff), examples_df.filter(
        F.col("week_start") >= cutoff
    )


def _clipped_log_change(start: Column, end: Column, largest: float) -> Column:
    return clip(F.log1p(end) - F.log1p(start), -largest, largest)
