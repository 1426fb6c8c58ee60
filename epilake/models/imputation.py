"""Impute life expectancy from the other indicators available for a location.

Each indicator is modelled as a linear function of life expectancy plus noise. Inverting that model
turns every available indicator into a noisy measurement of life expectancy. The estimate is the
precision-weighted mean of these measurements, with the overall distribution as a prior. Missing
indicators are skipped, so they do not need to be imputed first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import DEMOGRAPHICS, HEALTH
from epilake.functions.development import population_share_60_plus
from epilake.functions.values import clip, safe_divide
from epilake.session import materialize
from epilake.sources.archive import read_current

# Predictions are out-of-fold, so a location's reported value never leaks into its own estimate.
NUM_FOLDS = 20

_PRIOR = "prior"
_MIN_VARIANCE = 1e-9

_MOMENTS = {"n": "1", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y", "yy": "y * y"}


@dataclass(frozen=True)
class RegularizationConfig:
    """Outlier and shrinkage settings for the per-indicator regressions.

    Reported values outside ``plausible_years`` are excluded from the regressions as data errors.
    Each R-squared is shrunk as if there were ``doubting_examples`` extra unexplained observations,
    so a regression's weight grows smoothly with its sample size, and is capped at ``highest_fit``.
    """

    plausible_years: tuple[float, float] = (20.0, 110.0)
    doubting_examples: float = 2.0
    highest_fit: float = 0.99


def impute_life_expectancy(
    demographics: DataFrame,
    health: DataFrame,
    config: RegularizationConfig = RegularizationConfig(),
) -> DataFrame:
    """Return each location's ``reported`` value and ``estimate``, coalesced into ``completed``."""
    indicators = {
        _PRIOR: F.lit(0.0),
        "human_development_index": F.col("human_development_index"),
        "older_share": F.log(population_share_60_plus()),
        **{name: F.log(name) for name in HEALTH.measures if name != "life_expectancy"},
    }
    locations = demographics.join(health, "location_key", "full").select(
        "location_key",
        F.col("life_expectancy").alias("y"),
        F.pmod(F.hash("location_key"), F.lit(NUM_FOLDS)).alias("fold"),
        *(value.alias(name) for name, value in indicators.items()),
    )
    observations = (
        materialize(locations, "life-indicators")
        .unpivot(["location_key", "y", "fold"], list(indicators), "indicator", "x")
        .filter("x IS NOT NULL")
    )
    # Small enough to broadcast: at most one row per fold and indicator.
    regressions = F.broadcast(
        _fit_out_of_fold_regressions(
            _build_training_examples(observations, config.plausible_years), config
        )
    )
    prediction = F.col("mean_y") + F.col("years_per_unit") * (
        F.col("x") - F.col("mean_x")
    )
    return (
        observations.join(regressions, ["fold", "indicator"], "left")
        .groupBy("location_key")
        .agg(
            F.first("y").alias("reported"),
            safe_divide(
                F.sum(prediction * F.col("precision")), F.sum("precision")
            ).alias("estimate"),
        )
        .withColumn("completed", F.coalesce("reported", "estimate"))
    )


def life_expectancy_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the life expectancy of every known location, imputed where it is not reported."""
    return impute_life_expectancy(
        read_current(spark, data_dir, DEMOGRAPHICS),
        read_current(spark, data_dir, HEALTH),
    )


def _build_training_examples(
    observations: DataFrame, valid_range: tuple[float, float]
) -> DataFrame:
    """Select training rows with valid labels. The prior keeps clipped outliers so it always exists."""
    label = F.col("y")
    is_usable = label.between(*valid_range) | (
        label.isNotNull() & (F.col("indicator") == _PRIOR)
    )
    return observations.filter(is_usable).withColumn("y", clip(label, *valid_range))


def _fit_out_of_fold_regressions(
    examples: DataFrame, config: RegularizationConfig
) -> DataFrame:
    """Fit a linear regression per fold and indicator on all other folds and compute its precision."""
    fold_sums = examples.groupBy("fold", "indicator").agg(
        *(F.expr(f"sum({term})").alias(name) for name, term in _MOMENTS.items())
    )
    other_folds = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)), F.col("fold"))
    )
    moments = (
        fold_sums.withColumn("fold", other_folds)
        .groupBy("fold", "indicator")
        .agg(*(F.sum(name).alias(name) for name in _MOMENTS))
        .selectExpr(
            "fold",
            "indicator",
            "n",
            "x / n AS mean_x",
            "y / n AS mean_y",
            f"greatest(xx / n - mean_x * mean_x, {_MIN_VARIANCE}) AS variance_x",
            f"greatest(yy / n - mean_y * mean_y, {_MIN_VARIANCE}) AS variance_y",
            "xy / n - mean_x * mean_y AS covariance",
            "covariance * covariance / (variance_x * variance_y) AS explained",
        )
    )
    is_prior = F.col("indicator") == _PRIOR
    r2 = F.col("explained")
    is_informative = F.nanvl(r2, F.lit(0.0)) > 0
    # Residual degrees of freedom: a line fits any two points exactly.
    dof = F.greatest(F.col("n") - 2, F.lit(0))
    shrunk_r2 = r2 * F.coalesce(
        safe_divide(dof, dof + config.doubting_examples), F.lit(0)
    )
    capped_r2 = F.least(shrunk_r2, F.lit(config.highest_fit))
    signal_to_noise = F.when(is_prior, 1.0).otherwise(capped_r2 / (1 - capped_r2))
    slope = F.when(is_prior, 0.0).otherwise(F.try_divide("variance_y", "covariance"))
    return moments.filter(is_prior | is_informative).select(
        "fold",
        "indicator",
        "mean_x",
        "mean_y",
        slope.alias("years_per_unit"),
        (signal_to_noise / F.col("variance_y")).alias("precision"),
    )
