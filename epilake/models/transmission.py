"""A renewal model of transmission, fitted to each location's cases, admissions and deaths.

The expected daily count is the reproduction number times the infection pressure: the sum of earlier
counts weighted by the generation interval (Cori et al., Am. J. Epidemiol. 178, 2013). This holds
for any series that is a lagged fraction of infections, because the fraction cancels out. Cases,
admissions and deaths therefore all estimate the same weekly reproduction number, each down-weighted
by its overdispersion relative to Poisson in that location. The gamma prior is conjugate, so the
whole fit reduces to window functions and aggregations after a single shuffle by location.

When reports are too sparse to compute infection pressure, as with weekly reporting, the reproduction
number is derived from the growth rate since the previous reported week (Wallinga and Lipsitch, Proc.
R. Soc. B 274, 2007). Weeks where neither method applies fall back to the prior.

Vaccinations and cumulative cases determine the susceptible share of the population. Dividing by it
separates the effect of immunity from that of behaviour.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.feeds import DAY_KEY, EPIDEMIOLOGY, HOSPITALIZATIONS, VACCINATIONS
from epilake.functions.values import clip, safe_divide
from epilake.operators.frames import total
from epilake.operators.joins import left_join_all
from epilake.sources.archive import read_current, read_lines, read_populations

_SIGNAL_COLUMNS = {
    "cases": "new_confirmed",
    "admissions": "new_hospitalized_patients",
    "deaths": "new_deceased",
}
_CUMULATIVE_CASES = "cumulative_confirmed"
_VACCINATED = "cumulative_persons_fully_vaccinated"

# A daily row takes about 20 bytes in the shuffle but about 1,000 in the window sorts, so sizing
# tasks by shuffle bytes would assign far too many rows to each.
DAYS_PER_TASK = 200_000


@dataclass(frozen=True)
class TransmissionAssumptions:
    """Fixed model parameters. Durations are in days, and delays are relative to the case report.

    Infection pressure is computed only when the preceding reported days cover at least
    ``least_reported_weight`` of the generation interval distribution.
    """

    generation_mean: float = 5.0
    generation_deviation: float = 2.0
    longest_generation: int = 12
    least_reported_weight: float = 0.6
    admission_delay: int = 7
    death_delay: int = 14
    infections_per_case: float = 2.0
    vaccine_efficacy: float = 0.8
    prior_mean: float = 1.0
    prior_deviation: float = 0.5
    credible_level: float = 0.95

    def generation_weights(self) -> list[float]:
        """Return the generation interval as normalized gamma weights for lags of 1, 2, ... days."""
        scale = self.generation_deviation**2 / self.generation_mean
        shape = self.generation_mean / scale
        lags = range(1, self.longest_generation + 1)
        density = [lag ** (shape - 1) * math.exp(-lag / scale) for lag in lags]
        return [value / sum(density) for value in density]


def fit_transmission(
    days: DataFrame,
    populations_df: DataFrame,
    assumptions: TransmissionAssumptions = TransmissionAssumptions(),
    most_days: int | None = None,
) -> DataFrame:
    """Estimate the reproduction number and its credible interval per location and week.

    ``days`` has one row per location and date, like the silver table. The result has a row for each
    week with a non-negative count. ``basis`` is the most granular evidence available: daily, weekly
    or prior. ``cases``, ``admissions`` and ``deaths`` are weekly totals. The two immunity columns
    are null when the population is unknown. ``most_days`` is an upper bound on the row count of
    ``days``, used only to choose the number of partitions. If omitted, the rows are counted.
    """
    num_partitions = math.ceil(
        (days.count() if most_days is None else most_days) / DAYS_PER_TASK
    )
    num_partitions = max(
        num_partitions, days.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_df = days.repartition(num_partitions, "location_key")
    updates_df = _compute_posterior_updates(
        _compute_infection_pressure(partitioned_df, assumptions), assumptions
    )
    prior_rate = assumptions.prior_mean / assumptions.prior_deviation**2
    weekly_df = updates_df.groupBy("location_key", "week_start").agg(
        (assumptions.prior_mean * prior_rate + total("shape")).alias("shape"),
        (prior_rate + total("rate")).alias("rate"),
        F.coalesce(F.min("basis"), F.lit("prior")).alias("basis"),
        *(
            F.max(F.when(F.col("signal") == name, F.col("count"))).alias(name)
            for name in _SIGNAL_COLUMNS
        ),
        *(F.min(name).alias(name) for name in (_CUMULATIVE_CASES, _VACCINATED)),
    )
    tail_probability = (1 - assumptions.credible_level) / 2
    posterior_mean = F.col("shape") / F.col("rate")
    susceptible_share = _susceptible_share(assumptions)
    return weekly_df.join(populations_df, "location_key", "left").select(
        "location_key",
        "week_start",
        "basis",
        *_SIGNAL_COLUMNS,
        posterior_mean.alias("r_effective"),
        _gamma_quantile(tail_probability).alias("r_low"),
        _gamma_quantile(1 - tail_probability).alias("r_high"),
        susceptible_share.alias("susceptible_share"),
        safe_divide(posterior_mean, susceptible_share).alias("r_without_immunity"),
    )


def transmission_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's weekly reproduction number, credible interval and immunity-adjusted value."""
    measures = [*_SIGNAL_COLUMNS.values(), _CUMULATIVE_CASES, _VACCINATED]
    base_df, *other_dfs = (
        read_current(
            spark, data_dir, feed, [name for name in measures if name in feed.measures]
        )
        for feed in (EPIDEMIOLOGY, HOSPITALIZATIONS, VACCINATIONS)
    )
    daily_df = left_join_all(base_df, other_dfs, DAY_KEY)
    raw_row_count = read_lines(spark, data_dir, EPIDEMIOLOGY).count()
    return fit_transmission(
        daily_df, read_populations(spark, data_dir), most_days=raw_row_count
    )


def _compute_infection_pressure(
    days: DataFrame, assumptions: TransmissionAssumptions
) -> DataFrame:
    """Compute the daily ``count`` and ``pressure`` per signal, assigned to the delay-adjusted week.

    Negative corrections are dropped. ``observed`` equals ``count`` where ``pressure`` is non-null.
    """
    delays = (0, assumptions.admission_delay, assumptions.death_delay)
    stack_args = ", ".join(
        f"'{name}', {delay}, {column}"
        for (name, column), delay in zip(_SIGNAL_COLUMNS.items(), delays)
    )
    unpivot_sql = (
        f"stack({len(_SIGNAL_COLUMNS)}, {stack_args}) AS (signal, delay, observed)"
    )
    counts_df = days.selectExpr("*", unpivot_sql).filter("observed >= 0")

    # Dates may have gaps, so look up each lagged row's weight by date difference.
    weights_sql = f"array({', '.join(f'{weight}D' for weight in assumptions.generation_weights())})"
    window_sql = "OVER (PARTITION BY location_key, signal ORDER BY date)"
    lags = range(1, assumptions.longest_generation + 1)
    date_diffs = {n: f"datediff(date, lag(date, {n}) {window_sql})" for n in lags}
    lagged_df = counts_df.selectExpr(
        "location_key",
        "signal",
        "trunc(date - delay, 'week') AS week_start",
        "unix_date(date) AS day",
        "observed AS count",
        *(
            f"last({name}, true) {window_sql} AS {name}"
            for name in (_CUMULATIVE_CASES, _VACCINATED)
        ),
        *(f"lag(observed, {n}) {window_sql} AS count_{n}" for n in lags),
        *(
            f"get({weights_sql}, {date_diff} - 1) AS weight_{n}"
            for n, date_diff in date_diffs.items()
        ),
    )
    weighted_sum = F.expr(
        " + ".join(f"coalesce(weight_{n} * count_{n}, 0)" for n in lags)
    )
    reported_weight = F.expr(" + ".join(f"coalesce(weight_{n}, 0)" for n in lags))
    has_pressure = (F.col("reported") >= assumptions.least_reported_weight) & (
        F.col("weighted") > 0
    )
    return lagged_df.withColumns(
        {"weighted": weighted_sum, "reported": reported_weight}
    ).withColumns(
        {
            "observed": F.when(has_pressure, F.col("count")),
            "pressure": F.when(has_pressure, F.col("weighted") / F.col("reported")),
        }
    )


def _compute_posterior_updates(
    pressure_df: DataFrame, assumptions: TransmissionAssumptions
) -> DataFrame:
    """Compute each signal's weekly contribution to the posterior ``shape`` and ``rate``.

    Both are divided by the signal's Pearson dispersion across all weeks for the location.
    """
    total_observed = F.sum("observed")
    total_pressure = F.sum("pressure")
    weighted_squares = F.sum(F.pow("observed", 2) / F.col("pressure"))
    weekly_df = pressure_df.groupBy("location_key", "signal", "week_start").agg(
        total_observed.alias("observed"),
        total_pressure.alias("pressure"),
        (
            safe_divide(weighted_squares * total_pressure, total_observed)
            - total_observed
        ).alias("chi_square"),
        F.when(total_observed > 0, F.count("pressure") - 1).alias("freedom"),
        F.sum("count").alias("count"),
        F.count("*").alias("reports"),
        F.avg("day").alias("day"),
        *(F.avg(name).alias(name) for name in (_CUMULATIVE_CASES, _VACCINATED)),
    )
    window = Window.partitionBy("location_key", "signal")
    dispersion = safe_divide(
        F.sum("chi_square").over(window), F.sum("freedom").over(window)
    )
    weekly_df = weekly_df.withColumn("dispersion", F.greatest(dispersion, F.lit(1.0)))
    weekly_df = weekly_df.withColumns(_estimate_growth(assumptions))

    weights = enumerate(assumptions.generation_weights(), start=1)
    inverse_r = sum(weight * F.exp(-lag * F.col("growth")) for lag, weight in weights)
    is_daily = F.col("pressure") > 0
    precision = F.col("precision")
    shape = F.when(is_daily, F.col("observed")).otherwise(precision)
    rate = F.when(is_daily, F.col("pressure")).otherwise(precision * inverse_r)
    return weekly_df.withColumns(
        {
            "shape": shape / F.col("dispersion"),
            "rate": rate / F.col("dispersion"),
            "basis": F.when(is_daily, "daily").when(precision.isNotNull(), "weekly"),
        }
    )


def _estimate_growth(assumptions: TransmissionAssumptions) -> dict[str, Column]:
    """Estimate the daily ``growth`` rate of the mean count since the previous reported week.

    ``precision`` is that of the implied log reproduction number, or null if both weeks are zero.
    """
    window = Window.partitionBy("location_key", "signal").orderBy("week_start")
    smoothed_count = F.col("count") + 0.5
    previous_count = F.lag(smoothed_count).over(window)
    log_mean = F.log(smoothed_count / F.col("reports"))
    # Use at least one generation interval so that a jump over a shorter gap is not extrapolated.
    elapsed_days = F.greatest(
        F.col("day") - F.lag("day").over(window), F.lit(assumptions.generation_mean)
    )
    precision = F.pow(elapsed_days / assumptions.generation_mean, 2) / (
        1 / smoothed_count + 1 / previous_count
    )
    return {
        "growth": (log_mean - F.lag(log_mean).over(window)) / elapsed_days,
        "precision": F.when(smoothed_count + previous_count > 1, precision),
    }


def _gamma_quantile(probability: float) -> Column:
    """Return a posterior quantile using the Wilson-Hilferty approximation."""
    variance = 1 / (9 * F.col("shape"))
    cube_root = 1 - variance + NormalDist().inv_cdf(probability) * F.sqrt(variance)
    return F.col("shape") / F.col("rate") * F.pow(clip(cube_root, 0.0), 3)


def _susceptible_share(assumptions: TransmissionAssumptions) -> Column:
    """Return the susceptible population share, assuming infection and vaccination are independent."""

    def population_share(column: str, multiplier: float = 1.0) -> Column:
        num_people = F.coalesce(column, F.lit(0.0)) * multiplier
        return clip(safe_divide(num_people, F.col("population")), 0.0, 1.0)

    infected_share = population_share(
        _CUMULATIVE_CASES, assumptions.infections_per_case
    )
    return (1 - infected_share) * (
        1 - assumptions.vaccine_efficacy * population_share(_VACCINATED)
    )
