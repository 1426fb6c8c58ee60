"""Cross-column consistency checks and time series anomaly detection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import (
    AGE_BANDS,
    DAY_KEY,
    DEMOGRAPHICS,
    EPIDEMIOLOGY,
    HOSPITALIZATIONS,
    VACCINATIONS,
    VACCINE_MANUFACTURERS,
    get_manufacturer_column,
)
from epilake.functions.days import location_date_window, date_range_window
from epilake.functions.values import row_sum
from epilake.operators.frames import union_with_label
from epilake.sources.archive import read_current

METRICS = ("confirmed", "deceased", "recovered", "tested")

BREAKDOWNS = {
    "sex": ("population_male", "population_female"),
    "settlement": ("population_rural", "population_urban"),
    "age": AGE_BANDS,
}

_TOTAL_DOSES = "cumulative_vaccine_doses_administered"

# Per feed, maps each component measure to the total that includes it on the same day.
PART_TO_TOTAL_COLUMNS = {
    HOSPITALIZATIONS: {
        "current_intensive_care_patients": "current_hospitalized_patients",
        "current_ventilator_patients": "current_intensive_care_patients",
        "new_hospitalized_patients": "cumulative_hospitalized_patients",
    },
    VACCINATIONS: {
        "cumulative_persons_fully_vaccinated": "cumulative_persons_vaccinated",
        "cumulative_persons_vaccinated": _TOTAL_DOSES,
        **{
            get_manufacturer_column(_TOTAL_DOSES, manufacturer): _TOTAL_DOSES
            for manufacturer in VACCINE_MANUFACTURERS
        },
    },
}


def find_cumulative_mismatches(epidemiology_df: DataFrame) -> DataFrame:
    """Return days where the day-over-day change in a cumulative total differs from the daily count."""
    daily_deltas = {
        f"implied_{metric}": F.col(f"cumulative_{metric}")
        - F.lag(f"cumulative_{metric}").over(location_date_window())
        for metric in METRICS
    }
    stack_args = ", ".join(
        f"'{metric}', new_{metric}, implied_{metric}" for metric in METRICS
    )
    return (
        epidemiology_df.withColumns(
            daily_deltas | {"day_before": F.lag("date").over(location_date_window())}
        )
        .filter(F.datediff("date", "day_before") == 1)
        .selectExpr(
            *DAY_KEY,
            f"stack({len(METRICS)}, {stack_args}) AS (metric, reported_new, implied_new)",
        )
        .filter("reported_new <> implied_new")
        .withColumn("total_fell", F.col("implied_new") < 0)
    )


def find_breakdown_mismatches(
    demographics_df: DataFrame, tolerance_pct: float = 1
) -> DataFrame:
    """Return complete breakdowns whose sum differs from the population by over ``tolerance_pct``."""
    breakdown_sums = [
        row_sum(columns).alias(name) for name, columns in BREAKDOWNS.items()
    ]
    difference = F.abs(F.col("breakdown_sum") - F.col("population"))
    return (
        demographics_df.select("location_key", "population", *breakdown_sums)
        .unpivot(
            ["location_key", "population"],
            list(BREAKDOWNS),
            "breakdown",
            "breakdown_sum",
        )
        .filter(difference * 100 > F.abs("population") * tolerance_pct)
        .select("location_key", "breakdown", "population", "breakdown_sum")
    )


def find_parts_exceeding_totals(
    df: DataFrame, part_to_total: Mapping[str, str]
) -> DataFrame:
    """Return days where a component measure exceeds its total, as mapped by ``part_to_total``."""
    stack_args = ", ".join(
        f"'{part}', {part}, '{total}', {total}" for part, total in part_to_total.items()
    )
    unpivoted_df = df.selectExpr(
        *DAY_KEY,
        f"stack({len(part_to_total)}, {stack_args}) AS (part, part_value, whole, whole_value)",
    )
    return unpivoted_df.filter("part_value > whole_value")


def detect_spikes(
    epidemiology_df: DataFrame,
    baseline_days: int = 14,
    factor: float = 5,
    min_cases: int = 20,
) -> DataFrame:
    """Return negative corrections and days whose cases exceed ``factor`` times the rolling median.

    The median covers the preceding ``baseline_days`` and requires values for at least half of them.
    """
    baseline_values = F.sort_array(
        F.collect_list("new_confirmed").over(date_range_window(-baseline_days, -1))
    )
    median = F.expr(
        "(recent[(size(recent) - 1) DIV 2] + recent[size(recent) DIV 2]) / 2"
    )
    cases = F.col("new_confirmed")
    is_spike = (cases >= min_cases) & (cases > factor * F.col("baseline"))
    return (
        epidemiology_df.filter(cases.isNotNull())
        .withColumn("recent", baseline_values)
        .withColumn("baseline", F.when(2 * F.size("recent") >= baseline_days, median))
        .withColumn("kind", F.when(cases < 0, "correction").when(is_spike, "spike"))
        .filter("kind IS NOT NULL")
        .select(*DAY_KEY, "kind", "new_confirmed", "baseline")
    )


def cumulative_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days where a cumulative epidemiology total is inconsistent with its daily count."""
    return find_cumulative_mismatches(read_current(spark, data_dir, EPIDEMIOLOGY))


def demographics_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations whose population by sex, settlement or age does not sum to the total."""
    return find_breakdown_mismatches(read_current(spark, data_dir, DEMOGRAPHICS))


def part_whole_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impossible hospital and vaccination values, such as more people vaccinated than doses."""
    violations_by_feed = {}
    for feed, part_to_total in PART_TO_TOTAL_COLUMNS.items():
        measures = sorted({*part_to_total, *part_to_total.values()})
        violations_by_feed[feed.name] = find_parts_exceeding_totals(
            read_current(spark, data_dir, feed, measures), part_to_total
        )
    return union_with_label(violations_by_feed, "feed")


def reporting_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reporting backlog spikes and negative corrections in each location's daily cases."""
    return detect_spikes(read_current(spark, data_dir, EPIDEMIOLOGY, ["new_confirmed"]))
