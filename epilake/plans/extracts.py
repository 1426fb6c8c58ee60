"""Extracts of raw landed lines, before deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import DAY_KEY, EPIDEMIOLOGY, HOSPITALIZATIONS, Feed
from epilake.functions.days import landing_date
from epilake.functions.values import counter
from epilake.operators.cleaning import cast_measures
from epilake.operators.skew import fanout_left_join
from epilake.sources.archive import read_lines

CASE_COLUMNS = (
    "line_id",
    "location_key",
    "date",
    "new_confirmed",
    "cumulative_confirmed",
)


def extract_recent_lines(
    lines_df: DataFrame, feed: Feed, columns: Sequence[str], lookback_days: int = 1
) -> DataFrame:
    """Select ``columns`` from lines dated on or after their landing date minus ``lookback_days``."""
    recent_df = lines_df.filter(
        F.col("date") >= F.date_sub(landing_date(), lookback_days)
    )
    return recent_df.withColumns(cast_measures(lines_df, feed)).select(*columns)


def incremental_slice_since_yesterday(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = CASE_COLUMNS,
    since: date | None = None,
) -> DataFrame:
    """Return epidemiology lines dated no earlier than the day before they landed.

    ``since`` sets a minimum date, which is pushed down to the scan.
    """
    lines_df = read_lines(spark, data_dir, EPIDEMIOLOGY)
    filtered_df = lines_df.filter(F.col("date") >= since) if since else lines_df
    return extract_recent_lines(filtered_df, EPIDEMIOLOGY, columns)


def left_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw epidemiology lines to all hospitalization lines with the same key.

    This shows the fan-out the silver join would produce if the feeds were not merged first.
    """
    cases_df = read_lines(spark, data_dir, EPIDEMIOLOGY).select(
        *DAY_KEY,
        F.col("line_id").alias("epidemiology_line_id"),
        counter("new_confirmed").alias("new_confirmed"),
    )
    admissions_df = read_lines(spark, data_dir, HOSPITALIZATIONS).select(
        *DAY_KEY,
        F.col("line_id").alias("hospitalizations_line_id"),
        "new_hospitalized_patients",
    )
    return fanout_left_join(cases_df, admissions_df, DAY_KEY).select(
        *DAY_KEY,
        "epidemiology_line_id",
        "hospitalizations_line_id",
        "new_confirmed",
        "new_hospitalized_patients",
    )
