"""Per-key version history and point-in-time snapshots.

Records are first deduplicated by key and delivery, so each window partition has at most one row
per delivery.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.feeds import DEMOGRAPHICS, EPIDEMIOLOGY, HOSPITALIZATIONS, LINE_ORDER, Feed
from epilake.functions.days import landing_date, last_non_null
from epilake.operators.cleaning import clean_lines
from epilake.operators.versions import get_current_snapshot, latest_values
from epilake.sources.archive import read_lines


def extract_revisions(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return ``values`` and ``previous`` structs for each delivery that inserted or changed a key.

    ``previous`` is null for a key's first delivery. Records redelivered unchanged are dropped.
    """
    key_window = Window.partitionBy(*feed.keys).orderBy("delivery")
    return (
        clean_lines(raw_df, feed)
        .groupBy(*feed.keys, "delivery")
        .agg(latest_values(feed.measures, ["line_id"]).alias("values"))
        .withColumn("previous", F.lag("values").over(key_window))
        .filter(~F.col("values").eqNullSafe(F.col("previous")))
    )


def build_version_history(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Build an SCD Type 2 history, each version valid from its delivery to the next version's."""
    key_window = Window.partitionBy(*feed.keys).orderBy("delivery")
    return extract_revisions(raw_df, feed).select(
        *feed.keys,
        F.row_number().over(key_window).alias("version_no"),
        F.col("delivery").alias("valid_from"),
        F.lead("delivery").over(key_window).alias("valid_to"),
        "values.*",
    )


def get_snapshot_as_of(raw_df: DataFrame, feed: Feed, moment: datetime) -> DataFrame:
    """Build a snapshot from records that landed before ``moment``, flagging rows revised later."""
    before_cutoff = F.col("landed_at") < F.lit(moment.isoformat()).cast("timestamp_ntz")
    states_df = (
        clean_lines(raw_df, feed, keep=[*LINE_ORDER, "landed_at"])
        .withColumn("values", F.struct(*feed.measures))
        .groupBy(*feed.keys)
        .agg(
            latest_values(["delivery", "values"], among=before_cutoff).alias("past"),
            latest_values(feed.measures).alias("present"),
        )
    )
    is_revised = ~F.col("past.values").eqNullSafe(F.col("present"))
    return states_df.filter("past IS NOT NULL").select(
        *feed.keys, "past.delivery", "past.values.*", is_revised.alias("revised_later")
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each epidemiology delivery's inserts and actual updates for downstream consumers."""
    changed_count_sql = " + ".join(
        f"int(values.{name} IS DISTINCT FROM previous.{name})"
        for name in EPIDEMIOLOGY.measures
    )
    return extract_revisions(
        read_lines(spark, data_dir, EPIDEMIOLOGY), EPIDEMIOLOGY
    ).selectExpr(
        *EPIDEMIOLOGY.keys,
        "delivery",
        "if(previous IS NULL, 'insert', 'update') AS change_type",
        f"if(previous IS NULL, NULL, {changed_count_sql}) AS changed_counters",
        "previous.new_confirmed AS previous_new_confirmed",
        "values.*",
    )


def demographics_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each location's demographics with its valid delivery range."""
    return build_version_history(
        read_lines(spark, data_dir, DEMOGRAPHICS), DEMOGRAPHICS
    )


def bronze_as_of_time(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2021, 4, 13)
) -> DataFrame:
    """Return the hospitalizations snapshot as of ``moment``, flagging rows revised since."""
    return get_snapshot_as_of(
        read_lines(spark, data_dir, HOSPITALIZATIONS), HOSPITALIZATIONS, moment
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per location with the latest non-null value of each epidemiology counter.

    Records dated after their landing date are excluded: the date is a typo and would otherwise
    rank as the latest for years.
    """
    raw_df = read_lines(spark, data_dir, EPIDEMIOLOGY).filter(
        F.col("date") <= landing_date()
    )
    has_total = F.col("cumulative_confirmed").isNotNull()
    return (
        get_current_snapshot(raw_df, EPIDEMIOLOGY)
        .groupBy("location_key")
        .agg(
            F.max("date").alias("last_date"),
            F.max(F.when(has_total, F.col("date"))).alias("confirmed_date"),
            *(last_non_null(name).alias(name) for name in EPIDEMIOLOGY.measures),
        )
    )
