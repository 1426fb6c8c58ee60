"""Timeliness checks for dated feeds: late-arriving data, freshness and reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.feeds import DATED_FEEDS, DAY_KEY
from epilake.functions.days import day_bit, landing_date, month_start, unpack_days
from epilake.operators.cleaning import has_key
from epilake.operators.frames import total
from epilake.sources.archive import read_line_keys


def late_arrival_report(
    spark: SparkSession, data_dir: str, late_after: int = 14
) -> DataFrame:
    """Summarize the arrival lag of new keys, in days, per feed and delivery.

    The exact median comes from a lag histogram, so no task has to hold all of a delivery's keys.
    """
    arrival = F.struct("delivery", F.datediff(landing_date(), "date").alias("lag"))
    histogram_df = (
        read_line_keys(spark, data_dir, DATED_FEEDS)
        .filter(has_key())
        .groupBy("feed", *DAY_KEY)
        .agg(F.min(arrival).alias("arrival"))
        .groupBy("feed", "arrival.delivery", "arrival.lag")
        .agg(F.count("*").alias("keys"))
    )
    window = Window.partitionBy("feed", "delivery")
    is_upper_half = 2 * F.sum("keys").over(window.orderBy("lag")) >= F.sum("keys").over(
        window
    )
    lag, key_count = F.col("lag"), F.col("keys")
    return (
        histogram_df.withColumn("upper_half", is_upper_half)
        .groupBy("feed", "delivery")
        .agg(
            F.sum(key_count).alias("new_keys"),
            total(F.when(lag > late_after, key_count)).alias("late_keys"),
            total(F.when(lag < 0, key_count)).alias("future_keys"),
            F.min(F.when(F.col("upper_half"), lag)).alias("median_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range per feed and location, and its lag behind the feed's latest date."""
    lines_df = _read_plausible_lines(spark, data_dir)
    locations_df = (
        lines_df.groupBy("feed", "location_key", month_start())
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.bit_or(day_bit()).alias("days"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .groupBy("feed", "location_key")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum(F.bit_count("days")).alias("days_reported"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
    )
    # Small enough to broadcast: one row for each of the four feeds.
    feed_end_dates_df = lines_df.groupBy("feed").agg(F.max("date").alias("feed_end"))
    return (
        locations_df.join(F.broadcast(feed_end_dates_df), "feed")
        .withColumn("days_behind", F.datediff("feed_end", "last_date"))
        .drop("feed_end")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges within each location's time series in the dated feeds.

    Dates are shuffled as bitmasks, one bit per day, and unpacked in the task that sorts them.
    """
    dates_df = (
        _read_plausible_lines(spark, data_dir)
        .groupBy("feed", "location_key", month_start().alias("month"))
        .agg(F.bit_or(day_bit()).alias("days"))
        .repartition("feed", "location_key")
        .transform(unpack_days, "month", "days")
    )
    window = Window.partitionBy("feed", "location_key").orderBy("date")
    return (
        dates_df.withColumn("next_date", F.lead("date").over(window))
        .select(
            "feed",
            "location_key",
            F.date_add("date", 1).alias("gap_start"),
            F.date_sub("next_date", 1).alias("gap_end"),
            (F.datediff("next_date", "date") - 1).alias("missing_days"),
        )
        .filter("missing_days > 0")
    )


def _read_plausible_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines that have a key and are dated on or before their landing date."""
    lines_df = read_line_keys(spark, data_dir, DATED_FEEDS)
    return lines_df.filter(has_key() & (F.col("date") <= landing_date()))
