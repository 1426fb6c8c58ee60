"""Coverage of the silver join: matched and dropped keys.

These checks only need key presence, so each location's days in a month are packed into an integer
bitmap. The feeds are combined in one aggregation with about 1/30 of the rows, avoiding a join at
daily grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import DATED_FEEDS, DAY_KEY, EPIDEMIOLOGY, Feed
from epilake.functions.days import day_bit, month_start, unpack_days
from epilake.functions.locations import country
from epilake.operators.cleaning import has_key
from epilake.sources.archive import read_line_keys

_JOINED_FEEDS = tuple(feed for feed in DATED_FEEDS if feed is not EPIDEMIOLOGY)


def silver_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows with a match in each joined feed, per country and month."""
    feed_names = [feed.name for feed in _JOINED_FEEDS]
    match_masks = {f"with_{name}": name for name in feed_names}
    match_masks["with_all"] = " & ".join(feed_names)
    match_masks["with_none"] = " & ".join(f"~{name}" for name in feed_names)
    return (
        _build_monthly_day_bitmaps(spark, data_dir, DATED_FEEDS)
        .filter("epidemiology <> 0")
        .groupBy(country().alias("country"), "month_start")
        .agg(
            F.sum(F.bit_count("epidemiology")).alias("row_count"),
            F.count("*").alias("locations"),
            *(
                F.expr(f"sum(bit_count(epidemiology & {mask})) AS {name}")
                for name, mask in match_masks.items()
            ),
        )
    )


def silver_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospital, mobility and vaccination keys dropped for having no epidemiology match."""
    epidemiology_bitmaps_df = _build_monthly_day_bitmaps(
        spark, data_dir, [EPIDEMIOLOGY]
    )
    known_locations_df = (
        epidemiology_bitmaps_df.select("location_key")
        .distinct()
        .withColumn("reason", F.lit("missing_date"))
    )
    delivery_bitmaps_df = (
        read_line_keys(spark, data_dir, _JOINED_FEEDS)
        .filter(has_key())
        .groupBy("feed", "location_key", month_start().alias("month_start"), "delivery")
        .agg(F.bit_or(day_bit()).alias("days"))
    )
    return (
        delivery_bitmaps_df.join(
            epidemiology_bitmaps_df, ["location_key", "month_start"], "left"
        )
        .withColumn("lost", F.expr("days & ~coalesce(epidemiology, 0)"))
        .filter("lost <> 0")
        .join(known_locations_df, "location_key", "left")
        .fillna("unknown_location", ["reason"])
        .transform(unpack_days, "month_start", "lost")
        .groupBy("feed", *DAY_KEY, "reason")
        .agg(F.min("delivery").alias("first_delivery"))
    )


def _build_monthly_day_bitmaps(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Build one bitmap column per feed marking the days present for each location and month."""
    day_bit_by_feed = {
        feed.name: F.when(F.col("feed") == feed.name, day_bit()).otherwise(0)
        for feed in feeds
    }
    return (
        read_line_keys(spark, data_dir, feeds)
        .filter(has_key())
        .groupBy("location_key", month_start().alias("month_start"))
        .agg(*(F.bit_or(bit).alias(name) for name, bit in day_bit_by_feed.items()))
    )
