"""Data profiling for raw feeds: value statistics and location coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import DATED_FEEDS, DAY_KEY, FEEDS, Feed
from epilake.functions.days import month_start
from epilake.operators.cleaning import has_key, cast_measures
from epilake.operators.frames import (
    create_labels_df,
    union_with_label,
    total,
    union_all,
)
from epilake.sources.archive import read_line_keys, read_lines

# 2^15 registers give a standard error of 0.6 percent.
_SKETCH_BITS = 15


def profile_measures(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return missing, rejected, negative and distinct counts and min/max per feed and measure.

    All statistics come from one frequency table, which is partially aggregated before the shuffle.
    """
    spark = next(iter(feed_dfs.values())).sparkSession
    frequencies_df = union_with_label(
        {f.name: _count_value_frequencies(df, f) for f, df in feed_dfs.items()}, "feed"
    )
    measures_df = union_with_label(
        {f.name: create_labels_df(spark, "measure", f.measures) for f in feed_dfs},
        "feed",
    )

    def count_lines_where(condition: str) -> Column:
        return total(F.when(F.expr(condition), F.col("lines")))

    return (
        union_all([frequencies_df, measures_df])
        .groupBy("feed", "measure")
        .agg(
            total("lines").alias("line_count"),
            count_lines_where("NOT sent").alias("missing"),
            count_lines_where("sent AND value IS NULL").alias("rejected"),
            count_lines_where("value < 0").alias("negatives"),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all measures of the six feeds, including duplicates and rows with invalid keys."""
    return profile_measures({feed: read_lines(spark, data_dir, feed) for feed in FEEDS})


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct locations and location-days for each dated feed, per month and overall.

    Only HyperLogLog sketches are shuffled. Monthly sketches are merged to get each feed's total.
    """
    key_hashes = {
        "locations": F.xxhash64("location_key"),
        "location_days": F.xxhash64(*DAY_KEY),
    }
    monthly_df = (
        read_line_keys(spark, data_dir, DATED_FEEDS)
        .filter(has_key())
        .groupBy("feed", month_start().alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.hll_sketch_agg(col, _SKETCH_BITS).alias(name)
                for name, col in key_hashes.items()
            ),
        )
    )
    periods = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    return (
        monthly_df.withColumn("period", periods)
        .groupBy("feed", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )


def _count_value_frequencies(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Count lines per measure and value.

    Grouping happens before the cast to double, so large integers remain distinct.
    """
    measure_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.expr(f"{name} IS NOT NULL AS sent"),
            value.alias("value"),
        )
        for position, (name, value) in enumerate(cast_measures(lines_df, feed).items())
    ]
    return (
        lines_df.select(F.inline(F.array(*measure_structs)))
        .groupBy("position", "sent", "value")
        .agg(F.count("*").alias("lines"))
        .select(
            F.get(F.lit(list(feed.measures)), "position").alias("measure"),
            "sent",
            F.col("value").cast("double"),
            "lines",
        )
    )
