"""Audit location keys for inconsistent formatting and data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import DEMOGRAPHICS, EPIDEMIOLOGY, FEEDS, LINE_ORDER, Feed
from epilake.functions.locations import DECLARED_KEY_LENGTH, country, plain_form
from epilake.operators.cleaning import clean_lines
from epilake.operators.versions import get_latest_records
from epilake.sources.archive import read_line_keys, read_lines


def location_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the location keys of all feeds against the declared length and demographics.

    For a key missing from demographics, ``suggested_key`` is the most frequent demographics key
    that differs only by padding, case or hyphens.
    """
    key_stats_df = (
        _count_lines_per_location(spark, data_dir)
        .groupBy("location_key")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").cast("int").alias("feed_count"),
            F.sum(F.when(F.col("feed") == DEMOGRAPHICS.name, F.col("lines"))).alias(
                "known_lines"
            ),
        )
        .withColumn("plain", plain_form())
    )
    most_frequent_key = F.min_by(
        "location_key", F.struct(-F.col("lines"), "location_key")
    )
    canonical_keys_df = (
        _count_lines_per_location(spark, data_dir, [DEMOGRAPHICS])
        .groupBy(plain_form().alias("plain"))
        .agg(most_frequent_key.alias("usual_key"))
        .filter("plain <> ''")
    )
    return key_stats_df.join(canonical_keys_df, "plain", "left").select(
        "location_key",
        "line_count",
        "feed_count",
        (F.length("location_key") > DECLARED_KEY_LENGTH).alias("too_long"),
        F.col("known_lines").isNotNull().alias("in_demographics"),
        F.when(F.col("known_lines").isNull(), F.col("usual_key")).alias(
            "suggested_key"
        ),
    )


def repair_keys(bronze_df: DataFrame, feed: Feed, audit_df: DataFrame) -> DataFrame:
    """Replace location keys with the audit's suggestions, keeping the original in ``sent_as``.

    If a repaired key collides with an existing one, the latest record is kept.
    """
    key_mapping_df = audit_df.filter("suggested_key IS NOT NULL").select(
        "location_key", "suggested_key"
    )
    repaired_df = bronze_df.join(key_mapping_df, "location_key", "left").withColumns(
        {
            "location_key": F.coalesce("suggested_key", "location_key"),
            "sent_as": F.when(
                F.col("suggested_key").isNotNull(), F.col("location_key")
            ),
        }
    )
    return get_latest_records(repaired_df.drop("suggested_key"), feed.keys)


def epidemiology_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current epidemiology records with malformed keys repaired to close time series gaps."""
    lines_df = clean_lines(read_lines(spark, data_dir, EPIDEMIOLOGY), EPIDEMIOLOGY)
    audit_df = location_key_audit(spark, data_dir)
    return repair_keys(
        get_latest_records(lines_df, EPIDEMIOLOGY.keys), EPIDEMIOLOGY, audit_df
    ).drop(*LINE_ORDER)


def approx_heavy_locations(
    spark: SparkSession, data_dir: str, percent: float = 1
) -> DataFrame:
    """Find heavy hitters: locations and countries with at least ``percent`` of a feed's lines.

    Counts are partially aggregated before the shuffle, which is most effective for hot keys. The
    estimates can therefore be exact at the cost of shuffling one row per location and task.
    """
    keys_by_kind = F.create_map(
        F.lit("location"), "location_key", F.lit("country"), country()
    )
    counts_df = (
        _count_lines_per_location(spark, data_dir)
        .select("feed", "lines", F.explode(keys_by_kind).alias("key_kind", "heavy_key"))
        .groupBy("feed", "key_kind", "heavy_key")
        .agg(F.sum("lines").alias("estimated_lines"))
    )
    # Small enough to broadcast: two rows for each of the six feeds.
    totals_df = counts_df.groupBy("feed", "key_kind").agg(
        F.sum("estimated_lines").alias("feed_lines")
    )
    return (
        counts_df.join(F.broadcast(totals_df), ["feed", "key_kind"])
        .filter(F.col("estimated_lines") * 100 >= F.col("feed_lines") * percent)
        .select("feed", "key_kind", "heavy_key", "feed_lines", "estimated_lines")
    )


def _count_lines_per_location(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    return (
        read_line_keys(spark, data_dir, feeds)
        .filter("location_key IS NOT NULL")
        .groupBy("feed", "location_key")
        .agg(F.count("*").alias("lines"))
    )
