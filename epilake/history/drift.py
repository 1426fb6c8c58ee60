"""Measure drift between stored tables and the latest feed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import (
    DATED_FEEDS,
    DAY_KEY,
    EPIDEMIOLOGY,
    MANUFACTURER_MEASURES,
    SILVER_MEASURES,
    VACCINATIONS,
    Feed,
)
from epilake.operators.cleaning import clean_lines
from epilake.operators.frames import create_labels_df, total, union_all
from epilake.operators.joins import left_join_all
from epilake.operators.versions import first_delivery_values, latest_values
from epilake.sources.archive import read_lines
from epilake.sources.deliveries import HISTORY, Deliveries

# Flags comparing a value across two snapshots, and the change type reported for each combination.
_FLAGS = ("was_set", "is_set", "differs")
_CHANGE_TYPE_CONDITIONS = {
    "filled": "in_both AND NOT was_set AND is_set",
    "cleared": "in_both AND was_set AND NOT is_set",
    "changed": "in_both AND differs",
    "same": "in_both AND was_set = is_set AND NOT differs",
    "added": "NOT in_both AND is_set",
}


def find_stale_values(
    raw_df: DataFrame, feed: Feed, measures: Sequence[str]
) -> DataFrame:
    """Find insert-only measures whose stored value differs from the latest value in the feed."""
    stack_args = ", ".join(
        f"'{name}', stored.{name}, latest.{name}" for name in measures
    )
    return (
        clean_lines(raw_df, feed, measures)
        .groupBy(*feed.keys)
        .agg(
            first_delivery_values(measures).alias("stored"),
            latest_values(measures).alias("latest"),
        )
        .filter("stored IS DISTINCT FROM latest")
        .selectExpr(
            *feed.keys,
            f"stack({len(measures)}, {stack_args}) AS (measure, stored_value, latest_value)",
        )
        .filter("stored_value IS DISTINCT FROM latest_value")
    )


def compute_silver_drift(
    feed_dfs: Mapping[Feed, DataFrame], baseline: Deliveries
) -> DataFrame:
    """Count changes per measure between silver from the ``baseline`` deliveries and current silver.

    Neither snapshot is built. Each feed is reduced to three bits per value, and rows with identical
    bitmasks are counted together, which keeps the 53 measure columns out of the join.
    """
    base_df, *other_dfs = (
        _compute_value_flags(feed_dfs[feed], feed, baseline) for feed in DATED_FEEDS
    )
    combined_flags = [
        F.expr(
            " | ".join(f"coalesce({feed.name}.{flag}, 0)" for feed in DATED_FEEDS)
        ).alias(flag)
        for flag in _FLAGS
    ]
    flags_df = (
        left_join_all(base_df, other_dfs, DAY_KEY)
        .groupBy(
            F.col(f"{EPIDEMIOLOGY.name}.had_key").alias("in_both"), *combined_flags
        )
        .agg(F.count("*").alias("keys"))
        .select("*", F.posexplode(F.lit(list(SILVER_MEASURES))).alias("bit", "measure"))
        .withColumns({flag: F.getbit(flag, "bit") == 1 for flag in _FLAGS})
    )
    counts = [
        total(F.expr(f"if({condition}, keys, 0)")).alias(name)
        for name, condition in _CHANGE_TYPE_CONDITIONS.items()
    ]
    all_measures_df = create_labels_df(base_df.sparkSession, "measure", SILVER_MEASURES)
    return union_all([flags_df, all_measures_df]).groupBy("measure").agg(*counts)


def stale_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vaccine manufacturer values that are stale in bronze because no merge updates them."""
    return find_stale_values(
        read_lines(spark, data_dir, VACCINATIONS), VACCINATIONS, MANUFACTURER_MEASURES
    )


def silver_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column drift between an export of the initial history load and current silver."""
    return compute_silver_drift(
        {feed: read_lines(spark, data_dir, feed) for feed in DATED_FEEDS}, HISTORY
    )


def _compute_value_flags(
    raw_df: DataFrame, feed: Feed, baseline: Deliveries
) -> DataFrame:
    """Return one row per key with a struct of comparison flags, named after the feed.

    Each flag in ``_FLAGS`` is a bitmask with one bit per measure, in ``SILVER_MEASURES`` order.
    """
    measure_bits = {name: 1 << SILVER_MEASURES.index(name) for name in feed.measures}

    def build_bitmask(condition: str) -> Column:
        terms = (
            f"if({condition.format(name)}, {bit}L, 0L)"
            for name, bit in measure_bits.items()
        )
        return F.expr(" | ".join(terms))

    value_cols = [build_bitmask("{0} IS NOT NULL").alias("filled"), *feed.measures]
    flags = F.struct(
        F.col("old").isNotNull().alias("had_key"),
        F.col("old.filled").alias("was_set"),
        F.col("new.filled").alias("is_set"),
        build_bitmask("old.{0} <> new.{0}").alias("differs"),
    )
    return (
        clean_lines(raw_df, feed)
        .groupBy(*feed.keys)
        .agg(
            latest_values(value_cols, among=baseline.contain()).alias("old"),
            latest_values(value_cols).alias("new"),
        )
        .select(*feed.keys, flags.alias(feed.name))
    )
