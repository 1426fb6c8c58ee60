"""Readers for the archive, which stores all landed lines in one ``<feed>.parquet`` per feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epilake.feeds import DEMOGRAPHICS, LINE_ORDER_TYPES, Feed
from epilake.operators.frames import union_with_label
from epilake.operators.versions import get_current_snapshot
from epilake.sources.deliveries import ALL_DELIVERIES, Deliveries

LANDED_FILES_SCHEMA = (
    "file_id bigint, feed string, delivery int, landed_at timestamp_ntz, "
    "file_name string, csv_text string"
)


def landed_schema(feed: Feed) -> str:
    """Return the DDL schema of a feed's raw lines, before any cleaning."""
    measure_type = "string" if feed.lands_as_text else feed.measure_type
    column_types = (
        LINE_ORDER_TYPES
        | {"landed_at": "timestamp_ntz"}
        | feed.key_types
        | dict.fromkeys(feed.measures, measure_type)
    )
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


def read_lines(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    deliveries: Deliveries = ALL_DELIVERIES,
) -> DataFrame:
    """Read a feed's raw lines, including duplicates, revisions and invalid keys."""
    lines_df = spark.read.schema(landed_schema(feed)).parquet(
        f"{data_dir}/{feed.name}.parquet"
    )
    return lines_df.filter(deliveries.contain())


def read_line_keys(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Union the lines of several feeds, dropping their measures and adding a ``feed`` column."""
    key_dfs = {
        feed.name: read_lines(spark, data_dir, feed).drop(*feed.measures)
        for feed in feeds
    }
    return union_with_label(key_dfs, "feed")


def read_current(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    measures: Sequence[str] | None = None,
    deliveries: Deliveries = ALL_DELIVERIES,
) -> DataFrame:
    """Return the latest record for each key of a feed, with typed measures."""
    return get_current_snapshot(
        read_lines(spark, data_dir, feed, deliveries), feed, measures
    )


def read_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ``population`` of each location, keeping only positive values."""
    return read_current(spark, data_dir, DEMOGRAPHICS, ["population"]).filter(
        "population > 0"
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed landed CSV files, one row per file with its raw text."""
    return spark.read.schema(LANDED_FILES_SCHEMA).parquet(
        f"{data_dir}/landed_files.parquet"
    )
