"""Streaming upserts into the bronze, silver and weekly totals tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epilake.feeds import DATED_FEEDS, EPIDEMIOLOGY, LINE_ORDER, LINE_ORDER_TYPES, Feed
from epilake.functions.days import week_start
from epilake.operators.cleaning import clean_lines, has_key
from epilake.operators.frames import union_with_label
from epilake.operators.merge import MergeRule, DuplicatePolicy
from epilake.plans.bronze import DAY_MERGE_RULE, bronze_table, load_bronze_lines
from epilake.plans.silver import refresh_silver, silver_table
from epilake.plans.validation import validated
from epilake.session import cached, run_concurrently
from epilake.storage.lakehouse import Lakehouse
from epilake.storage.merging import load_or_merge
from epilake.storage.partitioning import BY_MONTH, by_month
from epilake.storage.table import Table
from epilake.streaming.runner import start
from epilake.tuning import table_settings

_WEEKLY_MERGE_RULE = MergeRule(("location_key", "week_start"))
_WEEKLY_SUMS = {"confirmed": "new_confirmed", "deceased": "new_deceased"}

# Partition by the month of the week's Monday, so a week spanning two months stays in one partition.
_BY_MONTH_OF_WEEK = replace(BY_MONTH, expression="trunc(trunc(date, 'week'), 'month')")


def upsert_lines(
    lake: Lakehouse, feed: Feed, lines_df: DataFrame, batch_label: str
) -> None:
    """Upsert a batch into a feed's bronze table. The latest line per key sets all measures."""
    rule = MergeRule(feed.keys, version=LINE_ORDER)
    with validated(lake, feed, lines_df, batch_label) as valid_batch:
        load_bronze_lines(bronze_table(lake, feed), valid_batch.lines, feed, rule)


def maintain_bronze(
    lake: Lakehouse, feed: Feed, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stream upserts into a bronze table. Late lines are applied unless a newer version exists."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        upsert_lines(lake, feed, batch_df, batch_label)

    return start(lake, f"bronze_{feed.name}", lines_df, process_batch, interval)


def maintain_silver(
    lake: Lakehouse, streams: Mapping[Feed, DataFrame], interval: str | None = None
) -> StreamingQuery:
    """Update the four dated bronze tables and the silver table from one stream per feed.

    The streams run as one query, so silver has a single writer. A row that arrives before its
    matching epidemiology row is held in bronze, with no expiry, until the match arrives.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        def upsert_feed(feed: Feed) -> DataFrame:
            feed_df = batch_df.filter(F.col("feed") == feed.name).select(
                *LINE_ORDER, *feed.header
            )
            upsert_lines(lake, feed, feed_df, batch_label)
            return bronze_table(lake, feed).read()

        # Each feed caches its own typed lines. Caching the whole batch would pad every line to the
        # union schema of all feeds, making the cache many times larger than the source files.
        with table_settings(batch_df.sparkSession):
            bronze_dfs = dict(
                zip(DATED_FEEDS, run_concurrently(lake.spark, upsert_feed, DATED_FEEDS))
            )
            refresh_silver(silver_table(lake), bronze_dfs, batch_df.filter(has_key()))

    lines_df = union_with_label(
        {feed.name: streams[feed] for feed in DATED_FEEDS}, "feed"
    )
    return start(lake, "silver", lines_df, process_batch, interval)


def weekly_totals_table(lake: Lakehouse) -> Table:
    """Return the table of cases and deaths per location and week."""
    columns = {"location_key": "string", "week_start": "date", "day_count": "int"}
    columns |= dict.fromkeys(_WEEKLY_SUMS, "bigint")
    return lake.table("weekly_totals", columns, by_month("week_start"))


def maintain_weekly_totals(
    lake: Lakehouse, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update the weekly totals from a stream of epidemiology lines.

    A revision must replace its day's contribution to avoid double counting. The job therefore
    stores the latest daily values in a separate table and recomputes the weeks each batch affects.
    """
    measures = list(_WEEKLY_SUMS.values())
    daily_columns = (
        EPIDEMIOLOGY.key_types | LINE_ORDER_TYPES | dict.fromkeys(measures, "bigint")
    )
    daily_table = lake.table("weekly_totals_days", daily_columns, _BY_MONTH_OF_WEEK)

    def recompute_affected_weeks(batch_df: DataFrame) -> DataFrame:
        weeks_df = batch_df.select(
            "location_key", week_start().alias("week_start")
        ).distinct()
        return (
            daily_table.read_partitions_of(batch_df)
            .groupBy("location_key", week_start().alias("week_start"))
            .agg(
                F.count("*").alias("day_count"),
                *(F.sum(measure).alias(name) for name, measure in _WEEKLY_SUMS.items()),
            )
            .join(weeks_df, list(_WEEKLY_MERGE_RULE.keys), "left_semi")
        )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df):
            load_bronze_lines(daily_table, batch_df, EPIDEMIOLOGY, DAY_MERGE_RULE)
            with cached(recompute_affected_weeks(batch_df)) as totals_df:
                load_or_merge(
                    weekly_totals_table(lake),
                    totals_df,
                    _WEEKLY_MERGE_RULE,
                    DuplicatePolicy.ABSENT,
                )

    return start(
        lake,
        "weekly_totals",
        clean_lines(lines_df, EPIDEMIOLOGY, measures),
        process_batch,
        interval,
    )
