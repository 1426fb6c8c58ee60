"""Hourly ingestion metrics for the dated feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epilake.feeds import Feed
from epilake.functions.days import landing_date
from epilake.operators.cleaning import has_key
from epilake.operators.frames import union_with_label
from epilake.operators.merge import MergeRule, DuplicatePolicy
from epilake.session import cached
from epilake.storage.lakehouse import Lakehouse
from epilake.storage.merging import load_or_merge
from epilake.storage.partitioning import by_column
from epilake.storage.table import Table
from epilake.streaming.runner import start

_COLUMNS = {
    "feed": "string",
    "hour_start": "timestamp_ntz",
    "line_count": "bigint",
    "missing_keys": "bigint",
    "future_lines": "bigint",
    "min_date": "date",
    "max_date": "date",
}

_HOURLY_MERGE_RULE = MergeRule(("feed", "hour_start"))


def landing_monitor_table(lake: Lakehouse) -> Table:
    """Return the table of line counts, missing keys and date ranges per feed and landing hour."""
    return lake.table("landing_monitor", _COLUMNS, by_column("feed", "string"))


def aggregate_hourly_landings(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute hourly ingestion metrics per feed from streaming or batch DataFrames."""
    # Unlike date_trunc, this is unaffected by the session time zone and its DST transitions.
    hour = landing_date().cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour("landed_at")
    )
    lines_by_feed = {
        feed.name: df.select(*feed.keys, "landed_at") for feed, df in feed_dfs.items()
    }
    return (
        union_with_label(lines_by_feed, "feed")
        .groupBy("feed", hour.alias("hour_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~has_key()).alias("missing_keys"),
            F.count_if(F.col("date") > landing_date()).alias("future_lines"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
    )


def monitor_landings(
    lake: Lakehouse, streams: Mapping[Feed, DataFrame], interval: str | None = None
) -> StreamingQuery:
    """Upsert hourly metrics into the monitor table. State is one small row per feed and hour."""

    def process_batch(updates_df: DataFrame, _: str) -> None:
        with cached(updates_df):
            load_or_merge(
                landing_monitor_table(lake),
                updates_df,
                _HOURLY_MERGE_RULE,
                DuplicatePolicy.ABSENT,
            )

    return start(
        lake,
        "landing_monitor",
        aggregate_hourly_landings(streams),
        process_batch,
        interval,
        "update",
    )
