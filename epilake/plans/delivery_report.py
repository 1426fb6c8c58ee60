"""Load statistics for each feed and delivery."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.feeds import DAY_KEY, FEEDS, Feed
from epilake.operators.cleaning import has_key
from epilake.operators.frames import union_with_label, total, union_all
from epilake.session import materialize
from epilake.sources.archive import read_lines
from epilake.storage.lakehouse import Lakehouse
from epilake.storage.run_log import TIMING_COLUMNS, utc_now, get_job_timing
from epilake.storage.table import Table

_DELIVERY_STATS_COLUMNS = {
    "feed": "string",
    "delivery": "int",
    "load_mode": "string",
    "rows_in": "bigint",
    "quarantined": "bigint",
    "superseded": "bigint",
    "inserted": "bigint",
    "updated": "bigint",
    "rows_after": "bigint",
}


def compute_delivery_stats(lines_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count inserted, updated, superseded and quarantined lines per feed and delivery.

    A key is inserted by the first delivery that contains it, so a single pass over the keys gives
    the same counts as replaying every merge.
    """
    lines_df = union_with_label(
        {
            feed.name: df.select(
                *feed.keys, "delivery", has_key(feed.dated).alias("keyed")
            )
            for feed, df in lines_by_feed.items()
        },
        "feed",
    )
    line_metrics_df = lines_df.selectExpr(
        "feed", "delivery", "1 AS rows_in", "int(!keyed) AS quarantined"
    )
    key_metrics_df = (
        lines_df.filter("keyed")
        .groupBy("feed", *DAY_KEY)
        .agg(F.collect_set("delivery").alias("sent_in"))
        .selectExpr(
            "feed", "explode(sent_in) AS delivery", "array_min(sent_in) AS first"
        )
        .withColumn("inserted", F.expr("int(delivery = first)"))
        .withColumn("updated", 1 - F.col("inserted"))
    )
    count_exprs = [
        total(name).alias(name)
        for name in ("rows_in", "quarantined", "inserted", "updated")
    ]
    cumulative_window = Window.partitionBy("feed").orderBy("delivery")
    return (
        union_all([line_metrics_df, key_metrics_df])
        .groupBy("feed", "delivery")
        .agg(*count_exprs)
        .withColumn("rows_after", F.sum("inserted").over(cumulative_window))
        .withColumn("load_mode", F.expr("if(rows_after = inserted, 'full', 'merge')"))
        .withColumn("superseded", F.expr("rows_in - quarantined - inserted - updated"))
        .select(*_DELIVERY_STATS_COLUMNS)
    )


def write_delivery_report(
    lake: Lakehouse, lines_by_feed: Mapping[Feed, DataFrame]
) -> Table:
    """Append delivery statistics to ``delivery_reports``, along with the job name and timing."""
    started_at = utc_now()
    stats_df = materialize(compute_delivery_stats(lines_by_feed), "delivery-report")
    timing_cols = {
        name: F.lit(value)
        for name, value in get_job_timing("report_deliveries", started_at).items()
    }
    table = lake.table(
        "delivery_reports", _DELIVERY_STATS_COLUMNS | TIMING_COLUMNS
    ).create()
    table.append(stats_df.withColumns(timing_cols))
    return table


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write delivery statistics for all six feeds to a new report table and return its rows."""
    lines_by_feed = {feed: read_lines(spark, data_dir, feed) for feed in FEEDS}
    return (
        write_delivery_report(Lakehouse.scratch(spark), lines_by_feed)
        .read()
        .select(*_DELIVERY_STATS_COLUMNS)
    )
