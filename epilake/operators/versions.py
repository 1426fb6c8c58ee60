"""Deduplicate records by selecting one version per key.

Using aggregation instead of a ranking window lets each task reduce its input to one row per key
before the shuffle. Even a key with a billion duplicates shuffles only one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.feeds import LINE_ORDER, Feed
from epilake.operators.cleaning import clean_lines


def latest_values(
    columns: Sequence[str | Column],
    order_by: Sequence[str] = LINE_ORDER,
    among: Column | None = None,
) -> Column:
    """Aggregate to a struct of the latest record matching ``among``, or null if none match."""
    sort_key = F.struct(*order_by)
    return F.max_by(
        F.struct(*columns), sort_key if among is None else F.when(among, sort_key)
    )


def first_delivery_values(columns: Sequence[str]) -> Column:
    """Aggregate to a struct of the last record in the key's first delivery."""
    return F.max_by(
        F.struct(*columns), F.struct(-F.col("delivery").cast("bigint"), "line_id")
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Return the record with the highest ``order_by`` values for each key."""
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    latest_df = df.groupBy(*keys).agg(F.max(F.struct(*sort_columns)).alias("line"))
    return latest_df.select(*keys, "line.*")


def get_current_snapshot(
    raw_df: DataFrame, feed: Feed, measures: Sequence[str] | None = None
) -> DataFrame:
    """Return a feed's current snapshot: the latest record per key, with typed measures."""
    return get_latest_records(clean_lines(raw_df, feed, measures), feed.keys).drop(
        *LINE_ORDER
    )
