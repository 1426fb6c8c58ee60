"""Clean raw records by dropping rows with missing keys and casting measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.feeds import LINE_ORDER, Feed
from epilake.functions import values


def has_key(dated: bool = True) -> Column:
    """Check that no key column is null or empty. Keys are never trimmed or case-normalized."""
    has_location_sql = "location_key IS NOT NULL AND location_key <> ''"
    return F.expr(
        f"{has_location_sql} AND date IS NOT NULL" if dated else has_location_sql
    )


def cast_measures(
    raw_df: DataFrame, feed: Feed, measures: Sequence[str] | None = None
) -> dict[str, Column]:
    """Return expressions that cast each measure to its storage type. Invalid values become null."""
    source_types = dict(raw_df.dtypes)

    def cast_measure(name: str) -> Column:
        if feed.measure_type == "double":
            return values.finite(name)
        if source_types[name] != "string":
            return F.col(name)
        return values.counter(name) if feed.lands_as_text else values.integer(name)

    return {
        name: cast_measure(name)
        for name in (feed.measures if measures is None else measures)
    }


def clean_lines(
    raw_df: DataFrame,
    feed: Feed,
    measures: Sequence[str] | None = None,
    keep: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """Drop rows with missing keys and select the keys, ``keep`` columns and typed measures."""
    measure_exprs = [
        expr.alias(name) for name, expr in cast_measures(raw_df, feed, measures).items()
    ]
    return raw_df.filter(has_key(feed.dated)).select(*feed.keys, *keep, *measure_exprs)
