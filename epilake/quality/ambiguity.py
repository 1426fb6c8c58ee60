"""Detect keys that fail a raw merge because multiple source lines match one target row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.feeds import DATED_FEEDS, DAY_KEY
from epilake.operators.cleaning import has_key
from epilake.operators.merge import MergeRule
from epilake.operators.skew import lookup_join
from epilake.session import materialize
from epilake.sources.archive import read_line_keys
from epilake.storage.lakehouse import Lakehouse
from epilake.storage.merging import AmbiguousMatchError, merge_into
from epilake.storage.partitioning import BY_LOCATION_BUCKET

_FEED_KEY = ("feed", *DAY_KEY)
_INCOMING_KEY = ("feed", "delivery", *DAY_KEY)


def filter_duplicate_key_lines(lines_df: DataFrame) -> DataFrame:
    """Keep all lines whose key is duplicated within any delivery. This filters out most keys."""
    duplicate_keys_df = (
        lines_df.groupBy(*_INCOMING_KEY)
        .count()
        .filter("count > 1")
        .groupBy(*_FEED_KEY)
        .agg(F.sum("count").alias("count"))
    )
    duplicate_keys_df = materialize(duplicate_keys_df, "repeated-keys")
    return lookup_join(
        lines_df,
        duplicate_keys_df,
        _FEED_KEY,
        ["line_id"],
        "left_semi",
        key_counts=duplicate_keys_df,
    )


def find_ambiguous_keys(lines_df: DataFrame) -> DataFrame:
    """Return the duplicate keys per feed and delivery that an earlier delivery already loaded."""
    first_delivery = F.min("delivery").over(Window.partitionBy(*_FEED_KEY))
    return (
        lines_df.groupBy(*_INCOMING_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("line_id").alias("distinct_lines"),
            F.max("line_id").alias("winning_line_id"),
        )
        .withColumn("is_stored", F.col("delivery") > first_delivery)
        .filter("is_stored AND line_count > 1")
        .drop("is_stored")
    )


def merge_ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ambiguous keys in the dated feeds and verify them with a trial merge.

    Writes one row per ambiguous key to a scratch table, then merges the raw lines into it. The
    merge must fail. Returns the table's contents after the failed merge.
    """
    lines_df = (
        read_line_keys(spark, data_dir, DATED_FEEDS).filter(has_key()).drop("landed_at")
    )
    candidates_df = materialize(filter_duplicate_key_lines(lines_df), "suspect-lines")
    ambiguous_keys_df = find_ambiguous_keys(candidates_df)
    lake = Lakehouse.scratch(spark)
    table = lake.table(
        "ambiguous_keys", dict(ambiguous_keys_df.dtypes), BY_LOCATION_BUCKET
    )
    if not table.create().append(ambiguous_keys_df):
        return table.read()

    rule = MergeRule(_INCOMING_KEY, update=("winning_line_id",), insert=())
    try:
        merge_into(
            table, candidates_df.withColumnRenamed("line_id", "winning_line_id"), rule
        )
    except AmbiguousMatchError:
        return table.read()
    raise RuntimeError("a merge accepted lines that were found to be ambiguous")
