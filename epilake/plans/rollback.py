"""Roll back a faulty delivery from bronze, silver and the export.

Only the keys in that delivery are recomputed, using the remaining deliveries. The keys come from
the source lines rather than the tables, so an interrupted rollback is safe to retry.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import DATED_FEEDS, DAY_KEY, SILVER_MEASURES, Feed
from epilake.operators.cleaning import clean_lines
from epilake.operators.frames import union_all
from epilake.operators.merge import ACTION, CHANGED, DELETED, MergeRule, DuplicatePolicy
from epilake.operators.sieve import sieved
from epilake.plans.bronze import (
    LOAD_RULES,
    DAY_MERGE_RULE,
    bronze_table,
    collapse_deliveries,
    load_bronze_lines,
)
from epilake.plans.silver import (
    bronze_names,
    build_silver,
    export_silver,
    silver_table,
    wide_rows,
)
from epilake.plans.validation import not_withdrawn, withdrawals_table
from epilake.session import materialize, run_concurrently, new_scratch_path
from epilake.sources.archive import read_lines
from epilake.storage.lakehouse import Lakehouse
from epilake.storage.merging import LoadResult, merge_into
from epilake.storage.run_log import RunLog
from epilake.storage.sink import Sink
from epilake.storage.table import Table

_RESTORE_RULE = MergeRule(DAY_KEY, delete_when="incoming.survives IS NULL")


def roll_back_delivery(
    lake: Lakehouse,
    lines_by_feed: Mapping[Feed, DataFrame],
    delivery: int,
    sink: Sink,
    run_log: RunLog,
    *,
    rules: Mapping[Feed, MergeRule] = LOAD_RULES,
    silver: Table | None = None,
    keep_actions: bool = False,
) -> LoadResult:
    """Restore the tables to match a build without this or any previously rolled back delivery.

    ``lines_by_feed`` holds all loaded lines of the four dated feeds, and ``rules`` the merge rules
    used to load them. Logs restored (as ``updated``) and deleted row counts per table, and returns
    the result of the silver merge.
    """
    withdrawal_df = lake.spark.range(delivery, delivery + 1, 1, 1).toDF("delivery")
    withdrawals_table(lake).create().append(withdrawal_df)

    def restore_bronze(feed: Feed) -> DataFrame:
        with run_log.job(f"withdraw_{feed.name}") as metrics:
            cleaned_df = clean_lines(lines_by_feed[feed], feed)
            delivery_keys_df = (
                cleaned_df.filter(F.col("delivery") == delivery)
                .select(*DAY_KEY)
                .distinct()
            )
            keys_df = materialize(delivery_keys_df, "withdrawn-keys")
            remaining_df = sieved(not_withdrawn(lake, cleaned_df), keys_df)
            result = _restore_keys(
                bronze_table(lake, feed),
                keys_df,
                collapse_deliveries(remaining_df, feed, rules[feed]),
            )
            metrics.update(updated=result.changed, deleted=result.deleted)
        return keys_df

    keys_df = union_all(
        run_concurrently(lake.spark, restore_bronze, DATED_FEEDS)
    ).distinct()
    keys_df = materialize(keys_df, "withdrawn-keys")
    silver = silver or silver_table(lake)
    with run_log.job("withdraw_silver") as metrics:
        bronze_dfs = {
            feed: bronze_table(lake, feed).read_partitions_of(keys_df)
            for feed in DATED_FEEDS
        }
        rebuilt_df = wide_rows(
            {feed: sieved(df, keys_df) for feed, df in bronze_dfs.items()}
        )
        result = _restore_keys(silver, keys_df, rebuilt_df, keep_actions)
        metrics.update(updated=result.changed, deleted=result.deleted)
    export_silver(silver, sink, run_log)
    return result


def delivery_rollback(
    spark: SparkSession, data_dir: str, delivery: int = 5
) -> DataFrame:
    """Build the tables from the archive, roll back a delivery and return the affected silver rows.

    ``change_type`` is either restored (with the current values) or deleted (with null measures).
    """
    lake = Lakehouse.scratch(spark)
    sink = Sink.folder(new_scratch_path(spark, "warehouse"))
    lines_by_feed = {feed: read_lines(spark, data_dir, feed) for feed in DATED_FEEDS}
    silver, run_log = silver_table(lake), RunLog(lake)

    def load_feed(feed: Feed) -> None:
        load_bronze_lines(
            bronze_table(lake, feed),
            clean_lines(lines_by_feed[feed], feed),
            feed,
            DAY_MERGE_RULE,
        )

    run_concurrently(spark, load_feed, DATED_FEEDS)
    build_silver(silver, bronze_names(lake), run_log)
    sink.write(silver.read())

    rules = dict.fromkeys(DATED_FEEDS, DAY_MERGE_RULE)
    result = roll_back_delivery(
        lake, lines_by_feed, delivery, sink, run_log, rules=rules, keep_actions=True
    )
    change_type = (
        F.when(F.col(ACTION) == DELETED, "deleted")
        .otherwise("restored")
        .alias("change_type")
    )
    affected_df = result.actions.filter(F.col(ACTION).isin(CHANGED, DELETED)).select(
        *DAY_KEY, change_type
    )
    candidates_df = sieved(
        silver.read_partitions_of(affected_df), affected_df.select(*DAY_KEY)
    )
    changes_df = affected_df.join(candidates_df, list(DAY_KEY), "left")
    return changes_df.select(*DAY_KEY, "change_type", *SILVER_MEASURES)


def _restore_keys(
    table: Table, keys_df: DataFrame, source_df: DataFrame, keep_actions: bool = False
) -> LoadResult:
    """Upsert the given keys from ``source_df``, deleting those that have no source row."""
    batch_df = keys_df.join(
        source_df.withColumn("survives", F.lit(True)), list(DAY_KEY), "left"
    )
    return merge_into(
        table, batch_df, _RESTORE_RULE, DuplicatePolicy.ABSENT, keep_actions, keys_df
    )
