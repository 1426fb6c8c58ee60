"""Replay the silver jobs from the archive in a scratch lakehouse.

A replay shows how the updates since the initial history load affect silver and its export, without
modifying production tables. The archive's latest records are used in place of the bronze tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import (
    DATED_FEEDS,
    DAY_KEY,
    DEMOGRAPHICS,
    HEALTH,
    SILVER_MEASURES,
    Feed,
)
from epilake.operators.cleaning import has_key
from epilake.operators.frames import control_totals
from epilake.operators.merge import ACTION, CHANGED, INSERTED, UNCHANGED
from epilake.operators.sieve import sieved
from epilake.plans.silver import (
    build_silver,
    refresh_silver,
    silver_table,
    wide_rows,
    with_location_profile,
)
from epilake.session import materialize, new_scratch_path
from epilake.sources.archive import read_current, read_line_keys
from epilake.sources.deliveries import ALL_DELIVERIES, HISTORY, Deliveries
from epilake.storage.lakehouse import Lakehouse
from epilake.storage.merging import LoadResult
from epilake.storage.partitioning import BY_DATE
from epilake.storage.run_log import RunLog
from epilake.storage.sink import Sink
from epilake.storage.table import Table


def silver_wide_create(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Create and register the silver table from all deliveries, and return its rows."""
    lake = Lakehouse.scratch(spark)
    silver = silver_table(lake, path, partition_by)
    _build_silver_from_views(lake, silver, _read_bronze_rows(spark, data_dir))
    return silver.read()


def silver_wide_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the initial history, then merge in a rebuild from all deliveries.

    Returns the table's rows with their ``change_type``: inserted, changed or same.
    """
    lake = Lakehouse.scratch(spark)
    silver = silver_table(lake)
    _build_silver_from_views(lake, silver, _read_bronze_rows(spark, data_dir, HISTORY))
    result = _build_silver_from_views(
        lake, silver, _read_bronze_rows(spark, data_dir), keep_actions=True
    )
    if result.actions is None:
        return silver.read().withColumn("change_type", F.lit(INSERTED))
    changes_df = result.actions.filter(F.col(ACTION).isin(INSERTED, CHANGED)).select(
        *DAY_KEY, ACTION
    )
    silver_df = silver.read()
    in_changed_partition = BY_DATE.among(BY_DATE.values_in(changes_df))
    return (
        silver_df.filter(in_changed_partition)
        .join(changes_df, list(DAY_KEY), "left")
        .unionByName(silver_df.filter(~in_changed_partition), allowMissingColumns=True)
        .withColumn("change_type", F.coalesce(ACTION, F.lit(UNCHANGED)))
        .drop(ACTION)
    )


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver without the latest delivery, then incrementally refresh that delivery's keys.

    Returns the refreshed rows, read back from the table.
    """
    lines_df = read_line_keys(spark, data_dir, DATED_FEEDS)
    latest_delivery = lines_df.agg(F.max("delivery")).first()[0] or 0
    lake = Lakehouse.scratch(spark)
    silver = silver_table(lake)
    _build_silver_from_views(
        lake,
        silver,
        _read_bronze_rows(spark, data_dir, Deliveries(last=latest_delivery - 1)),
    )

    keys_df = (
        lines_df.filter((F.col("delivery") == latest_delivery) & has_key())
        .select(*DAY_KEY)
        .distinct()
    )
    keys_df = materialize(keys_df, "refreshed-keys")
    refresh_silver(silver, _read_bronze_rows(spark, data_dir), keys_df)
    return sieved(silver.read_partitions_of(keys_df), keys_df).join(
        keys_df, list(DAY_KEY), "left_semi"
    )


def silver_warehouse_export(
    spark: SparkSession, data_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Export silver as of the initial history, overwrite it with current silver and read it back.

    Returns the sink's control totals per date.
    """
    sink = sink or Sink.folder(new_scratch_path(spark, "warehouse"))
    for deliveries in (HISTORY, ALL_DELIVERIES):
        sink.write(wide_rows(_read_bronze_rows(spark, data_dir, deliveries)))
    row_count, non_null_count = control_totals(SILVER_MEASURES)
    total_confirmed = F.sum("new_confirmed").alias("confirmed")
    return (
        sink.read(spark).groupBy("date").agg(row_count, total_confirmed, non_null_count)
    )


def silver_with_location_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all six feeds by enriching silver with current demographics and health data."""
    demographics_df, health_df = (
        read_current(spark, data_dir, feed) for feed in (DEMOGRAPHICS, HEALTH)
    )
    return with_location_profile(
        wide_rows(_read_bronze_rows(spark, data_dir)), demographics_df, health_df
    )


def _read_bronze_rows(
    spark: SparkSession, data_dir: str, deliveries: Deliveries = ALL_DELIVERIES
) -> dict[Feed, DataFrame]:
    return {
        feed: read_current(spark, data_dir, feed, deliveries=deliveries)
        for feed in DATED_FEEDS
    }


def _build_silver_from_views(
    lake: Lakehouse,
    silver: Table,
    bronze_dfs: dict[Feed, DataFrame],
    keep_actions: bool = False,
) -> LoadResult:
    """Run the silver job on temporary views to avoid writing the bronze tables."""
    view_names = {feed: f"{lake.database}_bronze_{feed.name}" for feed in bronze_dfs}
    try:
        for feed, view_name in view_names.items():
            bronze_dfs[feed].createOrReplaceTempView(view_name)
        return build_silver(silver, view_names, RunLog(lake), keep_actions=keep_actions)
    finally:
        for view_name in view_names.values():
            lake.spark.catalog.dropTempView(view_name)
