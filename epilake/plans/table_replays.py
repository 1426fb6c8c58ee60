"""Replay single-table loads and merges from the archive in a scratch lakehouse.

Each replay loads a feed's initial history, applies the later deliveries with a specific write
strategy, and reports the resulting table state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import (
    DAY_KEY,
    HOSPITALIZATIONS,
    LINE_ORDER,
    MOBILITY,
    VACCINATIONS,
    Feed,
)
from epilake.functions.values import all_not_null
from epilake.operators.cleaning import clean_lines, cast_measures
from epilake.operators.frames import control_totals
from epilake.operators.merge import (
    ACTION,
    CHANGED,
    INSERTED,
    UNCHANGED,
    MergeRule,
    DuplicatePolicy,
    merge,
)
from epilake.operators.versions import get_latest_records
from epilake.session import materialize
from epilake.sources.archive import read_current, read_lines
from epilake.sources.deliveries import ALL_DELIVERIES, HISTORY, UPDATES, Deliveries
from epilake.storage.compaction import (
    TARGET_FILE_BYTES,
    compact,
    get_partition_file_stats,
)
from epilake.storage.lakehouse import Lakehouse
from epilake.storage.merging import load_or_merge, merge_into
from epilake.storage.partitioning import BY_DATE, BY_MONTH
from epilake.storage.table import Table

# The original measures of the vaccinations feed. The other ten were added to its schema later.
EARLY_VACCINATION_MEASURES = VACCINATIONS.measures[:20]

_REPLACE_ALL_RULE = MergeRule(DAY_KEY)


def bronze_full_history_remerge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the republished hospitalizations history, in which most rows match and few change.

    Only date partitions with changes are rewritten. Returns the inserted, changed and unchanged
    key counts per date, along with total admissions after the merge.
    """
    merged_df, actions_df = _replay_merge(
        spark, data_dir, HOSPITALIZATIONS, ALL_DELIVERIES
    )
    counts_df = actions_df.groupBy("date").agg(
        *(
            _count_actions(action).alias(action)
            for action in (INSERTED, CHANGED, UNCHANGED)
        )
    )
    admissions_df = merged_df.groupBy("date").agg(
        F.sum("new_hospitalized_patients").alias("admissions")
    )
    return counts_df.join(admissions_df, "date")


def merge_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge mobility updates into a date-partitioned table and return per-partition statistics."""
    merged_df, actions_df = _replay_merge(spark, data_dir, MOBILITY, UPDATES)
    counts_df = actions_df.groupBy("date").agg(
        _count_actions(CHANGED, UNCHANGED).alias("updated"),
        _count_actions(INSERTED).alias("inserted"),
    )
    return (
        merged_df.groupBy("date")
        .agg(*control_totals(MOBILITY.measures, rows="rows_after"))
        .join(counts_df, "date", "left")
        .fillna(0, ["updated", "inserted"])
        .selectExpr(
            "date",
            "rows_after - inserted AS rows_before",
            "updated",
            "inserted",
            "rows_after",
            "updated + inserted > 0 AS touched",
            "filled_cells",
        )
    )


def merge_fixed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge 30-measure vaccination updates into a 20-measure table without schema evolution."""
    history_df = read_current(
        spark, data_dir, VACCINATIONS, EARLY_VACCINATION_MEASURES, HISTORY
    )
    table = _store(history_df, VACCINATIONS)
    updates_df = read_current(spark, data_dir, VACCINATIONS, deliveries=UPDATES)
    merge_into(table, updates_df, _REPLACE_ALL_RULE, DuplicatePolicy.ABSENT)
    return table.read()


def full_reload_schema_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the data and schema of a 20-measure vaccinations table with 30-measure updates.

    The table is read back by name and by path. Both must return only the rows of the second load.
    """
    history_df = read_current(
        spark, data_dir, VACCINATIONS, EARLY_VACCINATION_MEASURES, HISTORY
    )
    table = _store(history_df, VACCINATIONS)
    written_count = table.overwrite(
        read_current(spark, data_dir, VACCINATIONS, deliveries=UPDATES)
    )
    if (actual_count := table.read().count()) != written_count:
        raise RuntimeError(
            f"{table.path} holds {actual_count} rows after a full load of {written_count}"
        )
    return spark.table(table.name).select(*table.columns)


def merge_null_and_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uncleaned hospitalization lines to show the effect of null and duplicate keys.

    Null keys never match, and a new key that appears twice is inserted twice. Returns the merged
    rows with their source ``line_id`` and a ``row_action`` of inserted, updated or kept.
    """
    key_not_null = all_not_null(DAY_KEY)
    history_df, updates_df = (
        read_lines(spark, data_dir, HOSPITALIZATIONS, deliveries).drop("landed_at")
        for deliveries in (HISTORY, UPDATES)
    )
    target_df = get_latest_records(
        history_df.filter(key_not_null), DAY_KEY
    ).unionByName(history_df.filter(~key_not_null).distinct())
    rule = MergeRule(DAY_KEY, version=LINE_ORDER)
    # Materialize both sides because a raw merge reads each of them several times.
    target_df = materialize(target_df, "raw-history")
    source_df = materialize(updates_df.distinct(), "raw-batch")
    merged_df = merge(target_df, source_df, rule, DuplicatePolicy.NEWEST)
    return merged_df.replace([CHANGED, UNCHANGED], "updated", ACTION).select(
        "line_id", *HOSPITALIZATIONS.column_types, ACTION
    )


def build_accumulating_rule(feed: Feed) -> MergeRule:
    """Build a merge rule that never overwrites an existing value with null.

    Each row also tracks its first and last delivery and a ``revisions`` count.
    """
    coalesced_measures = {
        name: f"coalesce(incoming.{name}, stored.{name})" for name in feed.measures
    }
    is_unchanged = " AND ".join(
        f"{expr} <=> stored.{name}" for name, expr in coalesced_measures.items()
    )
    revision_update = {"revisions": f"stored.revisions + if({is_unchanged}, 0, 1)"}
    incoming_measures = {name: f"incoming.{name}" for name in feed.measures}
    initial_metadata = {"first_delivery": "incoming.delivery", "revisions": "0"}
    last_delivery = {"last_delivery": "incoming.delivery"}
    return MergeRule(
        feed.keys,
        update=coalesced_measures | last_delivery | revision_update,
        insert=incoming_measures | last_delivery | initial_metadata,
    )


def merge_computed_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the hospitalization deliveries in order using :func:`build_accumulating_rule`."""
    feed = HOSPITALIZATIONS
    metadata_columns = dict.fromkeys(
        ["first_delivery", "last_delivery", "revisions"], "int"
    )
    table = (
        Lakehouse.scratch(spark)
        .table(feed.name, feed.column_types | metadata_columns, BY_MONTH)
        .create()
    )
    lines_df = clean_lines(read_lines(spark, data_dir, feed), feed)
    for delivery_df in _split_by_delivery(lines_df):
        load_or_merge(
            table,
            get_latest_records(delivery_df, feed.keys),
            build_accumulating_rule(feed),
            DuplicatePolicy.ABSENT,
        )
    return table.read()


def table_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Append the raw mobility deliveries, compact the table and return per-date statistics."""
    lines_df = read_lines(spark, data_dir, MOBILITY)
    table = (
        Lakehouse.scratch(spark)
        .table("mobility_lines", dict(lines_df.dtypes), BY_DATE)
        .create()
    )
    for delivery_df in _split_by_delivery(lines_df):
        table.append(delivery_df)
    stats_before_df = materialize(get_partition_file_stats(table), "files-before")
    compact(table, target_bytes)

    row_count, non_null_count = control_totals(MOBILITY.measures)
    grouped_by_date = (
        table.read().withColumns(cast_measures(lines_df, MOBILITY)).groupBy("date")
    )
    join_condition = F.col("date").eqNullSafe(F.col("day"))
    return (
        grouped_by_date.agg(
            row_count,
            F.count_distinct("line_id").alias("distinct_lines"),
            non_null_count,
        )
        .join(
            stats_before_df.toDF("day", "files_before", "bytes_before"), join_condition
        )
        .drop("day")
        .join(
            get_partition_file_stats(table).drop("bytes").toDF("day", "files_after"),
            join_condition,
        )
        .drop("day")
    )


def _split_by_delivery(lines_df: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per delivery, oldest first."""
    deliveries = sorted(
        row.delivery for row in lines_df.select("delivery").distinct().collect()
    )
    return [lines_df.filter(F.col("delivery") == delivery) for delivery in deliveries]


def _store(df: DataFrame, feed: Feed) -> Table:
    """Create a date-partitioned scratch table and populate it with a full load."""
    table = Lakehouse.scratch(df.sparkSession).table(
        feed.name, dict(df.dtypes), BY_DATE
    )
    load_or_merge(table, df, _REPLACE_ALL_RULE, DuplicatePolicy.ABSENT)
    return table


def _replay_merge(
    spark: SparkSession, data_dir: str, feed: Feed, deliveries: Deliveries
) -> tuple[DataFrame, DataFrame]:
    """Merge ``deliveries`` into the initial history and return the merged rows and row actions."""
    table = _store(read_current(spark, data_dir, feed, deliveries=HISTORY), feed)
    source_df = read_current(spark, data_dir, feed, deliveries=deliveries)
    result = merge_into(
        table, source_df, _REPLACE_ALL_RULE, DuplicatePolicy.ABSENT, keep_actions=True
    )
    return table.read(), result.actions


def _count_actions(*actions: str) -> Column:
    return F.count_if(F.col(ACTION).isin(*actions))
