"""Bronze jobs that maintain one table per feed from its CSV deliveries.

Every bronze row records its source delivery and line. A merge never overwrites a newer record with
an older one, so reprocessing a delivery is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.feeds import (
    OVERALL_VACCINATION_MEASURES,
    DAY_KEY,
    DEMOGRAPHICS,
    EPIDEMIOLOGY,
    HEALTH,
    HOSPITALIZATIONS,
    LINE_ORDER,
    LINE_ORDER_TYPES,
    MOBILITY,
    VACCINATIONS,
    Feed,
)
from epilake.functions.values import all_not_null
from epilake.operators.frames import control_totals, union_with_label
from epilake.operators.merge import MergeRule, DuplicatePolicy
from epilake.operators.versions import (
    first_delivery_values,
    get_latest_records,
    latest_values,
)
from epilake.plans.validation import validated
from epilake.session import run_concurrently
from epilake.sources.deliveries import ALL_DELIVERIES, Deliveries, Landing
from epilake.storage.lakehouse import Lakehouse
from epilake.storage.merging import (
    LoadResult,
    recover_interrupted_merge,
    load_or_merge,
    merge_into,
)
from epilake.storage.partitioning import BY_DATE, BY_LOCATION_BUCKET, Partitioning
from epilake.storage.run_log import RunLog
from epilake.storage.table import Table

DAY_MERGE_RULE = MergeRule(DAY_KEY, version=LINE_ORDER)
LOCATION_MERGE_RULE = MergeRule(("location_key",), version=LINE_ORDER)

_NON_POLLUTION_MEASURES = tuple(
    name for name in HEALTH.measures if name != "pollution_mortality_rate"
)

# Undated feeds include a measure in the merge key, so a revised population or life expectancy is
# stored alongside the old one. The vaccine manufacturer columns and pollution rate are insert-only.
LOAD_RULES = {
    EPIDEMIOLOGY: DAY_MERGE_RULE,
    HOSPITALIZATIONS: DAY_MERGE_RULE,
    MOBILITY: DAY_MERGE_RULE,
    VACCINATIONS: replace(DAY_MERGE_RULE, update=OVERALL_VACCINATION_MEASURES),
    DEMOGRAPHICS: MergeRule(("location_key", "population"), version=LINE_ORDER),
    HEALTH: MergeRule(
        ("location_key", "life_expectancy"), _NON_POLLUTION_MEASURES, version=LINE_ORDER
    ),
}

# Refreshes match on the business key and never write the manufacturer columns or pollution rate.
REFRESH_RULES = {
    EPIDEMIOLOGY: DAY_MERGE_RULE,
    HOSPITALIZATIONS: DAY_MERGE_RULE,
    MOBILITY: DAY_MERGE_RULE,
    VACCINATIONS: replace(
        DAY_MERGE_RULE,
        update=OVERALL_VACCINATION_MEASURES,
        insert=OVERALL_VACCINATION_MEASURES,
    ),
    DEMOGRAPHICS: LOCATION_MERGE_RULE,
    HEALTH: replace(
        LOCATION_MERGE_RULE,
        update=_NON_POLLUTION_MEASURES,
        insert=_NON_POLLUTION_MEASURES,
    ),
}


def bronze_table(lake: Lakehouse, feed: Feed, path: str | None = None) -> Table:
    """Return the feed's bronze table, located under the lakehouse root unless ``path`` is given."""
    return lake.table(
        f"bronze_{feed.name}", _bronze_columns(feed), bronze_partitioning(feed), path
    )


def bronze_partitioning(feed: Feed) -> Partitioning:
    return BY_DATE if feed.dated else BY_LOCATION_BUCKET


def load_feed(
    lake: Lakehouse,
    landing: Landing,
    feed: Feed,
    log: RunLog,
    deliveries: Deliveries = ALL_DELIVERIES,
    rule: MergeRule | None = None,
) -> LoadResult:
    """Validate and load a feed's deliveries: a full load on the first run, then incremental merges."""
    rule = rule or LOAD_RULES[feed]
    with log.job(get_load_job_name(feed)) as metrics:
        table = bronze_table(lake, feed).create()
        raw_df = landing.read(lake.spark, feed, deliveries)
        with validated(lake, feed, raw_df, log.run_id) as validated_batch:
            metrics.update(validated_batch.figures)
            result = load_bronze_lines(table, validated_batch.lines, feed, rule)
        metrics.update(result.figures())
    return result


def get_load_job_name(feed: Feed) -> str:
    return f"load_{feed.name}"


def load_bronze_lines(
    table: Table, clean_df: DataFrame, feed: Feed, rule: MergeRule
) -> LoadResult:
    """Write cleaned records from any number of deliveries to a bronze table in one load or merge."""
    batch_df = collapse_deliveries(clean_df, feed, rule)
    if rule.keys != feed.keys:
        # Null merge keys never match, so exclude previously loaded rows to avoid duplicates.
        recover_interrupted_merge(table)
        null_key_df = table.create().read().filter(~all_not_null(rule.keys))
        batch_df = batch_df.join(null_key_df, [*feed.keys, "delivery"], "left_anti")
    return load_or_merge(table, batch_df, rule, DuplicatePolicy.ABSENT)


def collapse_deliveries(df: DataFrame, feed: Feed, rule: MergeRule) -> DataFrame:
    """Collapse deliveries into one batch whose merge is equivalent to merging them sequentially.

    Updatable columns come from each key's latest record. Insert-only columns come from its first
    delivery.
    """
    group_keys = list(rule.keys)
    if rule.keys != feed.keys:
        df = get_latest_records(df, [*feed.keys, "delivery"])
        group_keys.append(F.when(~all_not_null(rule.keys), F.col("delivery")))
    update_columns = rule.updated(df.columns)
    aggregates = {"newest": latest_values(update_columns)}
    if insert_only_columns := [
        name
        for name in rule.inserted(df.columns)
        if name not in (*rule.keys, *update_columns)
    ]:
        aggregates["first"] = first_delivery_values(insert_only_columns)
    collapsed_df = df.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return collapsed_df.select(*rule.keys, *(f"{name}.*" for name in aggregates))


def refresh_feeds(
    lake: Lakehouse,
    landing: Landing,
    paths: Mapping[Feed, str],
    log: RunLog,
    deliveries: Deliveries = ALL_DELIVERIES,
) -> DataFrame:
    """Validate each feed's batch and merge it into the existing table at its path.

    Nothing is merged if any table is missing or holds multiple versions of a location, which a merge
    on location alone would turn into duplicates. Returns one row of control totals per feed.
    """
    with log.job("open_refreshed_tables"):
        tables = {
            feed: _require_refreshable(bronze_table(lake, feed, paths[feed]), feed)
            for feed in paths
        }

    def refresh_feed(feed: Feed) -> DataFrame:
        rule, table = REFRESH_RULES[feed], tables[feed]
        with log.job(f"refresh_{feed.name}") as metrics:
            raw_df = landing.read(lake.spark, feed, deliveries)
            with validated(
                lake, feed, raw_df, f"{log.run_id}.refresh"
            ) as validated_batch:
                metrics.update(validated_batch.figures)
                result = merge_into(
                    table,
                    collapse_deliveries(validated_batch.lines, feed, rule),
                    rule,
                    DuplicatePolicy.ABSENT,
                )
            metrics.update(result.figures())
        return _compute_refresh_metrics(table.read(), feed.measures, result)

    metrics_dfs = run_concurrently(lake.spark, refresh_feed, list(tables))
    return union_with_label(
        {feed.name: df for feed, df in zip(tables, metrics_dfs)}, "feed"
    )


def _require_refreshable(table: Table, feed: Feed) -> Table:
    recover_interrupted_merge(table.open())
    if LOAD_RULES[feed].keys != REFRESH_RULES[feed].keys:
        if (
            duplicate := table.read()
            .groupBy(*feed.keys)
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(
                f"the table at {table.path} keeps several versions of {duplicate.location_key!r}; "
                "load its deliveries instead of refreshing it"
            )
    return table


def _compute_refresh_metrics(
    table_df: DataFrame, measures: Sequence[str], result: LoadResult
) -> DataFrame:
    return table_df.agg(*control_totals(measures, rows="rows_after")).select(
        (F.col("rows_after") - result.inserted).alias("rows_before"),
        F.lit(result.updated).cast("bigint").alias("updated"),
        F.lit(result.inserted).cast("bigint").alias("inserted"),
        "rows_after",
        "filled_cells",
    )


def _bronze_columns(feed: Feed) -> dict[str, str]:
    return feed.key_types | LINE_ORDER_TYPES | feed.column_types
