"""Rollups, reconciliation and imputation over the location hierarchy.

A location key encodes all of its ancestors, so a fixed number of joins handles any depth without
iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.feeds import DAY_KEY, DEMOGRAPHICS, EPIDEMIOLOGY, HEALTH
from epilake.functions.locations import ancestor_key, lineage, parent
from epilake.operators.cleaning import has_key
from epilake.operators.skew import lookup_join
from epilake.session import materialize
from epilake.sources.archive import read_current, read_line_keys


def reconcile_case_counts(reports: DataFrame) -> DataFrame:
    """Compare each location's reported ``cases`` with the sum over its direct children."""
    return reports.join(_aggregate_child_cases(reports), list(DAY_KEY)).select(
        *DAY_KEY,
        F.col("cases").alias("reported"),
        "child_count",
        "child_sum",
        (F.col("cases") - F.col("child_sum")).alias("difference"),
    )


def impute_ancestor_cases(reports: DataFrame) -> DataFrame:
    """Return the reports plus imputed ``cases`` for ancestors with no report on that date.

    Each sibling group's sum is propagated up the hierarchy. It stops below the first ancestor with
    its own report, since that report already includes it.
    """
    ancestor_contributions = (
        _aggregate_child_cases(reports)
        .withColumnRenamed("location_key", "family")
        .select("*", F.posexplode(lineage("family")).alias("step", "location_key"))
    )
    reported_keys = reports.select(*DAY_KEY, F.lit(True).alias("reports"))
    ancestor_window = Window.partitionBy("family", "date").orderBy("step")
    imputed = (
        lookup_join(
            ancestor_contributions, reported_keys, DAY_KEY, spread_by=["family"]
        )
        .withColumn("reports_passed", F.count("reports").over(ancestor_window))
        .filter("reports_passed = 0")
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("child_sum").alias("cases"),
            F.sum("child_count").alias("source_count"),
        )
        .withColumn("is_derived", F.lit(True))
    )
    reported = reports.selectExpr(
        *DAY_KEY, "cases", "false AS is_derived", "1L AS source_count"
    )
    return reported.unionByName(imputed)


def fill_from_ancestors(
    locations: DataFrame, values: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return each location's measures, filling nulls from the nearest ancestor with a value."""
    candidates = locations.select(
        "location_key", F.posexplode(lineage()).alias("levels_up", "source_key")
    )
    sources = values.select(F.col("location_key").alias("source_key"), *measures)

    def nearest_value_sql(measure: str) -> str:
        distance = f"if({measure} IS NULL, NULL, levels_up)"
        return f"'{measure}' AS measure, min_by({measure}, {distance}) amount, min({distance}) levels_up"

    nearest_values = F.array(
        *(F.expr(f"struct({nearest_value_sql(measure)})") for measure in measures)
    )
    return (
        lookup_join(candidates, sources, ["source_key"], spread_by=["location_key"])
        .groupBy("location_key")
        .agg(nearest_values.alias("found"))
        .select("location_key", F.inline("found"))
        .withColumn("source_key", ancestor_key(F.col("levels_up")))
        .select("location_key", "measure", "amount", "source_key", "levels_up")
    )


def hierarchy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each location's daily cases with the sum reported by its direct children."""
    return reconcile_case_counts(_load_case_reports(spark, data_dir))


def hierarchy_fill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cases for all reporting locations and their ancestors."""
    return impute_ancestor_cases(_load_case_reports(spark, data_dir))


def hierarchy_inherit_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health indicators for all known locations, filling nulls from the nearest ancestor."""
    line_keys = read_line_keys(spark, data_dir, [DEMOGRAPHICS, HEALTH])
    locations = line_keys.filter(has_key(dated=False)).select("location_key").distinct()
    return fill_from_ancestors(
        locations, read_current(spark, data_dir, HEALTH), HEALTH.measures
    )


def _load_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-null daily cases, materialized because each row is read as both parent and child."""
    cases = read_current(spark, data_dir, EPIDEMIOLOGY, ["new_confirmed"])
    reports = cases.withColumnRenamed("new_confirmed", "cases").filter(
        "cases IS NOT NULL"
    )
    return materialize(reports, "case-reports")


def _aggregate_child_cases(reports: DataFrame) -> DataFrame:
    return (
        reports.select(parent().alias("location_key"), "date", "cases")
        .filter("location_key IS NOT NULL")
        .groupBy(*DAY_KEY)
        .agg(F.count("*").alias("child_count"), F.sum("cases").alias("child_sum"))
    )
