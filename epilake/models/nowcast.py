"""Nowcast the latest case counts by correcting for historical underreporting in first reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import DAY_KEY, EPIDEMIOLOGY, LINE_ORDER
from epilake.functions.days import landing_date
from epilake.functions.locations import country
from epilake.functions.values import safe_divide
from epilake.operators.cleaning import clean_lines
from epilake.operators.skew import lookup_join
from epilake.operators.versions import first_delivery_values, latest_values
from epilake.session import materialize
from epilake.sources.archive import read_lines

_STRATUM = ("country", "age_days")


def nowcast(lines: DataFrame, min_delivery_lag: int = 2) -> DataFrame:
    """Apply a correction factor to the case counts of keys first reported in the latest delivery.

    The factor is estimated per country and reporting delay, from keys that have had at least
    ``min_delivery_lag`` later deliveries in which to be revised. It defaults to 1 without such keys.
    """
    latest_delivery = lines.agg(F.max("delivery")).first()[0] or 0
    reports = materialize(_get_first_and_latest_reports(lines), "first-reports")
    factors = (
        reports.filter(F.col("delivery") <= latest_delivery - min_delivery_lag)
        .filter("reported >= 0 AND final >= 0")
        .groupBy(*_STRATUM)
        .agg(safe_divide(F.sum("final"), F.sum("reported")).alias("factor"))
    )
    new_reports = reports.filter(F.col("delivery") == latest_delivery)
    return (
        lookup_join(new_reports, factors, _STRATUM, spread_by=["location_key"])
        .fillna(1.0, ["factor"])
        .selectExpr(
            *DAY_KEY, "age_days", "reported", "factor", "reported * factor AS nowcast"
        )
    )


def revision_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery's case counts, adjusted for expected revisions."""
    return nowcast(read_lines(spark, data_dir, EPIDEMIOLOGY))


def _get_first_and_latest_reports(lines: DataFrame) -> DataFrame:
    """Return each key's first report (delivery, reporting delay, cases) and latest case count."""
    return (
        clean_lines(
            lines, EPIDEMIOLOGY, ["new_confirmed"], keep=[*LINE_ORDER, "landed_at"]
        )
        .withColumn("age_days", F.datediff(landing_date(), "date"))
        .withColumnRenamed("new_confirmed", "reported")
        .groupBy(*DAY_KEY)
        .agg(
            first_delivery_values(["delivery", "age_days", "reported"]).alias("first"),
            latest_values(["reported"])["reported"].alias("final"),
        )
        .select(*DAY_KEY, country().alias("country"), "first.*", "final")
        .filter("reported IS NOT NULL")
    )
