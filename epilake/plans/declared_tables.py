"""Append records to tables declared with default values, NOT NULL and key length constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import HOSPITALIZATIONS, Feed
from epilake.functions.locations import DECLARED_KEY_LENGTH
from epilake.operators.constraints import TOO_LONG, NotNullConstraint, apply_constraints
from epilake.sources.archive import read_lines
from epilake.storage.lakehouse import Lakehouse
from epilake.storage.table import Table

# Key constraints for the declared tables, with the defaults that replace null key columns.
KEY_CONSTRAINTS = (
    NotNullConstraint("location_key", default="'NA'", max_length=DECLARED_KEY_LENGTH),
    NotNullConstraint("date", default="DATE '1900-09-09'"),
)


def declared_table(lake: Lakehouse, feed: Feed) -> Table:
    """Return the feed's table with key constraints.

    The ``outcome`` column distinguishes a defaulted NA key from the country code NA.
    """
    columns = {"line_id": "bigint", **feed.column_types, "outcome": "string"}
    constraints = tuple(
        constraint for constraint in KEY_CONSTRAINTS if constraint.column in feed.keys
    )
    return lake.table(f"declared_{feed.name}", columns, constraints=constraints)


def append_valid_lines(table: Table, lines_df: DataFrame) -> DataFrame:
    """Create the table if needed, append the valid lines and return the rejected ones."""
    validated_df = apply_constraints(lines_df, table.constraints).select(*table.columns)
    table.create().append(validated_df.filter(F.col("outcome") != TOO_LONG))
    return validated_df.filter(F.col("outcome") == TOO_LONG)


def declared_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hospitalizations into a new declared table and return every line with its outcome."""
    table = declared_table(Lakehouse.scratch(spark), HOSPITALIZATIONS)
    lines_df = (
        read_lines(spark, data_dir, HOSPITALIZATIONS)
        .drop("delivery", "landed_at")
        .distinct()
    )
    rejected_df = append_valid_lines(table, lines_df)
    return table.open().read().unionByName(rejected_df)
