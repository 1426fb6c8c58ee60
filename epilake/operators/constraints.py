"""Column defaults, NOT NULL constraints and length limits, applied before rows are written."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"
DEFAULTED = "defaulted"
TOO_LONG = "too_long"


@dataclass(frozen=True)
class NotNullConstraint:
    """A NOT NULL constraint with an optional length limit. ``default`` is a SQL literal."""

    column: str
    default: str
    max_length: int | None = None

    def declaration(self, sql_type: str) -> str:
        """Return the column's type and constraints as CREATE TABLE DDL."""
        column_type = (
            sql_type if self.max_length is None else f"varchar({self.max_length})"
        )
        return f"{column_type} NOT NULL DEFAULT {self.default}"


def apply_constraints(
    df: DataFrame, constraints: Sequence[NotNullConstraint]
) -> DataFrame:
    """Replace null or empty values with defaults and add an ``outcome`` column.

    File formats do not enforce NOT NULL, and Spark either truncates an overlong value or fails the
    whole write. Flagging rows first lets the caller write the valid ones and report the rest.
    """
    is_defaulted = is_too_long = F.lit(False)
    filled_columns = {}
    for constraint in constraints:
        value = F.col(constraint.column)
        is_missing = value.isNull() | (value.cast("string") == "")
        filled_columns[constraint.column] = F.when(
            is_missing, F.expr(constraint.default)
        ).otherwise(value)
        is_defaulted = is_defaulted | is_missing
        if constraint.max_length is not None:
            is_too_long = is_too_long | (F.length(value) > constraint.max_length)
    outcome = (
        F.when(is_too_long, TOO_LONG).when(is_defaulted, DEFAULTED).otherwise(ACCEPTED)
    )
    return df.withColumn("outcome", outcome).withColumns(filled_columns)
