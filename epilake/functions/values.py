"""Parse raw values as numbers and dates. Values that cannot be parsed become null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats accepted in the feeds. Integers may end in .0 because spreadsheets export 12 as 12.0.
INTEGER_PATTERN = r"-?[0-9]{1,12}([.]0)?"
DECIMAL_PATTERN = r"-?[0-9]{1,12}([.][0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _full_match_sql(name: str, pattern: str) -> str:
    # Unlike $, \z does not match before a trailing newline.
    return rf"{quoted(name)} RLIKE r'\A{pattern}\z'"


def matches(name: str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return F.expr(_full_match_sql(name, pattern))


def counter(name: str) -> Column:
    """Parse a string column as a bigint if it matches ``INTEGER_PATTERN``."""
    int_sql = f"CAST(substring_index({quoted(name)}, '.', 1) AS BIGINT)"
    return F.expr(
        f"CASE WHEN {_full_match_sql(name, INTEGER_PATTERN)} THEN {int_sql} END"
    )


def decimal(name: str) -> Column:
    """Parse a string column as a double if it matches ``DECIMAL_PATTERN``."""
    return F.expr(
        f"CASE WHEN {_full_match_sql(name, DECIMAL_PATTERN)} THEN CAST({quoted(name)} AS DOUBLE) END"
    )


def integer(name: str) -> Column:
    """Parse a column declared as bigint, with no 12-digit limit and an optional ``.0`` suffix."""
    col_sql = quoted(name)
    int_sql = f"if(endswith({col_sql}, '.0'), left({col_sql}, length({col_sql}) - 2), {col_sql})"
    return F.expr(f"try_cast({int_sql} AS BIGINT)")


def finite(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    double_sql = f"try_cast({quoted(name)} AS DOUBLE)"
    # x + x * 0 turns infinity into NaN and leaves finite values unchanged. Spark parses the string
    # once for both uses, whereas it would parse it again in each branch of a conditional.
    return F.expr(f"nanvl({double_sql} + {double_sql} * 0D, NULL)")


def calendar_day(name: str) -> Column:
    """Parse a string column as a date if it is a valid date in YYYY-MM-DD format."""
    return F.expr(
        f"CASE WHEN {_full_match_sql(name, ISO_DATE_PATTERN)} THEN try_cast({quoted(name)} AS DATE) END"
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def count_non_null_columns(columns: Iterable[str]) -> Column:
    """Count how many of the columns are non-null in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns))


def row_sum(columns: Iterable[str]) -> Column:
    """Sum the columns from left to right, returning null if any is null."""
    return F.expr(" + ".join(quoted(name) for name in columns))


def array_sum(values: Column) -> Column:
    """Sum the elements of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def clip(value: Column, lower: float, upper: float | None = None) -> Column:
    """Clip the value to the bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clipped = F.when(value < lower, lower)
    if upper is not None:
        clipped = clipped.when(value > upper, upper)
    return clipped.otherwise(value)


def has_multiple_values(name: str) -> Column:
    """Aggregate: check whether the column has more than one distinct value.

    Compares min and max because the computed variance of a constant may not be exactly zero.
    """
    return F.min(name) < F.max(name)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(denominator > 0, numerator / denominator)


def per_100k(count_col: str, population_col: str = "population") -> Column:
    """Return the rate per 100,000 people, or null unless the population is positive."""
    return safe_divide(F.col(count_col) * 100_000.0, F.col(population_col))
