"""Calendar helpers for weeks, months and date-based windows.

The windows expect one row per location and date. Each partition is then bounded by the number of
calendar days, regardless of how many raw records were ingested for the location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def week_start(date_col: str = "date") -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def month_start(date_col: str = "date") -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(date_col, "month")


def landing_date() -> Column:
    """Return the date part of a record's ``landed_at`` timestamp."""
    return F.col("landed_at").cast("date")


def location_date_window(date_col: str = "date") -> WindowSpec:
    """Return a window partitioned by location and ordered by date."""
    return Window.partitionBy("location_key").orderBy(F.unix_date(date_col))


def date_range_window(start: int, end: int, date_col: str = "date") -> WindowSpec:
    """Return a per-location window over day offsets ``start`` to ``end``, inclusive."""
    return location_date_window(date_col).rangeBetween(start, end)


def value_at_day_offset(value_col: str, offset: int, date_col: str = "date") -> Column:
    """Return the location's value exactly ``offset`` days later, or null if that row is missing."""
    return F.max(value_col).over(date_range_window(offset, offset, date_col))


def first_day_of_peak(value_col: str, date_col: str = "date") -> Column:
    """Aggregate: return the earliest date on which the column reaches its maximum."""
    return F.max_by(date_col, F.struct(value_col, -F.unix_date(date_col)))


def last_non_null(value_col: str, date_col: str = "date") -> Column:
    """Aggregate: return the column's latest non-null value by date."""
    return F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(date_col)))


def full_week_sum(daily_value: Column) -> Column:
    """Aggregate: return the weekly sum, or null unless all seven days have a value."""
    return F.when(F.count(daily_value) == 7, F.sum(daily_value))


def day_bit(date_col: str = "date") -> Column:
    """Encode the day of the month as one bit. Aggregate with ``bit_or`` for a monthly bitmask."""
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(date_col) - 1)


def unpack_days(months: DataFrame, month: str, bits: str) -> DataFrame:
    """Explode each monthly bitmask into one row per set bit, with the corresponding ``date``."""
    return (
        months.withColumn("date", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter(F.getbit(bits, "date") == 1)
        .withColumn("date", F.date_add(month, "date"))
    )
