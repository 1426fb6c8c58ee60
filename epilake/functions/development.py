"""Human development and population age indicators for a location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from epilake.feeds import AGE_BANDS
from epilake.functions.values import safe_divide, row_sum

# Standard Human Development Index tiers, and the lower bound of each tier after the first.
HDI_TIERS = ("low", "medium", "high", "very_high")
HDI_THRESHOLDS = (0.55, 0.7, 0.8)


def tier_index(value_col: str, thresholds: Sequence[float]) -> Column:
    """Count the ascending ``thresholds`` that the value meets or exceeds. Nulls stay null."""
    return sum((F.col(value_col) >= threshold).cast("int") for threshold in thresholds)


def population_share_60_plus() -> Column:
    """Return the share of the population aged 60 or older."""
    return safe_divide(row_sum(AGE_BANDS[-3:]), F.col("population"))
