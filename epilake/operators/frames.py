"""DataFrame union helpers and control totals for reconciling copies of a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions.values import count_non_null_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )


def create_labels_df(
    spark: SparkSession, label_column: str, labels: Sequence[str]
) -> DataFrame:
    """Create one row per label, so that reports can include labels with no data."""
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(labels))).alias(label_column)
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def control_totals(measures: Sequence[str], rows: str = "row_count") -> list[Column]:
    """Return aggregate expressions for the row count and the number of non-null measure values."""
    return [
        F.count("*").alias(rows),
        total(count_non_null_columns(measures)).alias("filled_cells"),
    ]
