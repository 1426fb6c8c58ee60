"""Table partitioning schemes.

A merge target is partitioned by a function of its merge key. Matching rows therefore always share
a partition, so a merge only has to read and rewrite the partitions present in its batch.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.functions.values import quoted

# A partition value cast to a string.
PartitionValue = str | None

# Hive-style partition directory naming: the characters to escape and the placeholder for null.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A partition column: either an existing column or a SQL ``expression`` over ``inputs``.

    Before a write, rows are shuffled by the ``cluster_by`` expressions to limit the number of files
    per partition. Each file is sorted by ``sort_by`` to enable data skipping on read.
    """

    column: str
    sql_type: str
    inputs: tuple[str, ...]
    expression: str | None = None
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is derived from an expression."""
        return (
            df.withColumn(self.column, F.expr(self.expression))
            if self.expression
            else df
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance rows across write tasks by ``cluster_by``. AQE splits skewed partitions."""
        df = self.add_to(df)
        if self.cluster_by:
            cluster_cols = {
                f"_cluster_{i}": F.expr(key) for i, key in enumerate(self.cluster_by)
            }
            df = (
                df.withColumns(cluster_cols)
                .hint("rebalance", *cluster_cols)
                .drop(*cluster_cols)
            )
        return df

    def arrange(self, df: DataFrame) -> DataFrame:
        """Cluster and sort rows for writing."""
        return self.cluster(df).sortWithinPartitions(self.column, *self.sort_by)

    def unclustered(self) -> Partitioning:
        """Return a copy that skips the shuffle, for data that is already clustered."""
        return replace(self, cluster_by=())

    def values_where(self, condition: Column) -> Column:
        """Aggregate matching rows' distinct partition values to a JSON array, with "" for null."""
        value = F.coalesce(F.col(self.column).cast("string"), F.lit(""))
        return F.to_json(F.collect_set(F.when(condition, value)))

    def values_in(self, df: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values of ``df``: one short string per partition."""
        values_df = self.add_to(df).select(self.column).distinct()
        return [
            row[0]
            for row in values_df.select(F.col(self.column).cast("string")).collect()
        ]

    def among(self, values: Sequence[PartitionValue]) -> Column:
        """Build a partition filter that matches the given values."""
        literals = ", ".join(
            f"CAST({_to_sql_literal(value)} AS {self.sql_type})"
            for value in values
            if value is not None
        )
        predicate = F.expr(
            f"{quoted(self.column)} IN ({literals})" if literals else "false"
        )
        return predicate | F.col(self.column).isNull() if None in values else predicate

    def folder_name(self, value: PartitionValue) -> str:
        escaped = _ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
        )
        return f"{self.column}={escaped}"

    def specification(self, value: PartitionValue) -> str:
        """Return the SQL ``PARTITION`` clause for a partition value."""
        return f"PARTITION ({quoted(self.column)} = {_to_sql_literal(value) if value else 'NULL'})"


def _to_sql_literal(text: str) -> str:
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def by_column(
    column: str, sql_type: str, sort_by: tuple[str, ...] = ()
) -> Partitioning:
    """Partition by an existing column."""
    return Partitioning(
        column, sql_type, (column,), cluster_by=(column,), sort_by=sort_by
    )


def by_month(date_column: str = "date") -> Partitioning:
    """Partition by the calendar month of ``date_column``, with files clustered by week."""
    return Partitioning(
        column="month",
        sql_type="date",
        inputs=(date_column,),
        expression=f"trunc({date_column}, 'month')",
        cluster_by=("month", f"weekofyear({date_column})"),
        sort_by=("location_key", date_column),
    )


def by_location_bucket(num_buckets: int) -> Partitioning:
    """Partition into a fixed number of location hash buckets, for tables without a date column."""
    return Partitioning(
        column="location_bucket",
        sql_type="int",
        inputs=("location_key",),
        expression=f"int(pmod(xxhash64(location_key), {num_buckets}))",
        cluster_by=("location_bucket",),
        sort_by=("location_key",),
    )


BY_DATE = by_column("date", "date", sort_by=("location_key",))
BY_LOCATION = by_column("location_key", "string", sort_by=("date",))
BY_MONTH = by_month()
BY_LOCATION_BUCKET = by_location_bucket(16)

# For side outputs, which are written one batch at a time and so need no shuffle. A retried batch
# overwrites the partition from its previous attempt.
BY_BATCH = Partitioning("batch", "string", ("batch",))
