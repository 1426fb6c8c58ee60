"""Read CSV deliveries from a landing zone in parallel, using their declared schema."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import Feed
from epilake.functions.values import calendar_day
from epilake.sources.csv_files import (
    headed_lines,
    line_id,
    numbered_rows,
    split_columns,
)
from epilake.sources.landed_files import declared_column_names, validate_lines


@dataclass(frozen=True)
class Deliveries:
    """An inclusive range of delivery numbers. Either bound may be omitted."""

    first: int | None = None
    last: int | None = None

    def contain(self) -> Column:
        """Return a predicate that checks whether ``delivery`` is in the range."""
        in_range = F.lit(True)
        if self.first is not None:
            in_range &= F.col("delivery") >= self.first
        if self.last is not None:
            in_range &= F.col("delivery") <= self.last
        return in_range


ALL_DELIVERIES = Deliveries()
HISTORY = Deliveries(last=0)
UPDATES = Deliveries(first=1)


@dataclass(frozen=True)
class Landing:
    """A directory laid out as ``<root>/<feed>/delivery=<number>/*.csv``.

    Every file starts with the feed's declared header. ``numbered`` files have a leading ``line_id``
    column; otherwise a delivery's lines are ordered by file name, then by position in the file.
    ``multi_line`` allows line breaks inside quoted fields, but prevents splitting a file across
    tasks. Lines dated before ``since`` are filtered out.
    """

    root: str
    numbered: bool = False
    multi_line: bool = False
    since: date | None = None

    def folder(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}"

    def read(
        self, spark: SparkSession, feed: Feed, deliveries: Deliveries = ALL_DELIVERIES
    ) -> DataFrame:
        """Read the feed's lines. The scan fails if a header differs from the declared one.

        Measures stay strings so that cleaning can count rejected values. Only empty fields are
        null, since NA is a valid country code. A line with the wrong field count gets a null key,
        and its raw text is kept in ``malformed_line``.
        """
        fields = [f"{name} string" for name in feed.header]
        if self.numbered:
            fields.insert(0, "line_id bigint")
        # Disable column pruning so the parser can detect lines with the wrong field count.
        df = spark.read.option("columnPruning", False).csv(
            self.folder(feed),
            schema=", ".join([*fields, "malformed_line string", "delivery int"]),
            columnNameOfCorruptRecord="malformed_line",
            header=True,
            enforceSchema=False,
            escape='"',
            multiLine=self.multi_line,
        )
        df = df.filter(deliveries.contain()).withColumn(
            "location_key", F.expr("if(malformed_line IS NULL, location_key, NULL)")
        )
        if not self.numbered:
            numbered_df = numbered_rows(df.select("*", *split_columns()))
            df = numbered_df.select(*df.columns, line_id().alias("line_id"))
        return (
            self._recent(df.withColumn("date", calendar_day("date")))
            if feed.dated
            else df
        )

    def read_by_header(
        self, spark: SparkSession, feed: Feed, deliveries: Deliveries = ALL_DELIVERIES
    ) -> DataFrame:
        """Read and validate lines using each file's own header. Fields must be unquoted."""
        reader = spark.read.schema("line string, delivery int")
        text_df = reader.text(self.folder(feed), lineSep="\n").filter(
            deliveries.contain()
        )
        lines_df = text_df.select("*", *split_columns(), F.lit(feed.name).alias("feed"))
        validated_df = validate_lines(headed_lines(lines_df, declared_column_names()))
        return self._recent(validated_df.withColumn("line_id", line_id()))

    def _recent(self, df: DataFrame) -> DataFrame:
        """Drop lines dated before ``since``. Null dates are kept so they can be quarantined."""
        if self.since is None:
            return df
        return df.filter(F.col("date").isNull() | (F.col("date") >= self.since))
