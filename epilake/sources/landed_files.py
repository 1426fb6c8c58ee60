"""Parse raw CSV files using their own headers, validating and numbering each line.

Spark's CSV source maps columns by position and reports no line numbers, so it is unsuitable for
files with reordered, missing or duplicate columns. Fields in these files are never quoted, so
built-in string functions are enough to split them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.feeds import DAY_KEY, FEEDS, FEEDS_BY_NAME, Feed
from epilake.functions import values

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

DEFECT_COLUMNS = {
    "file_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "column_name": "string",
    "reason": "string",
    "raw_text": "string",
}

_FILE_COLUMNS = ("file_id", "file_name", "feed", "delivery")


def lookup_feed_attribute(getter: Callable[[Feed], object]) -> Column:
    """Look up an attribute of the row's ``feed``, returning null for undeclared feeds."""
    entries = [F.lit(item) for feed in FEEDS for item in (feed.name, getter(feed))]
    return F.create_map(*entries)[F.col("feed")]


def filter_declared_feeds(files_df: DataFrame) -> DataFrame:
    """Keep the files that belong to one of the six declared feeds."""
    return files_df.filter(F.col("feed").isin(*FEEDS_BY_NAME))


def extract_header_line() -> Column:
    """Extract a file's first line without its line ending or BOM; empty if there is none."""
    return F.regexp_extract(
        _csv_text(), rf"(?s)\A{BYTE_ORDER_MARK}?(.*?)(?:\r?\n|\z)", 1
    )


def parse_data_lines(
    files_df: DataFrame, known_names: Column | None = None, lines_per_block: int = 1_000
) -> DataFrame:
    """Return one row per non-empty data line, with its ``line_no``, ``line`` and ``fields``.

    ``header`` holds the file's column names, with null for a name that is a duplicate or not in
    ``known_names``. Files are split into blocks of lines before a single shuffle, which both
    deduplicates files that landed twice and distributes large files across tasks.
    """
    block_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(lines_per_block))
    blocks_df = (
        files_df.withColumns(
            {"header": extract_header_line(), "lines": F.split(_csv_text(), r"\r?\n")}
        )
        .select(
            *_FILE_COLUMNS, "header", "lines", F.explode(block_starts).alias("first")
        )
        .withColumn("lines", F.slice("lines", F.col("first"), lines_per_block))
        .distinct()
        .withColumn("header", F.split("header", ","))
        .withColumn("header", mask_invalid_header_names(known_names))
    )
    numbered_df = (
        blocks_df.select("*", F.posexplode_outer("lines").alias("offset", "line"))
        .withColumn("line_no", F.col("first") + F.col("offset"))
        .filter("line_no > 1 AND line <> ''")
        .drop("lines", "first", "offset")
    )
    return with_fields(numbered_df)


def mask_invalid_header_names(known_names: Column | None = None) -> Column:
    """Null out ``header`` names that duplicate an earlier name or are not in ``known_names``."""

    def mask_if_invalid(name: Column, index: Column) -> Column:
        is_valid = F.array_position("header", name) == index + 1
        if known_names is not None:
            is_valid &= F.array_contains(known_names, name)
        return F.when(is_valid, name)

    return F.transform("header", mask_if_invalid)


def with_fields(lines_df: DataFrame) -> DataFrame:
    # The explode stops the optimizer from repeating the split in every filter on the fields.
    return lines_df.withColumn("fields", F.explode(F.array(F.split("line", ","))))


def declared_column_names() -> Column:
    """Return the column names declared for the row's ``feed``."""
    return lookup_feed_attribute(lambda feed: list(feed.header))


def parse_and_validate_lines(files_df: DataFrame) -> DataFrame:
    """Parse the declared feeds' data lines, adding key columns and a ``reason`` if rejected."""
    return validate_lines(
        parse_data_lines(filter_declared_feeds(files_df), declared_column_names())
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add key columns and any rejection ``reason`` to lines with ``header`` and ``fields``."""
    is_dated = lookup_feed_attribute(lambda feed: feed.dated)
    reason = (
        F.when(F.size("fields") != F.size("header"), "field_count")
        .when(F.coalesce("location_key", F.lit("")) == "", "missing_key")
        .when(is_dated & F.col("date").isNull(), "bad_date")
    )
    return (
        lines_df.withColumns(
            {"location_key": get_field("location_key"), "date": get_field("date")}
        )
        .withColumn("date", F.when(is_dated, values.calendar_day("date")))
        .withColumn("reason", reason)
    )


def explode_fields(lines_df: DataFrame) -> DataFrame:
    """Explode lines with the correct field count into ``column_name`` and ``raw_text`` rows."""
    return (
        lines_df.filter(F.size("fields") == F.size("header"))
        .select("*", F.posexplode("fields").alias("position", "raw_text"))
        .withColumn("column_name", F.get("header", "position"))
        .filter("column_name IS NOT NULL")
    )


def explode_measure_fields(validated_df: DataFrame) -> DataFrame:
    """Return one row per non-empty measure of the valid lines, with an ``is_number`` flag."""
    is_integer_feed = F.col("feed").isin(
        [feed.name for feed in FEEDS if feed.measure_type == "bigint"]
    )
    is_integer = values.matches("raw_text", values.INTEGER_PATTERN)
    is_decimal = values.matches("raw_text", values.DECIMAL_PATTERN)
    return (
        explode_fields(validated_df.filter("reason IS NULL"))
        .filter((F.col("raw_text") != "") & ~F.col("column_name").isin(*DAY_KEY))
        .filter(F.array_contains(declared_column_names(), F.col("column_name")))
        .withColumn(
            "is_number", F.when(is_integer_feed, is_integer).otherwise(is_decimal)
        )
    )


def cast_valid_lines(
    validated_df: DataFrame,
    feed: Feed,
    metadata_columns: Sequence[str] = ("delivery", "file_id", "line_no"),
) -> DataFrame:
    """Return a feed's valid lines with typed measures. Missing or invalid measures are null."""
    parse = values.counter if feed.measure_type == "bigint" else values.decimal
    id_columns = [*metadata_columns, *feed.keys]
    return (
        validated_df.filter(F.col("reason").isNull() & (F.col("feed") == feed.name))
        .select(*id_columns, *(get_field(name).alias(name) for name in feed.measures))
        .select(*id_columns, *(parse(name).alias(name) for name in feed.measures))
    )


def find_defects(validated_df: DataFrame) -> DataFrame:
    """Return rejected lines and invalid numbers in accepted lines, with file and line number."""
    rejected_df = validated_df.filter("reason IS NOT NULL").withColumns(
        {"column_name": F.lit(""), "raw_text": F.col("line")}
    )
    invalid_numbers_df = (
        explode_measure_fields(validated_df)
        .filter("NOT is_number")
        .withColumn("reason", F.lit("bad_number"))
    )
    columns = [F.col(name).cast(sql_type) for name, sql_type in DEFECT_COLUMNS.items()]
    return rejected_df.select(columns).unionByName(invalid_numbers_df.select(columns))


def _csv_text() -> Column:
    # A non-nullable column avoids inferred null checks, each of which would reparse the file.
    return F.coalesce("csv_text", F.lit(""))


def get_field(name: str) -> Column:
    """Return a field by column name, or null if it is missing from the header or the line."""
    return F.get("fields", F.array_position("header", name).cast("int") - 1)
