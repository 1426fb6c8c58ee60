"""Pre-load checks for landed CSV files: header validation and schema inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.feeds import DAY_KEY
from epilake.functions.values import matches
from epilake.sources.archive import read_landed_files
from epilake.sources.landed_files import (
    parse_data_lines,
    extract_header_line,
    explode_fields,
    filter_declared_feeds,
    lookup_feed_attribute,
)

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
_INFERRED_TYPES = ["bigint", "double", "string"]


def find_header_errors(files_df: DataFrame) -> DataFrame:
    """Return the missing, unexpected and duplicate column names in each file's header."""
    headers_df = (
        filter_declared_feeds(files_df)
        .select("file_id", "feed", "file_name", extract_header_line().alias("header"))
        .distinct()
        .withColumns(
            {
                "names": F.expr("if(header = '', array(), split(header, ','))"),
                "declared": lookup_feed_attribute(lambda feed: list(feed.header)),
            }
        )
    )

    def is_duplicate(name: Column, index: Column) -> Column:
        return F.array_position("names", name) <= index

    errors_by_type = F.create_map(
        F.lit("missing"),
        F.array_except("declared", "names"),
        F.lit("unexpected"),
        F.array_except("names", "declared"),
        F.lit("repeated"),
        F.array_distinct(F.filter("names", is_duplicate)),
    )
    blocks_load = (F.col("problem") == "missing") & F.col("column_name").isin(*DAY_KEY)
    return (
        headers_df.select("*", F.explode(errors_by_type).alias("problem", "affected"))
        .withColumn("column_name", F.explode("affected"))
        .select("file_id", "column_name", "problem", "feed", "file_name")
        .withColumn("blocks_load", blocks_load)
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Return the inferred type and empty field count for each file and column.

    Mimics schema-inferring readers that lack nullable integers, where a single empty field widens
    an integer column to double.
    """
    is_empty = F.col("raw_text") == ""
    type_index = (
        F.when(matches("raw_text", "-?[0-9]{1,18}"), 0)
        .when(is_empty | matches("raw_text", "-?[0-9]+([.][0-9]+)?"), 1)
        .otherwise(2)
    )
    return (
        explode_fields(parse_data_lines(files_df))
        .groupBy("file_id", "feed", "column_name")
        .agg(
            F.get(F.lit(_INFERRED_TYPES), F.max(type_index)).alias("inferred_type"),
            F.count_if(is_empty).alias("empty_fields"),
        )
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in each landed file's header and whether it blocks the load."""
    return find_header_errors(read_landed_files(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per feed, column and inferred type.

    Multiple rows for the same feed and column indicate a type conflict between files.
    """
    return (
        infer_column_types(read_landed_files(spark, data_dir))
        .groupBy("feed", "column_name", "inferred_type")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("empty_fields").alias("empty_fields"),
        )
    )
